"""Exact quantiles for columns with too many distinct values to fit in a single task."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from platterhouse.storage.scratch import materialize


def exact_quantiles(
    value_counts: DataFrame, value_col: str, count_col: str, num_buckets: int
) -> list:
    """Return the `num_buckets - 1` cut points of a frequency table with one row per `value_col` and its `count_col`.

    Cut point k is the smallest value whose cumulative frequency is at least k / `num_buckets` of the total.
    Nulls are ignored, and the result is empty if there are no values. Values are range-partitioned; only the
    partition totals are collected, and only partitions containing a cut point are searched.
    """
    valid_df = value_counts.selectExpr(
        f"{value_col} AS value", f"{count_col} AS n"
    ).filter("value IS NOT NULL AND n > 0")
    partitioned_df = materialize(
        valid_df.repartitionByRange("value").withColumn("stretch", spark_partition_id())
    )
    totals = sorted(
        partitioned_df.groupBy("stretch").agg(F.sum("n").alias("n")).collect()
    )
    if not totals:
        return []
    cumulative_counts = list(accumulate(total.n for total in totals))

    def locate_quantile(k: int) -> tuple[int, int]:
        """Return the id of the partition containing cut point k, and its rank within that partition."""
        rank = (k * cumulative_counts[-1] + num_buckets - 1) // num_buckets
        idx = bisect_left(cumulative_counts, rank)
        return totals[idx].stretch, rank - (cumulative_counts[idx] - totals[idx].n)

    locations = [locate_quantile(k) for k in range(1, num_buckets)]
    candidates_df = partitioned_df.filter(
        col("stretch").isin([partition_id for partition_id, _ in locations])
    )
    ranked_df = candidates_df.withColumn(
        "reached", F.sum("n").over(Window.partitionBy("stretch").orderBy("value"))
    )
    quantile_exprs = [
        f"min(value) FILTER (WHERE stretch = {partition_id} AND reached >= {rank})"
        for partition_id, rank in locations
    ]
    return list(ranked_df.selectExpr(*quantile_exprs).first())
