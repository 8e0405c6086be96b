"""Global ranks, running totals and quantiles, computed without moving the table to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    lit,
    spark_partition_id,
    when,
)

from platterhouse.storage.scratch import materialize


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def with_prefix_sums(
    df: DataFrame, sort_cols: Sequence[str], *value_cols: str
) -> tuple[DataFrame, dict[str, int]]:
    """Add `<column>_before`, the exclusive prefix sum of each integer column. Also return the grand totals.

    Rows are range-partitioned by `sort_cols`, which should have no ties. Only per-partition sums are
    collected. The partitions are materialized so that a retried task sees the same ranges.
    """
    partitioned = materialize(
        df.repartitionByRange(*sort_cols).withColumn("range", spark_partition_id())
    )
    partition_sums = {
        row[0]: row[1:]
        for row in partitioned.groupBy("range").sum(*value_cols).collect()
    }
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {}
    for i, column in enumerate(value_cols):
        subtotals = (
            partition_sums[partition][i] if partition in partition_sums else 0
            for partition in range(max(partition_sums, default=0) + 1)
        )
        *offsets, totals[column] = accumulate(subtotals, initial=0)
        offset = constant_array(offsets, "bigint")[col("range")]
        partitioned = partitioned.withColumn(
            f"{column}_before",
            offset + F.sum(column).over(running_window) - col(column),
        )
    return partitioned.drop("range"), totals


def quantiles(df: DataFrame, column: str, n_buckets: int) -> list:
    """Return the exact upper bounds of `n_buckets` equal-frequency buckets of non-null values, decoded from JSON.

    The column may have any orderable type. A frequent value is repeated for each bucket that it bounds.
    """
    value_counts = (
        df.select(col(column).alias("value"))
        .filter("value IS NOT NULL")
        .groupBy("value")
        .count()
    )
    ranked, totals = with_prefix_sums(value_counts, ["value"], "count")
    total = max(totals["count"], 1)
    n_repeats = f"int((count_before + count) * {n_buckets} div {total} - count_before * {n_buckets} div {total})"
    bounds = ranked.selectExpr(f"explode(array_repeat(value, {n_repeats})) AS value")
    return json.loads(
        bounds.selectExpr("to_json(sort_array(collect_list(value)))").first()[0]
    )


def count_below(bounds: Sequence, value: Column, value_type: str) -> Column:
    """Count the sorted `bounds` that are less than `value`, using binary search. A null value gives 0."""
    bounds_array = constant_array(bounds, value_type)
    steps = constant_array(
        [1 << power for power in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(acc: Column, step: Column) -> Column:
        return when(get(bounds_array, acc + step - 1) < value, acc + step).otherwise(
            acc
        )

    return aggregate(steps, lit(0), advance)
