"""Hot key detection and skew-aware joins that distribute a hot key's rows across tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    create_map,
    explode,
    inline_outer,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from platterhouse.operators.rows import union_by_name
from platterhouse.session import shuffle_partitions

# Keys at or below this row count are never worth splitting.
HOT_KEY_ROWS_SETTING = "spark.platterhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

# Expected number of sampled rows for the smallest hot key. Determines the sampling fraction.
_SAMPLES_PER_HOT_KEY = 200

# Maximum input per task, in stored bytes, for operations that hold rows in memory.
TASK_BYTES_SETTING = "spark.platterhouse.taskBytes"
DEFAULT_TASK_BYTES = 4 << 20


def find_hot_keys(key: str, *dfs: DataFrame, partitions: int | None = None) -> dict:
    """Map each hot value of `key` to the number of partitions its rows would fill.

    A non-null value is hot if it has more rows than an average shuffle partition, so there are fewer hot
    keys than partitions. The result is an estimate that only affects partitioning, never query results.
    Detection scans one column and shuffles very little data.
    """
    spark = dfs[0].sparkSession
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    counts = (
        union_by_name(df.select(key) for df in dfs)
        .dropna()
        .sample(fraction, seed=0)
        .groupBy(key)
        .count()
    )
    partitions = partitions or shuffle_partitions(spark)
    threshold = counts.selectExpr(
        f"greatest(sum(count) / {partitions}, {min_rows * fraction}D)"
    ).scalar()
    partitions_per_key = counts.select(
        key, ceil(col("count") / threshold).alias("partitions")
    )
    return dict(sorted(partitions_per_key.filter("partitions > 1").collect()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition ahead of a row explosion, where Spark would pick too few tasks based on the input size."""
    partitions = shuffle_partitions(df.sparkSession)
    if fits_broadcast(df):
        partitions = min(partitions, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(partitions, xxhash64(*columns))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count needed to bound the input per task, using only the source file sizes of `df`."""
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
    if max(sizes) >= spark._jsparkSession.sessionState().conf().defaultSizeInBytes():
        return shuffle_partitions(spark)
    num_tasks = math.ceil(
        sum(sizes) / int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism) if num_tasks > 1 else 1


def repartition_by_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the input size.

    Spark partially aggregates each input split before shuffling. For high-cardinality keys, this saves nothing
    and holds the whole split in memory. Aggregating after this call holds one bounded partition instead.
    """
    num_tasks = estimate_task_count(df)
    return df.repartition(num_tasks, *keys) if num_tasks > 1 else df


def split_and_repartition(
    df: DataFrame, keys: Sequence[str], secondary_keys: Sequence[str] = ()
) -> list[DataFrame]:
    """Split `df` into subsets with disjoint keys, ready for grouping by `keys` and `secondary_keys`.

    Subsets are repartitioned with `repartition_by_size`. Hot values of the first key form a separate subset,
    which `secondary_keys` distribute across partitions. Without secondary keys, that subset is not shuffled,
    since map-side aggregation already reduces its few groups.
    """
    num_tasks = estimate_task_count(df)
    hot_keys = find_hot_keys(keys[0], df, partitions=num_tasks) if num_tasks > 1 else {}
    if not hot_keys:
        return [repartition_by_size(df, *keys)]
    is_hot = col(keys[0]).isNotNull() & col(keys[0]).isin(list(hot_keys))
    hot_df = (
        repartition_by_size(df.filter(is_hot), *keys, *secondary_keys)
        if secondary_keys
        else df.filter(is_hot)
    )
    return [repartition_by_size(df.filter(~is_hot), *keys), hot_df]


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join facts with potentially skewed join keys to a dimension that has few rows per key.

    A dimension within the broadcast threshold is joined directly. Otherwise, the facts for each hot value
    of the first key are salted across as many partitions as they would fill, and the matching dimension
    rows are replicated for every salt. Facts with a null key never match and are spread over all partitions.
    The salt is a hash of the row's content and input partition ID. This can separate even exact duplicates
    and, unlike a random salt, is deterministic across task retries.

    `how` must be an inner join or one of the left join types. `hot_in` is a cheaper DataFrame to scan for
    hot keys when the facts are expensive to compute.
    """
    keys = list(keys)
    if fits_broadcast(dimension):
        return facts.join(dimension, keys, how)

    hot_keys = find_hot_keys(keys[0], facts if hot_in is None else hot_in)
    salted, replicated = _add_salt(
        facts,
        dimension,
        keys[0],
        hot_keys,
        F.hash(spark_partition_id(), *facts.columns),
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def distinct_skew_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate both sides and left join them like `skew_join`, in one shuffle. Only the last key may be skewed.

    Duplicates get the same salt, so they land in the same partition as their matches. The result is range
    partitioned by the keys, so it can be written to partitions based on the first key without another shuffle.
    """
    num_tasks = estimate_task_count(facts)
    partition_cols = [*keys, "_salt"]
    hot_keys = (
        find_hot_keys(keys[-1], facts, partitions=num_tasks) if num_tasks > 1 else {}
    )
    salted, replicated = _add_salt(
        facts,
        dimension.dropna(subset=list(keys)),
        keys[-1],
        hot_keys,
        F.hash(*facts.columns),
    )
    combined = union_by_name(
        [
            salted.withColumn("_fact", lit(True)),
            replicated.withColumn("_fact", lit(False)),
        ]
    )
    dimension_values = struct(*(name for name in dimension.columns if name not in keys))
    matches = collect_list(when(~col("_fact"), dimension_values)).over(
        Window.partitionBy(*partition_cols)
    )
    matched = (
        combined.repartitionByRange(num_tasks, *partition_cols)
        .distinct()
        .withColumn("_matches", matches)
    )
    return matched.filter("_fact").select(*facts.columns, inline_outer("_matches"))


def _add_salt(
    facts: DataFrame, dimension: DataFrame, key: str, hot_keys: dict, row_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Add a `_salt` derived from `row_hash` to the facts, and replicate each dimension row for every salt of its key."""
    key_col = col(key)
    num_salts = lit(1)
    if hot_keys:
        salt_counts = create_map(
            *(lit(item) for pair in hot_keys.items() for item in pair)
        )
        num_salts = when(key_col.isin(list(hot_keys)), salt_counts[key_col]).otherwise(
            1
        )
    num_fact_salts = when(
        key_col.isNull(), shuffle_partitions(facts.sparkSession)
    ).otherwise(num_salts)
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return facts.withColumn("_salt", pmod(row_hash, num_fact_salts)), replicated
