"""Helpers for deduplicating, unioning and filtering DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key according to `order_by`, which should break all ties between distinct rows.

    Spark sorts fastest when the highest-cardinality column comes first in `keys`.
    """
    return _limit_per_group(df, keys, order_by, 1).drop("place")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per group, with a 1-based row number in the `place` column."""
    return _limit_per_group(df, keys, order_by, limit).withColumn(
        "place", expr("bigint(place)")
    )


def _limit_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Limit the rows per group. Safe under skew, as Spark applies the limit per input partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(f"place <= {int(limit)}")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_literal_columns(df: DataFrame, **literals: str) -> DataFrame:
    """Prepend literal string columns that identify the source of each row after a union."""
    return df.select(*(lit(value).alias(name) for name, value in literals.items()), "*")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with a match in `keys_df`, using a null-safe semi join on all of its columns."""
    return _join_on_keys(df, keys_df, "left_semi")


def without_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no match in `keys_df`: the anti join counterpart of `filter_by_keys`."""
    return _join_on_keys(df, keys_df, "left_anti")


def _join_on_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    join_condition = " AND ".join(f"{name} <=> _key_{name}" for name in keys_df.columns)
    return df.join(
        keys_df.toDF(*(f"_key_{name}" for name in keys_df.columns)),
        expr(join_condition),
        how,
    )


def with_column_no_pushdown(df: DataFrame, name: str, value: Column | str) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown for an expensive expression.

    Spark pushes a filter below a projection by inlining the expression, which re-evaluates it for every
    reference. Filters on a generator's output are not pushed down.
    """
    return df.withColumn(name, explode(array(value)))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few config or result rows. Arrow avoids starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)
