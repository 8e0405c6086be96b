"""Helpers for preserving input columns through an operator and limiting Arrow batch size for text UDFs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def pack_rows(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions, and add the working `columns`."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def unpack_rows(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns from `row` and append `result_cols`, which replace columns of the same name."""
    input_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return packed_df.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's maximum Arrow batch size in bytes, unless it is already configured.

    Spark's default suits narrow rows. With text, each task would hold several copies of a 64 MB batch off-heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
