"""Materialized tables that choose a join strategy based on their size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, octet_length
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
)

from platterhouse.operators.skew import skew_join
from platterhouse.storage.scratch import materialize

# Broadcast threshold: a side table is broadcast if its estimated size is at most this many bytes.
SIDE_TABLE_BYTES_SETTING = "spark.platterhouse.sideTableBytes"
DEFAULT_SIDE_TABLE_BYTES = 16 << 20

_ROW_OVERHEAD = 32


class SideTable:
    """A DataFrame materialized to shared storage, with its row count and estimated size collected during the write."""

    def __init__(self, rows: DataFrame) -> None:
        observation = Observation()
        row_bytes = sum(
            (_estimate_field_bytes(field) for field in rows.schema), lit(_ROW_OVERHEAD)
        )
        self.rows = materialize(
            rows.observe(
                observation, count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
            )
        )
        self.count = observation.get["rows"]
        self.bytes = observation.get["bytes"] or 0

    def joined_to(
        self, fact_df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `fact_df` to this table, broadcasting the table if small. Otherwise shuffle both and split hot keys."""
        broadcast_threshold = int(
            fact_df.sparkSession.conf.get(
                SIDE_TABLE_BYTES_SETTING, str(DEFAULT_SIDE_TABLE_BYTES)
            )
        )
        if self.bytes <= broadcast_threshold:
            return fact_df.join(broadcast(self.rows), list(keys), how)
        return skew_join(fact_df, self.rows, keys, how)


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType | BooleanType):
        return lit(8)
    value = col(field.name)
    content = (
        value
        if isinstance(field.dataType, StringType | BinaryType)
        else value.cast("string")
    )
    return coalesce(octet_length(content), lit(0)) + 16
