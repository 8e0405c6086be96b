"""Runner for streaming queries that update tables in micro-batches.

Spark's checkpoint tracks which files belong to each batch and replays the last batch after a
failure. Every job processes batches idempotently, so no rows are lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platterhouse.operators.rows import create_small_df
from platterhouse.sources.raw import RawTables
from platterhouse.storage.scratch import short_lived_scratch
from platterhouse.storage.tables import Table, Warehouse


@dataclass(frozen=True)
class Pace:
    """Stream trigger settings. Without an `interval` such as '5 minutes', the query processes available data and stops."""

    files_per_batch: int = 10_000
    interval: str | None = None


AVAILABLE_NOW = Pace()


class StreamJob:
    """The sources, tables and checkpoint of one streaming job. All its data is stored under `streams/<name>`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        data_dir: str,
        warehouse_dir: str | None,
        pace: Pace,
    ):
        self.spark = spark
        self.raw = RawTables(spark, data_dir)
        self._warehouse = Warehouse.at(spark, warehouse_dir)
        self._layer = f"streams/{name}"
        self._pace = pace

    def source(self, table_name: str) -> DataFrame:
        return self.raw.stream(table_name, self._pace.files_per_batch)

    def table(
        self, name: str, partition_by: str | None = None, bucket_by: str | None = None
    ) -> Table:
        return self._warehouse.table(self._layer, name, partition_by, bucket_by)

    def run(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        result: Table,
        output_mode: str = "append",
    ) -> DataFrame:
        """Call `handler` with the DataFrame and ID of each uncommitted batch, then read the `result` table."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                handler(batch_df, batch_id)

        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        query = (
            stream.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation",
                f"{self._warehouse.folder(self._layer)}/checkpoint",
            )
            .trigger(**trigger)
            .foreachBatch(handle_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not result.exists():
            # No input files have arrived yet. Process an empty batch to create the tables.
            handle_batch(create_small_df(self.spark, [], stream.schema.toDDL()), 0)
        return result.read()
