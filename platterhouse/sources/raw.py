"""Access to a folder of raw tables, each a Parquet file or folder named `<table>.parquet`."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platterhouse.functions.times import EPOCH_DAY
from platterhouse.operators.rows import create_small_df
from platterhouse.sources.schemas import SCHEMAS
from platterhouse.storage import files


class RawTables:
    """Raw tables by name, as in `raw["listings"]`. Each table is loaded lazily on first access."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._frames = dict(overrides or {})
        self._given = set(self._frames)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            schema = SCHEMAS[table]
            self._frames[table] = (
                self.spark.read.schema(schema)
                .parquet(self.path(table))
                .selectExpr(*schema.names)
            )
        return self._frames[table]

    def or_empty(self, table: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it does not exist."""
        if table in self._frames or files.exists(self.spark, self.path(table)):
            return self[table]
        return create_small_df(self.spark, [], SCHEMAS[table].toDDL())

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def version(self, table: str) -> str | None:
        """Return a fingerprint of the table's files, or None if it is missing or was supplied as a DataFrame."""
        if table in self._given or not files.exists(self.spark, self.path(table)):
            return None
        return files.fingerprint(self.spark, self[table].inputFiles())

    def replacing(self, **overrides: DataFrame) -> RawTables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return RawTables(self.spark, self.folder, {**self._frames, **overrides})

    def from_day(self, start_date: date | str) -> RawTables:
        """Return a copy that filters out most earlier facts but yields the same models from `start_date` onwards.

        Comparing date strings is much cheaper than parsing them, and lets Parquet skip whole row groups. A UTC
        offset shifts an order by less than a day. Ratings are not filtered because their deltas need earlier rows.
        """
        start_sql = f"DATE '{start_date}'"
        conditions = {
            "listing_orders": f"placed_at >= string({start_sql} - 1) OR {start_sql} <= {EPOCH_DAY}",
            "orders_daily": f"dt >= string({start_sql})",
            "rank_snapshots": f"dt >= string({start_sql})",
            "weather": f"ts >= cast({start_sql} AS timestamp_ntz)",
        }
        return self.replacing(
            **{
                table: self[table].filter(condition)
                for table, condition in conditions.items()
            }
        )

    def stream(self, table: str, max_files_per_trigger: int) -> DataFrame:
        """Read the table as a stream that picks up every new file, regardless of its modification time."""
        schema = SCHEMAS[table]
        reader = self.spark.readStream.schema(schema).options(
            maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
        )
        # A glob pattern lets the path match either a single file or a folder.
        return reader.parquet(f"{self.folder}/{{{table}}}.parquet").selectExpr(
            *schema.names
        )
