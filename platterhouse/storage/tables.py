"""Plain Parquet tables with writes that can be retried safely after a failure.

A table has a single writer at a time, and only that writer modifies files. Replacement data for an existing
table is written to a staging directory and copied in once complete, so a failed write preserves the old
rows. Any Spark job can read the table directory; this module's two metadata files, the table layout and
the list of partitions pending publication, are hidden from readers.
"""

from __future__ import annotations

import json
import re
import secrets
import zlib
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr, format_string, lit
from pyspark.sql.types import StructType

from platterhouse.operators.rows import create_small_df, without_keys
from platterhouse.session import shuffle_partitions
from platterhouse.storage import files
from platterhouse.storage.catalog import (
    EMPTY_DESCRIPTION,
    Description,
    register_external_table,
)
from platterhouse.storage.scratch import (
    COMPACT_PARQUET_OPTIONS,
    materialize,
    new_scratch_path,
)

LOADED_AT = "loaded_at"

# Config key for the warehouse's catalog name. If unset, the name is derived from the warehouse directory.
NAME_SETTING = "spark.platterhouse.warehouseName"

# Config key for a new table's number of hash buckets (per date, if the table is partitioned by date).
BUCKETS_SETTING = "spark.platterhouse.tableBuckets"
_BUCKET = "bucket"

# A partition is compacted when its file count exceeds what its size requires by more than this.
SPARE_FILES = 8
_FILE_BYTES = 32 << 20

# Hadoop commits all completed files of a write attempt. A unique attempt ID prevents an append from also
# committing files orphaned by a killed write.
_ATTEMPT_OPTION = "mapreduce.job.application.attempt.id"


def with_load_time(rows: DataFrame) -> DataFrame:
    """Add a `loaded_at` column with the timestamp of the query that writes or reads the rows."""
    return rows.withColumn(LOADED_AT, current_timestamp())


@dataclass(frozen=True)
class Table:
    """A Parquet table, optionally partitioned by a non-null column, hash-bucketed and registered in the catalog.

    The partition column must have low cardinality (e.g. dates), since its values are collected to the driver.
    With `bucket_by`, an update reads and writes only the buckets of the affected keys. A new table inherits
    its bucket count from `buckets_like`, if set. Partitions are identified by their relative directory paths.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    catalog_name: str | None = None
    bucket_by: str | None = None
    buckets_like: Table | None = None
    description: Description = EMPTY_DESCRIPTION

    def exists(self) -> bool:
        """Return whether the initial write has completed."""
        return self._layout() is not None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table or only the given partitions, using staged data where a publish is incomplete."""
        pending = self._pending()
        if pending is None:
            return self._scan(partitions)
        staged_df = self._staged._scan(partitions)
        if pending["partitions"] is None:
            return staged_df
        return (
            self._scan(partitions)
            .filter(~self._partition_name().isin(pending["partitions"]))
            .unionByName(staged_df)
        )

    def partitions_of(self, rows: DataFrame) -> set[str] | None:
        """Return the partitions that `rows` belong to, or None for an unpartitioned table."""
        if not self._folders:
            return None
        return {
            name for (name,) in rows.select(self._partition_name()).distinct().collect()
        }

    def replace(
        self,
        rows: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        arranged: bool = False,
    ) -> Table:
        """Overwrite the table with `rows`, unless the write fails or `check` raises on the written data."""
        self._publish()
        if self.exists():
            self._staged._overwrite(rows, self._buckets(), check, arranged)
            self._announce(None)
        else:
            self._overwrite(rows, self._buckets(), check, arranged)
        return self

    def start_with(self, rows: DataFrame) -> None:
        """Initialize the table with `rows` if it does not exist."""
        if not self.exists():
            self.replace(rows)

    def append(self, rows: DataFrame) -> None:
        """Append rows. Not idempotent: a retry creates duplicates unless the caller filters out existing rows."""
        self._publish()
        if self.exists():
            writer = self._writer(rows, self._buckets()).mode("append")
            writer.option(_ATTEMPT_OPTION, secrets.randbits(30)).parquet(self.path)
            self._refresh_catalog()
        else:
            self.replace(rows)

    def put_partition(self, value: str | int, rows: DataFrame) -> None:
        """Overwrite one partition with `rows`, so rerunning a load with the same partition value is idempotent."""
        rows.write.options(**COMPACT_PARQUET_OPTIONS).mode("overwrite").parquet(
            f"{self.path}/{self.partition_by}={value}"
        )
        if not self.exists():
            self._register(rows.withColumn(self.partition_by, lit(value)).schema, 1)
        self._refresh_catalog()

    def replace_partition(self, value: str, rows: DataFrame) -> None:
        """Overwrite one partition like `put_partition`, but preserve its existing rows if the write fails."""
        self._publish()
        partition = f"{self.partition_by}={value}"
        if self.exists() and files.list_data_files(
            self.spark, f"{self.path}/{partition}"
        ):
            self.rewrite(
                {partition}, lambda _: rows.withColumn(self.partition_by, lit(value))
            )
        else:
            self.put_partition(value, rows)

    def put_partitions(
        self, partitions: Collection[str], rows: DataFrame, arranged: bool = False
    ) -> None:
        """Overwrite the given partitions with `rows` in a single write, without staging.

        A failure may leave those partitions incomplete, so use this only for data that a retry can recompute.
        Set `arranged` to skip the shuffle when the rows are already clustered by partition.
        """
        files_by_partition = {
            name: files.list_data_files(self.spark, f"{self.path}/{name}")
            for name in partitions
        }
        writer = self._writer(rows, self._buckets(), arranged).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        for name, old_files in files_by_partition.items():
            if old_files and old_files == files.list_data_files(
                self.spark, f"{self.path}/{name}"
            ):
                rows.drop(*self._folders).limit(0).write.mode("overwrite").parquet(
                    f"{self.path}/{name}"
                )
        self._refresh_catalog()

    def rewrite(
        self,
        partitions: Collection[str] | None,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions, or the whole table, by applying `transform` to their rows.

        If the job fails between staging and publishing, the next write completes the publish.
        """
        self._publish()
        if partitions is None or partitions:
            self._staged._overwrite(transform(self.read(partitions)), self._buckets())
            self._announce(partitions)

    def replace_keys(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Delete the rows matching `keys_df` and insert `rows`. The keys must cover every partition of `rows`."""
        self.rewrite(
            self.partitions_of(keys_df),
            lambda df: without_keys(df, keys_df).unionByName(rows),
        )

    def upsert(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert `rows` on `key_cols`, which must include the partition and bucket columns."""
        if self.exists():
            rows = materialize(rows)
            self.replace_keys(rows.select(*key_cols), rows)
        else:
            self.replace(rows)

    def compact(self, partitions: Collection[str]) -> None:
        """Compact and deduplicate any of the given partitions that have accumulated too many small files."""
        file_sizes = {
            name: files.list_data_files(self.spark, f"{self.path}/{name}").values()
            for name in partitions
        }
        fragmented = {
            name
            for name, sizes in file_sizes.items()
            if len(sizes) > SPARE_FILES + sum(sizes) // _FILE_BYTES
        }
        self.rewrite(fragmented, lambda df: df.distinct())

    @property
    def _folders(self) -> list[str]:
        return [
            name for name in (self.partition_by, self.bucket_by and _BUCKET) if name
        ]

    @property
    def _staged(self) -> Table:
        parent_dir, name = self.path.rsplit("/", 1)
        return replace(self, path=f"{parent_dir}/_staged/{name}", catalog_name=None)

    @property
    def _pending_note(self) -> str:
        return f"{self._staged.path}/_pending"

    def _pending(self) -> dict | None:
        return json.loads(
            files.read_text_file(self.spark, self._pending_note) or "null"
        )

    def _announce(self, partitions: Collection[str] | None) -> None:
        """Write the pending marker, which commits the staged data, then publish that data."""
        sorted_partitions = None if partitions is None else sorted(partitions)
        files.write_note(
            self.spark,
            self._pending_note,
            json.dumps({"partitions": sorted_partitions}),
        )
        self._publish()

    def _publish(self) -> None:
        if pending := self._pending():
            if pending["partitions"] is None:
                self._overwrite(self._staged._scan(), self._buckets(), arranged=True)
            else:
                self.put_partitions(
                    pending["partitions"], self._staged._scan(), arranged=True
                )
            files.write_note(self.spark, self._pending_note, "")

    def _overwrite(
        self,
        rows: DataFrame,
        buckets: int,
        check: Callable[[DataFrame], None] | None = None,
        arranged: bool = False,
    ) -> None:
        writer = self._writer(rows, buckets, arranged).mode("overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(self.path)
        if check:
            check(self.spark.read.schema(rows.schema).parquet(self.path))
        self._register(rows.schema, buckets)

    def _writer(
        self, rows: DataFrame, buckets: int, arranged: bool = False
    ) -> DataFrameWriter:
        if not self._folders:
            return rows.write.options(**COMPACT_PARQUET_OPTIONS)
        output_df = (
            rows.withColumn(_BUCKET, self._bucket(buckets)) if self.bucket_by else rows
        )
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        output_df = (
            output_df if arranged else output_df.hint("rebalance", *self._folders)
        )
        return output_df.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(
            *self._folders
        )

    def _bucket(self, buckets: int) -> Column:
        return expr(f"pmod(xxhash64({self.bucket_by}), {buckets})")

    def _buckets(self) -> int:
        """Return the bucket count fixed at table creation. For a new table, the default scales with parallelism."""
        if not self.bucket_by:
            return 1
        if layout := self._layout() or (
            self.buckets_like and self.buckets_like._layout()
        ):
            return layout["buckets"]
        default_buckets = max(4, shuffle_partitions(self.spark) // 64) * (
            1 if self.partition_by else 8
        )
        return int(self.spark.conf.get(BUCKETS_SETTING, str(default_buckets)))

    def _partition_name(self) -> Column:
        values = [
            self._bucket(self._buckets()) if name == _BUCKET else col(name)
            for name in self._folders
        ]
        template = "/".join(f"{name}=%s" for name in self._folders)
        return format_string(template, *(value.cast("string") for value in values))

    def _refresh_catalog(self) -> None:
        if self.catalog_name and self.spark.catalog.tableExists(self.catalog_name):
            if self.partition_by:
                self.spark.catalog.recoverPartitions(self.catalog_name)
            self.spark.catalog.refreshTable(self.catalog_name)

    def _register(self, schema: StructType, buckets: int) -> None:
        files.write_note(
            self.spark,
            f"{self.path}/_schema",
            json.dumps({**schema.jsonValue(), "buckets": buckets}),
        )
        if self.catalog_name:
            register_external_table(
                self.spark,
                self.catalog_name,
                self.path,
                schema,
                self.partition_by,
                self.description,
            )

    def _layout(self) -> dict | None:
        layout_json = files.read_text_file(self.spark, f"{self.path}/_schema")
        if layout_json is None and self._pending():
            return self._staged._layout()
        return json.loads(layout_json or "null")

    def _scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Scan the table's files. Requested partitions are read by path to avoid listing the others."""
        layout = self._layout()
        if layout is None:
            raise FileNotFoundError(f"No table at {self.path}")
        schema = StructType.fromJson(layout)
        requested_paths = (
            [self.path]
            if partitions is None
            else [f"{self.path}/{name}" for name in partitions]
        )
        if not (
            paths := [
                path for path in requested_paths if files.exists(self.spark, path)
            ]
        ):
            return create_small_df(self.spark, [], schema.toDDL())
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.selectExpr(*schema.names) if self._folders else df


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables organized in layers. Each layer in the catalog maps to the database `<name>_<layer>`."""

    spark: SparkSession
    root: str
    name: str

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, name: str | None = None
    ) -> Warehouse:
        """Return the warehouse at `root`, or a new application-scoped scratch warehouse if `root` is None.

        Unless `name` is passed or set in the session config, it is derived from the directory name and a path hash.
        """
        root_path = files.qualify_path(
            spark, new_scratch_path(spark, "warehouse") if root is None else str(root)
        )
        name = name or (root and spark.conf.get(NAME_SETTING, None))
        slug = re.sub("[^a-z0-9]+", "_", root_path.rsplit("/", 1)[1].lower())
        return cls(
            spark, root_path, name or f"{slug}_{zlib.crc32(root_path.encode()):08x}"
        )

    def folder(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def table(
        self,
        layer: str,
        name: str,
        partition_by: str | None = None,
        bucket_by: str | None = None,
    ) -> Table:
        """Return a path-based table."""
        return Table(
            self.spark,
            f"{self.folder(layer)}/{name}.parquet",
            partition_by,
            bucket_by=bucket_by,
        )

    def listed_table(
        self,
        layer: str,
        name: str,
        partition_by: str | None = None,
        description: Description = EMPTY_DESCRIPTION,
    ) -> Table:
        """Return a table that is registered in the catalog on write, so it can be queried by name in SQL."""
        table = self.table(layer, name, partition_by)
        return replace(
            table,
            catalog_name=f"{self.database(layer)}.{name}",
            description=description,
        )

    def database(self, layer: str) -> str:
        """Create the layer's database if needed and return its name. Raise if it exists at another location."""
        database = f"`{self.name}_{layer}`"
        layer_path = self.folder(layer)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION :folder",
            {"folder": layer_path},
        )
        actual_path = unquote(self.spark.catalog.getDatabase(database).locationUri)
        if files.qualify_path(self.spark, actual_path) != unquote(layer_path):
            raise ValueError(
                f"The database {database} belongs to another warehouse, at {actual_path}"
            )
        return database
