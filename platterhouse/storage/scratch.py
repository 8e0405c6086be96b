"""Scratch tables on the cluster's shared storage.

Each application uses its own subfolder of `spark.checkpoint.dir`, which is deleted on exit.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from platterhouse.storage.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writer options for IDs, timestamps and numeric data, which compress much better with delta encoding and Zstandard.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_temp_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless running in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        file_system, temp_path = resolve_hadoop_path(
            spark, f"file:{tempfile.mkdtemp(prefix='platterhouse-')}"
        )
        file_system.deleteOnExit(temp_path)
        sc.setCheckpointDir(temp_path.toString())
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path."""
    parent = _temp_folder.get() or _application_folder(spark, get_shared_folder(spark))
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, partition_by: str | None = None, dense: bool = False
) -> DataFrame:
    """Write `df` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics for join planning.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.options(**(COMPACT_PARQUET_OPTIONS if dense else {})).parquet(
        path, partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the `with` block on exit, so they do not accumulate in long-running jobs."""
    folder = new_scratch_path(spark, "step")
    token = _temp_folder.set(folder)
    try:
        yield
    finally:
        _temp_folder.reset(token)
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent}/platterhouse-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder
