"""File utilities built on the Hadoop FileSystem API, so they work on any file system Spark can access."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import lru_cache
from urllib.parse import unquote

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    path_class, hadoop_conf = _get_path_class_and_conf(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for `path`, so the catalog cannot resolve it to a different location."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the names and sizes of the Parquet files in a partition folder, or an empty dict if it is missing."""
    file_system, pattern = resolve_hadoop_path(spark, f"{folder}/*.parquet")
    return {
        status.getPath().getName(): status.getLen()
        for status in file_system.globStatus(pattern) or ()
    }


def fingerprint(spark: SparkSession, uris: Iterable[str]) -> str:
    """Hash the files' URIs, sizes and modification times. Expects `uris` as returned by `DataFrame.inputFiles`."""
    digest = hashlib.sha256()
    for uri in sorted(uris):
        file_system, hadoop_path = resolve_hadoop_path(spark, unquote(uri))
        status = file_system.getFileStatus(hadoop_path)
        digest.update(
            f"{uri} {status.getLen()} {status.getModificationTime()}\n".encode()
        )
    return digest.hexdigest()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file. Return None if it is missing or incomplete (no trailing newline)."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        text = bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
    return text[:-1] if text.endswith("\n") else None


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a single line of text. The trailing newline tells readers that the write completed."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(f"{text}\n".encode()))
    finally:
        stream.close()


@lru_cache(maxsize=16)
def _get_path_class_and_conf(spark: SparkSession) -> tuple:
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"),
        spark._jsparkSession.sessionState().newHadoopConf(),
    )
