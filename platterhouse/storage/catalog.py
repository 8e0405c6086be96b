"""Register persistent tables and views in the catalog, with comments visible to SQL users."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


class Description(NamedTuple):
    """Catalog comments for a table or view and its `columns`."""

    summary: str | None
    columns: Mapping[str, str]


EMPTY_DESCRIPTION = Description(None, {})


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: str | None = None,
    description: Description = EMPTY_DESCRIPTION,
) -> None:
    """Register Parquet files as an external table. Dropping the table leaves the files intact."""
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()} {_comment_clause(description.columns.get(field.name))}"
        for field in schema
    )
    layout_clause = (
        f"PARTITIONED BY ({partition_by})"
        if partition_by
        else "OPTIONS (recursiveFileLookup true)"
    )
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {layout_clause} {_comment_clause(description.summary)} LOCATION :path",
        {"path": path},
    )
    if partition_by:
        spark.catalog.recoverPartitions(name)


def create_view(
    spark: SparkSession,
    name: str,
    columns: Sequence[str],
    query: str,
    description: Description,
) -> None:
    """Create or replace a persistent view. `columns` must list the output columns of `query` in order."""
    columns_ddl = ", ".join(
        f"`{column}` {_comment_clause(description.columns.get(column))}"
        for column in columns
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({columns_ddl}) {_comment_clause(description.summary)} AS {query}"
    )


def _comment_clause(text: str | None) -> str:
    if text is None:
        return ""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"COMMENT '{escaped}'"
