"""Read CSV exports from a table of lines or a folder of files.

Fields are comma-delimited and may be double-quoted, with embedded quotes escaped by doubling. Empty fields
become null; all other strings, including dates and timestamps, are left unchanged. Records are never partially
loaded: a wrong field count or an unparseable number or boolean sets `problem` and nulls all of the values.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, replace

from platterhouse.operators.rows import (
    with_literal_columns,
    union_by_name,
    with_column_no_pushdown,
)
from platterhouse.session import map_concurrently
from platterhouse.sources.schemas import BOOLEAN, DOUBLE, FEEDS, LONG, TEXT, Feed
from platterhouse.storage import files
from platterhouse.storage.scratch import materialize

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Most lines have no quotes, and a plain split is much cheaper than a CSV parser.
_SPLIT_FIELDS_SQL = f"""IF(contains(line, '"'), regexp_extract_all(line || ',', r'({_QUOTED_FIELD_PATTERN}|[^,]*),'), split(line, ','))"""
_UNQUOTE_SQL = """
    CASE
        WHEN {0} IN ('', '""') THEN NULL
        WHEN {0} LIKE '"%"' THEN replace(substr({0}, 2, length({0}) - 2), '""', '"')
        ELSE {0}
    END"""

# SQL templates that strictly cast a field to each type, returning null for invalid values. Spark's
# built-in casts would also accept NaN, hexadecimal numbers and words such as "yes".
_CAST_SQL_BY_TYPE = {
    TEXT: "{0}",
    LONG: "try_cast({0} AS bigint)",
    DOUBLE: "try_cast(IF({0} RLIKE r'{decimal}' AND abs(try_cast({0} AS double)) < 'inf', {0}, NULL) AS double)",
    BOOLEAN: "CASE lower({0}) WHEN 'true' THEN true WHEN 'false' THEN false END",
}

_FILE_POSITION_EXPRS = (
    "_metadata.file_path AS file",
    "_metadata.file_block_start AS block",
    "monotonically_increasing_id() AS position",
)


class InvalidDeliveryError(ValueError):
    """Raised when a feed is missing or its header does not match the declared columns."""


@dataclass(frozen=True)
class Delivery:
    """The typed `rows` of each feed, and the `rejected` lines with their feed, file, line number and reject reason."""

    rows: dict[Feed, DataFrame]
    rejected: DataFrame


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse each `line`, adding the feed's typed columns and a `problem` column with the reject reason."""
    raw_cols = {
        f"_text{index}": expr(_UNQUOTE_SQL.format(f"get(_fields, {index})"))
        for index in range(len(feed.header))
    }
    fields_df = lines_df.withColumn("_fields", expr(_SPLIT_FIELDS_SQL)).withColumns(
        raw_cols
    )
    return _cast_fields(
        fields_df, feed, list(raw_cols), f"size(_fields) != {len(raw_cols)}"
    ).drop("_fields", *raw_cols)


def parse_feed(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed from a table of numbered lines, skipping headers and empty lines."""
    return parse_lines(
        lines_df.filter(f"feed = '{feed.name}' AND line_no != 1 AND line != ''"), feed
    )


def read_delivery_from_table(lines_df: DataFrame) -> Delivery:
    """Read all eight exports from a table with one row per `feed`, `file_id` and `line_no`."""
    _require_all_feeds(
        {
            row.feed
            for row in lines_df.filter(col("feed").isin(*FEEDS))
            .select("feed")
            .distinct()
            .collect()
        }
    )
    feed_dfs = _materialize_feeds(
        lines_df.sparkSession, lambda feed: parse_feed(lines_df, feed)
    )
    rejected_df = union_by_name(
        df.filter("problem IS NOT NULL").selectExpr(
            "feed", "string(file_id) AS file", "line_no", "line", "problem"
        )
        for df in feed_dfs.values()
    )
    return Delivery(_filter_valid_records(feed_dfs), rejected_df)


def read_delivery_from_folder(
    spark: SparkSession, folder: str, multiline: bool = False
) -> Delivery:
    """Read all eight exports, each from `<feed>.csv` or from the files in a `<feed>` subfolder.

    With `multiline`, quoted fields may span lines. Line numbers then refer to records, and each file is read
    by a single task, so large feeds should be split into many files.
    """
    candidate_paths = [
        (name, f"{folder}/{name}{suffix}") for name in FEEDS for suffix in ("", ".csv")
    ]
    paths = {name: path for name, path in candidate_paths if files.exists(spark, path)}
    _require_all_feeds(set(paths))
    read_records = _read_multiline_records if multiline else _read_line_records
    feed_dfs = _materialize_feeds(
        spark, lambda feed: read_records(spark, paths[feed.name], feed)
    )

    # Headers never parse as valid records, so the first line of each file is among the rejected lines.
    rejected_df = _rejects_with_line_numbers(feed_dfs)
    headers_df = rejected_df.filter("line_no = 1").withColumn(
        "line", replace("line", lit('"'))
    )
    min_max_df = headers_df.groupBy("feed").agg(F.min("line"), F.max("line"))
    headers_by_feed = {
        feed: {min_header, max_header}
        for feed, min_header, max_header in min_max_df.collect()
    }
    for feed in FEEDS.values():
        if headers_by_feed.get(feed.name) != {",".join(feed.header)}:
            raise InvalidDeliveryError(
                f"The files of feed {feed.name} must start with the header {','.join(feed.header)}"
            )
    return Delivery(_filter_valid_records(feed_dfs), rejected_df.filter("line_no > 1"))


def _require_all_feeds(found_feeds: set[str]) -> None:
    if missing := [name for name in FEEDS if name not in found_feeds]:
        raise InvalidDeliveryError(f"Missing feeds: {', '.join(missing)}")


def _materialize_feeds(
    spark: SparkSession, read_feed: Callable[[Feed], DataFrame]
) -> dict[Feed, DataFrame]:
    """Parse and materialize each feed once, keeping the raw line only for rejected records."""

    def materialize_feed(feed: Feed) -> DataFrame:
        df = read_feed(feed).withColumn("line", expr("IF(problem IS NULL, NULL, line)"))
        return materialize(
            df.select(*(name for name in df.columns if not name.startswith("_"))),
            dense=True,
        )

    return dict(
        zip(
            FEEDS.values(),
            map_concurrently(spark, materialize_feed, FEEDS.values()),
            strict=True,
        )
    )


def _filter_valid_records(feed_dfs: dict[Feed, DataFrame]) -> dict[Feed, DataFrame]:
    return {
        feed: df.filter("problem IS NULL").selectExpr(*feed.schema.names)
        for feed, df in feed_dfs.items()
    }


def _read_line_records(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    return parse_lines(
        spark.read.text(path).selectExpr("value AS line", *_FILE_POSITION_EXPRS), feed
    )


def _read_multiline_records(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    raw_cols = [f"_text{index}" for index in range(len(feed.header))]
    fields_df = spark.read.csv(
        path,
        schema=", ".join(f"{name} string" for name in (*raw_cols, "_miscounted")),
        columnNameOfCorruptRecord="_miscounted",
        multiLine=True,
        escape='"',
    )
    line_sql = f"coalesce(_miscounted, array_join(array({', '.join(raw_cols)}), ',', '')) AS line"
    return _cast_fields(
        fields_df.selectExpr("*", line_sql, *_FILE_POSITION_EXPRS),
        feed,
        raw_cols,
        "_miscounted IS NOT NULL",
    )


def _rejects_with_line_numbers(feed_dfs: dict[Feed, DataFrame]) -> DataFrame:
    """Return the rejected lines with their `line_no`, even when a file's blocks are read by different tasks.

    All other lines are aggregated into a single count per block before the shuffle.
    """
    reject_sql = "IF(problem IS NOT NULL AND line != '', struct(position, line, problem), NULL) AS reject"
    lines_df = union_by_name(
        with_literal_columns(
            df.selectExpr("file", "block", "position", reject_sql), feed=feed.name
        )
        for feed, df in feed_dfs.items()
    )
    grouped_lines = lines_df.groupBy("feed", "file", "block", "reject")
    counts_df = materialize(
        grouped_lines.agg(F.min("position").alias("first"), count("*").alias("lines"))
    )
    blocks_df = counts_df.groupBy("file", "block").agg(
        F.min("first").alias("first"), F.sum("lines").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("file").orderBy("block"))
    offsets_df = blocks_df.select(
        "file", "block", (cumulative_lines - expr("lines + first - 1")).alias("shift")
    )
    rejected_df = counts_df.filter("reject IS NOT NULL").select(
        "feed", "file", "block", "reject.*"
    )
    numbered_df = rejected_df.join(offsets_df, ["file", "block"]).withColumn(
        "line_no", expr("position + shift")
    )
    return materialize(numbered_df.select("feed", "file", "line_no", "line", "problem"))


def _cast_fields(
    df: DataFrame, feed: Feed, raw_cols: list[str], count_mismatch_sql: str
) -> DataFrame:
    """Cast `raw_cols` to the feed's schema and add `problem`. `count_mismatch_sql` detects a wrong field count."""
    typed_cols = {}
    when_clauses = [f"WHEN {count_mismatch_sql} THEN 'field_count'"]
    for raw_col, field in zip(raw_cols, feed.schema.fields, strict=True):
        typed_cols[field.name] = expr(
            _CAST_SQL_BY_TYPE[field.dataType].format(raw_col, decimal=_DECIMAL_PATTERN)
        )
        if field.dataType != TEXT:
            reject_reason = "bad_boolean" if field.dataType == BOOLEAN else "bad_number"
            when_clauses.append(
                f"WHEN {field.name} IS NULL AND {raw_col} != '' THEN '{reject_reason}'"
            )
    validated_df = with_column_no_pushdown(
        df.withColumns(typed_cols),
        "problem",
        expr(f"CASE {' '.join(when_clauses)} END"),
    )
    return validated_df.withColumns(
        {name: expr(f"IF(problem IS NULL, {name}, NULL)") for name in typed_cols}
    )
