"""Load the CSV exports into raw tables."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platterhouse.operators.rows import with_literal_columns, union_by_name
from platterhouse.session import run_concurrently
from platterhouse.sources.csv_exports import (
    Delivery,
    read_delivery_from_folder,
    read_delivery_from_table,
    parse_feed,
)
from platterhouse.sources.raw import RawTables
from platterhouse.sources.schemas import FEEDS, Feed
from platterhouse.storage import files
from platterhouse.storage.scratch import short_lived_scratch
from platterhouse.storage.tables import Table, Warehouse

log = logging.getLogger(__name__)


def read_delivery(
    spark: SparkSession, data_dir: str, multiline: bool = False
) -> Delivery:
    """Read the exports in a directory from its `csv_lines` table if present, otherwise from its CSV files."""
    raw = RawTables(spark, data_dir)
    if files.exists(spark, raw.path("csv_lines")):
        return read_delivery_from_table(raw["csv_lines"])
    return read_delivery_from_folder(spark, raw.folder, multiline)


def rejected_lines(warehouse: Warehouse) -> Table:
    """Return the quarantine table of lines rejected by the last load, with file, line number and reason."""
    return warehouse.table("quarantine", "rejected_lines")


def load_delivery(delivery: Delivery, warehouse: Warehouse) -> dict[Feed, DataFrame]:
    """Overwrite the eight raw tables and the rejected lines, and return the written raw tables by feed."""

    def load_feed(feed: Feed) -> DataFrame:
        loaded_df = (
            warehouse.listed_table("raw", feed.table)
            .replace(delivery.rows[feed])
            .read()
        )
        log.info("Loaded %d rows into %s", loaded_df.count(), feed.table)
        return loaded_df

    load_tasks = [partial(load_feed, feed) for feed in delivery.rows]
    quarantine_task = partial(rejected_lines(warehouse).replace, delivery.rejected)
    *tables, _ = run_concurrently(warehouse.spark, *load_tasks, quarantine_task)
    return dict(zip(delivery.rows, tables, strict=True))


def raw_csv_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Load the eight exports into typed raw tables and return a profile of every column.

    Nothing is overwritten unless all eight feeds are present.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    with short_lived_scratch(spark):
        tables = load_delivery(read_delivery(spark, data_dir, multiline), warehouse)
    profiles = union_by_name(_profile_columns(feed, df) for feed, df in tables.items())
    rejected_counts = rejected_lines(warehouse).read().groupBy("feed").count()
    return profiles.join(rejected_counts, "feed", "left").selectExpr(
        "feed",
        "column_name",
        "loaded_rows",
        "coalesce(count, 0) AS rejected_lines",
        "null_values",
        "distinct_values",
    )


def csv_outlet_import(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the outlet CSV lines into typed rows, with any rejection reason in `problem`.

    Writes valid rows to `delivered/outlets` and rejected lines to `quarantine/outlet_lines`.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    feed = FEEDS["outlet"]
    records = parse_feed(RawTables(spark, data_dir)["csv_lines"], feed)
    valid_df = records.filter("problem IS NULL").select(
        "file_id", "line_no", *feed.schema.names
    )
    rejected_df = records.filter("problem IS NOT NULL").select(
        "file_id", "line_no", "line", "problem"
    )
    tables = run_concurrently(
        spark,
        lambda: warehouse.table("delivered", "outlets").replace(valid_df),
        lambda: warehouse.table("quarantine", "outlet_lines").replace(rejected_df),
    )
    return union_by_name(table.read() for table in tables).drop("line")


def _profile_columns(feed: Feed, df: DataFrame) -> DataFrame:
    stats_exprs = [f"""struct(
            '{header}' AS column_name,
            count(*) AS loaded_rows,
            count(*) - count({name}) AS null_values,
            count(DISTINCT {name}) AS distinct_values
        )""" for header, name in zip(feed.header, feed.schema.names, strict=True)]
    return with_literal_columns(
        df.selectExpr(f"inline(array({', '.join(stats_exprs)}))"), feed=feed.name
    )
