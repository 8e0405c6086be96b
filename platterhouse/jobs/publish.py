"""Ingest a CSV delivery into the raw tables and republish the report without risk of losing the live tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from platterhouse.jobs.build import build_report
from platterhouse.jobs.summaries import record_source_version, update_summaries
from platterhouse.plans.models import Models
from platterhouse.session import map_concurrently
from platterhouse.sources.csv_exports import Delivery
from platterhouse.sources.raw import RawTables
from platterhouse.sources.schemas import Feed
from platterhouse.storage import files
from platterhouse.storage.scratch import short_lived_scratch
from platterhouse.storage.tables import Table, Warehouse

# Feeds that always deliver a full snapshot rather than incremental rows.
FULL_REFRESH_FEEDS = ("platform",)


def publish_delivery(
    delivery: Delivery, raw: RawTables, warehouse: Warehouse, delivery_id: str
) -> DataFrame:
    """Ingest a delivery, then rebuild the report from the full raw tables and return it.

    The new report goes live only once it is fully written and its primary key is non-null and unique. Otherwise
    the error is raised and the old report is kept. To retry, including with corrected files, reuse the same id.
    """
    with short_lived_scratch(warehouse.spark):
        return build_report(
            ingest_and_update_models(delivery, raw, warehouse, delivery_id), warehouse
        )


def ingest_and_update_models(
    delivery: Delivery, raw: RawTables, warehouse: Warehouse, delivery_id: str
) -> Models:
    """Run `ingest_delivery`, update the daily summaries and return the models over the full raw tables."""
    models = Models(ingest_delivery(delivery, raw, warehouse, delivery_id))
    update_summaries(models, raw, warehouse, {feed.table for feed in delivery.rows})
    return models


def ingest_delivery(
    delivery: Delivery, raw: RawTables, warehouse: Warehouse, delivery_id: str
) -> RawTables:
    """Add a delivery to the warehouse's raw tables without deduplicating, and return `raw` with those tables.

    Tables missing from the warehouse are initialized from `raw`. Each delivery gets a partition named after
    its id, so existing rows are not rewritten and a retry overwrites the previous attempt.
    """
    if not re.fullmatch(r"[A-Za-z0-9_.-]+", delivery_id):
        raise ValueError(
            f"A delivery id consists of letters, digits, '_', '.' and '-', unlike {delivery_id!r}"
        )
    in_place = files.qualify_path(raw.spark, raw.folder) == warehouse.folder("raw")
    if in_place and not all(
        warehouse.table("raw", feed.table).exists() for feed in delivery.rows
    ):
        raise ValueError(
            f"{warehouse.root} has no loaded tables. Load it, or start from tables in another folder."
        )
    load_id = f"delivery_{delivery_id}"

    def ingest_feed(feed: Feed) -> tuple[str, DataFrame]:
        if feed.name in FULL_REFRESH_FEEDS:
            table = warehouse.listed_table("raw", feed.table).replace(
                delivery.rows[feed]
            )
        else:
            table = _ensure_partitioned_by_load(feed, raw, warehouse)
            table.replace_partition(load_id, delivery.rows[feed])
        return feed.table, table.read()

    rejected_lines_table(warehouse).replace_partition(load_id, delivery.rejected)
    updated_tables = dict(map_concurrently(warehouse.spark, ingest_feed, delivery.rows))
    return raw.replacing(weather=raw.or_empty("weather"), **updated_tables)


def rejected_lines_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table of each delivery's rejected lines, with file, line number and reason."""
    return warehouse.table("quarantine", "delivery_lines", partition_by="load")


def _ensure_partitioned_by_load(
    feed: Feed, raw: RawTables, warehouse: Warehouse
) -> Table:
    """Return the feed's raw table, ensuring rows that predate any delivery are in the 'initial' load partition."""
    table = warehouse.listed_table("raw", feed.table, partition_by="load")
    if not table.exists():
        version = raw.version(feed.table)
        table.put_partition("initial", raw[feed.table])
        record_source_version(warehouse, feed.table, version)
    elif "load" not in (existing_df := table.read()).columns:
        table.replace(existing_df.withColumn("load", lit("initial")))
    return table
