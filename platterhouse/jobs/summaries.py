"""Daily summaries persisted by a full rebuild so that incremental loads recompute only the affected days.

Stored summaries and copied raw tables both record their source versions in marker files. A summary is reused
only if those versions match; otherwise it is fully recomputed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_date

from platterhouse.operators.rows import union_by_name
from platterhouse.plans.models import DAILY_MODELS, LAYERS, Models
from platterhouse.plans.staging import RULES
from platterhouse.session import map_concurrently
from platterhouse.sources.raw import RawTables
from platterhouse.storage import files
from platterhouse.storage.scratch import materialize
from platterhouse.storage.tables import Warehouse


def materialize_summaries(models: Models, warehouse: Warehouse) -> None:
    """Compute the daily summaries from all raw rows, persist them, and point `models` at the stored tables."""

    def write_summary(model: str) -> None:
        table = warehouse.table("summaries", model)
        source_versions = _format_source_versions(
            [models.raw.version(name) for name in _get_source_tables(model).values()]
        )
        if table.exists():
            files.write_note(models.spark, f"{table.path}/_source", "")
        models.use(model, table.replace(models[model]).read())
        files.write_note(models.spark, f"{table.path}/_source", source_versions)

    map_concurrently(models.spark, write_summary, DAILY_MODELS)


def record_source_version(
    warehouse: Warehouse, table: str, version: str | None
) -> None:
    """Record the `RawTables.version` that a raw table's 'initial' load was copied from."""
    files.write_note(
        warehouse.spark, _source_marker_path(warehouse, table), version or ""
    )


def update_summaries(
    models: Models,
    raw: RawTables,
    warehouse: Warehouse,
    delivered_tables: Collection[str],
) -> None:
    """Update the daily summaries of `models`, which reads `delivered_tables` from the warehouse and the rest from `raw`."""

    def get_version(table: str) -> str | None:
        return (
            files.read_text_file(raw.spark, _source_marker_path(warehouse, table))
            if table in delivered_tables
            else raw.version(table)
        )

    def update_summary(model: str) -> None:
        summary_table = warehouse.table("summaries", model)
        source_versions = _format_source_versions(
            [get_version(table) for table in _get_source_tables(model).values()]
        )
        changed_feeds = [
            feed
            for feed, table in _get_source_tables(model).items()
            if table in delivered_tables
        ]
        # Ratings need a full recompute: a new rating also affects the listing's next rated day, however much later.
        if (
            not source_versions
            or source_versions
            != files.read_text_file(raw.spark, f"{summary_table.path}/_source")
            or "stg_ratings_agg" in changed_feeds
        ):
            models.store(model)
        else:
            models.use(
                model,
                (
                    _recompute_delivered_days(
                        models, model, changed_feeds, summary_table.read()
                    )
                    if changed_feeds
                    else summary_table.read()
                ),
            )

    map_concurrently(raw.spark, update_summary, DAILY_MODELS)


def _recompute_delivered_days(
    models: Models, model: str, changed_feeds: list[str], summary_df: DataFrame
) -> DataFrame:
    """Return `summary_df` with each day affected by any delivery re-aggregated across all loads."""
    incremental_tables = {
        RULES[feed].table: models.raw[RULES[feed].table].filter("load != 'initial'")
        for feed in changed_feeds
    }
    # Safe to collect: the result is bounded by the number of calendar days, regardless of delivery size.
    days = (
        Models(models.raw.replacing(**incremental_tables))
        .report_days(changed_feeds)
        .select(unix_date("report_date"))
        .collect()
    )
    is_affected = unix_date(DAILY_MODELS[model][0]).isin([day for (day,) in days])
    filtered_models = Models(models.raw)
    for feed in _get_source_tables(model):
        affected_df = models[feed].filter(is_affected)
        # The recount scans orders several times, so materialize them to parse unaffected days only once.
        filtered_models.use(
            feed, materialize(affected_df) if feed == "stg_orders" else affected_df
        )
    return union_by_name(
        [summary_df.filter(~is_affected), materialize(filtered_models[model])]
    )


def _get_source_tables(model: str) -> dict[str, str]:
    """Map each staging model that a summary reads to its raw table."""
    return {feed: RULES[feed].table for feed in LAYERS["intermediate"][model]}


def _format_source_versions(versions: list[str | None]) -> str:
    """Join source table versions into a marker string, which is empty if any version is unknown."""
    return " ".join(versions) if all(versions) else ""


def _source_marker_path(warehouse: Warehouse, table: str) -> str:
    return f"{warehouse.table('raw', table).path}/load=initial/_source"
