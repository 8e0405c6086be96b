"""Resumable end-to-end pipeline from CSV exports to a validated report."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from platterhouse.jobs.backfill import backfill, with_weather_from
from platterhouse.jobs.build import build, report_table, use_materialized_models
from platterhouse.jobs.check import run_checks
from platterhouse.jobs.load import load_delivery, read_delivery
from platterhouse.plans.models import Models
from platterhouse.storage import files
from platterhouse.storage.scratch import short_lived_scratch
from platterhouse.storage.tables import Warehouse

log = logging.getLogger(__name__)

STAGES = ("load", "backfill", "build", "check")


def refresh(
    warehouse: Warehouse,
    exports_dir: str,
    weather_dir: str,
    run_id: str,
    as_of: date,
    multiline: bool = False,
    strict: bool = False,
    until: str = "check",
) -> list[str]:
    """Run the pending `STAGES` of `run_id` up to and including `until`, and return their names.

    `weather_dir` contains `weather_responses` and, optionally, an initial `weather` table. Each
    stage reads only the persisted output of earlier stages and is safe to rerun after a partial failure.
    """
    spark = warehouse.spark

    def read_models() -> Models:
        return Models.read(spark, warehouse.folder("raw"), strict)

    actions = {
        "load": lambda: load_delivery(
            read_delivery(spark, exports_dir, multiline), warehouse
        ),
        "backfill": lambda: backfill(
            with_weather_from(read_models().raw, weather_dir), warehouse
        ),
        "build": lambda: build(read_models(), warehouse),
        "check": lambda: run_checks(
            use_materialized_models(read_models(), warehouse), warehouse, as_of
        ),
    }
    completed_stages = []
    for stage in STAGES[: STAGES.index(until) + 1]:
        marker_path = f"{warehouse.folder('logs')}/runs/{run_id}/{stage}"
        if files.read_text_file(spark, marker_path):
            log.info("Run %s finished stage %s earlier", run_id, stage)
            continue
        with short_lived_scratch(spark):
            actions[stage]()
        files.write_note(spark, marker_path, "finished")
        completed_stages.append(stage)
    return completed_stages


def report_totals(warehouse: Warehouse) -> DataFrame:
    """Return daily totals of the stored report as a quick summary of a refresh."""
    return (
        report_table(warehouse)
        .read()
        .groupBy("report_date")
        .agg(
            count("*").alias("listings"),
            *(
                F.sum(name).alias(name)
                for name in ("aggregated_orders", "actual_orders", "completed_orders")
            ),
            count("cumulative_rating_count").alias("rated_listings"),
            count("avg_daily_rank").alias("ranked_listings"),
            count("weather_reading_count").alias("listings_with_weather"),
            coalesce(F.sum("weather_reading_count"), lit(0)).alias("weather_readings"),
        )
    )
