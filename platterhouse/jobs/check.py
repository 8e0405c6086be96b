"""Run all declared data quality checks and persist the results."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platterhouse.operators.rows import union_by_name
from platterhouse.periods import get_run_date
from platterhouse.plans.models import Models
from platterhouse.quality import suite
from platterhouse.quality.declared import CHECKED_REPORT_COLUMNS, checks_by_layer
from platterhouse.session import map_concurrently
from platterhouse.storage.scratch import short_lived_scratch
from platterhouse.storage.tables import Table, Warehouse, with_load_time

log = logging.getLogger(__name__)


def check_summary_table(warehouse: Warehouse) -> Table:
    """Return the single-row summary table for the latest check run, including its `passed` flag."""
    return warehouse.table("checks", "verdict")


def run_checks(models: Models, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Run all checks and return the failure count for each. Failed checks neither stop the job nor modify data.

    Writes each layer's failing rows (`source_failures`, `staging_failures` and `report_failures`), the
    per-check `results` and the overall `verdict` under `checks`.
    """
    layer_checks = checks_by_layer(as_of)
    all_checks = [check for checks in layer_checks.values() for check in checks]
    models.store(
        *suite.get_shared_models(all_checks), "int_daily_rank", "int_daily_weather"
    )

    def run_layer_checks(layer: str) -> DataFrame:
        if layer == "report":
            models.narrow("daily_reporting", CHECKED_REPORT_COLUMNS)
            models.store("daily_reporting")
        return (
            warehouse.table("checks", f"{layer}_failures")
            .replace(suite.find_failing_rows(models, layer_checks[layer]))
            .read()
        )

    failing_rows = union_by_name(
        map_concurrently(models.spark, run_layer_checks, layer_checks)
    )
    results = (
        warehouse.table("checks", "results")
        .replace(suite.count_failures(models, all_checks, failing_rows))
        .read()
    )
    summary = (
        check_summary_table(warehouse)
        .replace(with_load_time(suite.summarise_results(results)))
        .read()
        .first()
    )
    log.info("%d of %d checks failed", summary.checks_failed, summary.checks_run)
    return results


def warehouse_test(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run all declared checks on the raw tables and downstream models, and return a summary per table."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    with short_lived_scratch(spark):
        return suite.summarise_results(
            run_checks(
                Models.read(spark, data_dir), warehouse, as_of or get_run_date()
            ),
            "target",
        )
