"""Build the models and register them in the catalog with descriptions: the report as a table, the rest as views.

The four daily summary views read data materialized by the build, so no raw table is aggregated twice.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from platterhouse.jobs.summaries import materialize_summaries
from platterhouse.operators.rows import (
    with_literal_columns,
    create_small_df,
    union_by_name,
)
from platterhouse.plans.daily import hourly_weather_sql
from platterhouse.plans.descriptions import get_model_description
from platterhouse.plans.models import DAILY_MODELS, LAYERS, Models
from platterhouse.plans.staging import RULES, staging_sql
from platterhouse.quality.declared import REPORT_KEY_CHECKS
from platterhouse.quality.suite import find_failing_rows
from platterhouse.session import map_concurrently
from platterhouse.storage import files
from platterhouse.storage.catalog import create_view, register_external_table
from platterhouse.storage.scratch import short_lived_scratch
from platterhouse.storage.tables import LOADED_AT, Table, Warehouse, with_load_time

log = logging.getLogger(__name__)


class BuildFailed(RuntimeError):
    """Raised when models fail to build. Models that do not depend on them are still built."""


def report_table(warehouse: Warehouse) -> Table:
    """Return the daily report table, partitioned by report date."""
    return warehouse.listed_table(
        "marts",
        "daily_reporting",
        "report_date",
        get_model_description("daily_reporting"),
    )


def build_report(models: Models, warehouse: Warehouse) -> DataFrame:
    """Overwrite the report table if the new data passes the primary key checks, and point the model at it."""

    def validate_primary_key(written_df: DataFrame) -> None:
        models.use("daily_reporting", written_df.drop(LOADED_AT))
        if (
            failing_row := find_failing_rows(models, REPORT_KEY_CHECKS)
            .selectExpr("min(failing_row)")
            .first()[0]
        ):
            raise BuildFailed(
                f"The key of daily_reporting is not filled and unique: {failing_row}"
            )

    report_df = (
        report_table(warehouse)
        .replace(with_load_time(models.daily_reporting), validate_primary_key)
        .read()
    )
    models.use("daily_reporting", report_df.drop(LOADED_AT))
    return models.daily_reporting


def build(models: Models, warehouse: Warehouse) -> None:
    """Build all models layer by layer.

    Models downstream of a failure are skipped; the rest continue. Every model's status is written to
    `logs/build` before any failure is raised.
    """
    errors: dict[str, Exception] = {}
    statuses: dict[str, str] = {}

    def try_build_model(layer: str, model: str) -> str:
        if any(statuses[dependency] != "built" for dependency in LAYERS[layer][model]):
            return "skipped"
        try:
            _create_model(layer, model, models, warehouse)
        except Exception as error:
            log.error("Building %s failed: %s", model, error)
            errors[model] = error
            return "failed"
        return "built"

    for layer, layer_models in LAYERS.items():
        statuses.update(
            zip(
                layer_models,
                map_concurrently(
                    models.spark, partial(try_build_model, layer), layer_models
                ),
                strict=True,
            )
        )
    status_df = create_small_df(
        models.spark, statuses.items(), "model string, status string"
    )
    warehouse.table("logs", "build").replace(with_load_time(status_df))
    if errors:
        raise BuildFailed(f"Could not build {', '.join(sorted(errors))}") from next(
            iter(errors.values())
        )


def describe_models(models: Models) -> DataFrame:
    """Return the layer, row count and date range of every model."""

    def compute_stats(model: str) -> DataFrame:
        date_col = next(
            (name for name, dtype in models[model].dtypes if dtype == "date"),
            "date(NULL)",
        )
        return models[model].selectExpr(
            "count(*) AS row_count",
            f"min({date_col}) AS first_day",
            f"max({date_col}) AS last_day",
        )

    return union_by_name(
        with_literal_columns(compute_stats(model), model=model, layer=layer)
        for layer in LAYERS
        for model in LAYERS[layer]
    )


def use_materialized_models(models: Models, warehouse: Warehouse) -> Models:
    """Point models at their materialized tables where these exist in the warehouse."""
    tables = {model: warehouse.table("intermediate", model) for model in DAILY_MODELS}
    for model, table in {**tables, "daily_reporting": report_table(warehouse)}.items():
        if table.exists():
            models.use(model, table.read().drop(LOADED_AT))
    return models


def daily_reporting(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the daily report from the raw tables and return the written data without the load timestamp.

    With `strict`, a malformed date or timestamp fails the job before the existing report is modified. If
    `warehouse_dir` is set, the daily summaries are also persisted there for reuse by later deliveries.
    """
    models = Models.read(spark, data_dir, strict)
    warehouse = Warehouse.at(spark, warehouse_dir)
    with short_lived_scratch(spark):
        if warehouse_dir is not None:
            materialize_summaries(models, warehouse)
        return build_report(models, warehouse)


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build all fifteen models from the raw tables and return a summary of each."""
    models = Models.read(spark, data_dir, strict)
    build(models, Warehouse.at(spark, warehouse_dir))
    return describe_models(models)


def _create_model(layer: str, model: str, models: Models, warehouse: Warehouse) -> None:
    if model == "daily_reporting":
        build_report(models, warehouse)
    else:
        query = _prepare_view_query(model, models, warehouse)
        view_name = f"{warehouse.database(layer)}.{model}"
        create_view(
            models.spark,
            view_name,
            models[model].columns,
            query,
            get_model_description(model),
        )
    models[model].createOrReplaceTempView(model)


def _prepare_view_query(model: str, models: Models, warehouse: Warehouse) -> str:
    """Return the query for a model's view, after ensuring its source files are written and registered."""

    def register_source(name: str, path: str) -> str:
        qualified_name = f"{warehouse.database('sources')}.{name}"
        register_external_table(
            models.spark,
            qualified_name,
            files.qualify_path(models.spark, path),
            models[name].schema,
        )
        return qualified_name

    if model in DAILY_MODELS:
        table = warehouse.table("intermediate", model).replace(models[model])
        models.use(model, table.read())
        return f"SELECT * FROM {register_source(model, table.path)}"
    if model in RULES:
        if models.strict:
            # Views are lazy, so force evaluation or parse errors would be attributed to a downstream model.
            models.candidates(model).write.format("noop").mode("append").save()
        return staging_sql(
            model,
            register_source(RULES[model].table, models.raw.path(RULES[model].table)),
        )
    return hourly_weather_sql(f"{warehouse.database('staging')}.stg_weather")
