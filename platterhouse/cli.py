"""Run the warehouse jobs from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from platterhouse.jobs import backfill, build, check, load, merge, publish, refresh
from platterhouse.periods import get_run_date
from platterhouse.plans.models import Models
from platterhouse.session import start_session
from platterhouse.sources.raw import RawTables
from platterhouse.sources.schemas import MODEL_SOURCES
from platterhouse.storage.tables import NAME_SETTING, Warehouse
from platterhouse.streaming.runner import Pace
from platterhouse.weather.coverage import plan_retry_requests
from platterhouse.weather.service import fetch_responses

MAX_DISPLAY_ROWS = 100

# Parsers for query parameter values, keyed by type annotation.
_TYPE_PARSERS = {
    int: int,
    float: float,
    date | None: date.fromisoformat,
    bool: lambda text: text.lower() == "true",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a data check failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("platterhouse").setLevel(logging.INFO)
    options.data = options.data or f"{options.warehouse}/raw"
    settings = {NAME_SETTING: options.catalog_name} if options.catalog_name else {}
    return options.command(start_session(options.master, settings), options) or 0


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the raw tables with the CSV exports."""
    load.raw_csv_load(
        spark, options.exports, options.warehouse, options.multiline
    ).show(MAX_DISPLAY_ROWS, truncate=False)


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch days missing from the weather table and write the API responses to a new directory."""
    responses = fetch_responses(
        plan_retry_requests(RawTables(spark, options.data)), options.service
    )
    responses.write.parquet(RawTables(spark, options.weather).path("weather_responses"))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append the stored weather API responses to the weather table."""
    raw = backfill.with_weather_from(RawTables(spark, options.data), options.weather)
    backfill.backfill(raw, Warehouse.at(spark, options.warehouse))


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build all models and store the daily report."""
    build.warehouse_build(spark, options.data, options.warehouse, options.strict).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the data quality checks, using materialized models where available."""
    warehouse = Warehouse.at(spark, options.warehouse)
    models = build.use_materialized_models(Models.read(spark, options.data), warehouse)
    check.run_checks(models, warehouse, options.as_of).filter("failures > 0").show(
        MAX_DISPLAY_ROWS, truncate=False
    )
    return _get_exit_status(warehouse)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load, backfill, build and check, resuming from this run's first incomplete stage."""
    warehouse = Warehouse.at(spark, options.warehouse)
    refresh.refresh(
        warehouse,
        options.exports,
        options.weather,
        options.run_id,
        options.as_of,
        options.multiline,
        options.strict,
    )
    refresh.report_totals(warehouse).orderBy("report_date", ascending=False).show(
        MAX_DISPLAY_ROWS
    )
    return _get_exit_status(warehouse)


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a batch of late-arriving rows into the stored report, regardless of event time."""
    raw = RawTables(spark, options.data)
    table = build.report_table(Warehouse.at(spark, options.warehouse))
    late_rows = {
        name: RawTables(spark, options.delivery).or_empty(name)
        for name in MODEL_SOURCES
    }
    print(f"{merge.merge_late_rows(table, raw, late_rows).count()} report rows changed")


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the CSV exports to the raw tables and replace the report. If that fails, the old report stays live."""
    warehouse = Warehouse.at(spark, options.warehouse)
    delivery = load.read_delivery(spark, options.exports, options.multiline)
    publish.publish_delivery(
        delivery, RawTables(spark, options.data), warehouse, options.run_id
    )
    refresh.report_totals(warehouse).orderBy("report_date", ascending=False).show(
        MAX_DISPLAY_ROWS
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a batch or streaming query by name, and show or write its result."""
    module, _, function = options.name.rpartition(".")
    query = getattr(importlib.import_module(f"platterhouse.{module}"), function)
    common_kwargs = {
        "warehouse_dir": options.warehouse,
        "as_of": options.as_of,
        "pace": Pace(interval=options.every),
    }
    parameters = inspect.signature(query, eval_str=True).parameters
    kwargs = {
        name: value for name, value in common_kwargs.items() if name in parameters
    }
    for name, _, text in (assignment.partition("=") for assignment in options.set):
        parse_value = (
            _TYPE_PARSERS.get(parameters[name].annotation)
            if name in parameters
            else None
        )
        if parse_value is None:
            raise SystemExit(f"{options.name} has no parameter {name} to set")
        kwargs[name] = parse_value(text)
    result = query(spark, options.data, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _get_exit_status(warehouse: Warehouse) -> int:
    return 0 if check.check_summary_table(warehouse).read().first().passed else 1


def _build_parser() -> argparse.ArgumentParser:
    today = get_run_date()
    argument_specs = {
        "name": {
            "help": "module and function, such as analytics.orders.order_anomalies"
        },
        "--warehouse": {"required": True, "help": "folder of the stored tables"},
        "--data": {"help": "folder of the raw tables (default: <warehouse>/raw)"},
        "--exports": {"required": True, "help": "folder of the CSV exports"},
        "--multiline": {
            "action": "store_true",
            "help": "let quoted CSV text span lines",
        },
        "--weather": {
            "required": True,
            "help": "folder that holds weather_responses.parquet",
        },
        "--service": {"required": True, "help": "URL of the hourly weather archive"},
        "--strict": {
            "action": "store_true",
            "help": "stop on malformed day or time text",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": today,
            "help": "later days fail a check (default: today)",
        },
        "--run-id": {"required": True, "help": "name of the run; repeat it to resume"},
        "--delivery": {
            "required": True,
            "help": "folder with the rows that the raw tables have gained, by table",
        },
        "--every": {
            "help": "keep a stream running at this interval, such as '5 minutes'"
        },
        "--set": {
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
            "help": "a parameter of the query",
        },
        "--output": {"help": "new Parquet folder for the result"},
    }
    commands: dict[Callable, tuple[str, ...]] = {
        _load: ("--exports", "--multiline"),
        _fetch: ("--data", "--weather", "--service"),
        _backfill: ("--data", "--weather"),
        _build: ("--data", "--strict"),
        _check: ("--data", "--as-of"),
        _refresh: (
            "--exports",
            "--weather",
            "--run-id",
            "--multiline",
            "--strict",
            "--as-of",
        ),
        _merge: ("--data", "--delivery"),
        _publish: ("--data", "--exports", "--run-id", "--multiline"),
        _query: ("name", "--data", "--as-of", "--every", "--set", "--output"),
    }
    parser = argparse.ArgumentParser("platterhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master (default: that of spark-submit)")
    parser.add_argument(
        "--catalog-name",
        help="prefix of the warehouse's databases (default: from its folder)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, argument_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command, data=None)
        for name in ("--warehouse", *argument_names):
            subparser.add_argument(name, **argument_specs[name])
    return parser
