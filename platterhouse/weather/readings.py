"""Extraction of hourly readings from stored API responses, and deduplication by outlet and timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from platterhouse.functions.times import to_utc_date
from platterhouse.operators.rows import deduplicate_by_key
from platterhouse.sources.raw import RawTables
from platterhouse.sources.schemas import WEATHER_MEASURES
from platterhouse.sources.weather_answers import (
    OUTCOME_OK,
    explode_hourly_readings,
    parse_responses,
    filter_invalid_responses,
    drop_valid_payloads,
)
from platterhouse.storage.scratch import materialize
from platterhouse.storage.tables import Warehouse

READING_KEY = ("outlet_id", "ts")

# Deduplication keeps the first reading per key, ordered by these columns descending with nulls last.
READING_DEDUP_ORDER = ("fetched_at", *WEATHER_MEASURES)


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently fetched reading per outlet and timestamp, adding `weather_date`."""
    latest_readings = deduplicate_by_key(
        readings, READING_KEY, [desc(name) for name in READING_DEDUP_ORDER]
    )
    return latest_readings.withColumn("weather_date", to_utc_date("ts"))


def parse_and_quarantine_responses(
    responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Parse, materialize and return all responses. Invalid ones are also written to `quarantine/weather_answers`."""
    parsed_responses = materialize(drop_valid_payloads(parse_responses(responses)))
    warehouse.table("quarantine", "weather_answers").replace(
        filter_invalid_responses(parsed_responses)
    )
    return parsed_responses


def weather_flatten(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten valid responses into hourly readings, keeping duplicates. Invalid responses are quarantined."""
    responses = parse_and_quarantine_responses(
        RawTables(spark, data_dir)["weather_responses"],
        Warehouse.at(spark, warehouse_dir),
    )
    return explode_hourly_readings(responses).drop("fetched_at")


def weather_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and reading count of each stored response, to identify requests that need a retry."""
    responses = parse_responses(RawTables(spark, data_dir)["weather_responses"])
    reading_count_expr = f"IF(outcome = '{OUTCOME_OK}', size(ts), 0L) AS readings"
    return responses.selectExpr(
        "outlet_id", "fetched_at", "outcome", reading_count_expr
    )
