"""Backfill the weather table from stored weather API responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from platterhouse.functions.times import EPOCH, to_utc_date
from platterhouse.operators.rows import deduplicate_by_key
from platterhouse.operators.skew import skew_join
from platterhouse.session import run_concurrently, temporary_setting
from platterhouse.sources import weather_answers
from platterhouse.sources.raw import RawTables
from platterhouse.sources.schemas import SCHEMAS
from platterhouse.storage import files
from platterhouse.storage.scratch import materialize, short_lived_scratch
from platterhouse.storage.tables import Table, Warehouse
from platterhouse.weather.planning import get_feed_date_range, plan_requests
from platterhouse.weather.readings import parse_and_quarantine_responses

log = logging.getLogger(__name__)


def weather_table(warehouse: Warehouse) -> Table:
    """Return the raw weather table, partitioned by load."""
    return warehouse.table("raw", "weather", partition_by="load")


def with_weather_from(raw: RawTables, weather_dir: str) -> RawTables:
    """Return `raw` with the stored responses and any existing `weather` table read from `weather_dir`."""
    source = RawTables(raw.spark, weather_dir)
    return raw.replacing(
        weather=source.or_empty("weather"),
        weather_responses=source["weather_responses"],
    )


def write_readings(readings: DataFrame, path: str) -> None:
    """Write readings as Parquet with millisecond UTC timestamps, which every warehouse loader accepts."""
    utc_readings = readings.withColumn(
        "ts", expr(f"timestamp_millis((ts - {EPOCH}) div INTERVAL '0.001' SECOND)")
    )
    with temporary_setting(
        readings.sparkSession,
        "spark.sql.parquet.outputTimestampType",
        "TIMESTAMP_MILLIS",
    ):
        utc_readings.select(SCHEMAS["weather"].names).write.mode("overwrite").parquet(
            path
        )


def append_readings(path: str, table: Table, load: str) -> int:
    """Append a Parquet directory of readings to the weather table and return the number of rows appended.

    Overwrites any partition that an earlier attempt wrote for the same `load`.
    """
    if not files.exists(table.spark, path):
        return 0
    readings = table.spark.read.schema(SCHEMAS["weather"]).parquet(path)
    row_count, null_key_count = readings.selectExpr(
        "count(*)", "count_if(outlet_id IS NULL OR ts IS NULL)"
    ).first()
    if null_key_count:
        raise ValueError(f"{null_key_count} readings in {path} lack outlet_id or ts")
    if row_count or files.exists(
        table.spark, f"{table.path}/{table.partition_by}={load}"
    ):
        table.put_partition(load, readings)
    return row_count


def backfill(raw: RawTables, warehouse: Warehouse) -> int:
    """Append the fetched readings for all geolocated outlets over the feeds' date range, and return their count.

    `logs/weather_loads` records the responses and dates each load covered, with their number of copies. Only
    pending readings are appended, so reruns are safe, even with more responses or a longer date range. A load
    is committed once its success marker is written; the next run overwrites an uncommitted load.

    A missing weather table is initialized from the one in `raw`, if any. Also writes `logs/weather_requests`,
    invalid responses to `quarantine/weather_answers`, and the new readings under `landing`.
    """
    table = weather_table(warehouse)
    load_log = warehouse.table("logs", "weather_loads", partition_by="load")
    committed_loads = 0
    while files.read_text_file(
        raw.spark,
        marker_path := f"{load_log.path}/load={committed_loads + 1}/_finished",
    ):
        committed_loads += 1

    def initialize_table() -> None:
        if not table.exists():
            table.put_partition("initial", raw.or_empty("weather"))

    def parse_responses() -> DataFrame:
        response_hash = expr(
            "md5(concat_ws('|', string(outlet_id), string(fetched_at), payload))"
        )
        return parse_and_quarantine_responses(
            raw["weather_responses"].withColumn("answer", response_hash), warehouse
        )

    date_range = get_feed_date_range(raw).selectExpr(
        "string(min_date)", "string(max_date)"
    )
    responses, (start_date, end_date), _ = run_concurrently(
        raw.spark, parse_responses, date_range.first, initialize_table
    )
    appended_count = 0
    if start_date is not None:
        requests = plan_requests(raw["outlets"], lit(start_date), lit(end_date))
        requested_outlets = (
            warehouse.table("logs", "weather_requests")
            .replace(requests)
            .read()
            .select("outlet_id")
            .distinct()
        )
        responses = skew_join(responses, requested_outlets, ["outlet_id"], "left_semi")
        load_history = (
            load_log.read().filter(f"load <= {committed_loads}")
            if committed_loads
            else None
        )
        readings, coverage = _find_pending_readings(
            responses,
            f"day BETWEEN DATE '{start_date}' AND DATE '{end_date}'",
            load_history,
        )
        path = f"{warehouse.folder('landing')}/weather_{start_date}_{end_date}.parquet"
        run_concurrently(
            raw.spark,
            lambda: write_readings(readings, path),
            lambda: load_log.put_partition(committed_loads + 1, coverage),
        )
        if appended_count := append_readings(
            path, table, f"backfill_{committed_loads + 1}"
        ):
            files.write_note(raw.spark, marker_path, f"{appended_count} readings")
    log.info(
        "Appended %d weather readings for %s to %s",
        appended_count,
        start_date,
        end_date,
    )
    return appended_count


def weather_backfill(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run a backfill and return the full weather table. Hours stored or fetched twice are not deduplicated."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    with short_lived_scratch(spark):
        backfill(RawTables(spark, data_dir), warehouse)
    return weather_table(warehouse).read().drop("load")


def _find_pending_readings(
    responses: DataFrame, date_filter: str, load_history: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the readings not yet in `load_history`, and their coverage as `copies` per `answer` and `day`."""
    valid_responses = responses.filter(f"outcome = '{weather_answers.OUTCOME_OK}'")
    response_dates = valid_responses.selectExpr(
        "answer", "explode(array_distinct(cast(ts AS array<date>))) AS day"
    ).filter(date_filter)
    copy_counts = response_dates.withColumn("copies", lit(1))
    if load_history is not None:
        copy_counts = copy_counts.union(
            load_history.selectExpr("answer", "day", "-copies")
        )
    coverage = (
        copy_counts.groupBy("answer", "day")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )

    def explode_readings(df: DataFrame) -> DataFrame:
        return weather_answers.explode_hourly_readings(df, "answer").withColumn(
            "day", to_utc_date("ts")
        )

    if load_history is None:
        return explode_readings(valid_responses).filter(date_filter), coverage
    coverage = materialize(coverage)
    readings = explode_readings(
        deduplicate_by_key(valid_responses, ["answer"], ["fetched_at"])
    ).join(coverage, ["answer", "day"])
    return readings.withColumn("copy", expr("explode(sequence(1, copies))")), coverage
