"""Idempotent upserts of new deliveries into warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, greatest, lit

from platterhouse.plans.staging import RULES, stage_outlets
from platterhouse.session import run_concurrently
from platterhouse.sources.csv_exports import parse_feed
from platterhouse.sources.raw import RawTables
from platterhouse.sources.schemas import FEEDS, WEATHER_MEASURES
from platterhouse.sources.weather_answers import (
    explode_hourly_readings,
    parse_responses,
)
from platterhouse.storage.scratch import materialize
from platterhouse.storage.tables import LOADED_AT, Table, Warehouse
from platterhouse.weather.readings import (
    READING_KEY,
    READING_DEDUP_ORDER,
    get_latest_readings,
)


def merge_outlets(dimension: Table, source_df: DataFrame) -> DataFrame:
    """Upsert staged outlets into the dimension and return the `action` taken for each source `outlet_id`.

    An existing row is replaced only by one with a strictly later `created_at`. Null timestamps sort first.
    """
    target_df = dimension.read().selectExpr(
        "outlet_id", "created_at AS stored_at", "true AS known"
    )
    action_sql = """
        CASE
            WHEN known IS NULL THEN 'insert'
            WHEN created_at > stored_at OR (stored_at IS NULL AND created_at IS NOT NULL) THEN 'update'
            ELSE 'stale'
        END"""
    classified_df = materialize(
        source_df.join(target_df, "outlet_id", "left").withColumn(
            "action", expr(action_sql)
        )
    )
    changes = classified_df.filter("action != 'stale'").select(source_df.columns)
    dimension.replace_keys(changes.select("outlet_id"), changes)
    return classified_df.select("outlet_id", "action")


def outlet_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert outlet CSV lines into `dimensions/outlets` and return the dimension with each row's `action`.

    The dimension is initialized from the staged outlets. Lines that fail parsing or staging are written to
    `quarantine/unmerged_outlets`.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse.at(spark, warehouse_dir)
    dimension = warehouse.table("dimensions", "outlets")
    records = parse_feed(raw["csv_lines"], FEEDS["outlet"])
    records = records.withColumn(
        "problem", coalesce("problem", RULES["stg_outlet"].fault())
    )
    invalid_df = records.filter("problem IS NOT NULL").select(
        "file_id", "line_no", "line", "problem"
    )
    run_concurrently(
        spark,
        lambda: dimension.start_with(stage_outlets(raw["outlets"])),
        lambda: warehouse.table("quarantine", "unmerged_outlets").replace(invalid_df),
    )
    actions = merge_outlets(dimension, stage_outlets(records.filter("problem IS NULL")))
    return (
        dimension.read()
        .drop(LOADED_AT)
        .join(actions, "outlet_id", "left")
        .fillna({"action": "untouched"})
    )


def merge_readings(table: Table, source_df: DataFrame) -> None:
    """Upsert materialized `get_latest_readings` output into `table`, rewriting only the affected date partitions.

    The `inherited` column flags keys that were in the table before any readings were fetched.
    """
    join_keys = [*READING_KEY, "weather_date"]
    reading_sql = f"struct({', '.join(READING_DEDUP_ORDER)})"

    def merge_partitions(target_df: DataFrame) -> DataFrame:
        old_df = target_df.selectExpr(*join_keys, f"{reading_sql} AS old", "inherited")
        new_df = source_df.selectExpr(*join_keys, f"{reading_sql} AS new")
        joined_df = old_df.join(new_df, join_keys, "full").withColumn(
            "winner", greatest("old", "new")
        )
        return joined_df.selectExpr(
            *join_keys, "winner.*", "coalesce(inherited, false) AS inherited"
        )

    table.rewrite(table.partitions_of(source_df), merge_partitions)


def weather_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest fetched reading per outlet and timestamp into `facts/weather` and return the full table.

    The table is initialized from the deduplicated raw weather. `action` shows whether a reading came from
    the initial data only ('keep'), fetched responses only ('insert') or both ('update').
    """
    raw = RawTables(spark, data_dir)
    table = Warehouse.at(spark, warehouse_dir).table(
        "facts", "weather", partition_by="weather_date"
    )
    initial_df = raw.or_empty("weather").selectExpr(
        "*", "cast(NULL AS timestamp_ntz) AS fetched_at"
    )
    fetched_df, _ = run_concurrently(
        spark,
        lambda: materialize(
            get_latest_readings(
                explode_hourly_readings(parse_responses(raw["weather_responses"]))
            )
        ),
        lambda: table.start_with(
            get_latest_readings(initial_df).withColumn("inherited", lit(True))
        ),
    )
    merge_readings(table, fetched_df)
    action_sql = "CASE WHEN fetched_at IS NULL THEN 'keep' WHEN inherited THEN 'update' ELSE 'insert' END AS action"
    return table.read().selectExpr(*READING_KEY, *WEATHER_MEASURES, action_sql)
