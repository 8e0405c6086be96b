"""SCD Type 2 history of listings and outlets, and order count restatements, derived from snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, max_by, min_by

from platterhouse.functions.text import strip
from platterhouse.operators.rows import deduplicate_by_key
from platterhouse.operators.skew import find_hot_keys
from platterhouse.operators.timeline import (
    collapse_state_periods,
    with_running_totals,
    join_events_to_periods,
)
from platterhouse.plans.models import Models
from platterhouse.plans.staging import RULES
from platterhouse.storage.scratch import materialize
from platterhouse.storage.tables import Warehouse

_VALIDITY_COLUMNS = ("started_at AS valid_from", "ended_at AS valid_to")


def with_orders_placed(periods: DataFrame, orders: DataFrame) -> DataFrame:
    """Add `orders_placed` to each listing period: the distinct order count in [`started_at`, `ended_at`)."""
    periods = materialize(periods)
    period_keys = ["listing_id", "started_at"]
    events = orders.select("listing_id", "order_id", "placed_at")
    matched_orders = join_events_to_periods(
        events, periods.select(*period_keys, "ended_at"), "listing_id", "placed_at"
    )
    counts = matched_orders.groupBy(*period_keys).agg(
        count_distinct("order_id").alias("orders_placed")
    )
    return periods.join(counts, period_keys, "left").fillna({"orders_placed": 0})


def listing_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each listing's outlet and platform, with an order count per version.

    The history is written to `dimensions/listing_history`. `valid_to` is null for the current version.
    """
    models = Models.read(spark, data_dir)
    tracked_cols = ["outlet_id", "platform_id"]
    versions = collapse_state_periods(
        _deduplicate_snapshots(models, "stg_listing"),
        "id",
        "ts",
        tracked_cols,
        find_hot_keys("id", models["listings"]),
    )
    with_orders = with_orders_placed(
        versions.withColumnRenamed("id", "listing_id"), models.stg_orders
    )
    history = with_orders.selectExpr(
        "listing_id",
        "period AS version",
        *tracked_cols,
        *_VALIDITY_COLUMNS,
        "orders_placed",
    )
    return (
        Warehouse.at(spark, warehouse_dir)
        .table("dimensions", "listing_history")
        .replace(history)
        .read()
    )


def outlet_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each outlet's owner, name and location in `dimensions/outlet_history`.

    Snapshots without valid coordinates are excluded, as in staging.
    """
    models = Models.read(spark, data_dir)
    tracked_cols = ["org_id", "outlet_name", "latitude", "longitude"]
    snapshots = _deduplicate_snapshots(models, "stg_outlet").withColumn(
        "outlet_name", strip("name")
    )
    versions = collapse_state_periods(
        snapshots, "id", "ts", tracked_cols, find_hot_keys("id", models["outlets"])
    )
    history = versions.selectExpr(
        "id AS outlet_id", "period AS version", *tracked_cols, *_VALIDITY_COLUMNS
    )
    return (
        Warehouse.at(spark, warehouse_dir)
        .table("dimensions", "outlet_history")
        .replace(history)
        .read()
    )


def orders_daily_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing days whose reported order count was restated by a later snapshot."""
    models = Models.read(spark, data_dir)
    group_keys = ["listing_id", "dt"]
    reports = models.candidates("stg_orders_daily").dropna(subset=["ts", "cnt_orders"])
    snapshots = reports.groupBy(*group_keys, "ts").agg(
        F.max("cnt_orders").alias("orders")
    )
    hot_keys = find_hot_keys("listing_id", models["orders_daily"])
    with_previous = with_running_totals(
        snapshots,
        group_keys,
        ["ts"],
        hot_keys,
        before={"previous": (F.max, "struct(ts, orders)")},
    )
    listing_days = with_previous.groupBy(
        col("dt").alias("order_date"), "listing_id"
    ).agg(
        count("*").alias("snapshots"),
        expr("count_if(orders != previous.orders) AS changes"),
        min_by("orders", "ts").alias("first_count"),
        max_by("orders", "ts").alias("final_count"),
        F.min("ts").alias("first_reported_at"),
        expr("max(ts) FILTER (WHERE orders != previous.orders) AS last_changed_at"),
    )
    return listing_days.filter("changes > 0")


def _deduplicate_snapshots(models: Models, model_name: str) -> DataFrame:
    """Keep one row per `id` and non-null `ts`, using the staging model's deduplication order."""
    return deduplicate_by_key(
        models.candidates(model_name).filter("ts IS NOT NULL"),
        ["id", "ts"],
        RULES[model_name].order(),
    )
