"""Order volume analytics by listing, outlet, platform and time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    median,
    row_number,
    try_divide,
    unix_date,
)

from platterhouse.functions.measures import safe_divide
from platterhouse.functions.times import EPOCH_DAY, week_start
from platterhouse.operators.rows import top_per_group
from platterhouse.periods import filter_through_date
from platterhouse.plans import daily
from platterhouse.plans.models import Models
from platterhouse.storage.scratch import materialize


def top_listings_per_platform(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top listings by completed orders per platform and week, with each one's share of the total."""
    models = Models.read(spark, data_dir)
    completed = models.timed_orders.filter("status = 'completed'").withColumn(
        "week_start", week_start("order_date")
    )
    weekly = completed.groupBy("listing_id", "week_start").agg(
        count_distinct("order_id").alias("completed_orders")
    )
    listings = models.stg_listing.filter("platform_id IS NOT NULL").select(
        "listing_id", "platform_id", "outlet_id"
    )
    weekly = materialize(weekly.join(listings, "listing_id"))

    group_keys = ["platform_id", "week_start"]
    totals = weekly.groupBy(*group_keys).agg(F.sum("completed_orders").alias("total"))
    top_listings = top_per_group(
        weekly, group_keys, [desc("completed_orders"), "listing_id"], places
    )
    enriched = top_listings.join(totals, group_keys).join(
        models.stg_outlet, "outlet_id", "left"
    )
    share = safe_divide("completed_orders", "total").alias("share")
    return enriched.select(
        *group_keys, "place", "listing_id", "outlet_name", "completed_orders", share
    )


def listing_rolling_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's order totals over the trailing 7 and 28 calendar days, and to date."""
    models = Models.read(spark, data_dir)
    listing_days = daily.daily_orders(
        models.stg_orders_daily.filter(f"order_date != {EPOCH_DAY}"),
        models.timed_orders,
    )
    listing_window = Window.partitionBy("listing_id").orderBy("day")
    window_7d = listing_window.rangeBetween(-6, 0)
    window_28d = listing_window.rangeBetween(-27, 0)
    orders_7d = F.sum("actual_orders").over(window_7d)
    return listing_days.withColumn("day", unix_date("order_date")).select(
        "listing_id",
        "order_date",
        "actual_orders",
        orders_7d.alias("orders_7d"),
        F.sum("actual_orders").over(window_28d).alias("orders_28d"),
        F.sum("actual_orders").over(listing_window).alias("orders_to_date"),
        try_divide(F.sum("completed_orders").over(window_7d), orders_7d).alias(
            "completion_rate_7d"
        ),
    )


def outlet_platform_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each outlet's order share by platform. `concentration` is the sum of squared shares (Herfindahl index)."""
    models = Models.read(spark, data_dir)
    orders = models.stg_orders.groupBy("listing_id").agg(
        count_distinct("order_id").alias("orders")
    )
    listings = models.stg_listing.dropna(subset=["outlet_id", "platform_id"]).join(
        orders, "listing_id", "left"
    )
    mix = listings.groupBy("outlet_id", "platform_id").agg(
        count("*").alias("listings"), expr("coalesce(sum(orders), 0) AS order_count")
    )
    outlet_window = Window.partitionBy("outlet_id")
    return mix.withColumn(
        "share", try_divide("order_count", F.sum("order_count").over(outlet_window))
    ).withColumns(
        {
            "concentration": expr("sum(share * share)").over(outlet_window),
            "is_main": row_number().over(
                outlet_window.orderBy(desc("order_count"), "platform_id")
            )
            == 1,
        }
    )


def order_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders and cancellations per platform, weekday (1 is Monday) and UTC hour."""
    models = Models.read(spark, data_dir)
    orders = models.timed_orders.selectExpr(
        "listing_id",
        "order_id",
        "status",
        "weekday(order_date) + 1L AS weekday",
        "bigint(hour(placed_at)) AS hour_utc",
    )
    group_keys = ["platform_id", "weekday", "hour_utc"]
    platform_orders = models.with_listing(
        orders, "platform_id", hot_in=models["listing_orders"]
    )
    hourly_counts = daily.count_orders(platform_orders, group_keys, total="order_count")
    share = col("order_count") / F.sum("order_count").over(
        Window.partitionBy("platform_id")
    )
    return hourly_counts.drop("completed_orders").withColumn("share", share)


def order_anomalies(
    spark: SparkSession,
    data_dir: str,
    through: date | None = None,
    tolerance: float = 3.0,
) -> DataFrame:
    """Detect outliers in each listing's daily order count using the median absolute deviation (`mad`).

    A day is an outlier if it deviates from the listing's median by more than `tolerance * max(mad, 1)`.
    """
    report = filter_through_date(
        Models.read(spark, data_dir).report("recount"), through
    )
    # A listing has one row per day, so the window partition size is bounded by the number of days.
    listing_window = Window.partitionBy("listing_id")
    deviations = (
        report.withColumn("median_orders", median("actual_orders").over(listing_window))
        .withColumn("distance", expr("abs(actual_orders - median_orders)"))
        .withColumn("mad", median("distance").over(listing_window))
    )
    direction = "IF(actual_orders > median_orders, 'spike', 'drop') AS direction"
    outliers = deviations.filter(f"distance > {float(tolerance)} * greatest(mad, 1)")
    return outliers.selectExpr(
        "listing_id", "report_date", "actual_orders", "median_orders", "mad", direction
    )
