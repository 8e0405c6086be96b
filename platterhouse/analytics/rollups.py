"""Rollups of the daily report by owner, outlet, platform, cohort and tier.

Each query pre-aggregates the report to one row per listing and group. This lets listings be counted without
a distinct aggregate and keeps the input to the final rollup small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, unix_date

from platterhouse.functions.measures import safe_divide
from platterhouse.functions.times import week_start
from platterhouse.operators.skew import repartition_by_size
from platterhouse.plans.models import Models
from platterhouse.plans.report import with_platform

TIERS = ("rating_tier", "order_volume_tier", "temperature_category", "wind_category")


def org_outlet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up listings and orders by outlet, organisation and overall. `level` distinguishes subtotals from null ids."""
    count_cols = ("actual_orders", "completed_orders", "cancelled_orders")
    report = Models.read(spark, data_dir).report("owner", "recount")
    listings = report.groupBy("org_id", "outlet_id", "listing_id").agg(
        count("*").alias("listing_days"), *_sum_columns(*count_cols)
    )
    totals = listings.rollup("org_id", "outlet_id").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'outlet' WHEN 1 THEN 'org' ELSE 'total' END AS level"
        ),
        count("*").alias("listings"),
        *_sum_columns("listing_days", *count_cols),
    )
    completion_rate = safe_divide("completed_orders", "actual_orders").alias(
        "completion_rate"
    )
    return totals.select(
        "level",
        "org_id",
        "outlet_id",
        "listings",
        "listing_days",
        *count_cols,
        completion_rate,
    )


def outlet_daily_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily report per outlet and day, then join weather. Ratings are weighted by rating count."""
    models = Models.read(spark, data_dir)
    report = models.report("recount", "ratings", "rank").filter("outlet_id IS NOT NULL")
    rating_sum = "sum(cumulative_average_rating * cumulative_rating_count)"
    outlet_days = report.groupBy("report_date", "outlet_id").agg(
        count("*").alias("listings"),
        count_if("was_online").alias("online_listings"),
        *_sum_columns("actual_orders", "completed_orders", "cancelled_orders"),
        safe_divide(rating_sum, "sum(cumulative_rating_count)").alias("avg_rating"),
        F.min("best_rank_of_day").alias("best_rank"),
    )
    weather = models.int_daily_weather.selectExpr(
        "weather_date AS report_date", "outlet_id", "avg_temperature", "avg_wind_speed"
    )
    return outlet_days.join(weather, ["report_date", "outlet_id"], "left")


def platform_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, growth, completion rate, rank and count-weighted rating per platform and week."""
    models = Models.read(spark, data_dir)
    report = models.report("recount", "ratings", "rank").withColumn(
        "week_start", week_start("report_date")
    )
    listing_weeks = report.groupBy("platform_id", "week_start", "listing_id").agg(
        *_sum_columns("actual_orders", "completed_orders"),
        F.sum("avg_daily_rank").alias("rank_sum"),
        count("avg_daily_rank").alias("ranked_days"),
        expr("sum(cumulative_average_rating * cumulative_rating_count) AS stars"),
        F.sum("cumulative_rating_count").alias("ratings"),
    )
    platform_weeks = listing_weeks.groupBy("platform_id", "week_start").agg(
        expr("count_if(actual_orders > 0) AS active_listings"),
        *_sum_columns(
            "actual_orders",
            "completed_orders",
            "rank_sum",
            "ranked_days",
            "stars",
            "ratings",
        ),
    )
    previous_week_window = (
        Window.partitionBy("platform_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return with_platform(platform_weeks, models.stg_platform).select(
        "platform_id",
        "week_start",
        "platform_name",
        "country_code",
        "active_listings",
        "actual_orders",
        safe_divide("completed_orders", "actual_orders").alias("completion_rate"),
        safe_divide("rank_sum", "ranked_days").alias("avg_rank"),
        safe_divide("stars", "ratings").alias("avg_rating"),
        (
            col("actual_orders") - F.sum("actual_orders").over(previous_week_window)
        ).alias("order_change"),
    )


def listing_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention (the share of listings with orders) for each creation-month cohort."""
    models = Models.read(spark, data_dir)
    report = models.report("recount").withColumn(
        "week_start", week_start("report_date")
    )
    listing_weeks = report.groupBy("listing_id", "week_start").agg(
        *_sum_columns("actual_orders")
    )
    cohorts = models.stg_listing.selectExpr(
        "listing_id", "trunc(date(created_at), 'month') AS cohort_month"
    )
    return (
        listing_weeks.join(cohorts, "listing_id")
        .groupBy("cohort_month", "week_start")
        .agg(
            count("*").alias("listings"),
            expr("count_if(actual_orders > 0) AS active_listings"),
            expr("count_if(actual_orders > 0) / count(*) AS active_share"),
            *_sum_columns("actual_orders"),
        )
    )


def report_tier_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing days, listings and orders for every combination of the four tiers; 'All' marks a subtotal."""
    report = Models.read(spark, data_dir).report("weather", "recount", "ratings")
    listing_tiers = report.groupBy("listing_id", *TIERS).agg(
        count("*").alias("listing_days"), *_sum_columns("actual_orders")
    )
    # Co-locate each listing's few rows so partial aggregation collapses the 16x cube expansion before the next shuffle.
    cube = (
        repartition_by_size(listing_tiers, "listing_id")
        .cube(*TIERS)
        .agg(
            *_sum_columns("listing_days"),
            count_distinct("listing_id").alias("listings"),
            *_sum_columns("actual_orders"),
        )
    )
    return cube.fillna("All", subset=TIERS).withColumn(
        "avg_orders", safe_divide("actual_orders", "listing_days")
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [expr(f"sum({name}) AS {name}") for name in columns]
