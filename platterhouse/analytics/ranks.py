"""Search rank and downtime analytics for listings, with the associated orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, datediff, expr, lag, when

from platterhouse.analytics.history import with_orders_placed
from platterhouse.functions.measures import safe_divide
from platterhouse.functions.times import seconds_between
from platterhouse.operators.rows import deduplicate_by_key, top_per_group
from platterhouse.operators.skew import find_hot_keys
from platterhouse.operators.timeline import (
    asof_join,
    collapse_state_periods,
    with_running_totals,
)
from platterhouse.plans.models import Models
from platterhouse.plans.staging import RULES


def rank_daily_movers(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the listings with the largest day-over-day gains and drops in best rank, per platform and day."""
    models = Models.read(spark, data_dir)
    # Skip deduplication: it keeps the best rank per timestamp, so it cannot change the daily best rank.
    best_ranks = (
        models.candidates("stg_rank")
        .groupBy("listing_id", col("dt").alias("rank_date"))
        .agg(F.min("rank_pos").alias("best_rank"))
    )
    listing_window = Window.partitionBy("listing_id").orderBy("rank_date")
    is_consecutive = datediff("rank_date", lag("rank_date").over(listing_window)) == 1
    rank_changes = (
        best_ranks.withColumn(
            "previous_rank", when(is_consecutive, lag("best_rank").over(listing_window))
        )
        .filter("best_rank != previous_rank")
        .withColumn("direction", expr("IF(best_rank < previous_rank, 'up', 'down')"))
        .join(models.stg_listing.filter("platform_id IS NOT NULL"), "listing_id")
    )
    group_keys = ["platform_id", "rank_date", "direction"]
    top_movers = top_per_group(
        rank_changes,
        group_keys,
        [expr("abs(best_rank - previous_rank)").desc(), "listing_id"],
        places,
    )
    return top_movers.select(
        *group_keys, "place", "listing_id", "previous_rank", "best_rank"
    )


def order_rank_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each order message to its listing's latest rank and online state at or before `placed_at`."""
    models = Models.read(spark, data_dir)
    candidates = models.candidates("stg_rank").filter("ts IS NOT NULL")
    snapshots = deduplicate_by_key(
        candidates, ["ts", "listing_id"], RULES["stg_rank"].order()
    )
    states = snapshots.selectExpr(
        "listing_id", "ts AS snapshot_at", "rank_pos AS rank", "is_online"
    )
    orders = models.stg_orders.select("order_id", "listing_id", "placed_at")
    hot_keys = find_hot_keys(
        "listing_id", models["listing_orders"], models["rank_snapshots"]
    )
    return asof_join(orders, states, "listing_id", "placed_at", "snapshot_at", hot_keys)


def offline_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's outages (first offline crawl to next online crawl), with the order count during each."""
    models = Models.read(spark, data_dir)
    hot_keys = find_hot_keys("listing_id", models["rank_snapshots"])
    episodes = collapse_state_periods(
        _online_states(models), "listing_id", "snapshot_at", ["online"], hot_keys
    ).filter("NOT online")
    return with_orders_placed(episodes, models.stg_orders).select(
        "listing_id",
        "started_at",
        "ended_at",
        col("observations").alias("snapshots"),
        seconds_between("started_at", "ended_at").alias("seconds_offline"),
        "orders_placed",
    )


def listing_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted uptime per listing, assuming each state lasts until the next crawl.

    Unlike the report's share of online crawls, this is not biased by irregular crawl intervals.
    """
    models = Models.read(spark, data_dir)
    hot_keys = find_hot_keys("listing_id", models["rank_snapshots"])
    previous_agg = {"previous": (F.max, "struct(snapshot_at, online)")}
    with_previous = with_running_totals(
        _online_states(models), ["listing_id"], ["snapshot_at"], hot_keys, previous_agg
    )
    intervals = with_previous.withColumn(
        "micros",
        expr("(snapshot_at - previous.snapshot_at) div INTERVAL '0.000001' SECOND"),
    )
    listings = intervals.groupBy("listing_id").agg(
        count("*").alias("crawls"),
        expr("count_if(NOT online AND previous.online IS NOT FALSE) AS outages"),
        expr("sum(IF(previous.online, micros, 0)) / 1e6 AS seconds_online"),
        expr("sum(IF(NOT previous.online, micros, 0)) / 1e6 AS seconds_offline"),
    )
    return listings.withColumn(
        "uptime", safe_divide("seconds_online", "seconds_online + seconds_offline")
    )


def _online_states(models: Models) -> DataFrame:
    """Return one state per listing and snapshot time, ignoring nulls. `online` is true if any row is online."""
    valid_snapshots = models.stg_rank.dropna(subset=["snapshot_at", "is_online"])
    return valid_snapshots.groupBy("listing_id", "snapshot_at").agg(
        bool_or("is_online").alias("online")
    )
