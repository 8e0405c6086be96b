"""Approximate aggregations using mergeable sketches, which avoid shuffling individual ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from platterhouse.functions.times import week_start
from platterhouse.plans.models import Models
from platterhouse.storage.tables import Warehouse

# A HyperLogLog sketch with 2^14 registers takes 16 KB at most and has a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# Rank quantiles are off by at most 1/1000 of a group's rows.
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch with this many counters overestimates by under 0.05% of a day's rows. A 0.9%
# threshold therefore finds every listing with at least 1% of the rows, and none with less than 0.8%.
HEAVY_HITTER_COUNTERS = 4_096
HEAVY_HITTER_MIN_SHARE = 0.009


def daily_order_sketches(orders: DataFrame) -> DataFrame:
    """Compute the row count and HLL sketches of order ids and listing ids per `platform_id` and `order_date`."""
    return orders.groupBy("platform_id", "order_date").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("order_id", HLL_REGISTER_BITS).alias("orders"),
        hll_sketch_agg("listing_id", HLL_REGISTER_BITS).alias("listings"),
    )


def estimate_by_period(sketches: DataFrame) -> DataFrame:
    """Merge `daily_order_sketches` into distinct counts per day, per week and overall."""
    period_starts = {
        "day": col("order_date"),
        "week": week_start("order_date"),
        "all": lit(None),
    }
    periods = create_map(
        *(
            expr
            for grain, start in period_starts.items()
            for expr in (lit(grain), start)
        )
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("platform_id", "grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("listings")).alias("approx_listings"),
        )
    )


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders and listings with orders per platform, by day, by week and overall.

    All estimates derive from the daily sketches, which are written to `summaries/order_sketches`.
    """
    models = Models.read(spark, data_dir)
    timed_orders = models.timed_orders.select("listing_id", "order_id", "order_date")
    orders = models.with_listing(
        timed_orders, "platform_id", hot_in=models["listing_orders"]
    )
    table = Warehouse.at(spark, warehouse_dir).table("summaries", "order_sketches")
    return estimate_by_period(table.replace(daily_order_sketches(orders)).read())


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of search rank per platform and day."""
    models = Models.read(spark, data_dir)
    ranks = models.stg_rank.select("listing_id", "rank_date", "snapshot_at", "rank")
    ranks = models.with_listing(ranks, "platform_id", hot_in=models["rank_snapshots"])
    daily_quantiles = ranks.groupBy("platform_id", "rank_date").agg(
        count("*").alias("snapshots"),
        percentile_approx("rank", list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return daily_quantiles.selectExpr(
        "platform_id", "rank_date", "snapshots", *quantile_exprs
    )


def approx_heavy_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter listings (about 1% or more of a day's order messages) with estimated message counts."""
    top_k = 2 * int(1 / HEAVY_HITTER_MIN_SHARE)
    daily_top_k = (
        Models.read(spark, data_dir)
        .timed_orders.groupBy("order_date")
        .agg(
            count("*").alias("day_rows"),
            F.expr(
                f"approx_top_k(listing_id, {top_k}, {HEAVY_HITTER_COUNTERS}) AS heaviest"
            ),
        )
    )
    heavy_hitters = daily_top_k.select(
        "order_date", "day_rows", inline("heaviest")
    ).filter(f"count >= {HEAVY_HITTER_MIN_SHARE} * day_rows")
    return heavy_hitters.selectExpr(
        "order_date", "item AS listing_id", "day_rows", "count AS approx_rows"
    )
