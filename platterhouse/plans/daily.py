"""Intermediate models: staged facts aggregated to one row per day (or hour) and listing or outlet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count_if, expr, lag

from platterhouse.operators.rows import union_by_name
from platterhouse.operators.skew import split_and_repartition, repartition_by_size

LISTING_DAY_KEY = ("order_date", "listing_id")

_OUTLET_HOUR_KEY = ("weather_date", "weather_hour", "outlet_id")
_HOURLY_AGGREGATES = (
    "avg(wind_speed_10m) AS avg_wind_speed",
    "avg(temperature_2m) AS avg_temperature",
    "avg(relative_humidity_2m) AS avg_humidity",
    "count(*) AS reading_count",
)


def count_orders(
    orders: DataFrame, keys: Sequence[str], total: str = "actual_orders"
) -> DataFrame:
    """Count distinct orders per key, as the column named by `total`, `completed_orders` and `cancelled_orders`.

    An order with rows in both statuses is counted under both.
    """
    return union_by_name(
        df.groupBy(*keys).agg(*_order_counts(total))
        for df in _deduplicate_orders(orders, keys)
    )


def reconcile_order_counts(reported: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the reported count (null if missing) and the recomputed counts for each listing and day with either.

    Unioning both inputs before the aggregation that counts the orders avoids a full outer join.
    """
    combined = union_by_name(
        [
            *_deduplicate_orders(orders, LISTING_DAY_KEY),
            reported.select(*LISTING_DAY_KEY, "daily_orders"),
        ]
    )
    reported_count = F.max("daily_orders").alias("aggregated_orders")
    return combined.groupBy(*LISTING_DAY_KEY).agg(
        reported_count, *_order_counts("actual_orders")
    )


def daily_orders(reported: DataFrame, orders: DataFrame) -> DataFrame:
    """Return reported and recomputed counts per listing and day (0 if missing), leaving discrepancies unresolved."""
    return reconcile_order_counts(reported, orders).fillna({"aggregated_orders": 0})


def daily_rank(ranks: DataFrame) -> DataFrame:
    """Aggregate rank and online state per listing and day. A null state counts as neither online nor offline."""
    summary = ranks.groupBy("rank_date", "listing_id").agg(
        avg("rank").alias("avg_daily_rank"),
        F.min("rank").alias("min_daily_rank"),
        F.max("rank").alias("max_daily_rank"),
        F.count("*").alias("rank_snapshot_count"),
        count_if("is_online").alias("online_snapshot_count"),
        count_if(~col("is_online")).alias("offline_snapshot_count"),
    )
    return summary.withColumn("was_online_any_time", col("online_snapshot_count") > 0)


def daily_ratings(ratings: DataFrame) -> DataFrame:
    """Return cumulative ratings and their deltas from the listing's previous rated day, regardless of the gap.

    Each window partition has one row per day, so its size does not depend on the listing's activity.
    """
    window = Window.partitionBy("listing_id").orderBy("rating_date")
    count = col("rating_count")
    mean = col("average_rating")
    return ratings.select(
        "rating_date",
        "listing_id",
        count.alias("cumulative_rating_count"),
        mean.alias("cumulative_average_rating"),
        (count - lag(count, 1, 0).over(window)).alias("daily_rating_count_delta"),
        (mean - lag(mean).over(window)).alias("daily_rating_delta"),
    )


def daily_weather(weather: DataFrame) -> DataFrame:
    """Aggregate weather per outlet and day, including duplicate readings."""
    return weather.groupBy("weather_date", "outlet_id").agg(
        avg("wind_speed_10m").alias("avg_wind_speed"),
        F.max("wind_speed_10m").alias("max_wind_speed"),
        avg("temperature_2m").alias("avg_temperature"),
        F.min("temperature_2m").alias("min_temperature"),
        F.max("temperature_2m").alias("max_temperature"),
        avg("relative_humidity_2m").alias("avg_humidity"),
        F.max("relative_humidity_2m").alias("max_humidity"),
        F.count("*").alias("weather_reading_count"),
    )


def aggregate_hourly_weather(weather: DataFrame) -> DataFrame:
    """Aggregate weather per outlet and hour, including duplicate readings."""
    return weather.groupBy(*_OUTLET_HOUR_KEY).agg(*map(expr, _HOURLY_AGGREGATES))


def hourly_weather_sql(source: str) -> str:
    """Return view SQL equivalent to `aggregate_hourly_weather`. `source` is the staged weather's catalog name.

    Most hours have one reading, which is smaller than its partial aggregates, so the query shuffles before aggregating.
    """
    readings = f"(SELECT * FROM {source} DISTRIBUTE BY weather_date, outlet_id)"
    return f"SELECT {', '.join(_OUTLET_HOUR_KEY + _HOURLY_AGGREGATES)} FROM {readings} GROUP BY {', '.join(_OUTLET_HOUR_KEY)}"


def _deduplicate_orders(orders: DataFrame, keys: Sequence[str]) -> list[DataFrame]:
    """Deduplicate orders and return them as subsets with disjoint keys.

    Grouping by order ID first distributes a hot key across tasks. It also avoids Spark expanding the input
    once for each distinct count.
    """
    statuses = ("completed", "cancelled")
    flagged = orders.select(
        *keys,
        "order_id",
        *((col("status") == status).alias(status) for status in statuses),
    )
    if set(keys) == set(LISTING_DAY_KEY):
        subsets = split_and_repartition(
            flagged, ["listing_id", "order_date"], ["order_id"]
        )
    else:
        subsets = [repartition_by_size(flagged, *keys, "order_id")]
    return [
        df.groupBy(*keys, "order_id").agg(
            *(bool_or(status).alias(status) for status in statuses)
        )
        for df in subsets
    ]


def _order_counts(total: str) -> list[Column]:
    return [
        F.count("order_id").alias(total),
        count_if("completed").alias("completed_orders"),
        count_if("cancelled").alias("cancelled_orders"),
    ]
