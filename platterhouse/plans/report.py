"""The daily report: a listing-by-date grid, enriched with one dimension or fact table at a time.

Facts are aggregated to one row per date and key before they are joined, so joins never fan out and
high-volume listings cause no skew. Values are not forward-filled across dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_set, explode, lit, sort_array

from platterhouse.functions import measures
from platterhouse.operators.skew import fits_broadcast, skew_join, spread

REPORT_KEY = ("report_date", "listing_id")
ORDER_COUNTS = (
    "aggregated_orders",
    "actual_orders",
    "completed_orders",
    "cancelled_orders",
)
REPORT_COLUMNS = (
    *REPORT_KEY,
    "outlet_id",
    "platform_id",
    "org_id",
    "org_name",
    "outlet_name",
    "outlet_latitude",
    "outlet_longitude",
    "platform_name",
    "platform_group",
    "country_code",
    *ORDER_COUNTS,
    "completion_rate",
    "cumulative_rating_count",
    "cumulative_average_rating",
    "daily_new_ratings",
    "daily_rating_delta",
    "avg_daily_rank",
    "best_rank_of_day",
    "worst_rank_of_day",
    "was_online",
    "online_percentage",
    "avg_temperature",
    "min_temperature",
    "max_temperature",
    "avg_wind_speed",
    "max_wind_speed",
    "avg_humidity",
    "max_humidity",
    "weather_reading_count",
    "rating_tier",
    "order_volume_tier",
    "temperature_category",
    "wind_category",
)


def listing_days(listings: DataFrame, dates: DataFrame) -> DataFrame:
    """Return one row per listing and `report_date` in `dates`, starting on the listing's `created_at` date.

    The number of distinct dates is small, so they are collected into one array and exploded to avoid a join.
    """
    date_array = dates.agg(sort_array(collect_set("report_date"))).scalar()
    return active(
        spread(listings, "listing_id").select(
            explode(date_array).alias("report_date"), "*"
        )
    )


def active(df: DataFrame) -> DataFrame:
    """Filter to rows dated on or after the `created_at` date, then drop that column."""
    return df.filter("report_date >= date(created_at)").drop("created_at")


def with_outlet(listings: DataFrame, outlets: DataFrame) -> DataFrame:
    """Add the outlet's name and coordinates, and its organisation foreign key as `owner_id`."""
    outlet_lookup = outlets.selectExpr(
        "outlet_id",
        "org_id AS owner_id",
        "outlet_name",
        "latitude AS outlet_latitude",
        "longitude AS outlet_longitude",
    )
    return skew_join(listings, outlet_lookup, ["outlet_id"])


def with_owner(listings: DataFrame, orgs: DataFrame) -> DataFrame:
    """Replace `owner_id` with the organisation's id and name. `org_id` is null if no organisation matches."""
    org_lookup = orgs.selectExpr("org_id AS owner_id", "org_id", "org_name")
    return skew_join(listings, org_lookup, ["owner_id"]).drop("owner_id")


def with_platform(df: DataFrame, platforms: DataFrame) -> DataFrame:
    """Add the platform's name, group and country."""
    platform_lookup = platforms.select(
        "platform_id", "platform_name", "platform_group", "country_code"
    )
    return skew_join(df, platform_lookup, ["platform_id"])


def with_orders(grid: DataFrame, daily_orders: DataFrame) -> DataFrame:
    """Add daily order counts (0 if missing), the completion rate and the volume tier."""
    fill_values = {name: 0 for name in ORDER_COUNTS if name in daily_orders.columns}
    derived_columns = {
        "completion_rate": measures.rounded_rate("completed_orders", "actual_orders"),
        "order_volume_tier": measures.order_volume_tier("actual_orders"),
    }
    return (
        _join_daily_facts(grid, daily_orders, "order_date")
        .fillna(fill_values)
        .withColumns(derived_columns)
    )


def with_ratings(grid: DataFrame, daily_ratings: DataFrame) -> DataFrame:
    """Add daily ratings and the rating tier. Dates without a rating row fall in the lowest tier."""
    derived_columns = {
        "daily_new_ratings": coalesce("daily_rating_count_delta", lit(0)),
        "rating_tier": measures.rating_tier("cumulative_average_rating"),
    }
    return (
        _join_daily_facts(grid, daily_ratings, "rating_date")
        .withColumns(derived_columns)
        .drop("daily_rating_count_delta")
    )


def with_rank(grid: DataFrame, daily_rank: DataFrame) -> DataFrame:
    """Add daily search rank metrics and the fraction of snapshots in which the listing was online."""
    online_rate = measures.rounded_rate("online_snapshot_count", "rank_snapshot_count")
    ranks = daily_rank.withColumn("online_percentage", online_rate).selectExpr(
        "rank_date",
        "listing_id",
        "avg_daily_rank",
        "min_daily_rank AS best_rank_of_day",
        "max_daily_rank AS worst_rank_of_day",
        "was_online_any_time AS was_online",
        "online_percentage",
    )
    return _join_daily_facts(grid, ranks, "rank_date")


def with_weather(
    grid: DataFrame, daily_weather: DataFrame, listings: DataFrame
) -> DataFrame:
    """Add the outlet's daily weather and weather categories. `listings` is used to detect skewed outlet keys."""
    weather = daily_weather.withColumnRenamed("weather_date", "report_date")
    # Spark estimates the grid at the size of its listings, and would broadcast it if a filter made this an inner join.
    weather = weather.hint("broadcast" if fits_broadcast(weather) else "merge")
    derived_columns = {
        "temperature_category": measures.temperature_category("avg_temperature"),
        "wind_category": measures.wind_category("avg_wind_speed"),
    }
    return skew_join(
        grid, weather, ["outlet_id", "report_date"], hot_in=listings
    ).withColumns(derived_columns)


def _join_daily_facts(grid: DataFrame, facts: DataFrame, date_column: str) -> DataFrame:
    """Left join daily facts with a sort-merge hint.

    They have as many rows as the grid, so they should never be broadcast, however well they compress.
    """
    return grid.join(
        facts.withColumnRenamed(date_column, "report_date").hint("merge"),
        ["listing_id", "report_date"],
        "left",
    )
