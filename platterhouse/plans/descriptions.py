"""Model and column descriptions, written to the catalog during a build."""

from __future__ import annotations

from platterhouse.storage.catalog import Description

MODEL_DESCRIPTIONS = {
    "stg_listing": "The latest snapshot of each listing, which is one outlet's presence on one platform.",
    "stg_outlet": "The latest snapshot of each outlet among those with coordinates in range.",
    "stg_org": "The latest snapshot of each organisation that may own outlets.",
    "stg_platform": "The platforms, with cleaned names and country codes.",
    "stg_orders": "Every order message that names its order and listing, repeats included.",
    "stg_orders_daily": "The order count that the platform reported last for each listing and day.",
    "stg_rank": "One valid search-rank snapshot per listing, day and instant.",
    "stg_ratings_agg": "The valid cumulative rating row with the largest count for each listing and day.",
    "stg_weather": "Every hourly weather reading, repeats included, with its UTC day and hour.",
    "int_daily_orders": "The reported order count beside a recount of the messages, per listing and day.",
    "int_daily_rank": "Search rank and online state per listing and day.",
    "int_daily_ratings": "Cumulative ratings per listing and day, with their change since the previous rated day.",
    "int_daily_weather": "Weather per outlet and day. A repeated reading weighs as often as it occurs.",
    "int_hourly_weather": "Weather per outlet and hour. A repeated reading weighs as often as it occurs.",
    "daily_reporting": "One row per listing and business day, with owner, platform, orders, ratings, rank and weather.",
}

# A column name has the same meaning in every model that uses it.
COLUMN_DESCRIPTIONS = {
    "listing_id": "The listing: one outlet on one platform.",
    "outlet_id": "The outlet: one shop or kitchen.",
    "platform_id": "The platform that carries listings.",
    "org_id": "The organisation that owns outlets.",
    "org_name": "The organisation's name, without padding.",
    "outlet_name": "The outlet's name, without padding.",
    "latitude": "Degrees north, from -90 to 90.",
    "longitude": "Degrees east, from -180 to 180.",
    "outlet_latitude": "The outlet's degrees north; null if it has no valid coordinates.",
    "outlet_longitude": "The outlet's degrees east; null if it has no valid coordinates.",
    "platform_name": "The platform's name, without padding.",
    "platform_group": "The kind of platform.",
    "country_code": "The platform's country, in upper case.",
    "created_at": "When the current snapshot took effect, in UTC.",
    "snapshot_at": "When the figure was reported or crawled, in UTC.",
    "loaded_at": "When the row was stored or, in a view, read.",
    "report_date": "The business day, in UTC.",
    "order_id": "The order. It repeats if the order was sent more than once.",
    "placed_at": "When the order was placed, in UTC; 1970-01-01 if its time was unreadable.",
    "order_date": "The UTC day on which the orders count.",
    "status": "The order's status, without padding and in lower case.",
    "daily_orders": "The day's orders as the platform counted them.",
    "aggregated_orders": "The day's orders as the platform counted them; 0 without a report.",
    "actual_orders": "Distinct orders among the day's messages.",
    "completed_orders": "Distinct orders with a completed message on the day.",
    "cancelled_orders": "Distinct orders with a cancelled message on the day.",
    "completion_rate": "Completed orders as a share of actual orders, from 0 to 1; null without orders.",
    "order_volume_tier": "The class of the day's actual orders, from No Orders to High Volume.",
    "rank_date": "The day on which the crawl is booked.",
    "rank": "The position in the platform's search results; lower is better.",
    "is_online": "Whether the crawl found the listing taking orders.",
    "avg_daily_rank": "The mean search position of the day.",
    "min_daily_rank": "The lowest, and so best, search position of the day.",
    "max_daily_rank": "The highest, and so worst, search position of the day.",
    "best_rank_of_day": "The lowest search position of the day; null without a crawl.",
    "worst_rank_of_day": "The highest search position of the day; null without a crawl.",
    "rank_snapshot_count": "The day's snapshots, including those with an unknown online state.",
    "online_snapshot_count": "The day's snapshots that found the listing online.",
    "offline_snapshot_count": "The day's snapshots that found the listing offline.",
    "was_online_any_time": "Whether any snapshot of the day found the listing online.",
    "was_online": "Whether any snapshot of the day found the listing online; null without a crawl.",
    "online_percentage": "The share of the day's snapshots that found the listing online, from 0 to 1.",
    "rating_date": "The day up to which the ratings are counted.",
    "rating_count": "The number of ratings so far.",
    "average_rating": "The mean of all ratings so far, from 0 to 5.",
    "cumulative_rating_count": "The number of ratings so far, as reported on the day.",
    "cumulative_average_rating": "The mean of all ratings so far, as reported on the day, from 0 to 5.",
    "daily_rating_count_delta": "Ratings gained since the previous rated day; on the first, all of them.",
    "daily_new_ratings": "Ratings gained since the previous rated day; 0 on a day without a rating row.",
    "daily_rating_delta": "The change of the mean rating since the previous rated day; null on the first.",
    "rating_tier": "The class of the mean rating: Low, Medium or High. A day without one is Low.",
    "weather_timestamp": "The time of the reading, in UTC.",
    "weather_date": "The UTC day of the readings.",
    "weather_hour": "The UTC hour of the readings, from 0 to 23.",
    "temperature_2m": "Air temperature two metres above ground, in degrees Celsius.",
    "relative_humidity_2m": "Relative humidity two metres above ground, in percent.",
    "wind_speed_10m": "Wind speed ten metres above ground, in km/h.",
    "avg_temperature": "The mean temperature, in degrees Celsius.",
    "min_temperature": "The lowest temperature, in degrees Celsius.",
    "max_temperature": "The highest temperature, in degrees Celsius.",
    "avg_humidity": "The mean relative humidity, in percent.",
    "max_humidity": "The highest relative humidity, in percent.",
    "avg_wind_speed": "The mean wind speed, in km/h.",
    "max_wind_speed": "The highest wind speed, in km/h.",
    "reading_count": "The outlet's readings in the hour, repeats included.",
    "weather_reading_count": "The outlet's readings on the day, repeats included.",
    "temperature_category": "The class of the mean temperature: Cold, Moderate, Hot or No Data.",
    "wind_category": "The class of the mean wind speed: Calm, Moderate Wind, Strong Wind or No Data.",
}


def get_model_description(model: str) -> Description:
    """Return the model and column descriptions for a model's catalog entry."""
    return Description(MODEL_DESCRIPTIONS[model], COLUMN_DESCRIPTIONS)
