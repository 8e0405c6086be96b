"""Gap detection, retry planning and interpolation for the weather table.

Readings are reduced to at most one row per outlet and hour before any window function, so window
partitions are bounded by the date range, however many duplicates were loaded.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_if, datediff, expr, lag

from platterhouse.functions.times import to_epoch_hour, hour_start
from platterhouse.plans.models import Models
from platterhouse.sources.raw import RawTables
from platterhouse.weather.planning import get_feed_date_range, with_request_settings

_OUTLET_HOUR_WINDOW = "PARTITION BY outlet_id ORDER BY hour"


def missing_hours(models: Models) -> DataFrame:
    """Return one row per contiguous gap in a staged outlet's hourly readings, within the business date range."""
    # Encode each outlet's hours as one bitmask per day, which makes the shuffle 24 times smaller.
    daily_masks = models.stg_weather.groupBy(
        "outlet_id", expr("unix_date(weather_date) * 24 AS midnight")
    ).agg(expr("bit_or(1 << int(weather_hour)) AS present"))
    hour_range = get_feed_date_range(models.raw).selectExpr(
        "struct(unix_date(min_date) * 24 AS first, unix_date(max_date) * 24 + 23 AS last)"
    )
    outlets = models.stg_outlet.select("outlet_id").withColumn(
        "period", hour_range.scalar()
    )
    masks_in_range = daily_masks.join(outlets, "outlet_id").filter(
        "midnight BETWEEN period.first AND period.last"
    )

    # Only the boundaries of each run of readings matter. Sentinel hours just outside the period count as present.
    boundaries = (
        masks_in_range.selectExpr(
            "outlet_id", "midnight", "present", "explode(sequence(0, 23)) AS bit"
        )
        .filter("bit_get(present & ~((present << 1) & (present >> 1)), bit) = 1")
        .selectExpr(
            "outlet_id",
            "midnight + bit AS hour",
            "bit_get(present >> 1, bit) = 0 AS ends_run",
        )
    )
    sentinels = outlets.selectExpr(
        "outlet_id", "explode(array(period.first - 1, period.last + 1))", "true"
    )
    intervals = boundaries.union(sentinels).selectExpr(
        "*", f"lead(hour) OVER ({_OUTLET_HOUR_WINDOW}) AS next"
    )
    return intervals.filter("ends_run AND next > hour + 1").select(
        "outlet_id",
        hour_start("hour + 1").alias("gap_start"),
        hour_start("next - 1").alias("gap_end"),
        expr("bigint(next - hour - 1) AS missing_hours"),
    )


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each outlet's hourly weather data within the business date range."""
    return missing_hours(Models.read(spark, data_dir))


def weather_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fewest requests needed to backfill all gaps without refetching complete days."""
    return plan_retry_requests(RawTables(spark, data_dir))


def plan_retry_requests(raw: RawTables) -> DataFrame:
    """Merge each outlet's gaps on the same or consecutive days into one request, since the API returns whole days."""
    models = Models(raw.replacing(weather=raw.or_empty("weather")))
    gaps = missing_hours(models).selectExpr(
        "*", "date(gap_start) AS first_day", "date(gap_end) AS last_day"
    )
    outlet_window = Window.partitionBy("outlet_id").orderBy("gap_start")
    is_new_request = datediff("first_day", lag("last_day").over(outlet_window)) > 1
    requests = (
        gaps.withColumn("apart", is_new_request)
        .withColumn("request", count_if("apart").over(outlet_window))
        .groupBy("outlet_id", "request")
        .agg(
            F.min("first_day").cast("string").alias("start_date"),
            F.max("last_day").cast("string").alias("end_date"),
            F.sum("missing_hours").alias("missing_hours"),
        )
    )
    outlet_coordinates = models.stg_outlet.select("outlet_id", "latitude", "longitude")
    return with_request_settings(
        outlet_coordinates.join(requests.drop("request"), "outlet_id")
    )


def weather_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's hourly temperature from its first to its last observation.

    Gaps are filled by linear interpolation. `gap_hours` is the gap length, or 0 for an observed hour.
    """
    readings = Models.read(spark, data_dir).stg_weather.filter(
        "temperature_2m IS NOT NULL"
    )
    hourly_temperatures = readings.groupBy(
        "outlet_id", to_epoch_hour("weather_timestamp").alias("hour")
    ).agg(avg("temperature_2m").alias("value"))
    segments = hourly_temperatures.selectExpr(
        "*",
        f"coalesce(lead(hour) OVER ({_OUTLET_HOUR_WINDOW}) - hour, 1) AS length",
        f"coalesce(lead(value) OVER ({_OUTLET_HOUR_WINDOW}) - value, 0) AS rise",
    )
    return segments.selectExpr("*", "explode(sequence(0, length - 1)) AS step").select(
        "outlet_id",
        hour_start("hour + step").alias("hour_start"),
        expr("value + rise * step / length AS temperature"),
        expr("IF(step = 0, 0L, length - 1) AS gap_hours"),
    )
