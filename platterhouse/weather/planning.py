"""Weather API request planning: the locations and date ranges to fetch."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from platterhouse.functions.times import parse_day, parse_time
from platterhouse.operators.rows import union_by_name
from platterhouse.sources.raw import RawTables
from platterhouse.sources.schemas import WEATHER_MEASURES

# Parameters shared by all requests.
REQUEST_SETTINGS = {"hourly": ",".join(WEATHER_MEASURES), "timezone": "UTC"}


def get_feed_date_range(raw: RawTables) -> DataFrame:
    """Return one row with the `min_date` and `max_date` of all parseable dates in the four listing feeds.

    Uses the raw tables because the fallback date in staged orders would otherwise become the minimum.
    """
    date_dfs = [
        raw[table].select(parse_day("dt"))
        for table in ("orders_daily", "rank_snapshots", "ratings_agg")
    ]
    date_dfs.append(raw["listing_orders"].select(parse_time("placed_at").cast("date")))
    return union_by_name(df.toDF("day") for df in date_dfs).selectExpr(
        "min(day) AS min_date", "max(day) AS max_date"
    )


def outlets_with_coordinates(outlets: DataFrame) -> DataFrame:
    """Return the raw outlet rows that have both coordinates, including older snapshots and duplicates."""
    return outlets.dropna(subset=["latitude", "longitude"]).selectExpr(
        "id AS outlet_id", "latitude", "longitude"
    )


def with_request_settings(requests: DataFrame) -> DataFrame:
    """Add the `REQUEST_SETTINGS` as columns."""
    return requests.withColumns(
        {name: lit(value) for name, value in REQUEST_SETTINGS.items()}
    )


def plan_requests(
    outlets: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Build one request over the given date range for each row of `outlets_with_coordinates`."""
    date_cols = {
        "start_date": start_date.cast("string"),
        "end_date": end_date.cast("string"),
    }
    return with_request_settings(
        outlets_with_coordinates(outlets).withColumns(date_cols)
    )


def data_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last business dates as `yyyy-MM-dd` strings, both null if there are no dates."""
    date_range = get_feed_date_range(RawTables(spark, data_dir))
    return date_range.selectExpr(
        "string(min_date) AS min_date", "string(max_date) AS max_date"
    )


def outlets_geocoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlet rows that have the coordinates required for a weather request."""
    return outlets_with_coordinates(RawTables(spark, data_dir)["outlets"])


def weather_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one request per raw outlet row with coordinates, covering the full business date range."""
    raw = RawTables(spark, data_dir)
    date_range = (
        get_feed_date_range(raw).selectExpr("struct(min_date, max_date)").scalar()
    )
    return plan_requests(raw["outlets"], date_range["min_date"], date_range["max_date"])
