"""The models as queries over a directory of raw tables. Load timestamps are dropped so results are deterministic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from platterhouse.operators.rows import union_by_name
from platterhouse.plans.models import Models
from platterhouse.storage.tables import LOADED_AT


def stg_listing(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the latest record for each listing."""
    return Models.read(spark, data_dir, strict).stg_listing.drop(LOADED_AT)


def stg_outlet(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the latest record with valid coordinates for each outlet."""
    return Models.read(spark, data_dir, strict).stg_outlet.drop(LOADED_AT)


def stg_org(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return the latest record for each organisation."""
    return Models.read(spark, data_dir, strict).stg_org.drop(LOADED_AT)


def stg_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned platform list."""
    return Models.read(spark, data_dir).stg_platform.drop(LOADED_AT)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order messages with parsed timestamps and normalised statuses."""
    return Models.read(spark, data_dir).stg_orders.drop(LOADED_AT)


def stg_orders_daily(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the latest reported order count per listing and day."""
    return Models.read(spark, data_dir, strict).stg_orders_daily.drop(LOADED_AT)


def stg_rank(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return one valid search rank per listing, day and snapshot timestamp."""
    return Models.read(spark, data_dir, strict).stg_rank.drop(LOADED_AT)


def stg_ratings_agg(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return one valid cumulative rating per listing and day."""
    return Models.read(spark, data_dir, strict).stg_ratings_agg.drop(LOADED_AT)


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather readings with their UTC date and hour."""
    return Models.read(spark, data_dir).stg_weather.drop(LOADED_AT)


def int_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported and actual order counts per listing and day."""
    return Models.read(spark, data_dir).int_daily_orders


def int_daily_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank and online status per listing and day."""
    return Models.read(spark, data_dir).int_daily_rank


def int_daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative ratings and their deltas per listing and day."""
    return Models.read(spark, data_dir).int_daily_ratings


def int_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather aggregated by outlet and day."""
    return Models.read(spark, data_dir).int_daily_weather


def int_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather aggregated by outlet and hour."""
    return Models.read(spark, data_dir).int_hourly_weather


def listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily report grid: one row per listing and report date since the listing's creation."""
    return Models.read(spark, data_dir).report()


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report dates with the number of listings each feed covers, to detect missing deliveries."""
    models = Models.read(spark, data_dir)
    feeds = {
        "with_orders": models.dated_rows("stg_orders"),
        "with_reported_count": models.dated_rows("stg_orders_daily"),
        "with_ratings": models.dated_rows("stg_ratings_agg"),
        "with_rank": models.dated_rows("stg_rank"),
    }
    coverage_df = union_by_name(
        df.withColumn("feed", lit(index)) for index, df in enumerate(feeds.values())
    )
    count_exprs = [
        count_if(col("feed") == index).alias(name) for index, name in enumerate(feeds)
    ]
    return coverage_df.distinct().groupBy("report_date").agg(*count_exprs)
