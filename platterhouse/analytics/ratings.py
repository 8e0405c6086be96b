"""Daily and weekly metrics from cumulative ratings. All windows hold at most two rows per listing and day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lag, last

from platterhouse.functions.measures import rating_tier
from platterhouse.functions.times import week_start
from platterhouse.operators.rows import deduplicate_by_key, union_by_name
from platterhouse.plans.models import Models
from platterhouse.plans.staging import RULES


def ratings_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each listing's rating onto report rows, with its age, so gaps do not default to the lowest tier."""
    models = Models.read(spark, data_dir)
    ratings = models.stg_ratings_agg.selectExpr(
        "listing_id",
        "rating_date AS report_date",
        "struct(rating_date, rating_count, average_rating) AS rating",
        "false AS wanted",
    )
    listing_days = models.report().selectExpr(
        "listing_id", "report_date", "true AS wanted"
    )
    fill_window = (
        Window.partitionBy("listing_id")
        .orderBy("report_date", "wanted")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = union_by_name([listing_days, ratings]).withColumn(
        "rating", last("rating", ignorenulls=True).over(fill_window)
    )
    return filled.filter("wanted").select(
        "report_date",
        "listing_id",
        "rating.rating_count",
        "rating.average_rating",
        expr("bigint(datediff(report_date, rating.rating_date)) AS age_days"),
        rating_tier("rating.average_rating").alias("rating_tier"),
    )


def rating_weekly_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the count and mean of each week's new ratings by differencing the cumulative totals."""
    ratings = (
        Models.read(spark, data_dir)
        .candidates("stg_ratings_agg")
        .withColumn("week_start", week_start("dt"))
    )
    latest_per_week = deduplicate_by_key(
        ratings,
        ["listing_id", "week_start"],
        [desc("dt"), *RULES["stg_ratings_agg"].order()],
    )
    listing_window = Window.partitionBy("listing_id").orderBy("week_start")
    count = col("cnt_ratings")
    rating_sum = expr("cnt_ratings * avg_rating")
    weekly_deltas = latest_per_week.withColumns(
        {
            "new_ratings": count - lag(count).over(listing_window),
            "new_stars": rating_sum - lag(rating_sum).over(listing_window),
        }
    )
    return weekly_deltas.filter("new_ratings IS NOT NULL").selectExpr(
        "listing_id",
        "week_start",
        "new_ratings",
        "new_ratings < 0 AS count_fell",
        "IF(new_ratings > 0, new_stars / new_ratings, NULL) AS new_mean",
    )
