"""Distribution drift detection: compare a CSV delivery with the stored data before loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import NumericType

from platterhouse.functions.text import normalize_status
from platterhouse.operators.quantiles import exact_quantiles
from platterhouse.operators.rows import with_literal_columns, union_by_name
from platterhouse.session import map_concurrently
from platterhouse.sources.csv_exports import parse_feed
from platterhouse.sources.raw import RawTables
from platterhouse.sources.schemas import FEEDS
from platterhouse.storage.scratch import materialize

# The columns monitored for drift, by feed.
MONITORED_COLUMNS = {
    "orders": ("status",),
    "orders_daily": ("cnt_orders",),
    "rank": ("is_online", "rank_pos"),
    "ratings_agg": ("cnt_ratings", "avg_rating"),
}

NUMERIC_BIN_COUNT = 10


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monitored column's `drift` between the loadable lines of `csv_lines` and its full raw table.

    Duplicates and invalid values are included on both sides. Statuses are normalised as in staging.
    """
    raw_tables = RawTables(spark, data_dir)

    def read_loadable_rows(feed: str) -> DataFrame:
        return materialize(
            parse_feed(raw_tables["csv_lines"], FEEDS[feed])
            .filter("problem IS NULL")
            .select(*MONITORED_COLUMNS[feed])
        )

    delivered_by_feed = dict(
        zip(
            MONITORED_COLUMNS,
            map_concurrently(spark, read_loadable_rows, MONITORED_COLUMNS),
            strict=True,
        )
    )

    def compute_column_drift(feed_column: tuple[str, str]) -> DataFrame:
        feed, column = feed_column
        table = FEEDS[feed].table
        value_expr = normalize_status(column) if column == "status" else col(column)
        drift_df = compute_drift(
            raw_tables[table].select(value_expr),
            delivered_by_feed[feed].select(value_expr),
        )
        return with_literal_columns(drift_df, target=table, column_name=column)

    return union_by_name(
        map_concurrently(
            spark,
            compute_column_drift,
            [
                (feed, column)
                for feed in MONITORED_COLUMNS
                for column in MONITORED_COLUMNS[feed]
            ],
        )
    )


def compute_drift(stored_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Return one row with `stored_rows`, `delivered_rows` and the `drift` between two single-column DataFrames.

    Drift is the total variation distance between the binned distributions: 0 if they are equal, 1 if they
    are disjoint, and null if either input is empty. Numeric values are binned by the number of stored
    deciles below them. Null and each distinct non-numeric value get their own bin.
    """
    combined_df = stored_df.toDF("value").withColumn("is_stored", lit(True))
    combined_df = combined_df.union(
        delivered_df.toDF("value").withColumn("is_stored", lit(False))
    )
    count_exprs = expr("count_if(is_stored) AS stored"), expr(
        "count_if(NOT is_stored) AS delivered"
    )
    histogram = materialize(combined_df.groupBy("value").agg(*count_exprs))
    stored_rows, delivered_rows = histogram.selectExpr(
        "coalesce(sum(stored), 0)", "coalesce(sum(delivered), 0)"
    ).first()

    if isinstance(histogram.schema["value"].dataType, NumericType):
        bin_edges = exact_quantiles(histogram, "value", "stored", NUMERIC_BIN_COUNT)
        bin_index = sum(
            ((col("value") > edge).cast("int") for edge in bin_edges), lit(0)
        )
        by_bin = histogram.groupBy(
            when(col("value").isNotNull(), bin_index).alias("bin")
        )
        histogram = by_bin.agg(
            F.sum("stored").alias("stored"), F.sum("delivered").alias("delivered")
        )
    return histogram.selectExpr(
        f"{stored_rows}L AS stored_rows",
        f"{delivered_rows}L AS delivered_rows",
        f"sum(abs(try_divide(stored, {stored_rows}L) - try_divide(delivered, {delivered_rows}L))) / 2 AS drift",
    )
