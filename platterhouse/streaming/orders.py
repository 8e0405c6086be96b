"""Tables updated incrementally from the order stream.

Each job returns its result table and resumes from its checkpoint when restarted on the same warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platterhouse.functions.times import to_utc_date, to_epoch_hour, hour_start
from platterhouse.operators.rows import union_by_name, filter_by_keys, without_keys
from platterhouse.operators.skew import distinct_skew_join
from platterhouse.plans import daily, staging
from platterhouse.plans.models import Models
from platterhouse.plans.report import with_platform
from platterhouse.session import run_concurrently
from platterhouse.storage.scratch import materialize
from platterhouse.storage.tables import LOADED_AT, Table
from platterhouse.streaming.ledger import IncrementalView
from platterhouse.streaming.runner import AVAILABLE_NOW, Pace, StreamJob


def timed_order_stream(job: StreamJob) -> DataFrame:
    """Return the stream of cleaned orders that have a known timestamp, adding the epoch `hour`."""
    orders = staging.drop_unknown_order_times(
        staging.stage_orders(job.source("listing_orders"))
    )
    return orders.withColumn("hour", to_epoch_hour("placed_at"))


def stream_orders_clean(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Clean, deduplicate and store order messages. Messages with a missing ID go to `quarantine`."""
    job = StreamJob(spark, "orders_clean", data_dir, warehouse_dir, pace)
    orders = job.table("result", "order_date")
    quarantine = job.table("quarantine", "batch")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incomplete_df = batch_df.filter(f"NOT ({staging.RULES['stg_orders'].complete})")
        cleaned_df = staging.stage_orders(batch_df).drop(LOADED_AT).distinct()
        run_concurrently(
            spark,
            lambda: quarantine.put_partition(batch_id, incomplete_df),
            lambda: _append_new_rows(orders, cleaned_df),
        )

    return job.run(job.source("listing_orders"), process_batch, orders)


def stream_daily_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `int_daily_orders` incrementally from the order and reported count streams."""
    job = StreamJob(spark, "daily_orders", data_dir, warehouse_dir, pace)
    orders = staging.stage_orders(job.source("listing_orders")).select(
        *daily.LISTING_DAY_KEY, "order_id", "status"
    )
    reported_counts = staging.RULES["stg_orders_daily"].candidates(
        job.source("orders_daily")
    )

    def aggregate_daily_orders(ledger_df: DataFrame) -> DataFrame:
        reported_df = ledger_df.filter("order_id IS NULL").withColumnRenamed(
            "order_date", "dt"
        )
        return daily.daily_orders(
            staging.stage_reported_orders(reported_df),
            ledger_df.filter("order_id IS NOT NULL"),
        )

    # Union the streams so that their shared result table has a single writer and a single checkpoint.
    combined_stream = union_by_name(
        [orders, reported_counts.withColumnRenamed("dt", "order_date")]
    )
    view = IncrementalView(
        job, aggregate_daily_orders, day="order_date", bucket_by="listing_id"
    )
    return job.run(
        combined_stream, lambda batch_df, _: view.enter(batch_df), view.result
    )


def stream_platform_hourly_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count distinct orders per platform and UTC hour, using each listing's platform as of ingestion time."""
    job = StreamJob(spark, "platform_hourly_orders", data_dir, warehouse_dir, pace)
    dimensions = Models(job.raw)
    group_cols = ["order_date", "hour", "platform_id"]

    def aggregate_hourly_orders(ledger_df: DataFrame) -> DataFrame:
        counts_df = with_platform(
            daily.count_orders(ledger_df, group_cols, "order_count"),
            dimensions.stg_platform,
        )
        return counts_df.withColumn("hour_start", hour_start("hour"))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        view.enter(dimensions.with_listing(batch_df, "platform_id").drop("listing_id"))

    view = IncrementalView(
        job, aggregate_hourly_orders, day="order_date", bucket_by="hour"
    )
    orders = timed_order_stream(job).select(
        "listing_id", "order_date", "hour", "order_id", "status"
    )
    count_cols = ("order_count", "completed_orders", "cancelled_orders")
    return job.run(orders, process_batch, view.result).select(
        "platform_id", "hour_start", "platform_name", *count_cols
    )


def stream_orders_weather(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Left join distinct orders to distinct readings on outlet and hour. Weather is null until a reading arrives."""
    job = StreamJob(spark, "orders_weather", data_dir, warehouse_dir, pace)
    dimensions = Models(job.raw)
    join_keys = ["hour", "outlet_id"]
    order_cols = ["order_id", "listing_id", "placed_at"]
    reading_cols = ["weather_ts", "temperature_2m", "wind_speed_10m"]
    orders = timed_order_stream(job).selectExpr(
        *order_cols, "order_date AS day", "hour"
    )
    readings = (
        staging.stage_weather(job.source("weather"))
        .withColumnsRenamed(
            {
                "weather_date": "day",
                "weather_timestamp": "weather_ts",
                "outlet_id": "measured_at",
            }
        )
        .select(
            "measured_at",
            "day",
            to_epoch_hour("weather_ts").alias("hour"),
            *reading_cols,
        )
    )

    def join_orders_to_weather(ledger_df: DataFrame) -> DataFrame:
        order_rows = ledger_df.filter("order_id IS NOT NULL").select(
            *join_keys, *order_cols
        )
        reading_rows = ledger_df.filter("order_id IS NULL").select(
            *join_keys, *reading_cols
        )
        return distinct_skew_join(order_rows, reading_rows, join_keys).withColumn(
            "day", to_utc_date("placed_at")
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        enriched_df = dimensions.with_listing(batch_df, "outlet_id")
        view.enter(
            enriched_df.selectExpr(
                "coalesce(outlet_id, measured_at) AS outlet_id",
                "day",
                "hour",
                *order_cols,
                *reading_cols,
            )
        )

    view = IncrementalView(
        job, join_orders_to_weather, day="day", bucket_by="hour", arranged=True
    )
    return job.run(
        union_by_name([orders, readings]), process_batch, view.result
    ).select(*order_cols, "outlet_id", *reading_cols)


def _append_new_rows(table: Table, df: DataFrame) -> None:
    """Append the rows of `df` that are not yet in the table. `df` must already be deduplicated."""
    if table.exists():
        incoming_df = materialize(df)
        partitions = table.partitions_of(incoming_df)
        table.compact(partitions)
        # Filtering the table first lets Spark broadcast a small batch and avoid shuffling the existing partitions.
        df = without_keys(
            incoming_df, filter_by_keys(table.read(partitions), incoming_df)
        )
    table.append(df)
