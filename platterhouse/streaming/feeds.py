"""Tables updated incrementally from the rank snapshot, rating and weather response streams.

A stored row is replaced only by one with higher precedence, so duplicates and arrival order do not affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, sort_array

from platterhouse.functions.times import to_utc_date
from platterhouse.operators.rows import filter_by_keys
from platterhouse.plans.daily import daily_ratings
from platterhouse.plans.staging import RULES, stage_ratings
from platterhouse.session import run_concurrently
from platterhouse.sources import weather_answers
from platterhouse.storage.scratch import materialize
from platterhouse.streaming.runner import AVAILABLE_NOW, Pace, StreamJob
from platterhouse.weather.readings import (
    READING_KEY,
    READING_DEDUP_ORDER,
    get_latest_readings,
)


def stream_listing_state(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of each listing's latest rank and online status, best rank, and last time online.

    The state is one small row per listing, so it is kept in Spark's state store. Each batch rewrites only
    the buckets that contain its listings.
    """
    job = StreamJob(spark, "listing_state", data_dir, warehouse_dir, pace)
    state_table = job.table("result", bucket_by="listing_id")
    snapshots = (
        RULES["stg_rank"]
        .candidates(job.source("rank_snapshots"))
        .filter("ts IS NOT NULL")
    )
    states = snapshots.groupBy("listing_id").agg(
        expr("max(struct(ts, -rank_pos AS merit, is_online)) AS latest"),
        F.min("rank_pos").alias("best_rank"),
        expr("max(ts) FILTER (WHERE is_online) AS last_online_at"),
    )
    latest_exprs = (
        "latest.ts AS last_seen_at",
        "-latest.merit AS rank",
        "latest.is_online",
    )
    updates = states.selectExpr(
        "listing_id", *latest_exprs, "best_rank", "last_online_at"
    )
    return job.run(
        updates,
        lambda batch_df, _: state_table.upsert(batch_df, ["listing_id"]),
        state_table,
        output_mode="update",
    )


def stream_daily_ratings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `int_daily_ratings`. A late row updates its own date and the deltas on the listing's next rated date.

    The `rated_days` table indexes each listing's dates, so a batch reads only its own dates and the adjacent ones.
    """
    job = StreamJob(spark, "daily_ratings", data_dir, warehouse_dir, pace)
    ratings = job.table("result", "rating_date", "listing_id")
    index = job.table("rated_days", bucket_by="listing_id")
    key_cols = ["listing_id", "rating_date"]

    def collect_listing_dates(df: DataFrame, date_col: str) -> DataFrame:
        return df.groupBy("listing_id").agg(
            sort_array(collect_set(date_col)).alias("days")
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        if not index.exists():
            index.replace(
                collect_listing_dates(
                    ratings.replace(daily_ratings(stage_ratings(batch_df))).read(),
                    "rating_date",
                )
            )
            return
        incoming_df = materialize(batch_df)
        listings = collect_listing_dates(incoming_df, "dt").toDF("listing_id", "new")
        listings = listings.join(
            index.read(index.partitions_of(incoming_df)), "listing_id", "left"
        )
        listings = materialize(
            listings.withColumn(
                "days", expr("sort_array(array_union(ifnull(days, new), new))")
            )
        )
        listing_dates = listings.selectExpr(
            "*", "posexplode(days) AS (at, rating_date)"
        )
        is_changed = "arrays_overlap(new, array(rating_date, get(days, at - 1)))"
        required_keys = listing_dates.filter(
            f"{is_changed} OR array_contains(new, get(days, at + 1))"
        ).select(key_cols)

        existing_df = filter_by_keys(
            ratings.read(ratings.partitions_of(required_keys)), required_keys
        )
        existing_raw_df = existing_df.selectExpr(
            "listing_id",
            "rating_date AS dt",
            "cumulative_rating_count AS cnt_ratings",
            "cumulative_average_rating AS avg_rating",
        )
        updated_df = daily_ratings(
            stage_ratings(existing_raw_df.unionByName(incoming_df))
        )
        ratings.upsert(
            filter_by_keys(
                updated_df, listing_dates.filter(is_changed).select(key_cols)
            ).subtract(existing_df),
            key_cols,
        )
        index.upsert(listings.select("listing_id", "days"), ["listing_id"])

    return job.run(
        RULES["stg_ratings_agg"].candidates(job.source("ratings_agg")),
        process_batch,
        ratings,
    )


def stream_weather_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the most recently fetched reading per outlet and hour. Invalid responses go to `quarantine`.

    Each batch rewrites only the date partitions and outlet buckets that it has readings for.
    """
    job = StreamJob(spark, "weather_ingest", data_dir, warehouse_dir, pace)
    readings = job.table("result", "weather_date", "outlet_id")
    quarantine = job.table("quarantine", "batch")

    def upsert_readings(incoming_df: DataFrame) -> None:
        if readings.exists():
            partitions = readings.partitions_of(incoming_df)
            readings.rewrite(
                partitions,
                lambda existing_df: get_latest_readings(
                    existing_df.unionByName(incoming_df)
                ),
            )
        else:
            readings.replace(get_latest_readings(incoming_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        responses = materialize(batch_df)
        run_concurrently(
            spark,
            lambda: quarantine.put_partition(
                batch_id, weather_answers.filter_invalid_responses(responses)
            ),
            lambda: upsert_readings(
                weather_answers.explode_hourly_readings(responses).withColumn(
                    "weather_date", to_utc_date("ts")
                )
            ),
        )

    parsed_responses = weather_answers.drop_valid_payloads(
        weather_answers.parse_responses(job.source("weather_responses"))
    )
    return job.run(parsed_responses, process_batch, readings).select(
        *READING_KEY, *READING_DEDUP_ORDER
    )
