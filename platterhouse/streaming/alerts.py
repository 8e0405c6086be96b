"""Alerts on the order stream: cancellation spikes and order rushes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, expr, lit, posexplode

from platterhouse.functions.times import to_utc_date, hour_start
from platterhouse.operators.rows import union_by_name, filter_by_keys
from platterhouse.operators.skew import (
    split_and_repartition,
    find_hot_keys,
    estimate_task_count,
)
from platterhouse.operators.timeline import sessionize
from platterhouse.session import shuffle_partitions
from platterhouse.storage.scratch import materialize
from platterhouse.streaming.ledger import IncrementalView
from platterhouse.streaming.orders import timed_order_stream
from platterhouse.streaming.runner import AVAILABLE_NOW, Pace, StreamJob

WINDOW_HOURS = 6
MIN_ALERT_ORDERS = 5

RUSH_GAP_MINUTES = 15
MIN_RUSH_ORDERS = 3

_LISTING_DAY_KEY = ("listing_id", "day")


def with_windows(orders: DataFrame) -> DataFrame:
    """Assign timestamped orders to sliding windows, returning one row per order and window start `day`.

    In the `windows` bitmask, bit n is the window starting at hour n of that day. This avoids one row per window.
    """
    lookback_hours = WINDOW_HOURS - 1
    order_days = orders.selectExpr(
        "*",
        f"explode(sequence(0, int(pmod(hour, 24) < {lookback_hours}))) AS days_back",
    )
    mask_expr = f"shiftright(shiftleft({2**WINDOW_HOURS - 1}L, pmod(hour, 24) + 24 * days_back), {lookback_hours}) AS windows"
    return order_days.selectExpr(
        "listing_id", "order_date - days_back AS day", "order_id", "status", mask_expr
    )


def cancellation_alerts(orders: DataFrame) -> DataFrame:
    """Return each listing's sliding windows with `MIN_ALERT_ORDERS` or more distinct orders, at least half cancelled.

    `orders` must be the output of `with_windows`.
    """
    flagged_orders = orders.selectExpr(
        *_LISTING_DAY_KEY, "order_id", "windows", "status = 'cancelled' AS cancelled"
    )
    return union_by_name(
        map(
            _find_cancellation_alerts,
            split_and_repartition(flagged_orders, _LISTING_DAY_KEY, ["order_id"]),
        )
    )


def _find_cancellation_alerts(orders: DataFrame) -> DataFrame:
    distinct_orders = orders.groupBy(*_LISTING_DAY_KEY, "order_id").agg(
        expr("bit_or(windows) AS placed_in"),
        expr("bit_or(IF(cancelled, windows, 0)) AS cancelled_in"),
    )

    def count_window_orders(start_hour: int) -> Column:
        placed_expr, cancelled_expr = (
            f"sum(bit_get({mask}, {start_hour}))"
            for mask in ("placed_in", "cancelled_in")
        )
        return expr(
            f"struct({placed_expr} AS order_count, {cancelled_expr} AS cancelled_orders)"
        )

    counts_df = distinct_orders.groupBy(*_LISTING_DAY_KEY).agg(
        array(*map(count_window_orders, range(24))).alias("counts")
    )
    windows = counts_df.select(
        *_LISTING_DAY_KEY, posexplode("counts").alias("hour", "count")
    ).select(
        *_LISTING_DAY_KEY,
        hour_start("unix_date(day) * 24 + hour").alias("window_start"),
        hour_start(f"unix_date(day) * 24 + hour + {WINDOW_HOURS}").alias("window_end"),
        "count.*",
    )
    return windows.filter(
        f"order_count >= {MIN_ALERT_ORDERS} AND 2 * cancelled_orders >= order_count"
    )


def stream_cancellation_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `cancellation_alerts` incrementally, retracting alerts that late orders invalidate."""
    job = StreamJob(spark, "cancellation_alerts", data_dir, warehouse_dir, pace)
    view = IncrementalView(job, cancellation_alerts, day="day", bucket_by="listing_id")
    return job.run(
        with_windows(timed_order_stream(job)),
        lambda batch_df, _: view.enter(batch_df),
        view.result,
    ).drop("day")


def order_runs(orders: DataFrame) -> DataFrame:
    """Sessionize each listing's orders and return the sessions that are rushes or cross midnight.

    Sessions that cross midnight are kept regardless of size, because later batches use them to decide which days to read.
    """
    aggregations = [
        F.max("placed_at").alias("ended_at"),
        count_distinct("order_id").alias("order_count"),
    ]
    order_events = orders.select("listing_id", "order_id", "placed_at")
    num_tasks = max(
        estimate_task_count(order_events), shuffle_partitions(orders.sparkSession)
    )
    hot_keys = find_hot_keys("listing_id", order_events, partitions=num_tasks)
    sessions = sessionize(
        order_events,
        "listing_id",
        "placed_at",
        RUSH_GAP_MINUTES,
        hot_keys,
        aggregations,
    )
    dated_sessions = sessions.withColumn("day", to_utc_date("started_at"))
    return dated_sessions.filter(
        f"order_count >= {MIN_RUSH_ORDERS} OR day != date(ended_at)"
    )


def stream_order_rushes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `order_runs` and return the sessions that are rushes. A late order may extend a session or merge two."""
    job = StreamJob(spark, "order_rushes", data_dir, warehouse_dir, pace)
    orders = timed_order_stream(job).selectExpr(
        "listing_id", "order_id", "placed_at", "order_date AS day"
    )
    view = _SessionStore(job, order_runs, day="day", bucket_by="listing_id")
    sessions = job.run(orders, lambda batch_df, _: view.enter(batch_df), view.result)
    return sessions.filter(f"order_count >= {MIN_RUSH_ORDERS}").drop("day")


class _SessionStore(IncrementalView):
    def revise(self, batch_df: DataFrame, affected_partitions: set[str]) -> None:
        """Recompute in full the sessions that overlap a listing day within the session gap of an incoming order."""
        gap = f"INTERVAL {RUSH_GAP_MINUTES} MINUTES"
        affected_days_expr = f"explode(array(date(placed_at - {gap}), date(placed_at + {gap}))) AS covered"
        affected_days = materialize(
            batch_df.selectExpr("listing_id", affected_days_expr).distinct()
        )

        def explode_session_days(sessions: DataFrame) -> DataFrame:
            return sessions.withColumn(
                "covered", expr("explode(sequence(day, date(ended_at)))")
            )

        def filter_affected(sessions: DataFrame) -> DataFrame:
            return materialize(
                filter_by_keys(explode_session_days(sessions), affected_days)
                .drop("covered")
                .distinct()
            )

        # Parquet statistics let the scan skip days whose sessions all ended before the cutoff.
        cutoff_date = batch_df.selectExpr("string(min(day) - 1)").first()[0]
        stale_df = filter_affected(
            self.result.read().filter(
                col("ended_at") >= lit(cutoff_date).cast("timestamp_ntz")
            )
        )
        required_keys = affected_days.union(
            explode_session_days(stale_df).select(affected_days.columns)
        ).toDF(*_LISTING_DAY_KEY)
        recomputed_df = filter_affected(
            self.compute(self.ledger.read(self.ledger.partitions_of(required_keys)))
        )
        self.result.replace_keys(
            stale_df.union(recomputed_df).select("listing_id", "started_at", "day"),
            recomputed_df,
        )
