"""Demand level and trend per listing, using Holt's exponential smoothing."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    collect_list,
    inline,
    sort_array,
    struct,
)

from platterhouse.periods import filter_through_date
from platterhouse.plans.models import Models


def listing_demand_trend(
    spark: SparkSession,
    data_dir: str,
    through: date | None = None,
    level_gain: float = 0.3,
    trend_gain: float = 0.1,
) -> DataFrame:
    """Return the smoothed `demand_level` and `demand_trend` for each report row, without lookahead.

    `level_gain` (alpha) weights the latest observation, and `trend_gain` (beta) weights the latest change in level.
    """
    report = filter_through_date(
        Models.read(spark, data_dir).report("recount"), through
    )
    # A listing has one row per day, so the collected array is bounded by the number of calendar days.
    series = (
        report.repartition("listing_id")
        .groupBy("listing_id")
        .agg(
            sort_array(collect_list(struct("report_date", "actual_orders"))).alias(
                "days"
            )
        )
    )
    smoothed_df = series.withColumn(
        "smooth", _make_smoother(level_gain, trend_gain)("days.actual_orders")
    )
    daily_values = arrays_zip(
        "days.report_date",
        "days.actual_orders",
        "smooth.demand_level",
        "smooth.demand_trend",
    )
    return smoothed_df.select("listing_id", inline(daily_values))


def _make_smoother(level_gain: float, trend_gain: float) -> Callable:
    """Build an Arrow UDF for Holt's recurrence, which SQL cannot express, vectorized across all series in a batch."""

    def smooth(series: pa.Array) -> pa.Array:
        orders = series.flatten().to_numpy()
        lengths = series.value_lengths().to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        level = orders.astype(float)
        trend = np.zeros(len(orders))
        for step in range(1, lengths.max(initial=0)):
            idx = offsets[:-1][lengths > step] + step
            level[idx] = level_gain * orders[idx] + (1 - level_gain) * (
                level[idx - 1] + trend[idx - 1]
            )
            trend[idx] = (
                trend_gain * (level[idx] - level[idx - 1])
                + (1 - trend_gain) * trend[idx - 1]
            )
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values) for values in (level, trend)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["demand_level", "demand_trend"])

    return arrow_udf(smooth, "demand_level array<double>, demand_trend array<double>")
