"""Multiplicative demand baseline: expected orders are a listing factor times a day factor.

The factors are fitted so that expected and actual order totals match for every listing and every day.
Listing factors follow directly from day factors, so only the day factors are solved for. There is one per
calendar day regardless of data volume; each iteration sends them to the executors and collects daily totals.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, collect_list, lit, struct

from platterhouse.operators.rows import create_small_df
from platterhouse.plans import daily
from platterhouse.plans.models import Models
from platterhouse.storage.scratch import materialize

# Convergence tolerance for the relative difference between a day's expected and actual orders.
TOLERANCE = 1e-6
MAX_STEPS = 1_000

# Number of previous iterations used to extrapolate, and the maximum change this may make to a log day factor.
HISTORY_SIZE = 30
MAX_EXTRAPOLATION = 2.0


def demand_baseline_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `expected_orders` and `demand_index` (actual / expected) for each listing and day with orders."""
    counts = daily.count_orders(
        Models.read(spark, data_dir).timed_orders, daily.LISTING_DAY_KEY
    )
    return with_expected_orders(
        materialize(counts.select(*daily.LISTING_DAY_KEY, "actual_orders"))
    )


def with_expected_orders(daily_orders: DataFrame) -> DataFrame:
    """Fit the baseline to a materialized DataFrame of `order_date`, `listing_id` and positive `actual_orders`."""
    totals = dict(
        sorted(daily_orders.groupBy("order_date").sum("actual_orders").collect())
    )
    calendar = create_small_df(
        daily_orders.sparkSession, enumerate(totals), "place int, order_date date"
    )
    by_listing = (
        daily_orders.join(broadcast(calendar), "order_date")
        .repartition("listing_id")
        .groupBy("listing_id")
    )
    days = collect_list(struct("place", "order_date", "actual_orders"))
    listings = materialize(
        by_listing.agg(F.sum("actual_orders").alias("total"), days.alias("days"))
    )

    def compute_expected_orders(day_factors: np.ndarray) -> DataFrame:
        factors_col = lit(day_factors)
        listing_factor = col("total") / aggregate(
            "days.place", lit(0.0), lambda acc, day_index: acc + factors_col[day_index]
        )
        listing_days = listings.withColumn("size", listing_factor).selectExpr(
            "listing_id", "size", "inline(days)"
        )
        return listing_days.withColumn(
            "expected_orders", col("size") * factors_col[col("place")]
        )

    def compute_daily_totals(day_factors: np.ndarray) -> np.ndarray:
        expected_totals = (
            compute_expected_orders(day_factors).groupBy("place").sum("expected_orders")
        )
        return np.array([total for _, total in sorted(expected_totals.collect())])

    fitted_df = compute_expected_orders(
        solve_day_factors(compute_daily_totals, np.fromiter(totals.values(), float))
    )
    return fitted_df.selectExpr(
        *daily_orders.columns,
        "expected_orders",
        "actual_orders / expected_orders AS demand_index",
    )


def solve_day_factors(
    compute_daily_totals: Callable[[np.ndarray], np.ndarray], actual_totals: np.ndarray
) -> np.ndarray:
    """Solve for the day factors at which `compute_daily_totals` matches `actual_totals`.

    A fixed-point update scales each factor by actual / expected. This converges slowly when days share few
    listings, so updates are extrapolated from recent iterations (Anderson acceleration). If an extrapolation
    sharply increases the residual, the solver falls back to the fixed-point update.
    """
    log_factors = np.zeros(len(actual_totals))
    residuals: list[np.ndarray] = []
    iterates: list[np.ndarray] = []
    for _ in range(MAX_STEPS):
        residual = np.log(actual_totals / compute_daily_totals(np.exp(log_factors)))
        if np.all(np.abs(residual) < TOLERANCE):
            return np.exp(log_factors)
        if len(residuals) > 1 and np.linalg.norm(residual) > 4 * np.linalg.norm(
            residuals[-1]
        ):
            log_factors = iterates[-1]
            residuals = []
            iterates = []
            continue
        residuals = [*residuals[-HISTORY_SIZE:], residual]
        iterates = [*iterates[-HISTORY_SIZE:], log_factors + residual]
        mixing_weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residual)[0]
        extrapolation = -mixing_weights @ np.diff(iterates, axis=0)
        log_factors = iterates[-1] + extrapolation / max(
            1, np.abs(extrapolation).max() / MAX_EXTRAPOLATION
        )
    raise ArithmeticError(f"The day strengths did not settle in {MAX_STEPS} steps")
