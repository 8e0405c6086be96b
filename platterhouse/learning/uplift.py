"""Estimate each listing's order uplift from a better search rank or less downtime.

A cross-sectional comparison would confound rank with everything else that makes a listing popular, so this
uses a fixed-effects regression pooled over all listings. Daily orders are regressed on rank, downtime,
weather and overall demand, each demeaned within the listing.
The estimate is observational: if orders also improve rank on the same day, it overstates the effect.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, collect_list, count, expr, sort_array

from platterhouse.learning.saved import SavedModel
from platterhouse.periods import filter_through_date
from platterhouse.plans import daily
from platterhouse.plans.models import Models
from platterhouse.storage.scratch import materialize

# This exact value is a sentinel, not a real search position.
PLACEHOLDER_RANK = 9999

# Regressors for a listing's daily orders. Missing values are imputed with the listing's mean.
DRIVERS = {
    "log_rank": "log1p(min_daily_rank)",
    "offline": "try_divide(offline_snapshot_count, online_snapshot_count + offline_snapshot_count)",
    "demand": "demand",
    "temperature": "avg_temperature",
    "wind": "avg_wind_speed",
}

# A listing's target rank is this quantile of its best daily ranks.
TARGET_SHARE = 0.25

# Regression weights saturate at about this many daily orders, above which non-sampling noise dominates.
SATURATING_ORDERS = 25


def rank_uplift_estimate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Estimate the extra orders each listing would have received on its crawled days under two scenarios.

    `extra_from_rank` assumes the best daily rank was never worse than `target_rank`, and
    `extra_from_uptime` assumes the listing was never offline. `extra_orders` is their sum, and its
    `standard_error` is propagated from the fitted `effects`, which are saved under
    `models/rank_uplift_estimate`. All days are used unless `through` sets an inclusive end date.

    Every listing is returned. Each estimate is null if no crawl has the rank or online status it requires.
    """
    models = Models.read(spark, data_dir)
    listing_stats = materialize(
        _aggregate_by_listing(_get_crawled_days(models, through))
    )
    effects = _fit_pooled_effects(listing_stats)
    SavedModel(spark, warehouse_dir, "rank_uplift_estimate").save_figures(
        "effects", effects
    )
    error_terms_sql = (
        f"coalesce(rank_shortfall, 0) * {effects['log_rank_error']}D, "
        f"coalesce(offline_share, 0) * {effects['offline_error']}D"
    )
    all_listings = models.stg_listing.select("listing_id").join(
        listing_stats, "listing_id", "left"
    )
    return all_listings.selectExpr(
        "listing_id",
        "coalesce(observed_days, 0) AS observed_days",
        "actual_orders",
        "median_rank",
        "target_rank",
        "offline_share",
        f"actual_orders * rank_shortfall * {max(0.0, -effects['log_rank'])}D AS extra_from_rank",
        f"actual_orders * offline_share * {max(0.0, -effects['offline'])}D AS extra_from_uptime",
        "coalesce(extra_from_rank + extra_from_uptime, extra_from_rank, extra_from_uptime) AS extra_orders",
        f"IF(extra_orders IS NULL, NULL, actual_orders * hypot({error_terms_sql})) AS standard_error",
    )


def _get_crawled_days(models: Models, through: date | None) -> DataFrame:
    """Return the report rows that have a matching crawl, with a column for each of the `DRIVERS`."""
    models.store("recounted_orders", "int_daily_weather")
    cleaned_ranks = models.stg_rank.withColumn(
        "rank", expr(f"nullif(rank, {PLACEHOLDER_RANK})")
    )
    daily_ranks = daily.daily_rank(cleaned_ranks).withColumnRenamed(
        "rank_date", "report_date"
    )
    # One row per calendar day, so it is small enough to broadcast.
    demand = models.recounted_orders.groupBy(
        F.col("order_date").alias("report_date")
    ).agg(expr("avg(ln(actual_orders)) AS demand"))
    report = filter_through_date(models.report("weather", "recount"), through)
    days = report.join(daily_ranks, ["listing_id", "report_date"]).join(
        broadcast(demand), "report_date", "left"
    )
    listing_mean_sql = "avg({}) OVER (PARTITION BY listing_id)".format
    driver_exprs = (
        f"coalesce({sql}, {listing_mean_sql(sql)}, 0) AS {name}"
        for name, sql in DRIVERS.items()
    )
    observed_exprs = (
        "actual_orders",
        "min_daily_rank",
        f"{DRIVERS['offline']} AS seen_offline",
    )
    return days.selectExpr("listing_id", *observed_exprs, *driver_exprs)


def _aggregate_by_listing(crawled_days: DataFrame) -> DataFrame:
    """Aggregate per listing. `equations` holds its normal equation terms: one row of [X'WX | X'Wy] per driver."""

    def build_equation_sql(driver: str) -> str:
        weight = f"count(*) / (1 + avg(actual_orders) / {SATURATING_ORDERS})"
        terms = [
            f"avg(actual_orders) * covar_pop({', '.join(sorted([driver, other]))})"
            for other in DRIVERS
        ]
        terms.append(f"covar_pop({driver}, actual_orders)")
        return f"array({', '.join(f'{weight} * {term}' for term in terms)})"

    listing_stats = crawled_days.groupBy("listing_id").agg(
        count("*").alias("observed_days"),
        F.sum("actual_orders").alias("actual_orders"),
        avg("seen_offline").alias("offline_share"),
        sort_array(collect_list("min_daily_rank")).alias("ranks"),
        expr(f"array({', '.join(map(build_equation_sql, DRIVERS))}) AS equations"),
    )
    rank_stats = listing_stats.selectExpr(
        "*",
        "get(ranks, int(0.5 * size(ranks))) AS median_rank",
        f"get(ranks, int({TARGET_SHARE} * size(ranks))) AS target_rank",
    )
    shortfall_sql = "aggregate(ranks, 0D, (total, rank) -> total + greatest(log1p(rank) - log1p(target_rank), 0))"
    return rank_stats.withColumn(
        "rank_shortfall", expr(f"try_divide({shortfall_sql}, size(ranks))")
    ).drop("ranks")


def _fit_pooled_effects(listing_stats: DataFrame) -> dict[str, float]:
    """Fit the relative change in orders per unit of each driver. A driver that never varies gets 0.

    Standard errors are returned as `<driver>_error` and clustered by listing, since a listing's days are correlated.
    """
    num_drivers = len(DRIVERS)

    def sum_matrices(entry_sql: Callable[[int, int], str], num_cols: int) -> np.ndarray:
        sum_exprs = (
            f"coalesce(sum({entry_sql(row, col)}), 0)"
            for row in range(num_drivers)
            for col in range(num_cols)
        )
        return np.reshape(
            listing_stats.selectExpr(*sum_exprs).first(), (num_drivers, num_cols)
        )

    equations = sum_matrices("equations[{}][{}]".format, num_drivers + 1)
    inverse = np.linalg.pinv(equations[:, :num_drivers], rcond=1e-12)
    effects = inverse @ equations[:, num_drivers]

    def build_score_sql(row: int) -> str:
        return " + ".join(
            f"equations[{row}][{col}] * {coef}D"
            for col, coef in enumerate([*effects, -1])
        )

    score_cov = sum_matrices(
        lambda row, col: f"({build_score_sql(row)}) * ({build_score_sql(col)})",
        num_drivers,
    )
    std_errors = np.sqrt(np.abs(np.diag(inverse @ score_cov @ inverse)))
    names = [*DRIVERS, *(f"{driver}_error" for driver in DRIVERS)]
    return {
        name: round(float(value), 6)
        for name, value in zip(names, [*effects, *std_errors], strict=True)
    }
