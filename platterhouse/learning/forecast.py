"""Seven-day order forecast: each listing's smoothed level times a weekday seasonality factor.

The level is an exponentially weighted mean of the listing's daily orders since its first order.
The half-life is selected by backtesting on the last observed week.

Days are indexed as offsets from the first forecast day, so the weekday is the offset modulo 7.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, lit, posexplode

from platterhouse.learning.saved import SavedModel
from platterhouse.periods import get_run_date
from platterhouse.plans import daily
from platterhouse.plans.models import Models
from platterhouse.storage.scratch import materialize

HALF_LIVES = (2, 4, 8, 16)
WEEKDAY_OFFSETS = range(7)

# The median minimizes absolute error, and for count data it lies roughly this far below the mean.
MEDIAN_SHIFT = 1 / 6


def order_forecast(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Forecast each listing's orders for seven days from `first_day` (default: the run date), using earlier days.

    The result includes `actual_orders` and a seasonal naive baseline, `naive_orders`, from a week earlier. The
    `parameters`, `levels` and mean absolute errors (`quality`) are saved under `models/order_forecast`.
    """
    first_day = first_day or get_run_date()
    model = SavedModel(spark, warehouse_dir, "order_forecast")
    counts = daily.count_orders(
        Models.read(spark, data_dir).timed_orders, daily.LISTING_DAY_KEY, total="orders"
    )
    daily_orders = materialize(
        counts.selectExpr(
            "listing_id", f"datediff(order_date, DATE '{first_day}') AS day", "orders"
        )
    )

    train_df = daily_orders.filter("day < 0")
    weekday_factors = _compute_weekday_factors(train_df)
    half_life = _select_half_life(train_df, weekday_factors)
    model.save_figures(
        "parameters",
        {
            "half_life": half_life,
            **{f"strength_{day}": weekday_factors[day] for day in WEEKDAY_OFFSETS},
        },
    )
    levels = model.save(
        "levels",
        train_df.groupBy("listing_id").agg(
            _smoothed_level(0, half_life, weekday_factors).alias("level")
        ),
    )

    weekly_series = daily_orders.groupBy("listing_id").agg(
        _daily_orders_for_week(0).alias("actual"),
        _daily_orders_for_week(-7).alias("naive"),
    )
    forecast = _explode_weekdays(
        levels.join(weekly_series, "listing_id"), weekday_factors
    ).selectExpr(
        "listing_id",
        f"DATE '{first_day}' + day AS forecast_date",
        "actual[day] AS actual_orders",
        "naive[day] AS naive_orders",
        f"{_forecast_sql('level')} AS forecast",
    )
    mae_exprs = (
        f"avg(abs({prediction_col} - actual_orders)) AS {prediction_col}_error"
        for prediction_col in ("forecast", "naive_orders")
    )
    model.save_figures("quality", forecast.selectExpr(*mae_exprs).first().asDict())
    return forecast


def _compute_weekday_factors(train_df: DataFrame) -> list[float]:
    """Return each weekday's orders relative to the mean, weighting days by listing count to dampen outlier dates."""
    totals = train_df.groupBy("day").agg(
        F.sum("orders").alias("orders"), count("*").alias("listings")
    )
    weekdays = totals.groupBy(expr("pmod(day, 7)")).agg(
        expr("sum(double(orders) * listings) / sum(listings)")
    )
    weekday_means = dict(sorted(weekdays.collect()))
    mean = sum(weekday_means.values()) / len(weekday_means) if weekday_means else 1
    return [
        max(round(weekday_means.get(day, mean) / mean, 6), 1e-6)
        for day in WEEKDAY_OFFSETS
    ]


def _select_half_life(train_df: DataFrame, weekday_factors: Sequence[float]) -> int:
    levels = {
        f"level_{half_life}": _smoothed_level(-7, half_life, weekday_factors)
        for half_life in HALF_LIVES
    }
    listings = train_df.groupBy("listing_id").agg(
        _daily_orders_for_week(-7).alias("actual"),
        *(level.alias(name) for name, level in levels.items()),
    )
    mae_exprs = (
        f"coalesce(round(avg(abs({_forecast_sql(name)} - actual[day])), 6), 0)"
        for name in levels
    )
    return min(
        zip(
            _explode_weekdays(listings, weekday_factors).selectExpr(*mae_exprs).first(),
            HALF_LIVES,
            strict=True,
        )
    )[1]


def _smoothed_level(
    origin: int, half_life: int, weekday_factors: Sequence[float]
) -> Column:
    """Build an aggregate for a listing's level from days before `origin` (a multiple of 7), or null if it has none.

    Days without orders have no row, so the weights of all days are summed as a geometric series per weekday.
    """
    decay = 0.5 ** (1 / half_life)

    def weekday_weight_sql(weekday: int) -> str:
        occurrences = f"({origin + weekday} - min(day)) div 7"
        return f"{decay ** (6 - weekday) / (1 - decay**7)}D * (1 - pow({decay**7}D, {occurrences}))"

    weighted_orders = (
        f"sum(orders * pow({decay}D, {origin - 1} - day)) FILTER (WHERE day < {origin})"
    )
    exposure = " + ".join(
        f"{weekday_factors[weekday]}D * {weekday_weight_sql(weekday)}"
        for weekday in WEEKDAY_OFFSETS
    )
    return expr(f"round(try_divide({weighted_orders}, {exposure}), 6)")


def _daily_orders_for_week(start_day: int) -> Column:
    """Aggregate a listing's orders into an array of seven daily counts beginning at `start_day`."""
    return array(
        *(
            expr(f"sum(IF(day = {start_day + day}, orders, 0))")
            for day in WEEKDAY_OFFSETS
        )
    )


def _explode_weekdays(
    listings: DataFrame, weekday_factors: Sequence[float]
) -> DataFrame:
    return listings.select(
        "*", posexplode(lit(list(weekday_factors))).alias("day", "strength")
    )


def _forecast_sql(level_col: str) -> str:
    return f"greatest({level_col} * strength - {MEDIAN_SHIFT}D, 0)"
