"""Order cancellation risk model.

A logistic regression predicts cancellations from an order's context features: its time and the weather at its
outlet. Platform effects, then listing effects, adjust the log odds using smoothed historical cancellation rates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from platterhouse.functions.times import to_epoch_hour
from platterhouse.learning.classifier import (
    base_rate,
    fit_logistic,
    log_odds_sql,
    logit_sql,
    sigmoid_sql,
    quality,
)
from platterhouse.learning.saved import SavedModel
from platterhouse.operators.skew import skew_join
from platterhouse.periods import get_run_date
from platterhouse.plans.models import Models
from platterhouse.storage.scratch import materialize

# Regression features, bucketed so that the number of distinct combinations is bounded regardless of order
# volume. Missing or out-of-range weather is imputed as 0, which corresponds to 15 km/h and 15 degrees Celsius.
CONTEXT_FEATURES = {
    "wind": "IF(wind_speed_10m BETWEEN 0 AND 400, rint(wind_speed_10m / 5) - 3, NULL)",
    "warmth": "IF(temperature_2m BETWEEN -90 AND 60, rint(temperature_2m / 10 - 1.5), NULL)",
    "weather_unknown": "int(wind_speed_10m IS NULL)",
    "weekend": "int(weekday(order_date) >= 5)",
    "night": "int(pmod(hour, 24) < 6)",
    "evening": "int(pmod(hour, 24) >= 18)",
}

# Prior strength: the order count at which a group's observed and expected rates have equal weight.
PLATFORM_PRIOR_ORDERS = 500
LISTING_PRIOR_ORDERS = 40

_ORDER_COLUMNS = ("order_id", "listing_id", "placed_at")


def order_cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    holdout_start: date | None = None,
) -> DataFrame:
    """Train on finalized orders placed before `holdout_start` and score the cancellation risk of the rest.

    By default the last seven days are held out. The model and its holdout `quality` metrics are saved
    under `models/order_cancellation_risk`.
    """
    holdout_start = holdout_start or get_run_date() - timedelta(days=6)
    model = SavedModel(spark, warehouse_dir, "order_cancellation_risk")
    orders = materialize(get_finalized_orders(Models.read(spark, data_dir)))
    is_train = expr(f"placed_at < TIMESTAMP_NTZ '{holdout_start}'")
    train_base_rate = fit(orders.filter(is_train), model)
    scored_df = score(orders.filter(~is_train), model).select(
        *_ORDER_COLUMNS, "cancelled", "risk"
    )
    model.save_figures("quality", quality(scored_df, "cancelled", train_base_rate))
    return scored_df


def get_finalized_orders(models: Models) -> DataFrame:
    """Return deduplicated completed or cancelled orders with `cancelled`, `platform_id` and `CONTEXT_FEATURES`."""
    finalized_df = models.timed_orders.filter("status IN ('completed', 'cancelled')")
    orders = finalized_df.groupBy(*_ORDER_COLUMNS, "order_date").agg(
        expr("bool_or(status = 'cancelled') AS cancelled")
    )
    orders_with_listing = models.with_listing(
        orders, "outlet_id", "platform_id", hot_in=models["listing_orders"]
    )
    weather = models.stg_weather.groupBy(
        "outlet_id", to_epoch_hour("weather_timestamp").alias("hour")
    ).agg(*(F.max(name).alias(name) for name in ("wind_speed_10m", "temperature_2m")))
    orders_with_hour = orders_with_listing.withColumn(
        "hour", to_epoch_hour("placed_at")
    )
    order_outlets = models.with_listing(
        models["listing_orders"].select("listing_id"), "outlet_id"
    )
    orders_with_weather = skew_join(
        orders_with_hour, weather, ["outlet_id", "hour"], hot_in=order_outlets
    )
    features = (f"{sql} AS {name}" for name, sql in CONTEXT_FEATURES.items())
    return orders_with_weather.selectExpr(
        *_ORDER_COLUMNS, "cancelled", "platform_id", *features
    )


def fit(orders: DataFrame, model: SavedModel) -> float:
    """Fit the model on `get_finalized_orders` output and return the overall cancellation rate.

    The saved model consists of the `coefficients` and the `platforms` and `listings` effect tables.
    """
    by_features = orders.groupBy(*CONTEXT_FEATURES, col("cancelled").alias("label"))
    train_df = materialize(by_features.agg(count("*").alias("weight")))
    coefficients = fit_logistic(train_df, list(CONTEXT_FEATURES), ridge=1e-3)
    model.save_figures("coefficients", coefficients)

    # Sum predicted probabilities as integer millionths so that the result does not depend on row order.
    aggregations = {
        "orders": "count(*)",
        "cancellations": "count_if(cancelled)",
        "expected": f"sum(bigint(1e6 * {sigmoid_sql(log_odds_sql(coefficients))}))",
    }
    by_listing = orders.groupBy("platform_id", "listing_id")
    listing_stats = materialize(
        by_listing.agg(*(expr(sql).alias(name) for name, sql in aggregations.items()))
    )
    platform_stats = listing_stats.groupBy("platform_id").agg(
        *(F.sum(name).alias(name) for name in aggregations)
    )
    platform_effect = _log_odds_shift("0", PLATFORM_PRIOR_ORDERS).alias(
        "platform_effect"
    )
    platforms = model.save(
        "platforms", platform_stats.select("platform_id", platform_effect)
    )
    listing_effect = _log_odds_shift(
        "coalesce(platform_effect, 0)", LISTING_PRIOR_ORDERS
    ).alias("listing_effect")
    model.save(
        "listings",
        skew_join(listing_stats, platforms, ["platform_id"]).select(
            "listing_id", listing_effect
        ),
    )
    return base_rate(train_df)


def score(orders: DataFrame, model: SavedModel) -> DataFrame:
    """Add `risk` to `get_finalized_orders` output. Unseen platforms and listings get an effect of zero."""
    joined_df = skew_join(orders, model.load("platforms"), ["platform_id"])
    joined_df = skew_join(
        joined_df, model.load("listings"), ["listing_id"], hot_in=orders
    )
    context_log_odds = log_odds_sql(model.load_figures("coefficients"))
    risk = sigmoid_sql(
        f"{context_log_odds} + coalesce(platform_effect, 0) + coalesce(listing_effect, 0)"
    )
    return joined_df.selectExpr(*orders.columns, f"{risk} AS risk")


def _log_odds_shift(parent_effect: str, prior_orders: int) -> Column:
    """Return the log-odds shift from a group's expected rate, including `parent_effect`, to its smoothed observed rate."""
    prior_log_odds = (
        f"({logit_sql('(expected + 1) / (1e6 * orders + 2)')} + {parent_effect})"
    )
    posterior_log_odds = logit_sql(
        f"(cancellations + {prior_orders} * {sigmoid_sql(prior_log_odds)}) / (orders + {prior_orders})"
    )
    return expr(f"round({posterior_log_odds} - {prior_log_odds}, 6)")
