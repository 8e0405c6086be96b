"""Listing churn risk model.

Each week in which a listing had orders is an example, with features from that week and the previous one. The
label is true if the week after next had no orders, so training uses only weeks at least two before the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from platterhouse.learning.classifier import (
    base_rate,
    fit_logistic,
    log_odds_sql,
    sigmoid_sql,
    quality,
)
from platterhouse.learning.saved import SavedModel
from platterhouse.operators.rows import union_by_name
from platterhouse.periods import get_run_date
from platterhouse.plans.models import Models
from platterhouse.storage.scratch import materialize

WEEKS_AHEAD = 2

# Length of the end-of-week window, where a listing's decline shows up first.
CLOSING_DAYS = 3

# Features are 0 or null when there is no signal. Additive smoothing (+3) keeps small counts from looking like a decline.
FEATURES = {
    "quietness": "1 / (1 + orders)",
    "size": "ln(orders)",
    "idle_days": "idle_days",
    "weekly_decline": "greatest(ln((previous_orders + 3) / (orders + 3)), 0)",
    "closing_decline": "greatest(ln((previous_closing_orders + 3) / (closing_orders + 3)), 0)",
    "decline_in_week": "greatest(ln((orders - closing_orders + 3) / (closing_orders + 3)), 0)",
    "rank_loss": "log1p(best_rank) - log1p(previous_best_rank)",
    "rank_loss_in_week": "log1p(closing_best_rank) - log1p(best_rank)",
    "offline_share": "offline_share",
    "rating": "rating - 4",
}


def listing_churn_risk(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Score the risk that each listing with orders in the week ending on `cutoff` has none in the week after next.

    `churned` is the observed outcome. The `coefficients` and that week's `quality` metrics are saved under
    `models/listing_churn_risk`. `cutoff` defaults to the latest date whose outcome is known on the run date.
    """
    cutoff = cutoff or get_run_date() - timedelta(weeks=WEEKS_AHEAD)
    model = SavedModel(spark, warehouse_dir, "listing_churn_risk")
    weekly_features = materialize(
        build_weekly_features(Models.read(spark, data_dir), cutoff)
    )
    train_df = weekly_features.filter(f"week <= -{WEEKS_AHEAD}").withColumn(
        "weight", lit(1)
    )
    coefficients = fit_logistic(train_df, list(FEATURES), ridge=0.01)
    scored_df = weekly_features.filter("week = 0").selectExpr(
        "listing_id",
        "orders AS recent_orders",
        "label AS churned",
        f"{sigmoid_sql(log_odds_sql(coefficients))} AS risk",
    )
    model.save_figures("coefficients", coefficients)
    model.save_figures("quality", quality(scored_df, "churned", base_rate(train_df)))
    return scored_df


def build_weekly_features(models: Models, cutoff: date) -> DataFrame:
    """Return the `FEATURES`, `orders` and `label` for each listing and `week` with orders.

    Week 0 ends on `cutoff`. Later data is used only for the labels of weeks -1 and 0.
    """

    def value_at_week_offset(offset: int, column: str) -> Column:
        return F.max(column).over(
            Window.partitionBy("listing_id")
            .orderBy("week")
            .rangeBetween(offset, offset)
        )

    lag_columns = {
        f"previous_{name}": value_at_week_offset(-1, name)
        for name in ("orders", "closing_orders", "best_rank")
    }
    weekly_facts = _aggregate_weekly_facts(models, cutoff).withColumns(
        {**lag_columns, "label": value_at_week_offset(WEEKS_AHEAD, "orders").isNull()}
    )
    features = (f"{sql} AS {name}" for name, sql in FEATURES.items())
    return weekly_facts.filter("orders > 0 AND week <= 0").selectExpr(
        "listing_id", "week", "orders", "label", *features
    )


def _aggregate_weekly_facts(models: Models, cutoff: date) -> DataFrame:
    def with_week_columns(df: DataFrame, date_sql: str) -> DataFrame:
        days_before_cutoff = f"datediff(DATE '{cutoff}', {date_sql})"
        return df.selectExpr(
            "*",
            f"-floor({days_before_cutoff} / 7) AS week",
            f"pmod({days_before_cutoff}, 7) AS days_left",
        )

    group_keys = ["listing_id", "week"]
    is_closing_day = f"days_left < {CLOSING_DAYS}"
    order_events = with_week_columns(models.timed_orders, "order_date")
    distinct_orders = order_events.groupBy(*group_keys, "order_id").agg(
        F.min("days_left").alias("days_left")
    )
    orders = distinct_orders.groupBy(*group_keys).agg(
        count("*").alias("orders"),
        expr(f"count_if({is_closing_day}) AS closing_orders"),
        F.min("days_left").alias("idle_days"),
    )
    rank_snapshots = with_week_columns(
        models.stg_rank, "greatest(rank_date, date(snapshot_at))"
    ).filter("week <= 0")
    ranks = rank_snapshots.groupBy(*group_keys).agg(
        F.min("rank").alias("best_rank"),
        expr(f"min(rank) FILTER (WHERE {is_closing_day}) AS closing_best_rank"),
        expr("count_if(NOT is_online) / count(*) AS offline_share"),
    )
    rating_snapshots = with_week_columns(
        models.candidates("stg_ratings_agg"), "dt"
    ).filter("week <= 0")
    ratings = rating_snapshots.groupBy(*group_keys).agg(
        F.max("avg_rating").alias("rating")
    )

    # Repartition by listing so that this aggregation and the downstream windows share one shuffle.
    facts = union_by_name([orders, ranks, ratings]).repartition("listing_id")
    return facts.groupBy(*group_keys).agg(
        *(F.max(name).alias(name) for name in facts.columns if name not in group_keys)
    )
