"""Checks on raw and staged orders. This is the largest table, so all checks share two aggregates of it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from platterhouse.functions.text import normalize_status
from platterhouse.plans.models import Models
from platterhouse.plans.staging import stage_orders
from platterhouse.quality.suite import Check, not_null

_ORDER_COUNT_MODELS = ("order_tallies",)


def ids_not_null(target: str) -> list[Check]:
    def get_candidate_rows(models: Models) -> DataFrame:
        dropped_counts = models.order_tallies.filter("dropped IS NOT NULL")
        dropped_df = dropped_counts.withColumn(
            "copy", expr("explode(sequence(1, n_records))")
        ).select("dropped.*")
        return stage_orders(dropped_df) if target == "stg_orders" else dropped_df

    return [
        replace(check, suspects=get_candidate_rows, shares=_ORDER_COUNT_MODELS)
        for check in not_null(target, "order_id", "listing_id")
    ]


def unique_ids(target: str) -> Check:
    def find_failures(models: Models) -> DataFrame:
        return models.repeated_order_ids.selectExpr(
            "order_id", f"{target} AS n_records"
        ).filter("n_records > 1")

    return Check(
        target, "unique", "order_id", find=find_failures, shares=("repeated_order_ids",)
    )


def listings_exist() -> Check:
    def find_failures(models: Models) -> DataFrame:
        return _count_staged_orders_by("listing_id", models).join(
            models.stg_listing, "listing_id", "left_anti"
        )

    return Check(
        "stg_orders",
        "relationships",
        "listing_id",
        find=find_failures,
        weight="n_records",
        shares=_ORDER_COUNT_MODELS,
    )


def accepted_statuses(values: Sequence[str]) -> Check:
    def find_failures(models: Models) -> DataFrame:
        return _count_staged_orders_by("status", models).filter(
            ~col("status").isin(*values)
        )

    return Check(
        "stg_orders",
        "accepted_values",
        "status",
        find=find_failures,
        shares=_ORDER_COUNT_MODELS,
    )


def _count_staged_orders_by(column: str, models: Models) -> DataFrame:
    staged_counts = models.order_tallies.filter("dropped IS NULL").withColumn(
        "status", normalize_status("status")
    )
    return staged_counts.groupBy(column).agg(F.sum("n_records").alias("n_records"))
