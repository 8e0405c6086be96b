"""Declare data quality checks on raw tables and models, and run a suite of them as a single query."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, isnull, lit

from platterhouse.operators.rows import create_small_df, union_by_name
from platterhouse.operators.skew import repartition_by_size
from platterhouse.plans.models import DAILY_MODELS, Models
from platterhouse.plans.staging import RULES
from platterhouse.quality import checks
from platterhouse.session import run_concurrently

CHECK_KEY = ("target", "check_name", "column_name")

# Maps the source labels reported by `no_future_dates` to their daily models.
_DAILY_SOURCES = {
    "orders": "int_daily_orders",
    "ratings": "int_daily_ratings",
    "ranks": "int_daily_rank",
    "weather": "int_daily_weather",
}


@dataclass(frozen=True)
class Check:
    """A data quality check on `target`, a raw table or model.

    Define either `fails`, a row-level failure predicate, or `find`, a query that returns the failing rows.
    `weight` is a SQL expression for the number of failures each returned row represents. `suspects` optionally
    narrows the scan to the only rows that can match the predicate. `shares` lists the models that other
    checks also read, which are materialized once up front.
    """

    target: str
    name: str
    column: str
    fails: Callable[[], Column] | None = None
    find: Callable[[Models], DataFrame] | None = None
    weight: str = "1"
    suspects: Callable[[Models], DataFrame] | None = None
    shares: tuple[str, ...] = ()

    @property
    def key(self) -> tuple[str, str, str]:
        return self.target, self.name, self.column


def not_null(target: str, *columns: str) -> list[Check]:
    return [
        Check(target, "not_null", name, fails=lambda name=name: isnull(name))
        for name in columns
    ]


def accepted_range(
    target: str, column: str, low: float | None, high: float | None = None
) -> Check:
    return Check(
        target,
        "accepted_range",
        column,
        fails=lambda: checks.is_out_of_range(column, low, high),
    )


def unique(target: str, column: str) -> Check:
    return Check(
        target,
        "unique",
        column,
        find=lambda models: checks.unique(models[target], column),
    )


def unique_combination(target: str, *columns: str) -> Check:
    def find_failures(models: Models) -> DataFrame:
        # Declared keys rarely have duplicates, so map-side aggregation would only hold entire splits in memory.
        return checks.unique_combination(
            repartition_by_size(models[target].select(*columns), *columns), columns
        )

    return Check(target, "unique_combination", ",".join(columns), find=find_failures)


def relationships(target: str, column: str, parent: str) -> Check:
    def find_failures(models: Models) -> DataFrame:
        return checks.relationships(models[target], column, models[parent], column)

    return Check(
        target, "relationships", column, find=find_failures, weight="n_records"
    )


def accepted_values(target: str, column: str, values: Sequence[str]) -> Check:
    def find_failures(models: Models) -> DataFrame:
        return checks.accepted_values(models[target], column, values)

    return Check(target, "accepted_values", column, find=find_failures)


def valid_coordinates(target: str) -> Check:
    def find_failures(models: Models) -> DataFrame:
        return checks.valid_coordinates(models[target])

    return Check(target, "valid_coordinates", "outlet_id", find=find_failures)


def no_future_dates(as_of: date) -> Check:
    def find_failures(models: Models) -> DataFrame:
        date_dfs = {
            source: models[model].select(DAILY_MODELS[model][0])
            for source, model in _DAILY_SOURCES.items()
        }
        return checks.no_future_dates(date_dfs, as_of)

    return Check("daily_models", "no_future_dates", "date_value", find=find_failures)


def get_shared_models(suite: Sequence[Check]) -> list[str]:
    """Return the models to materialize up front: deduplicated targets and models shared between checks."""
    deduplicated_targets = [
        check.target
        for check in suite
        if check.target in RULES and RULES[check.target].key
    ]
    return list(
        dict.fromkeys(
            [
                *deduplicated_targets,
                *(model for check in suite for model in check.shares),
            ]
        )
    )


def find_failing_rows(models: Models, suite: Sequence[Check]) -> DataFrame:
    """Return each `failing_row` as JSON, with its check key and the number of `failures` it represents.

    Row-level checks on the same target share a single scan, and no model is computed twice.
    """
    models.store(*get_shared_models(suite))

    def format_failures(
        df: DataFrame, index_sql: str, columns: Sequence[str], weight: str = "1"
    ) -> DataFrame:
        json_sql = (
            f"to_json(struct({', '.join(columns)}), map('ignoreNullFields', 'false'))"
        )
        return df.selectExpr(
            f"{index_sql} AS number",
            f"{json_sql} AS failing_row",
            f"bigint({weight}) AS failures",
        )

    def run_row_checks(target: str) -> DataFrame:
        row_checks = {
            index: check
            for index, check in enumerate(suite)
            if check.fails and check.target == target
        }
        conditions = {index: check.fails() for index, check in row_checks.items()}
        [prefilter, *other_prefilters] = {
            check.suspects for check in row_checks.values()
        }
        df = prefilter(models) if prefilter and not other_prefilters else models[target]
        return format_failures(
            checks.find_condition_failures(df, conditions, "_number"),
            "_number",
            df.columns,
        )

    def run_query_check(index: int) -> DataFrame:
        result_df = suite[index].find(models)
        return format_failures(
            result_df, str(index), result_df.columns, suite[index].weight
        )

    row_jobs = [
        partial(run_row_checks, target)
        for target in dict.fromkeys(check.target for check in suite if check.fails)
    ]
    query_jobs = [
        partial(run_query_check, index)
        for index, check in enumerate(suite)
        if check.find
    ]
    failures_df = union_by_name(run_concurrently(models.spark, *row_jobs, *query_jobs))
    # Safe to broadcast: the lookup has one row per declared check, regardless of data volume.
    return failures_df.join(broadcast(_checks_to_df(models, suite)), "number").select(
        *CHECK_KEY, "failing_row", "failures"
    )


def count_failures(
    models: Models, suite: Sequence[Check], failures_df: DataFrame | None = None
) -> DataFrame:
    """Count `failures` per check, including checks with none. Pass `failures_df` to reuse stored failing rows."""
    failures_df = (
        find_failing_rows(models, suite) if failures_df is None else failures_df
    )
    zero_counts_df = _checks_to_df(models, suite).withColumn("failures", lit(0))
    return (
        union_by_name([failures_df, zero_counts_df])
        .groupBy(*CHECK_KEY)
        .agg(F.sum("failures").alias("failures"))
    )


def summarise_results(results_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the output of `count_failures` by `group_cols`, or overall if none are given."""
    totals_df = results_df.groupBy(*group_cols).agg(
        count("*").alias("checks_run"),
        expr("count_if(failures > 0) AS checks_failed"),
        F.sum("failures").alias("failures"),
    )
    return totals_df.withColumn("passed", expr("checks_failed = 0"))


def _checks_to_df(models: Models, suite: Sequence[Check]) -> DataFrame:
    rows = [(index, *check.key) for index, check in enumerate(suite)]
    return create_small_df(
        models.spark,
        rows,
        "number int, target string, check_name string, column_name string",
    )
