"""Test the physical plan properties that queries need to scale to large tables."""

import re
from datetime import date

import pytest
from platterhouse.learning.cancellations import get_finalized_orders
from platterhouse.plans import models, queries
from platterhouse.plans.models import Models
from platterhouse.quality import declared, findings, suite
from platterhouse.session import temporary_setting
from platterhouse.storage.scratch import materialize
from platterhouse.weather import coverage, planning
from tests.support import write_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_report_requires_no_broadcast_or_cross_join(
    strained_spark, awkward_dir, plan_of
):
    plan = plan_of(Models.read(strained_spark, awkward_dir).daily_reporting)
    assert not re.search("Broadcast|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "query",
    [queries.listing_dates, planning.weather_request_plan, coverage.weather_gaps],
)
def test_calendar_expansion_avoids_cross_join(spark, awkward_dir, plan_of, query):
    assert not re.search("NestedLoop|Cartesian", plan_of(query(spark, awkward_dir)))


def test_stg_rank_deduplicates_before_shuffle_and_pushes_down_filters(
    spark, awkward_dir, plan_of
):
    plan = plan_of(queries.stg_rank(spark, awkward_dir))
    assert "row_number(), 1, Partial" in plan
    assert "GreaterThanOrEqual(rank_pos,0)" in plan


def test_stg_orders_avoids_shuffle(spark, awkward_dir, plan_of):
    assert "Exchange" not in plan_of(queries.stg_orders(spark, awkward_dir))


def test_quality_check_prunes_unused_columns(spark, awkward_dir, plan_of):
    assert "placed_at" not in plan_of(findings.unknown_statuses(spark, awkward_dir))


def test_future_dates_check_pushes_down_date_filters(spark, awkward_dir, plan_of):
    plan = plan_of(findings.future_dates(spark, awkward_dir, date(2024, 3, 31)))
    assert "GreaterThanOrEqual(placed_at,2024-03-30)" in plan
    assert "GreaterThanOrEqual(dt,2024-03-31)" in plan


def test_fallback_date_filter_parses_each_timestamp_once(spark, awkward_dir, plan_of):
    assert plan_of(Models.read(spark, awkward_dir).timed_orders).count("RLIKE") == 1


def test_weather_join_spreads_hot_outlet_hour_across_partitions(
    strained_spark, tmp_path
):
    orders = [
        (order_id, 1, "2024-03-01 10:00:00", "completed") for order_id in range(300)
    ]
    listings = [
        (listing_id, listing_id, 1, "2024-01-01") for listing_id in range(1, 30)
    ]
    tables = Models.read(
        strained_spark, write_tables(tmp_path, listings=listings, listing_orders=orders)
    )
    with temporary_setting(strained_spark, "spark.sql.adaptive.enabled", "false"):
        assert (
            get_finalized_orders(tables)
            .selectExpr("spark_partition_id()", "wind")
            .distinct()
            .count()
            > 1
        )


def test_quality_checks_scan_orders_twice_and_deduplicate_each_model_once(
    spark, awkward_dir, plan_of, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        models, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )
    failures_df = suite.count_failures(
        Models.read(spark, awkward_dir),
        declared.SOURCE_CHECKS + declared.STAGING_CHECKS,
    )
    with temporary_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plans = "".join(map(plan_of, [*materialized_dfs, failures_df]))
    assert plans.count("/listing_orders.parquet") == 2
    assert plans.count("row_number(), 1, Final") == 5
