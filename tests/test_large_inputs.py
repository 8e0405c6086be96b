"""Tests for the code paths that limit memory and disk usage at scale, exercised with small inputs."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from platterhouse.analytics import demand_factors, orders, rollups
from platterhouse.definitions import get_definition_sql
from platterhouse.jobs import check
from platterhouse.learning import baseline, segments, trend
from platterhouse.operators import skew
from platterhouse.plans.daily import hourly_weather_sql
from platterhouse.plans.models import Models
from platterhouse.quality import audits, findings, suite
from platterhouse.session import temporary_setting
from platterhouse.storage.tables import Table
from platterhouse.streaming import alerts
from platterhouse.streaming.orders import stream_orders_weather
from tests.support import (
    assert_tables_equal,
    bind_sample_dates,
    collect_sorted,
    run_sql,
    write_tables,
)

# Queries that sort or group order-level rows, mapped to their repartition keys.
BOUNDED_QUERIES = {
    alerts.stream_order_rushes: ["listing_id"],
    alerts.stream_cancellation_alerts: ["listing_id", "day"],
    audits.order_conflicts: ["order_id"],
    demand_factors.demand_correlations: ["listing_id", "order_date"],
    findings.all_checks: ["order_id"],
    rollups.listing_cohort_retention: ["listing_id", "order_date"],
    trend.listing_demand_trend: ["listing_id", "order_date"],
    segments.listing_segments: ["listing_id", "order_date"],
    orders.order_anomalies: ["listing_id", "order_date"],
    rollups.org_outlet_rollup: ["listing_id", "order_date"],
    demand_factors.outlet_weather_sensitivity: ["listing_id", "order_date"],
    rollups.report_tier_cube: ["listing_id", "order_date"],
    check.warehouse_test: ["listing_id", "order_date"],
    demand_factors.weather_order_lift: ["listing_id", "order_date"],
    baseline.demand_baseline_fit: ["listing_id", "order_date"],
}


@pytest.fixture(scope="module")
def cramped_spark(spark):
    """Return a session with thresholds low enough that small inputs span several partitions and have hot keys."""
    session = spark.newSession()
    session.conf.set(skew.TASK_BYTES_SETTING, 2_000)
    session.conf.set(skew.HOT_KEY_ROWS_SETTING, 2)
    return session


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_max_partition_size_stays_bounded_as_input_grows(cramped_spark, tmp_path):
    def get_max_partition_rows(num_rows):
        cramped_spark.range(0, num_rows, 1, 1).selectExpr(
            "xxhash64(id) AS key"
        ).write.parquet(f"{tmp_path}/{num_rows}")
        df = skew.repartition_by_size(
            cramped_spark.read.parquet(f"{tmp_path}/{num_rows}"), "key"
        )
        return max(
            collect_sorted(
                df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
                "count",
            )
        )[0]

    assert max(get_max_partition_rows(2_000), get_max_partition_rows(20_000)) < 400


@pytest.mark.parametrize("query", BOUNDED_QUERIES)
def test_repartitions_orders_by_size_without_changing_results(
    spark, cramped_spark, awkward_dir, tmp_path, written_plans, query
):
    bind_sample_dates(query)(cramped_spark, awkward_dir).write.parquet(
        path := str(tmp_path / "result")
    )
    key_pattern = "".join(rf"{name}#\w+, " for name in BOUNDED_QUERIES[query])
    assert re.search(
        rf"hashpartitioning\({key_pattern}\d+\), REPARTITION_BY_NUM",
        "".join(written_plans.values()),
    )
    assert_tables_equal(
        spark.read.parquet(path).toArrow(),
        bind_sample_dates(query)(spark, awkward_dir).toArrow(),
    )


def test_split_and_repartition_distributes_hot_key_and_preserves_null_keys(
    cramped_spark,
):
    df = cramped_spark.range(2_000).selectExpr(
        "CASE WHEN id < 1000 THEN 0 WHEN id < 1990 THEN id END AS key", "id"
    )
    regular_df, hot_df = skew.split_and_repartition(df, ["key"], ["id"])
    assert collect_sorted(regular_df.union(hot_df)) == collect_sorted(df)
    assert collect_sorted(hot_df.select("key").distinct()) == [(0,)]
    assert hot_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_sequential_ids_compress_to_under_one_byte_each(spark, tmp_path):
    Table(spark, f"{tmp_path}/ids").replace(spark.range(0, 100_000, 1, 1))
    assert sum(file.stat().st_size for file in tmp_path.glob("ids/*.parquet")) < 100_000


def test_publishes_staged_partitions_without_shuffle(spark, tmp_path, written_plans):
    table = Table(spark, f"{tmp_path}/days", "day").replace(
        spark.range(4).selectExpr("id", "id % 2 AS day")
    )
    table.rewrite({"day=0"}, lambda df: df.filter("id > 0"))
    assert "Exchange" not in written_plans[table.path]
    assert collect_sorted(table.read()) == [(1, 1), (2, 0), (3, 1)]


def test_orders_weather_join_uses_single_shuffle(
    cramped_spark, awkward_dir, written_plans
):
    joined_df = stream_orders_weather(cramped_spark, awkward_dir)
    [plan] = [
        plan for path, plan in written_plans.items() if path.endswith("result.parquet")
    ]
    assert plan.count("Exchange") == 1
    assert_tables_equal(
        joined_df.toArrow(),
        run_sql(get_definition_sql("stream_orders_weather"), awkward_dir),
    )


def test_hourly_weather_view_skips_partial_aggregation_before_shuffle(
    spark, awkward_dir, capsys
):
    hourly_df = spark.sql(
        hourly_weather_sql("{readings}"),
        readings=Models.read(spark, awkward_dir).stg_weather,
    )
    hourly_df.explain()
    [_, pre_shuffle_plan] = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert_tables_equal(
        hourly_df.toArrow(),
        run_sql(get_definition_sql("int_hourly_weather"), awkward_dir),
    )


@pytest.mark.parametrize("threshold", ["5k", "10m"])
def test_weather_join_does_not_broadcast_listing_days(
    spark, tmp_path, capsys, threshold
):
    data_dir = write_tables(
        tmp_path,
        listings=[(1, 1, 1, "2024-01-01")],
        listing_orders=[(1, 1, "2024-03-01", "completed")],
        weather=[
            (outlet, datetime(2024, 3, 1), outlet / 7, 50.0, outlet / 9)
            for outlet in range(5_000)
        ],
    )
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        lift = demand_factors.weather_order_lift(spark, data_dir)
        lift.explain()
        assert "BuildLeft" not in capsys.readouterr().out
        assert_tables_equal(
            lift.toArrow(), run_sql(get_definition_sql("weather_order_lift"), data_dir)
        )


def test_rank_aggregation_uses_single_shuffle_sized_by_input(
    cramped_spark, awkward_dir, capsys
):
    expected = run_sql(get_definition_sql("int_daily_rank"), awkward_dir)
    assert_tables_equal(
        Models.read(cramped_spark, awkward_dir).int_daily_rank.toArrow(), expected
    )
    with temporary_setting(cramped_spark, skew.HOT_KEY_ROWS_SETTING, "1000000"):
        ranks = Models.read(cramped_spark, awkward_dir).int_daily_rank
    ranks.explain()
    [shuffle] = re.findall("Exchange .*", capsys.readouterr().out)
    assert "REPARTITION_BY_NUM" in shuffle
    assert_tables_equal(ranks.toArrow(), expected)


def test_report_join_and_cube_are_repartitioned_by_size(
    cramped_spark, awkward_dir, capsys
):
    bytes_per_task = 4_000 // cramped_spark.sparkContext.defaultParallelism
    with temporary_setting(cramped_spark, skew.TASK_BYTES_SETTING, str(bytes_per_task)):
        cube = rollups.report_tier_cube(cramped_spark, awkward_dir)
    cube.explain()
    plan = capsys.readouterr().out
    assert re.search(
        r"hashpartitioning\(listing_id#\w+, report_date#\w+, \d+\), REPARTITION_BY_NUM",
        plan,
    )
    assert re.search(
        r"hashpartitioning\(listing_id#\w+, \d+\), REPARTITION_BY_NUM", plan
    )
    assert_tables_equal(
        cube.toArrow(), run_sql(get_definition_sql("report_tier_cube"), awkward_dir)
    )


def test_uniqueness_check_repartitions_before_aggregating(
    cramped_spark, tmp_path, capsys
):
    models = Models.read(cramped_spark, str(tmp_path))
    models.use(
        "days",
        cramped_spark.range(2_001).selectExpr(
            "nullif(id % 2000, 0) AS key", "id % 2 AS day"
        ),
    )
    duplicates_df = suite.unique_combination("days", "key", "day").find(models)
    duplicates_df.explain()
    [_, pre_shuffle_plan] = capsys.readouterr().out.split("Exchange")
    assert (
        "REPARTITION_BY_NUM" in pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan
    )
    assert collect_sorted(duplicates_df) == [(None, 0, 2)]
