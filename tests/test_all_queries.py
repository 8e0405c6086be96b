"""Tests that every query with an exact result matches its SQL definition on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from platterhouse.analytics import (
    demand_factors,
    history,
    orders,
    ranks,
    ratings,
    rollups,
)
from platterhouse.definitions import get_definition_sql
from platterhouse.geo import groups
from platterhouse.jobs import backfill, build, check, load, upsert
from platterhouse.learning import trend
from platterhouse.plans import queries as models
from platterhouse.quality import audits, drift, findings
from platterhouse.streaming import alerts, feeds
from platterhouse.streaming import orders as order_streams
from platterhouse.weather import coverage, planning, readings
from tests.support import assert_tables_equal, bind_sample_dates, run_sql

QUERIES = [
    models.stg_listing,
    models.stg_outlet,
    models.stg_org,
    models.stg_platform,
    models.stg_orders,
    models.stg_orders_daily,
    models.stg_rank,
    models.stg_ratings_agg,
    models.stg_weather,
    models.int_daily_orders,
    models.int_daily_rank,
    models.int_daily_ratings,
    models.int_daily_weather,
    models.int_hourly_weather,
    models.listing_dates,
    models.date_spine,
    load.raw_csv_load,
    load.csv_outlet_import,
    backfill.weather_backfill,
    build.daily_reporting,
    build.warehouse_build,
    check.warehouse_test,
    upsert.outlet_upsert,
    upsert.weather_upsert,
    order_streams.stream_orders_clean,
    order_streams.stream_daily_orders,
    order_streams.stream_platform_hourly_orders,
    order_streams.stream_orders_weather,
    feeds.stream_daily_ratings,
    feeds.stream_weather_ingest,
    feeds.stream_listing_state,
    alerts.stream_cancellation_alerts,
    alerts.stream_order_rushes,
    groups.outlet_trade_areas,
    groups.outlet_duplicate_groups,
    planning.data_date_range,
    planning.outlets_geocoded,
    planning.weather_request_plan,
    readings.weather_flatten,
    readings.weather_response_audit,
    coverage.weather_gaps,
    coverage.weather_retry_plan,
    coverage.weather_interpolate,
    findings.source_checks,
    findings.staging_checks,
    findings.report_checks,
    findings.all_checks,
    findings.orders_without_ids,
    findings.repeated_ids,
    findings.missing_parents,
    findings.unknown_statuses,
    findings.values_out_of_range,
    findings.repeated_keys,
    findings.future_dates,
    findings.unlocated_outlets,
    findings.time_text_profile,
    audits.staging_row_audit,
    audits.orders_missing_from_report,
    audits.order_count_reconciliation,
    audits.order_conflicts,
    audits.platform_feed_coverage,
    drift.delivery_drift,
    history.orders_daily_restatements,
    history.outlet_history,
    history.listing_history,
    rollups.org_outlet_rollup,
    rollups.outlet_daily_reporting,
    rollups.platform_weekly_kpis,
    rollups.report_tier_cube,
    rollups.listing_cohort_retention,
    orders.top_listings_per_platform,
    orders.listing_rolling_orders,
    orders.outlet_platform_mix,
    orders.order_hour_profile,
    orders.order_anomalies,
    ranks.rank_daily_movers,
    ranks.order_rank_asof,
    ranks.offline_episodes,
    ranks.listing_uptime,
    ratings.ratings_forward_fill,
    ratings.rating_weekly_inflow,
    demand_factors.hourly_orders_weather,
    demand_factors.weather_order_lift,
    demand_factors.demand_correlations,
    demand_factors.outlet_weather_sensitivity,
    trend.listing_demand_trend,
]

# Streaming queries that incrementally maintain a batch model share its SQL definition.
SHARED_DEFINITIONS = {
    "stream_daily_orders": "int_daily_orders",
    "stream_daily_ratings": "int_daily_ratings",
}

# Maps each dataset to the Spark session fixture used to read it.
SESSION_FIXTURES = {"sample": "spark", "awkward": "strained_spark", "empty": "spark"}

# raw_csv_load raises on empty input, which is tested separately.
CASES = [
    (query, dataset)
    for dataset in SESSION_FIXTURES
    for query in QUERIES
    if (query, dataset) != (load.raw_csv_load, "empty")
]


@pytest.fixture(scope="module")
def comparisons(request):
    """Run all selected cases concurrently, since a single query on small tables leaves most cores idle."""

    def compare(query, spark, data_dir):
        """Assert that the query matches its SQL definition and return the number of rows compared."""
        expected = run_sql(
            get_definition_sql(SHARED_DEFINITIONS.get(query.__name__, query.__name__)),
            data_dir,
        )
        assert_tables_equal(
            bind_sample_dates(query)(spark, data_dir).toArrow(), expected
        )
        return expected.num_rows

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (query, dataset): pool.submit(
            compare,
            query,
            *map(
                request.getfixturevalue, (SESSION_FIXTURES[dataset], f"{dataset}_dir")
            ),
        )
        for query, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0].__name__}-{case[1]}"
)
def test_query_matches_sql_definition(comparisons, case):
    rows_compared = comparisons[case].result()
    assert rows_compared > 0 or case[1] != "sample"
