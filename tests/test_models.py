"""Tests for the staging rules and daily report against hand-computed expected results."""

from datetime import date, datetime

import pytest

from platterhouse.plans.models import LAYERS, Models
from platterhouse.storage.tables import LOADED_AT
from tests.support import collect_sorted, write_tables

FIRST = date(2024, 3, 1)
SECOND = date(2024, 3, 2)
FIFTH = date(2024, 3, 5)

ROWS = {
    "platforms": [(1, " Delivery", "Alpha\t", " de ")],
    "orgs": [
        (1, "Old", "2023-01-01"),
        (1, " New ", "2023-06-01"),
        (1, "Undated", None),
    ],
    "outlets": [
        (10, 1, "Corner", 0.0, 0.0, "2023-01-01"),
        (10, 1, "Broken", 95.0, 0.0, "2023-09-01"),
        (11, 1, "Nowhere", None, None, "2023-01-01"),
    ],
    "listings": [
        (100, 11, 1, "2023-01-01"),
        (100, 10, 1, "2023-01-01T02:00:00+02:00"),
        (101, 11, 7, "2024-03-02 23:59:59"),
        (102, 10, 1, "soon"),
    ],
    "listing_orders": [
        (1, 100, "2024-03-01 10:00:00", "completed"),
        (1, 100, "2024-03-01 10:00:00", " CANCELLED"),
        (2, 100, "2024-03-02T00:30:00+01:00", "Completed"),
        (3, 100, "2024-03-01", "pending"),
        (4, 100, "yesterday", "completed"),
        (None, 100, "2024-03-09 10:00:00", "completed"),
    ],
    "orders_daily": [
        ("2024-03-02", 100, 9, "2024-03-02 12:00:00"),
        ("2024-03-02", 100, -1, "2024-03-03"),
    ],
    "rank_snapshots": [
        (100, "2024-03-01", "2024-03-01 06:00:00", False, 4),
        (100, "2024-03-01", "2024-03-01 06:00:00", True, 9),
        (100, "2024-03-01", "2024-03-01 12:00:00", True, 7),
        (100, "2024-03-02", "2024-03-02 06:00:00", None, 0),
    ],
    "ratings_agg": [
        ("2024-03-01", 100, 10, 4.5),
        ("2024-03-05", 100, 8, 4.0),
        ("2024-03-05", 100, 20, 5.5),
    ],
    "weather": [(10, datetime(2024, 3, 1, 5), 8.0, 50.0, 30.0)] * 2
    + [(10, datetime(2024, 3, 1, 6), 14.0, None, None)],
}


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    built_models = Models.read(
        spark, write_tables(tmp_path_factory.mktemp("by_hand"), **ROWS)
    )
    built_models.store("daily_reporting")
    return built_models


def first_listing_report_rows(models, *columns):
    return collect_sorted(
        models.daily_reporting.filter("listing_id = 100"), "report_date", *columns
    )


def test_deduplication_keeps_latest_snapshot_with_nulls_last(models):
    assert collect_sorted(models.stg_org, "org_name", "created_at") == [
        ("New", datetime(2023, 6, 1))
    ]


def test_filters_invalid_outlets_before_deduplication(models):
    assert collect_sorted(models.stg_outlet, "outlet_id", "outlet_name") == [
        (10, "Corner")
    ]


def test_equivalent_timestamps_tie_in_deduplication(models):
    assert collect_sorted(models.stg_listing, "listing_id", "outlet_id") == [
        (100, 10),
        (101, 11),
        (102, 10),
    ]


def test_staging_models_include_load_timestamp(models):
    assert all(models[model].columns[-1] == LOADED_AT for model in LAYERS["staging"])


def test_order_with_malformed_timestamp_uses_fallback_date(models):
    counts = collect_sorted(
        models.int_daily_orders, "order_date", "aggregated_orders", "actual_orders"
    )
    assert counts == [(date(1970, 1, 1), 0, 1), (FIRST, 0, 3), (SECOND, -1, 0)]


def test_report_includes_observed_dates_since_listing_creation(models):
    keys = collect_sorted(models.daily_reporting, "listing_id", "report_date")
    assert keys == [
        (100, FIRST),
        (100, SECOND),
        (100, FIFTH),
        (101, SECOND),
        (101, FIFTH),
    ]


def test_outlet_without_coordinates_has_null_org_columns(models):
    dimensions_df = models.daily_reporting.select(
        "outlet_id", "org_id", "org_name", "platform_id", "country_code"
    ).distinct()
    assert collect_sorted(dimensions_df) == [
        (10, 1, "New", 1, "DE"),
        (11, None, None, 7, None),
    ]


def test_order_with_conflicting_statuses_counts_under_both(models):
    order_metrics = first_listing_report_rows(
        models, "completed_orders", "cancelled_orders", "completion_rate"
    )
    assert order_metrics == [
        (FIRST, 2, 1, 0.6667),
        (SECOND, 0, 0, None),
        (FIFTH, 0, 0, None),
    ]


def test_ratings_are_not_forward_filled_but_deltas_span_gaps(models):
    ratings = first_listing_report_rows(
        models, "daily_new_ratings", "daily_rating_delta", "rating_tier"
    )
    assert ratings == [
        (FIRST, 10, None, "High"),
        (SECOND, 0, None, "Low"),
        (FIFTH, -2, -0.5, "Medium"),
    ]


def test_best_rank_per_timestamp_determines_online_status(models):
    ranks = first_listing_report_rows(
        models, "avg_daily_rank", "was_online", "online_percentage"
    )
    assert ranks == [
        (FIRST, 5.5, True, 0.5),
        (SECOND, 0.0, False, 0.0),
        (FIFTH, None, None, None),
    ]


def test_duplicate_weather_reading_is_counted_twice(models):
    weather = first_listing_report_rows(
        models, "avg_temperature", "weather_reading_count", "wind_category"
    )
    assert weather[:2] == [
        (FIRST, 10.0, 3, "Strong Wind"),
        (SECOND, None, None, "No Data"),
    ]


def test_rejects_unknown_report_subject(models):
    with pytest.raises(ValueError, match="reviews"):
        models.report("reviews")
