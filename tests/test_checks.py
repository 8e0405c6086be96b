"""Tests for each type of data quality check, with a failing and a passing case."""

from datetime import date

import pytest

from platterhouse.operators.rows import create_small_df
from platterhouse.quality import checks, declared
from tests.support import collect_sorted


@pytest.fixture
def rows(spark):
    values = [
        (1, "a", 0.0),
        (1, "b", 5.0),
        (2, None, 5.5),
        (None, "a", None),
        (None, "a", -1.0),
    ]
    return create_small_df(spark, values, "id bigint, kind string, score double")


def test_not_null_reports_a_row_once_per_column(rows):
    assert collect_sorted(checks.not_null(rows, "id", "score"), "failed_column") == [
        ("id",),
        ("id",),
        ("score",),
    ]
    assert checks.not_null(rows.dropna(), "id", "score").isEmpty()


def test_unique_ignores_nulls(rows):
    assert collect_sorted(checks.unique(rows, "id")) == [(1, 2)]
    assert checks.unique(rows, "score").isEmpty()


def test_unique_combination_treats_null_as_a_value(rows):
    assert collect_sorted(checks.unique_combination(rows, ["id", "kind"])) == [
        (None, "a", 2)
    ]
    assert checks.unique_combination(rows, ["id", "score"]).isEmpty()


def test_relationships_counts_orphaned_rows(rows):
    assert collect_sorted(
        checks.relationships(rows, "id", rows.filter("id = 2"), "id")
    ) == [(1, 2)]
    assert checks.relationships(rows, "id", rows, "id").isEmpty()


def test_accepted_values_ignores_nulls(rows):
    assert collect_sorted(checks.accepted_values(rows, "kind", ["b"])) == [("a", 3)]
    assert checks.accepted_values(rows, "kind", ["a", "b"]).isEmpty()


@pytest.mark.parametrize(
    ("options", "failing"),
    [
        ({"low": 0, "high": 5}, [-1.0, 5.5]),
        ({"low": 0, "high": 5, "inclusive": False}, [-1.0, 0.0, 5.0, 5.5]),
        ({"high": 5}, [5.5]),
        ({"low": 0, "where": "id IS NOT NULL"}, []),
    ],
)
def test_accepted_range(rows, options, failing):
    assert [
        score
        for (score,) in collect_sorted(
            checks.accepted_range(rows, "score", **options), "score"
        )
    ] == failing


def test_no_future_dates_accepts_run_date(spark):
    dates_by_table = {
        "orders": create_small_df(
            spark, [(date(2024, 3, 1),), (date(2024, 3, 2),)], "day date"
        )
    }
    assert collect_sorted(checks.no_future_dates(dates_by_table, date(2024, 3, 1))) == [
        (date(2024, 3, 2), "orders")
    ]
    assert checks.no_future_dates(dates_by_table, date(2024, 3, 2)).isEmpty()


def test_valid_coordinates_rejects_null_and_accepts_placeholder(spark):
    outlets = [
        (1, 0.0, 0.0),
        (2, None, 5.0),
        (2, None, 5.0),
        (3, 90.0, -180.1),
        (4, -90.0, 180.0),
    ]
    report_df = create_small_df(
        spark,
        outlets,
        "outlet_id bigint, outlet_latitude double, outlet_longitude double",
    )
    assert collect_sorted(checks.valid_coordinates(report_df), "outlet_id") == [
        (2,),
        (3,),
    ]


def test_seventy_distinct_checks_are_declared():
    layers = declared.checks_by_layer(date(2024, 3, 31))
    assert [len({check.key for check in layer}) for layer in layers.values()] == [
        20,
        29,
        21,
    ]
