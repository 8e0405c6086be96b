"""Tests that approximate aggregations stay within their documented error bounds."""

import pytest

from platterhouse.analytics import estimates
from platterhouse.definitions import get_definition_sql
from tests.support import collect_sorted, run_sql


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, sample_root):
    return (
        str(sample_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def exact_results_by_key(name, data_dir, key_length):
    rows = [
        tuple(row.values())
        for row in run_sql(get_definition_sql(name), data_dir).to_pylist()
    ]
    return {row[:key_length]: row[key_length:] for row in rows}


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = exact_results_by_key("exact_distinct_orders", data_dir, 3)
    for *key, n_rows, orders, listings in collect_sorted(
        estimates.approx_distinct_orders(spark, data_dir)
    ):
        exact_rows, *exact_counts = exact.pop(tuple(key))
        assert n_rows == exact_rows
        assert [orders, listings] == pytest.approx(exact_counts, rel=0.05, abs=2)
    assert not exact


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    exact = exact_results_by_key("ranks_per_platform_day", data_dir, 2)
    for platform, day, snapshot_count, *quantiles in collect_sorted(
        estimates.approx_rank_quantiles(spark, data_dir)
    ):
        [ranks] = exact.pop((platform, day))
        assert snapshot_count == len(ranks)
        assert quantiles == sorted(quantiles)
        for probability, value in zip(
            estimates.QUANTILES.values(), quantiles, strict=True
        ):
            assert value in ranks
            assert (
                sum(rank <= value for rank in ranks)
                >= (probability - 0.01) * snapshot_count
            )
            assert (
                sum(rank < value for rank in ranks)
                <= (probability + 0.01) * snapshot_count
            )
    assert not exact


def test_heavy_hitters_include_all_frequent_and_no_infrequent_listings(spark, data_dir):
    exact = exact_results_by_key("messages_per_listing_day", data_dir, 2)
    for day, listing, day_rows, approx_rows in collect_sorted(
        estimates.approx_heavy_listings(spark, data_dir)
    ):
        exact_day_rows, exact_rows = exact.pop((day, listing))
        assert day_rows == exact_day_rows
        assert exact_rows >= 0.008 * day_rows
        assert abs(approx_rows - exact_rows) <= max(0.002 * day_rows, 1)
    assert all(exact_rows < 0.01 * day_rows for day_rows, exact_rows in exact.values())
