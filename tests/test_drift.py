"""Tests for exact quantiles and for distribution drift between stored and incoming data."""

import math
import random
from collections import Counter

import pytest

from platterhouse.operators.quantiles import exact_quantiles
from platterhouse.operators.rows import create_small_df
from platterhouse.quality.drift import delivery_drift
from platterhouse.session import temporary_setting
from tests.support import write_tables


def test_quantiles_across_multiple_partitions_match_sorted_list(spark):
    rng = random.Random(3)
    values = sorted(
        [2**60 + rng.randrange(400) for _ in range(667)] + [2**60 + 7] * 333
    )
    counts_df = create_small_df(
        spark,
        [*Counter(values).items(), (None, 5000), (1, 0)],
        "value bigint, n bigint",
    )
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert exact_quantiles(counts_df, "value", "n", 7) == [
            values[math.ceil(k * 1000 / 7) - 1] for k in range(1, 7)
        ]
    assert exact_quantiles(counts_df.filter("value IS NULL"), "value", "n", 10) == []


def test_drift_matches_hand_computed_values(spark, tmp_path):
    lines_by_feed = {
        "orders": [
            "1,1,, Completed ",
            "2,1,,completed",
            "3,1,,lost",
            "4,1,,",
            "x,1,,rejected",
        ],
        "orders_daily": ["d,1,0,", "d,1,1,", "d,1,9,", "d,1,99,"],
        "rank": ["1,d,t,TRUE,4", "1,d,t,true,"],
    }
    data_dir = write_tables(
        tmp_path,
        csv_lines=[
            (len(feed), line_no, feed, line)
            for feed in lines_by_feed
            for line_no, line in enumerate(lines_by_feed[feed], 2)
        ],
        listing_orders=[(1, 1, None, "COMPLETED")] * 3 + [(2, 1, None, None)],
        orders_daily=[(None, 1, count, None) for count in range(1, 11)],
        rank_snapshots=[(1, None, None, False, None)],
        ratings_agg=[(None, 1, 3, 4.5)],
    )
    assert {
        column: tuple(metrics)
        for _, column, *metrics in delivery_drift(spark, data_dir).collect()
    } == {
        "status": (4, 4, 0.25),
        # The deciles are 1 to 9, and the delivery leaves seven of the ten bins empty.
        "cnt_orders": (10, 4, pytest.approx(0.7)),
        "is_online": (1, 2, 1.0),
        "rank_pos": (1, 2, 0.5),
        "cnt_ratings": (1, 0, None),
        "avg_rating": (1, 0, None),
    }
