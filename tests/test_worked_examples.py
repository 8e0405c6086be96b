"""Test the analytics and coverage queries on a small dataset against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from platterhouse.analytics import (
    demand_factors,
    history,
    orders,
    ranks,
    ratings,
    rollups,
)
from platterhouse.quality import audits
from platterhouse.weather import coverage
from tests.support import collect_sorted, write_tables

# The three report dates: SUN ends the week starting on WEEK_BEFORE; MON and NEXT_SUN start and end the next week.
WEEK_BEFORE = date(2024, 2, 26)
SUN = date(2024, 3, 3)
MON = date(2024, 3, 4)
NEXT_SUN = date(2024, 3, 10)

TABLES = {
    "platforms": [(1, "Delivery", "Alpha", "de"), (2, "Delivery", "Beta", "fr")],
    "orgs": [(1, "Owner", "2024-01-01")],
    "outlets": [
        (1, 1, "Corner", 48.0, 11.0, "2024-01-01"),
        (1, 1, " Corner", 48.0, 11.0, "2024-01-05"),
        (1, 1, "Bistro", 48.0, 11.0, "2024-02-01"),
    ],
    "listings": [
        (1, 1, 2, "2024-01-01"),
        (1, 1, 1, "2024-02-01"),
        (2, 1, 1, "2024-01-10"),
        (3, None, 2, "2024-01-10"),
    ],
    "listing_orders": [
        *[(1, 1, f"{SUN} 23:00:00", "completed")] * 2,
        (2, 2, f"{SUN} 23:30:00", " Completed"),
        *((3, 1, f"{MON} 00:00:00", status) for status in ("completed", "cancelled")),
        *(
            (order_id, 1, f"{NEXT_SUN} 12:00:00", "cancelled")
            for order_id in range(4, 9)
        ),
        (9, 1, "noon", "completed"),
    ],
    "orders_daily": [
        (str(MON), 1, 0, f"{MON} 12:00:00"),
        (str(MON), 1, 0, f"{MON} 18:00:00"),
        (str(MON), 1, 2, "2024-03-05"),
        (str(MON), 1, 1, "2024-03-05"),
        (str(MON), 2, 0, str(MON)),
    ],
    "rank_snapshots": [
        (1, str(SUN), f"{SUN} 23:00:00", False, 10),
        (1, str(MON), f"{MON} 00:00:00", True, 4),
        (2, str(SUN), f"{SUN} 23:00:00", True, 9),
        (2, str(MON), f"{SUN} 23:00:01", False, 3),
        (2, str(MON), f"{SUN} 23:00:01.9", False, 5),
    ],
    "ratings_agg": [(str(SUN), 1, 10, 4.0), (str(MON), 1, 12, 4.25)],
    "weather": [
        *[(1, datetime(2024, 3, 3, 23), 0.0, 50.0, 5.0)] * 2,
        (1, datetime(2024, 3, 4, 2), 30.0, 50.0, 10.0),
    ],
}

# Maps each query to the columns to select, a filter condition and the expected rows in sorted order.
EXPECTED = {
    orders.top_listings_per_platform: (
        "week_start place listing_id outlet_name completed_orders share",
        "true",
        [
            (WEEK_BEFORE, 1, 1, "Bistro", 1, 0.5),
            (WEEK_BEFORE, 2, 2, "Bistro", 1, 0.5),
            (MON, 1, 1, "Bistro", 1, 1),
        ],
    ),
    orders.listing_rolling_orders: (
        "listing_id order_date orders_7d orders_28d completion_rate_7d",
        "true",
        [
            (1, SUN, 1, 1, 1),
            (1, MON, 2, 2, 1),
            (1, NEXT_SUN, 6, 7, 1 / 6),
            (2, SUN, 1, 1, 1),
            (2, MON, 1, 1, 1),
        ],
    ),
    orders.outlet_platform_mix: (
        "outlet_id listings order_count concentration is_main",
        "true",
        [(1, 2, 9, 1, True)],
    ),
    orders.order_hour_profile: (
        "weekday hour_utc order_count cancelled_orders share",
        "true",
        [(1, 0, 1, 1, 1 / 8), (7, 12, 5, 5, 5 / 8), (7, 23, 2, 0, 2 / 8)],
    ),
    orders.order_anomalies: (
        "listing_id report_date median_orders direction",
        "true",
        [(1, NEXT_SUN, 1, "spike")],
    ),
    ranks.rank_daily_movers: (
        "direction place listing_id previous_rank best_rank",
        "true",
        [("up", 1, 1, 10, 4), ("up", 2, 2, 9, 3)],
    ),
    ranks.order_rank_asof: (
        "order_id rank is_online",
        "order_id NOT BETWEEN 4 AND 8",
        [
            (1, 10, False),
            (1, 10, False),
            (2, 5, False),
            (3, 4, True),
            (3, 4, True),
            (9, None, None),
        ],
    ),
    ranks.offline_episodes: (
        "listing_id ended_at snapshots seconds_offline orders_placed",
        "true",
        [(1, datetime(2024, 3, 4), 1, 3600, 1), (2, None, 2, None, 1)],
    ),
    ranks.listing_uptime: (
        "listing_id crawls outages seconds_online seconds_offline uptime",
        "true",
        [(1, 2, 1, 0, 3600, 0), (2, 3, 1, 1, 0.9, 1 / 1.9)],
    ),
    ratings.ratings_forward_fill: (
        "listing_id rating_count age_days rating_tier",
        "listing_id = 1 OR listing_id = 2 AND report_date = '2024-03-04'",
        [
            (1, 10, 0, "Medium"),
            (1, 12, 0, "High"),
            (1, 12, 6, "High"),
            (2, None, None, "Low"),
        ],
    ),
    ratings.rating_weekly_inflow: (
        "week_start new_ratings count_fell new_mean",
        "true",
        [(MON, 2, False, 5.5)],
    ),
    history.listing_history: (
        "listing_id version platform_id valid_to orders_placed",
        "true",
        [
            (1, 1, 2, datetime(2024, 2, 1), 0),
            (1, 2, 1, None, 7),
            (2, 1, 1, None, 1),
            (3, 1, 2, None, 0),
        ],
    ),
    history.outlet_history: (
        "version outlet_name valid_to",
        "true",
        [(1, "Corner", datetime(2024, 2, 1)), (2, "Bistro", None)],
    ),
    history.orders_daily_restatements: (
        "listing_id snapshots changes first_count final_count last_changed_at",
        "true",
        [(1, 3, 1, 0, 2, datetime(2024, 3, 5))],
    ),
    rollups.org_outlet_rollup: (
        "level org_id listings listing_days actual_orders completion_rate",
        "level != 'org'",
        [
            ("outlet", None, 1, 3, 0, None),
            ("outlet", 1, 2, 6, 8, 3 / 8),
            ("total", None, 3, 9, 8, 3 / 8),
        ],
    ),
    rollups.outlet_daily_reporting: (
        "report_date listings online_listings actual_orders best_rank avg_temperature",
        "true",
        [(SUN, 2, 1, 2, 9, 0), (MON, 2, 1, 1, 3, 30), (NEXT_SUN, 2, 0, 5, None, None)],
    ),
    rollups.platform_weekly_kpis: (
        "country_code active_listings completion_rate avg_rank order_change",
        "true",
        [
            ("DE", 1, 1 / 6, 4, 4),
            ("DE", 2, 1, 9.5, None),
            ("FR", 0, None, None, None),
            ("FR", 0, None, None, 0),
        ],
    ),
    rollups.report_tier_cube: (
        "order_volume_tier listing_days listings actual_orders",
        "rating_tier = 'All' AND temperature_category = 'All' AND wind_category = 'All'",
        [("All", 9, 3, 8), ("Low Volume", 4, 2, 8), ("No Orders", 5, 2, 0)],
    ),
    rollups.listing_cohort_retention: (
        "week_start listings active_listings actual_orders",
        "true",
        [
            (WEEK_BEFORE, 1, 1, 1),
            (WEEK_BEFORE, 2, 1, 1),
            (MON, 1, 1, 6),
            (MON, 2, 0, 0),
        ],
    ),
    demand_factors.hourly_orders_weather: (
        "weather_hour order_count",
        "true",
        [(2, 0), (23, 2)],
    ),
    demand_factors.weather_order_lift: (
        "temperature_category wind_category listing_days actual_orders lift cancellation_rate",
        "true",
        [("Cold", "Calm", 2, 2, 1, 0), ("Hot", "Moderate Wind", 2, 1, 1, 1)],
    ),
    demand_factors.demand_correlations: (
        "platform_id n_rows correlation",
        "factor IN ('avg_temperature', 'avg_humidity')",
        [(1, 4, None), (1, 4, -(3**-0.5)), (2, 0, None), (2, 0, None)],
    ),
    coverage.weather_gaps: (
        "gap_start missing_hours",
        "true",
        [
            (datetime(2024, 3, 3), 23),
            (datetime(2024, 3, 4), 2),
            (datetime(2024, 3, 4, 3), 165),
        ],
    ),
    coverage.weather_retry_plan: (
        "start_date end_date missing_hours",
        "true",
        [(str(SUN), str(NEXT_SUN), 190)],
    ),
    coverage.weather_interpolate: (
        "temperature gap_hours",
        "true",
        [(0, 0), (10, 2), (20, 2), (30, 0)],
    ),
    audits.order_conflicts: (
        "order_id messages day_differs outcome_differs",
        "true",
        [(3, 2, False, True)],
    ),
    audits.platform_feed_coverage: (
        "feed covered dropped",
        "platform_id = 1 AND feed IN ('orders_daily', 'ranks') AND report_date > '2024-03-03'",
        [
            ("orders_daily", 0, False),
            ("orders_daily", 2, False),
            ("ranks", 0, True),
            ("ranks", 2, False),
        ],
    ),
}


def round_floats(rows):
    return [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), **TABLES)

    def run_query(query, columns, condition, _):
        return collect_sorted(
            query(spark, data_dir).filter(condition), *columns.split()
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(run_query, query, *case)
            for query, case in EXPECTED.items()
        }


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(results, query):
    assert round_floats(results[query].result()) == round_floats(EXPECTED[query][2])


def test_weather_sensitivity_recovers_exact_regression_coefficients_from_ten_days(
    spark, tmp_path
):
    days = [(day, day % 3, day % 4) for day in range(10, 20)]
    order_rows = [
        (n, 1, f"2024-03-{day}", None)
        for day, temp, wind in days
        for n in range(1 + 2 * temp + wind)
    ]
    weather_rows = [
        (1, datetime(2024, 3, day), float(temp), None, float(wind))
        for day, temp, wind in days
    ]
    data_dir = write_tables(
        tmp_path,
        listings=TABLES["listings"],
        listing_orders=order_rows,
        weather=weather_rows,
    )
    assert round_floats(
        collect_sorted(demand_factors.outlet_weather_sensitivity(spark, data_dir))
    ) == [(1, 10, 1, 2, 1, 1)]
