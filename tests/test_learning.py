"""Tests for model quality on the holdout period and for data leakage from that period."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from platterhouse.definitions import get_definition_sql, build_standalone_sql
from platterhouse.learning.baseline import demand_baseline_fit, solve_day_factors
from platterhouse.learning.cancellations import order_cancellation_risk
from platterhouse.learning.churn import listing_churn_risk
from platterhouse.learning.forecast import order_forecast
from platterhouse.learning.saved import SavedModel
from platterhouse.learning.segments import FEATURES, listing_segments, with_segments
from platterhouse.learning.uplift import rank_uplift_estimate
from platterhouse.operators.rows import create_small_df
from platterhouse.sources.schemas import SCHEMAS
from tests.support import (
    assert_tables_equal,
    bind_sample_dates,
    collect_sorted,
    run_sql,
    write_tables,
)

# Maps each model to the SQL definition of its non-prediction output columns.
KNOWN_COLUMNS = {
    demand_baseline_fit: "order_cells",
    order_forecast: "forecast_days",
    order_cancellation_risk: "held_out_orders",
    listing_churn_risk: "churn_outcomes",
    listing_segments: "listing_traits",
    rank_uplift_estimate: "crawled_listings",
}


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def copy_with_overrides(data_dir, folder, **overrides):
    """Copy the tables in shuffled row order, replacing each overridden table with its query's result."""
    for table in SCHEMAS:
        rows = run_sql(
            build_standalone_sql(overrides.get(table, f"SELECT * FROM {table}")),
            data_dir,
        )
        pq.write_table(
            rows.take(np.random.default_rng(0).permutation(len(rows))),
            folder / f"{table}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def large_dir(sample_root):
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="module")
def warehouse_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def results(spark, strained_spark, large_dir, awkward_dir, empty_dir, warehouse_dir):
    """Fit all models concurrently on the large, edge-case and empty datasets and return a lookup function."""

    def fit(query, session, data_dir):
        warehouse_args = (
            [warehouse_dir]
            if data_dir == large_dir and query is not demand_baseline_fit
            else []
        )
        bound_query = (
            query if query is rank_uplift_estimate else bind_sample_dates(query)
        )
        return bound_query(session, data_dir, *warehouse_args).toArrow()

    inputs = {
        "large": (spark, large_dir),
        "awkward": (strained_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }
    with ThreadPoolExecutor(6) as pool:
        futures = {
            (query, name): pool.submit(fit, query, *inputs[name])
            for name in inputs
            for query in KNOWN_COLUMNS
        }
    return lambda query, tables="large": futures[query, tables].result()


@pytest.mark.parametrize("tables", ["large", "awkward", "empty"])
@pytest.mark.parametrize("query", KNOWN_COLUMNS)
def test_every_row_has_finite_prediction(request, results, query, tables):
    expected = run_sql(
        get_definition_sql(KNOWN_COLUMNS[query]),
        request.getfixturevalue(f"{tables}_dir"),
    )
    assert_tables_equal(results(query, tables).select(expected.column_names), expected)
    predictions = results(query, tables).drop_columns(expected.column_names).to_pandas()
    if query is rank_uplift_estimate:
        predictions = predictions.dropna(subset=["median_rank", "offline_share"])
    predictions = predictions.to_numpy(float)
    assert np.all(np.isfinite(predictions) & (predictions >= 0))


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_expected_orders_match_actual_totals_per_listing_and_per_day(results, tables):
    pdf = results(demand_baseline_fit, tables).to_pandas()
    for key in ("listing_id", "order_date"):
        totals = pdf.groupby(key)[["expected_orders", "actual_orders"]].sum()
        np.testing.assert_allclose(
            totals.expected_orders, totals.actual_orders, rtol=1e-5
        )
    log_expected = np.log(
        pdf.pivot(index="listing_id", columns="order_date", values="expected_orders")
    )
    assert log_expected.diff(axis=1).std().max() < 1e-9


@pytest.mark.parametrize("seed", range(5))
def test_day_factors_converge_for_sparsely_connected_days(seed):
    rng = np.random.default_rng(seed)
    orders = (np.eye(44, 45) + np.eye(44, 45, 1)) * rng.integers(1, 200, (44, 45))
    orders[20, 21] = 0
    observed = orders > 0

    def compute_day_totals(day_factors):
        return day_factors * (orders.sum(axis=1) / (observed @ day_factors) @ observed)

    np.testing.assert_allclose(
        compute_day_totals(solve_day_factors(compute_day_totals, orders.sum(axis=0))),
        orders.sum(axis=0),
        rtol=1e-5,
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, results, warehouse_dir):
    pdf = results(order_forecast).to_pandas()
    errors = {
        f"{name}_error": (pdf[name] - pdf.actual_orders).abs().mean()
        for name in ("forecast", "naive_orders")
    }
    assert errors["forecast_error"] < 0.85 * errors["naive_orders_error"]
    assert SavedModel(spark, warehouse_dir, "order_forecast").load_figures(
        "quality"
    ) == pytest.approx(errors)


def test_cancellation_risk_outperforms_constant_baseline(spark, results, warehouse_dir):
    pdf = results(order_cancellation_risk).to_pandas()
    metrics = SavedModel(spark, warehouse_dir, "order_cancellation_risk").load_figures(
        "quality"
    )
    assert metrics["auc"] == pytest.approx(
        area_under_curve(pdf.risk, pdf.cancelled), abs=1e-3
    )
    assert metrics["log_loss"] == pytest.approx(
        -np.log(pdf.risk.where(pdf.cancelled, 1 - pdf.risk)).mean()
    )
    assert metrics["auc"] > 0.6
    assert metrics["log_loss"] < metrics["constant_log_loss"]


def test_churn_risk_exceeds_auc_threshold(results):
    pdf = results(listing_churn_risk).to_pandas()
    assert area_under_curve(pdf.risk, pdf.churned) > 0.8


@pytest.mark.parametrize(
    ("query", "columns", "changes"),
    [
        (
            order_forecast,
            ["listing_id", "forecast_date", "forecast"],
            {
                "listing_orders": "SELECT * FROM listing_orders WHERE time_text(placed_at) < '2024-03-25'"
            },
        ),
        (
            order_cancellation_risk,
            ["order_id", "listing_id", "placed_at", "risk"],
            {"listing_orders": """
                    SELECT order_id, listing_id, placed_at::VARCHAR AS placed_at,
                        if(order_date >= '2024-03-25' AND status = 'cancelled', 'completed', status) AS status
                    FROM stg_orders"""},
        ),
        (
            listing_churn_risk,
            ["listing_id", "risk"],
            {
                "listing_orders": "SELECT * FROM listing_orders WHERE time_text(placed_at) < '2024-03-18'",
                "rank_snapshots": "SELECT * FROM rank_snapshots WHERE dt < '2024-03-18'",
                "ratings_agg": "SELECT * FROM ratings_agg WHERE dt < '2024-03-18'",
            },
        ),
        (listing_segments, ["listing_id", "segment"], {}),
    ],
)
def test_predictions_are_independent_of_holdout_data_and_row_order(
    spark, awkward_dir, results, tmp_path, query, columns, changes
):
    refit_df = bind_sample_dates(query)(
        spark, copy_with_overrides(awkward_dir, tmp_path, **changes)
    ).select(columns)
    assert_tables_equal(refit_df.toArrow(), results(query, "awkward").select(columns))


def test_segments_converge_to_compact_clusters(results):
    pdf = results(listing_segments).to_pandas()
    features = pdf[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == pdf.segment).mean() > 0.98
    assert distances[pdf.index, pdf.segment].sum() < 0.5 * (scaled**2).to_numpy().sum()


@pytest.mark.parametrize("different", [2, 5])
def test_rare_feature_vectors_form_separate_segments(spark, different):
    features = [(float(min(i, different - 1)), 0.5, 1.0, 4.0) for i in range(200)]
    listings = create_small_df(
        spark, features, ", ".join(f"{name} double" for name in FEATURES)
    )
    segments = (
        with_segments(listings, SavedModel(spark, None, "segments"), 5)
        .select("segment")
        .distinct()
    )
    assert collect_sorted(segments) == [(i,) for i in range(different)]


def test_uplift_recovers_known_effects_when_listing_size_confounds_rank(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    orders = []
    snapshots = []
    lost_orders = 0
    for listing in range(1, 41):
        for day in (date(2024, 3, 1) + timedelta(offset) for offset in range(30)):
            rank, online = int(listing * rng.uniform(3, 8)), rng.random(4) > 0.15
            demand = (20 + listing) * ((1 + rank) / (5 * listing)) ** -0.4
            lost_orders += demand * (1 - online.mean())
            snapshots += [
                (listing, str(day), f"{day} 0{hour}:00:00", bool(is_online), rank)
                for hour, is_online in enumerate(online)
            ]
            orders += [
                (order, listing, str(day), None)
                for order in range(rng.poisson(demand * online.mean()))
            ]
    listings = [(listing, 1, 1, "2024-01-01") for listing in range(1, 41)]
    data_dir = write_tables(
        tmp_path, listings=listings, listing_orders=orders, rank_snapshots=snapshots
    )

    uplift = rank_uplift_estimate(spark, data_dir, str(tmp_path)).toPandas()
    effects = SavedModel(spark, str(tmp_path), "rank_uplift_estimate").load_figures(
        "effects"
    )
    assert effects["log_rank"] == pytest.approx(-0.4, abs=0.06)
    assert abs(effects["log_rank"] + 0.4) < 3 * effects["log_rank_error"] < 0.1
    assert uplift.extra_from_uptime.sum() == pytest.approx(lost_orders, rel=0.1)
    assert (uplift.extra_from_rank > 0).all()


def test_uplift_includes_all_listings_future_dates_and_large_ranks(spark, tmp_path):
    day = "2031-05-01"
    snapshots = [
        (1, day, day, True, 12_000),
        (2, day, day, False, 9999),
        (3, day, day, None, 5),
    ]
    listings = [(listing, 1, 1, "2031-01-01") for listing in (1, 2, 3, 4)]
    uplift = rank_uplift_estimate(
        spark, write_tables(tmp_path, listings=listings, rank_snapshots=snapshots)
    )
    assert collect_sorted(
        uplift,
        "listing_id",
        "observed_days",
        "median_rank",
        "offline_share",
        "extra_orders",
    ) == [
        (1, 1, 12_000, 0, 0),
        (2, 1, None, 1, 0),
        (3, 1, 5, None, 0),
        (4, 0, None, None, None),
    ]


def test_saved_scaling_and_centroids_reproduce_segments(spark, results, warehouse_dir):
    pdf = results(listing_segments).to_pandas()
    model = SavedModel(spark, warehouse_dir, "listing_segments")
    scaling = model.load("scaling").toPandas().set_index("trait")
    scaled = ((pdf[list(FEATURES)] - scaling["mean"]) / scaling["spread"])[
        list(FEATURES)
    ].to_numpy()
    centroids = np.array(collect_sorted(model.load("centres")))[:, 1:]
    assert (
        ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == pdf.segment
    ).all()
