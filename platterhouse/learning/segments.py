"""Listing segmentation using k-means on order volume, cancellations, rank and rating.

Several k-means++ runs share each scan of the listings. Sampling uses hashes of the points instead of random
numbers, so it is independent of partitioning and row order. Only cluster-level results are collected.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    when,
)

from platterhouse.functions.measures import has_variance
from platterhouse.learning.saved import SavedModel
from platterhouse.operators.rows import create_small_df
from platterhouse.plans.models import Models
from platterhouse.storage.scratch import materialize

# Each feature is an aggregate over a listing's report rows, and is null if the listing has no data for it.
FEATURES = {
    "log_orders": "log1p(avg(actual_orders))",
    "cancel_share": "try_divide(sum(cancelled_orders), sum(actual_orders))",
    "log_rank": "log1p(avg(avg_daily_rank))",
    "rating": "max_by(cumulative_average_rating, report_date) FILTER (WHERE cumulative_average_rating IS NOT NULL)",
}

NUM_RUNS = 8

# A run has converged once an iteration reassigns at most this fraction of the listings. A run that has not
# converged after `MAX_ITERATIONS` is accepted only if it is within `MAX_REASSIGNMENT_RATE`.
CONVERGED_REASSIGNMENT_RATE = 0.01
MAX_REASSIGNMENT_RATE = 0.05
MAX_ITERATIONS = 100

Centroids = list[list[float]]


def listing_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    segments: int = 5,
) -> DataFrame:
    """Return the `FEATURES` and `segment` of each listing that has an order, a rank and a rating in the report.

    The `scaling` statistics and standardized centroids (`centres`) are saved under `models/listing_segments`.
    """
    report = Models.read(spark, data_dir).report("recount", "ratings", "rank")
    features = report.groupBy("listing_id").agg(
        *(expr(sql).alias(name) for name, sql in FEATURES.items())
    )
    return with_segments(
        materialize(features.dropna()),
        SavedModel(spark, warehouse_dir, "listing_segments"),
        segments,
    )


def with_segments(listings: DataFrame, model: SavedModel, segments: int) -> DataFrame:
    """Cluster a materialized DataFrame on its `FEATURES` and add a zero-based `segment` column."""
    spark = listings.sparkSession
    scaling = _compute_scaling_stats(listings)
    model.save(
        "scaling",
        create_small_df(spark, scaling, "trait string, mean double, spread double"),
    )
    # Round to remove floating-point noise caused by summation order.
    scaled_features = (
        F.round((col(feature) - mean) / stddev, 6) for feature, mean, stddev in scaling
    )
    points = listings.withColumn("point", array(*scaled_features))

    centroids = _fit_centroids(points.select("point"), segments)
    centroid_rows = [
        (segment_id, *centroid) for segment_id, centroid in enumerate(centroids)
    ]
    model.save(
        "centres",
        create_small_df(
            spark,
            centroid_rows,
            ", ".join(["segment bigint", *map("{} double".format, FEATURES)]),
        ),
    )
    return _explode_runs(points, [centroids]).select(
        *listings.columns, _nearest_centroid([centroids])["segment"].alias("segment")
    )


def _compute_scaling_stats(listings: DataFrame) -> list[tuple[str, float, float]]:
    """Return (name, mean, stddev) for each feature, using a stddev of 1 for constant features."""
    moments = listings.select(
        *(
            array(avg(name), when(has_variance(name), stddev_pop(name)))
            for name in FEATURES
        )
    )
    return [
        (name, mean or 0.0, stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, moments.first(), strict=True)
    ]


def _fit_centroids(points: DataFrame, segments: int) -> Centroids:
    """Return the centroids of the converged run with the lowest cost. No cluster is empty."""
    runs, converged_runs = _init_centroids(points, segments), []
    previous_runs: list[Centroids] = [[] for _ in runs]
    for iterations_left in reversed(range(MAX_ITERATIONS if runs else 0)):
        active_runs = []
        for previous_centroids, centroids, cluster_stats in zip(
            previous_runs,
            runs,
            _compute_cluster_stats(points, runs, previous_runs),
            strict=True,
        ):
            reassignment_rate = sum(cluster.moved for cluster in cluster_stats) / sum(
                cluster.size for cluster in cluster_stats
            )
            if reassignment_rate <= (
                CONVERGED_REASSIGNMENT_RATE
                if iterations_left
                else MAX_REASSIGNMENT_RATE
            ):
                converged_runs.append(
                    (
                        round(sum(cluster.cost for cluster in cluster_stats), 3),
                        previous_centroids,
                    )
                )
            elif len(cluster_stats) == len(centroids):
                active_runs.append(
                    (centroids, [cluster.mean for cluster in cluster_stats])
                )
            else:
                active_runs.append(
                    (
                        [],
                        _init_centroids(
                            points,
                            len(centroids),
                            [[cluster.mean for cluster in cluster_stats]],
                        )[0],
                    )
                )
        if not active_runs:
            break
        previous_runs, runs = map(list, zip(*active_runs, strict=True))
    if runs and not converged_runs:
        raise RuntimeError(
            f"The segments did not settle within {MAX_ITERATIONS} passes."
        )
    return min(converged_runs, default=(0, []))[1]


def _init_centroids(
    points: DataFrame, segments: int, runs: list[Centroids] | None = None
) -> list[Centroids]:
    """Sample each run's missing centroids, weighting points by squared distance to the nearest one (k-means++)."""
    runs = runs or [[] for _ in range(NUM_RUNS)]
    for centroid_index in range(len(runs[0]), segments):
        weighted_points = _explode_runs(points, runs).withColumn(
            "weight", coalesce(_nearest_centroid(runs)["distance"], lit(1.0))
        )
        sampling_key = f"-ln((shiftrightunsigned(xxhash64(run, {centroid_index}, point), 11) + 1) / pow(2, 53)) / weight"
        samples = (
            weighted_points.filter("weight > 0")
            .groupBy("run")
            .agg(expr(f"min_by(point, {sampling_key})"))
            .collect()
        )
        if not samples:
            break
        runs = [[*runs[run], point] for run, point in sorted(samples)]
    return [centroids for centroids in runs if centroids]


def _compute_cluster_stats(
    points: DataFrame, runs: list[Centroids], previous_runs: list[Centroids]
) -> list[list[Row]]:
    """Return each cluster's `size`, `mean`, `cost` and `moved` (points reassigned to it since `previous_runs`) per run."""
    assignments = _explode_runs(points, runs).withColumns(
        {"now": _nearest_centroid(runs), "before": _nearest_centroid(previous_runs)}
    )
    cluster_stats = assignments.groupBy("run", "now.segment").agg(
        count("*").alias("size"),
        expr("count_if(NOT now.segment <=> before.segment) AS moved"),
        F.sum("now.distance").alias("cost"),
        array(
            *(F.round(avg(col("point")[axis]), 9) for axis in range(len(FEATURES)))
        ).alias("mean"),
    )
    rows = sorted(cluster_stats.collect())
    return [[row for row in rows if row.run == run] for run in range(len(runs))]


def _explode_runs(points: DataFrame, runs: list[Centroids]) -> DataFrame:
    return points.withColumn("run", expr(f"explode(sequence(0, {len(runs) - 1}))"))


def _nearest_centroid(runs: list[Centroids]) -> Column:
    """Return the squared `distance` from `point` to the nearest centroid in its `run`, and that centroid's `segment`."""
    centroids_sql = (
        f"from_json('{json.dumps(runs)}', 'array<array<array<double>>>')[run]"
    )
    squared_distance_sql = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in range(len(FEATURES))
    )
    candidate_sql = (
        f"named_struct('distance', {squared_distance_sql}, 'segment', bigint(number))"
    )
    return expr(
        f"array_min(transform({centroids_sql}, (centre, number) -> {candidate_sql}))"
    )
