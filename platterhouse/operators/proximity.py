"""Exact geospatial radius searches that avoid all-pairs comparisons in dense areas.

`probes` are the query points and `sites` are the points searched. Both have `id`, `latitude`, `longitude`
and `layer` columns. `layer` acts as a null-safe join key, such as an owner, day or name.

Space is partitioned into a grid of cubes, and each probe searches the eight that its radius can overlap.
Probes are compared with individual sites only in sparse cubes. A dense cube is subdivided into 4 x 4 x 4
smaller cubes, each summarized by a bounding box. Boxes outside the radius are pruned, boxes fully inside
it are matched in aggregate, and the rest are searched in the next iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit

from platterhouse.functions.sphere import chord_km, great_circle_km, position
from platterhouse.operators.rows import deduplicate_by_key, union_by_name, top_per_group
from platterhouse.operators.skew import skew_join
from platterhouse.storage.scratch import materialize

# A cube with more sites than this is considered dense and is subdivided.
DENSE_CUBE_THRESHOLD_SETTING = "spark.platterhouse.crowdedCubeSites"
DEFAULT_DENSE_CUBE_THRESHOLD = 128

# After this many subdivisions, a cube is smaller than the coordinate precision.
_MAX_SPLITS = 24
_MILLIMETRE_KM = 1e-6
_POSITION_COLUMNS = ("layer", "x", "y", "z")
_PROBE_COLUMNS = ("id", *_POSITION_COLUMNS)


def count_within(probes: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """Count `sites` within the radius of each probe (`id`, `layer`), including itself. Unmatched probes are omitted."""
    max_chord = chord_km(radius_km)
    matches = _search_within_radius(
        probes,
        _merge_colocated_sites(sites),
        max_chord,
        lambda boxes: boxes.withColumn("whole", col("far") <= max_chord),
    )
    return matches.groupBy("id", "layer").agg(F.sum("weight").alias("sites"))


def links_within(probes: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """Return edges (`id`, `site`) that form the same connected components as all pairs within the radius.

    Every site must also be a probe in the same layer. All sites in a box are within the radius of each
    other, so a single edge to the smallest site id replaces all edges into that box.
    """
    max_chord = chord_km(radius_km)

    def stop_at_first_link(boxes: DataFrame) -> DataFrame:
        is_linked = F.max(col("far") <= max_chord).over(
            Window.partitionBy("id", "layer", "outer_site")
        )
        return boxes.withColumn("whole", is_linked)

    matches = _search_within_radius(
        probes, _merge_colocated_sites(sites), max_chord, stop_at_first_link
    )
    return (
        matches.selectExpr("id", "outer_site AS site").filter("id != site").distinct()
    )


def nearest_within(probes: DataFrame, sites: DataFrame, radius_km: float) -> DataFrame:
    """Return the nearest other `site` and its `distance_km` for each probe (`id`, `layer`) with one in the radius.

    Distances are rounded to millimetres for comparison, and ties are broken by the smaller id.
    """

    def prune_distant_boxes(boxes: DataFrame) -> DataFrame:
        upper_bound = F.min(expr("IF(weight > 1 OR site != id, far, NULL)")).over(
            Window.partitionBy("id", "layer")
        )
        candidate_boxes = boxes.withColumn("promised", upper_bound).filter(
            f"near <= promised + {2 * _MILLIMETRE_KM}"
        )
        return candidate_boxes.withColumn("whole", lit(False))

    # Keep the two smallest ids per location: the smallest wins ties, unless it is the probe itself.
    candidate_sites = top_per_group(
        _to_cartesian(sites), _POSITION_COLUMNS, ["id"], 2
    ).selectExpr(*_POSITION_COLUMNS, "id AS site", "1L AS weight")
    matches = _search_within_radius(
        probes, candidate_sites, chord_km(radius_km), prune_distant_boxes
    ).filter("site != id")
    distances = matches.select(
        "id", "layer", "site", great_circle_km("near").alias("distance_km")
    )
    return deduplicate_by_key(
        distances,
        ["id", "layer"],
        [expr(f"floor(distance_km / {_MILLIMETRE_KM} + 0.5)"), "site"],
    )


def cube(edge_km: float, offsets: tuple[float, ...] = (0, 0, 0)) -> str:
    """Return SQL for the id of the cube containing `x`, `y`, `z` in its `layer`, offset by fractions of an edge."""
    grid_coords = ", ".join(
        f"floor({axis} / {edge_km!r}D + {offset}D)"
        for axis, offset in zip("xyz", offsets, strict=True)
    )
    return f"xxhash64(layer, {grid_coords})"


def neighbouring_cube_ids(edge_km: float) -> Column:
    """Return the ids of the eight cubes covering all points within half an edge of `x`, `y`, `z`."""
    return expr(
        f"array({', '.join(cube(edge_km, offsets) for offsets in product((-0.5, 0.5), repeat=3))})"
    )


def _to_cartesian(points: DataFrame) -> DataFrame:
    return points.withColumns(position("latitude", "longitude")).select(*_PROBE_COLUMNS)


def _merge_colocated_sites(sites: DataFrame) -> DataFrame:
    """Aggregate sites to one row per layer and location, with the site count as `weight`."""
    return (
        _to_cartesian(sites)
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.min("id").alias("site"), count("*").alias("weight"))
    )


def _search_within_radius(
    probes: DataFrame,
    sites: DataFrame,
    max_chord: float,
    classify_boxes: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Match each probe to the individual sites and whole boxes within `max_chord`.

    Each match has its smallest `site` id, total `weight`, minimum distance `near`, and `outer_site`, the
    smallest id in the outermost enclosing box. `classify_boxes` receives the probe-box pairs in range,
    may prune some, and sets `whole` on those that need no further search.
    """
    dense_threshold = int(
        sites.sparkSession.conf.get(
            DENSE_CUBE_THRESHOLD_SETTING, str(DEFAULT_DENSE_CUBE_THRESHOLD)
        )
    )
    edge_km = 2.001 * max_chord
    sites = materialize(sites.withColumn("cube", expr(cube(edge_km))))
    probe_cubes = _to_cartesian(probes).withColumns(
        {
            "cube": explode(neighbouring_cube_ids(edge_km)),
            "outer_site": expr("bigint(NULL)"),
        }
    )

    matches = []
    for _ in range(_MAX_SPLITS):
        dense_cubes = (
            sites.groupBy("cube")
            .count()
            .filter(col("count") > dense_threshold)
            .select("cube")
        )
        if dense_cubes.isEmpty():
            break
        matches.append(
            _join_sites(
                probe_cubes,
                skew_join(sites, dense_cubes, ["cube"], "left_anti"),
                max_chord,
            )
        )
        edge_km /= 4
        dense_sites = materialize(
            skew_join(sites, dense_cubes, ["cube"], "left_semi").withColumn(
                "box", expr(cube(edge_km))
            )
        )
        boxes = materialize(
            classify_boxes(_join_boxes(probe_cubes, dense_sites, max_chord))
        )
        matches.append(boxes.filter("whole"))
        probe_cubes = boxes.filter("NOT whole").selectExpr(
            *_PROBE_COLUMNS, "box AS cube", "outer_site"
        )
        sites = dense_sites.drop("cube").withColumnRenamed("box", "cube")
    matches.append(_join_sites(probe_cubes, sites, max_chord))
    return union_by_name(
        pairs.select("id", "layer", "site", "outer_site", "weight", "near")
        for pairs in matches
    )


def _join_sites(
    probe_cubes: DataFrame, sites: DataFrame, max_chord: float
) -> DataFrame:
    targets = sites.selectExpr(
        "cube", "site", "weight", "x AS to_x", "y AS to_y", "z AS to_z"
    )
    return _join_targets(
        probe_cubes, targets, max_chord, near=_vector_norm("{0} - to_{0}")
    )


def _join_boxes(
    probe_cubes: DataFrame, sites: DataFrame, max_chord: float
) -> DataFrame:
    bounds = [
        expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
        for agg_func in ("min", "max")
        for axis in "xyz"
    ]
    boxes = sites.groupBy("cube", "box").agg(
        F.min("site").alias("site"), F.sum("weight").alias("weight"), *bounds
    )
    near = _vector_norm("greatest(min_{0} - {0}, {0} - max_{0}, 0)")
    far = _vector_norm("greatest({0} - min_{0}, max_{0} - {0})")
    pairs = _join_targets(probe_cubes, boxes, max_chord, near).withColumn("far", far)
    return pairs.select(
        *_PROBE_COLUMNS, "box", "site", "outer_site", "weight", "near", "far"
    )


def _join_targets(
    probe_cubes: DataFrame, targets: DataFrame, max_chord: float, near: Column
) -> DataFrame:
    pairs = (
        skew_join(probe_cubes, targets, ["cube"], "inner")
        .withColumn("near", near)
        .filter(col("near") <= max_chord)
    )
    return pairs.withColumn("outer_site", coalesce("outer_site", "site"))


def _vector_norm(component: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for its component along axis `{0}`."""
    return expr(
        f"sqrt({' + '.join(f'({component}) * ({component})'.format(axis) for axis in 'xyz')})"
    )
