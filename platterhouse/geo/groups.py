"""Cluster outlets into the connected components of a proximity graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, explode, lit

from platterhouse.functions.sphere import position
from platterhouse.functions.text import lower_case
from platterhouse.geo.neighbours import real_places
from platterhouse.operators.components import with_connected_components
from platterhouse.operators.proximity import cube, neighbouring_cube_ids, links_within
from platterhouse.operators.skew import skew_join
from platterhouse.operators.spelling import find_fuzzy_matches
from platterhouse.plans.models import Models
from platterhouse.storage.scratch import materialize


def outlet_trade_areas(
    spark: SparkSession, data_dir: str, radius_km: float = 0.3
) -> DataFrame:
    """Assign each outlet to a trade area: all outlets reachable in hops of at most `radius_km`."""
    outlets = materialize(
        real_places(Models.read(spark, data_dir).stg_outlet, "org_id")
    )
    points = outlets.withColumn("layer", lit(0))
    areas = _with_group_totals(
        outlets.select("id", "org_id"),
        links_within(points, points, radius_km),
        F.min("id").alias("area_id"),
        count("*").alias("area_outlets"),
        count_distinct("org_id").alias("area_orgs"),
    )
    return areas.selectExpr("id AS outlet_id", "area_id", "area_outlets", "area_orgs")


def outlet_duplicate_groups(
    spark: SparkSession, data_dir: str, radius_km: float = 0.1
) -> DataFrame:
    """Map each outlet to the smallest id in its group of duplicates.

    Two outlets are duplicates if they are within `radius_km` and their names have a case-insensitive
    edit distance of at most two. Matches are transitive.
    """
    outlets = materialize(Models.read(spark, data_dir).stg_outlet)
    named_outlets = (
        real_places(outlets, "outlet_name")
        .filter("outlet_name != ''")
        .withColumn("text", lower_case("outlet_name"))
    )
    edges = links_within(
        _with_nearby_name_variants(named_outlets, radius_km),
        named_outlets.withColumnRenamed("text", "layer"),
        radius_km,
    )
    groups = _with_group_totals(
        outlets.selectExpr("outlet_id AS id"),
        edges,
        F.min("id").alias("survivor_id"),
        count("*").alias("group_size"),
    )
    return groups.selectExpr("id AS outlet_id", "survivor_id", "group_size")


def _with_nearby_name_variants(outlets: DataFrame, radius_km: float) -> DataFrame:
    """Return one row per outlet and `layer`, which holds its own name or a fuzzy match from neighbouring cubes.

    Matching runs from the shorter name to the longer. Names are deduplicated before comparison, so a
    chain's many outlets count as one.
    """
    cube_size_km = 2.001 * radius_km
    points = outlets.withColumns({**position("latitude", "longitude"), "layer": lit(0)})
    names = points.selectExpr(f"{cube(cube_size_km)} AS block", "text").distinct()
    probes = points.withColumn("block", explode(neighbouring_cube_ids(cube_size_km)))
    name_matches = find_fuzzy_matches(
        names, probes.select("block", "text").distinct()
    ).toDF("block", "longer", "text")
    matched = skew_join(probes, materialize(name_matches), ["block", "text"], "inner")
    return matched.selectExpr(
        "id", "latitude", "longitude", "longer AS layer"
    ).distinct()


def _with_group_totals(
    outlets: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add per-component aggregates, using a join instead of a window since one component may hold most outlets."""
    members = materialize(with_connected_components(outlets, edges))
    return skew_join(members, members.groupBy("group").agg(*aggregates), ["group"])
