"""Test the skew-resistant operators against brute-force reference implementations."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import count, spark_partition_id

from platterhouse.operators import proximity, timeline
from platterhouse.operators.components import with_connected_components
from platterhouse.operators.rows import create_small_df
from platterhouse.operators.skew import find_hot_keys, skew_join
from platterhouse.operators.spelling import generate_candidate_pairs, find_fuzzy_matches
from platterhouse.session import map_concurrently, temporary_setting
from tests.support import collect_sorted

START = datetime(2024, 3, 1)
RADIUS_KM = 0.3


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def to_component_sets(components_df):
    components = defaultdict(set)
    for node, component_id in collect_sorted(components_df, "id", "group"):
        components[component_id].add(node)
    return set(map(frozenset, components.values()))


def test_skew_join_spreads_hot_key_across_partitions(strained_spark):
    fact_df = strained_spark.range(4000).selectExpr(
        "id", "IF(id < 3000, 7, nullif(id, 3999)) AS key"
    )
    dim_df = strained_spark.range(3500).selectExpr("id AS key", "-id AS value")
    assert find_hot_keys("key", fact_df) == {7: 4}
    with temporary_setting(strained_spark, "spark.sql.adaptive.enabled", "false"):
        joined_rows = collect_sorted(
            skew_join(fact_df, dim_df, ["key"]), "id", "value", spark_partition_id()
        )
    assert [value for _, value, _ in joined_rows] == [-7] * 3000 + list(
        range(-3000, -3500, -1)
    ) + [None] * 500
    assert (
        len({partition_id for _, value, partition_id in joined_rows if value == -7}) > 1
    )


@pytest.mark.parametrize("hot", [[], [1]])
def test_asof_join_matches_latest_state_even_if_value_is_null(spark, hot):
    rng = random.Random(4)
    times = [START + timedelta(seconds=20 * step) for step in range(40)]
    events = [(rng.randint(1, 3), rng.choice(times)) for _ in range(200)]
    states = {
        (rng.randint(1, 2), rng.choice(times[5:])): rng.choice([None, 1, 2])
        for _ in range(25)
    }

    def get_latest_state(key, time):
        prior = [
            (since, value)
            for (state_key, since), value in states.items()
            if state_key == key and since <= time
        ]
        return max(prior, default=(None, None))

    left_df = create_small_df(spark, events, "key bigint, time timestamp_ntz")
    right_df = create_small_df(
        spark,
        [(*k, v) for k, v in states.items()],
        "key bigint, since timestamp_ntz, v int",
    )
    joined_df = timeline.asof_join(left_df, right_df, "key", "time", "since", hot)
    assert collect_sorted(joined_df) == [
        (*event, *get_latest_state(*event)) for event in sorted(events)
    ]


@pytest.mark.parametrize("hot", [[], [1]])
def test_gap_equal_to_threshold_does_not_split_session(spark, hot):
    offsets = [0, 0, 900, 1800.000001, 1801, 2700, 9000]
    df = create_small_df(
        spark,
        [(1, START + timedelta(seconds=s)) for s in offsets],
        "key bigint, time timestamp_ntz",
    )
    sessions = collect_sorted(
        timeline.sessionize(df, "key", "time", 15, hot, [count("*")])
    )
    assert [((start - START).total_seconds(), size) for _, start, size in sessions] == [
        (0, 3),
        (1800.000001, 3),
        (9000, 1),
    ]


def test_connected_components_handle_long_chains_and_star_graphs(strained_spark):
    nodes = random.Random(5).sample(range(-100, 100), 200)
    edges = [
        *zip(nodes, nodes[1:150], strict=False),
        *((nodes[150], leaf) for leaf in nodes[151:190]),
    ]
    nodes_df = create_small_df(strained_spark, [(node,) for node in nodes], "id bigint")
    result_df = with_connected_components(
        nodes_df, create_small_df(strained_spark, sorted(edges), "a bigint, b bigint")
    )
    assert to_component_sets(result_df) == reference_components(nodes, edges)


LONG_NAME = "the one and only golden dragon {} of the old harbour road"


@pytest.mark.parametrize(
    ("session", "frame"),
    [("spark", "{}"), ("strained_spark", "{}"), ("strained_spark", LONG_NAME)],
)
def test_fuzzy_matching_finds_all_matches(request, session, frame):
    spark = request.getfixturevalue(session)
    rng = random.Random(6)
    words = {
        frame.format("".join(rng.choices("ab😀", k=rng.randint(1, 9))))
        for _ in range(900)
    }
    texts_df = create_small_df(
        spark,
        [(len(word) % 5 == 0, word) for word in words],
        "block boolean, text string",
    )
    pairs_df = texts_df.join(texts_df.toDF("block", "match"), "block")
    expected_df = pairs_df.filter(
        "levenshtein(text, match) <= 2 AND length(match) <= length(text)"
    )
    assert collect_sorted(find_fuzzy_matches(texts_df, texts_df)) == collect_sorted(
        expected_df
    )


def test_candidate_pairs_scale_linearly_for_names_with_long_common_prefix(spark):
    def count_candidates(num_names):
        rng = random.Random(8)
        names = {
            f"the golden dragon noodle house {rng.getrandbits(32):08x}"
            for _ in range(num_names)
        }
        texts_df = create_small_df(
            spark, [(0, name) for name in names], "block int, text string"
        )
        return (
            generate_candidate_pairs(texts_df, texts_df).filter("text != match").count()
        )

    assert all(
        count_candidates(num_names) < 50 * num_names for num_names in (2_000, 8_000)
    )


@pytest.fixture(scope="module")
def places():
    """Generate point clusters of varying density, covering duplicate coordinates, the antimeridian and a pole."""
    rng = random.Random(7)
    clusters = [
        (10, 180, 0.004),
        (10, 179.995, 0.00002),
        (48, 11, 0.01),
        (48.001, 11, 0),
    ]
    points = [
        (
            latitude + rng.uniform(-1, 1) * spread,
            (longitude + rng.uniform(-1, 1) * spread + 180) % 360 - 180,
        )
        for latitude, longitude, spread in clusters * 30
    ]
    return dict(
        enumerate(
            points
            + [(90 - rng.random() / 200, rng.uniform(-180, 180)) for _ in range(20)]
        )
    )


@pytest.fixture(scope="module")
def found(strained_spark, places):
    """Run each proximity search on the test points and return the results keyed by search function."""
    rows = [(point_id, *coords, 0) for point_id, coords in places.items()]
    points_df = create_small_df(
        strained_spark, rows, "id bigint, latitude double, longitude double, layer int"
    )
    searches = [
        proximity.count_within,
        proximity.nearest_within,
        proximity.links_within,
    ]

    def run_search(search):
        return search, collect_sorted(
            search(points_df, points_df, RADIUS_KM).drop("layer", "distance_km")
        )

    return dict(map_concurrently(strained_spark, run_search, searches))


@pytest.fixture(scope="module")
def in_reach(places):
    neighbours = defaultdict(dict)
    for src, dst in product(places, repeat=2):
        (src_lat, src_lon), (dst_lat, dst_lon) = (
            map(math.radians, places[point_id]) for point_id in (src, dst)
        )
        lon_term = (
            math.cos(src_lat)
            * math.cos(dst_lat)
            * math.sin((src_lon - dst_lon) / 2) ** 2
        )
        distance_km = (
            2
            * 6371
            * math.asin(math.sqrt(math.sin((src_lat - dst_lat) / 2) ** 2 + lon_term))
        )
        if distance_km <= RADIUS_KM and src != dst:
            neighbours[src][dst] = distance_km
    return dict(neighbours)


def test_neighbour_counts_match_brute_force(places, found, in_reach):
    assert found[proximity.count_within] == [
        (point_id, 1 + len(in_reach.get(point_id, ()))) for point_id in places
    ]


def test_nearest_neighbour_matches_brute_force(found, in_reach):
    nearest = {
        src: min((round(km * 1e6), dst) for dst, km in distances.items())
        for src, distances in in_reach.items()
    }
    assert found[proximity.nearest_within] == [
        (src, dst) for src, (_, dst) in sorted(nearest.items())
    ]


def test_reduced_edge_set_preserves_connected_components(places, found, in_reach):
    edges = found[proximity.links_within]
    all_edges = [
        (src, dst) for src, neighbours in in_reach.items() for dst in neighbours
    ]
    assert reference_components(places, edges) == reference_components(
        places, all_edges
    )
    assert len(edges) < len(all_edges) / 2
