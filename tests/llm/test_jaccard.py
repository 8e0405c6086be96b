"""Test that the Jaccard similarity join finds the same components as brute force, without comparing all pairs."""

import itertools
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from platterhouse.definitions import get_definition_sql
from platterhouse.llm import jaccard
from platterhouse.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_components,
    find_jaccard_edges,
)
from platterhouse.llm.queries import near_duplicate_classes
from platterhouse.llm.token_groups import Group, Member
from platterhouse.operators.rows import create_small_df
from tests.llm import plain
from tests.support import assert_tables_equal, collect_sorted

TEXT_SCHEMA = "doc_id bigint, text string"


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def near_duplicate_groups():
    """Generate copies at varying edit distances, a chain of overlapping windows, and short, mostly boilerplate texts."""
    texts = [
        apply_random_edits(plain.random_text(base, 40 + 30 * base), copy, copy % 5)
        for base in range(6)
        for copy in range(25)
    ]
    chain_words = plain.random_text("road", 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 9)]
    texts += [
        f"{plain.random_text('passage', 60)} {plain.random_text(suffix_length, suffix_length)}"
        for suffix_length in range(30)
    ]
    texts += [plain.random_text(f"alone{i}", 80) for i in range(30)]
    return list(zip(random.Random(0).sample(range(-50, 10_000), len(texts)), texts))


def edge_case_rows():
    long_text = plain.random_text("long", 150_000)
    nine_words = "a b c d e f g h i"
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É x",
        "é x",
        "a b",
        "a b",
        "a\x0bb ",
        nine_words,
        nine_words[:-2],
    ]
    texts += [
        nine_words[:-4],
        "x " * 50,
        "x x x x x",
        "x x x x",
        long_text,
        apply_random_edits(long_text, 1, 500),
    ]
    duplicate_id_rows = [(100, plain.random_text(1, 50))] * 2 + [
        (101, plain.random_text(2, 50)),
        (101, plain.random_text(3, 50)),
    ]
    return [
        *enumerate(texts),
        *duplicate_id_rows,
        (102, plain.random_text(3, 50)),
        (None, nine_words),
        (None, None),
        (2**63 - 1, nine_words),
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(group_members=1), SimilarityConfig(2, 50, 3)],
    ids=str,
)
def test_components_match_brute_force(spark, similarity):
    rows = near_duplicate_groups()
    components_df = find_jaccard_components(
        create_small_df(spark, rows, TEXT_SCHEMA).repartition(3), similarity
    )
    assert collect_sorted(components_df) == plain.sort_rows(
        plain.jaccard_components(rows, similarity.n, similarity.percent)
    )


def test_finds_all_edges_between_distinct_shingle_sets(spark):
    canonical_ids, expected = {}, []
    for doc_id, text in sorted(near_duplicate_groups()):
        if (
            canonical_id := canonical_ids.setdefault(
                frozenset(plain.shingles(text)), doc_id
            )
        ) != doc_id:
            expected.append((canonical_id, doc_id, 1.0))
    for left, right in itertools.combinations(canonical_ids, 2):
        if 100 * len(left & right) >= 80 * len(left | right):
            expected.append(
                (
                    canonical_ids[left],
                    canonical_ids[right],
                    len(left & right) / len(left | right),
                )
            )
    docs = create_small_df(
        spark, [*near_duplicate_groups(), (None, "a"), (-100, None)], TEXT_SCHEMA
    )
    assert collect_sorted(
        find_jaccard_edges(docs, SimilarityConfig(group_members=5))
    ) == sorted(expected)


def test_matches_sql_definition_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            get_definition_sql("near_duplicate_classes")
        ).to_arrow_table()
    assert_tables_equal(near_duplicate_classes(spark, sample_dir).toArrow(), expected)


def test_handles_edge_cases_and_column_name_collisions(any_spark):
    docs = create_small_df(any_spark, edge_case_rows(), TEXT_SCHEMA).withColumns(
        dict.fromkeys(["component_id", "tokens"], lit("x"))
    )
    assert collect_sorted(find_jaccard_components(docs)) == plain.sort_rows(
        plain.jaccard_components(edge_case_rows())
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_small_df(spark, [], TEXT_SCHEMA)).collect() == []


def test_keeps_one_row_per_component(spark):
    text = plain.random_text(0, 200)
    rows = [
        (3, text, "a"),
        (3, text, "a"),
        (5, apply_random_edits(text, 0, 1), "b"),
        (6, "", "c"),
        (7, "", "d"),
        (None, text, "e"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_small_df(spark, rows, f"{TEXT_SCHEMA}, first string")
    )
    assert collect_sorted(deduplicated_df, "doc_id", "first") == [
        (None, "e"),
        (3, "a"),
        (6, "c"),
        (7, "d"),
    ]


def test_near_duplicate_cluster_expands_few_group_pairs(spark, monkeypatch):
    pair_counts, original = [], jaccard._opened

    def record_pair_count(pairs, *args):
        pair_counts.append(pairs.count)
        return original(pairs, *args)

    monkeypatch.setattr(jaccard, "_opened", record_pair_count)
    rows = [
        (doc_id, apply_random_edits(plain.random_text(0, 150), doc_id, 1))
        for doc_id in range(2_000)
    ]
    components_df = find_jaccard_components(
        create_small_df(spark, rows, TEXT_SCHEMA), SimilarityConfig(group_members=4)
    )
    assert collect_sorted(components_df.select("component_id").distinct()) == [(0,)]
    assert sum(pair_counts) < 2 * len(rows)


def test_query_matching_only_group_union_produces_no_edges():
    def make_group(*members):
        return Group.of(
            [Member(0, doc_id, np.array(tokens)) for doc_id, tokens in members], 80
        )

    indexed_group = make_group((1, range(0, 10)), (2, range(6, 16)))
    assert indexed_group.links_from(make_group((3, range(3, 13))), 80) == set()
    assert indexed_group.links_from(
        make_group((4, range(8, 16)), (5, range(50, 60))), 80
    ) == {(4, 2)}
