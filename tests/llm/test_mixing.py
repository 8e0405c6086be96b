"""Test that the sampling exponent reaches the target entropy and the mixture matches the source weights."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from platterhouse.llm.mixing import find_exponent, mix_sources
from platterhouse.operators.rows import create_small_df
from tests.llm import plain
from tests.support import collect_sorted

SIZES = {100: 3, 1_000: 1, 50_000: 1}


def weights(exponent):
    powers = np.repeat(list(SIZES), list(SIZES.values())) ** exponent
    return powers / powers.sum()


def corpus(spark):
    sources = ["hot"] * 600 + ["warm"] * 150 + [None] * 50
    rows = [
        (doc_id, plain.random_text(doc_id, doc_id % 20), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    return create_small_df(spark, rows, plain.DOCUMENT_SCHEMA)


def test_exponent_reaches_target_entropy():
    probabilities = weights(find_exponent(SIZES, 1_000, 0.8, 100))
    assert -(probabilities * np.log(probabilities)).sum() == pytest.approx(
        0.8 * np.log(5)
    )


def test_max_epochs_overrides_target_entropy():
    assert weights(find_exponent(SIZES, 50_000, 1.0, 3))[
        0
    ] * 50_000 / 100 == pytest.approx(3)
    with pytest.raises(ValueError, match="cannot be filled"):
        find_exponent(SIZES, 200_000, 1.0, 3)


def test_each_source_fills_quota_with_full_epochs_and_one_partial_epoch(any_spark):
    mixture = mix_sources(corpus(any_spark), max_epochs=3.5, block_tokens=100)
    rows = mixture.rows.collect()
    assert 0 < mixture.exponent < 1
    for source in mixture.sources.collect():
        source_rows = [row for row in rows if row.source == source.source]
        assert (
            source.quota - 20 < sum(row.n_tokens for row in source_rows) <= source.quota
        )
        full_epochs = source.quota // source.tokens
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            full_epochs,
            full_epochs + 1,
        }


def test_order_keeps_blocks_contiguous_and_is_independent_of_partitioning(spark):
    def collect_mixed_rows(docs):
        return collect_sorted(
            mix_sources(docs, block_tokens=50).rows,
            "position",
            "source",
            "epoch",
            "block",
            "doc_id",
        )

    rows = collect_mixed_rows(corpus(spark))
    assert rows == collect_mixed_rows(corpus(spark).repartition(5))
    block_keys = [key for key, _ in itertools.groupby(row[1:4] for row in rows)]
    assert len(block_keys) == len(set(block_keys))
    first_order, second_order = (
        [block for *source_epoch, block in block_keys if source_epoch == [None, epoch]]
        for epoch in (0, 1)
    )
    assert first_order != second_order and sorted(first_order) == sorted(second_order)


def test_single_source_preserves_edge_case_rows(spark):
    rows = [(None, None, None, None)] * 2 + [
        (1, "", "en", None),
        (1, plain.random_text(0, 200_000), "en", None),
    ]
    docs = create_small_df(spark, rows, plain.DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(["rest", "epoch"], lit("mine"))
    )
    preserved_columns = [*docs.columns[:4], "rest"]
    assert collect_sorted(mix_sources(docs).rows, *preserved_columns) == collect_sorted(
        docs, *preserved_columns
    )


def test_handles_empty_input(spark):
    assert (
        mix_sources(create_small_df(spark, [], plain.DOCUMENT_SCHEMA)).rows.collect()
        == []
    )
