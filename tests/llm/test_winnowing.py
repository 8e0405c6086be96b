"""Tests that winnowing matches a rolling-hash reference implementation and meets its detection guarantee."""

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from platterhouse.llm.winnowing import (
    TOKEN_CHARS,
    format_fingerprint,
    fingerprint_similarity,
    shared_positions,
    winnow,
    with_fingerprints,
)
from platterhouse.operators.rows import create_small_df
from tests.llm import plain

TEXTS = [
    None,
    "",
    " \n",
    "same " * 40,
    "a b " * 30,
    "語" * 500,
    *(plain.random_text(n, n).title() for n in range(5, 40)),
]


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def rotate_left(value, bits):
    return (value << bits | value >> 64 - bits) % 2**64


def reference_winnow(text, k, window):
    words = plain.words((text or "").lower())
    tokens = [
        word[offset : offset + TOKEN_CHARS]
        for word in words
        for offset in range(0, len(word), TOKEN_CHARS)
    ]
    token_hashes, hashes, rolling_hash = (
        [xxh64_intdigest(token.encode(), 42) for token in tokens],
        [],
        0,
    )
    for pos, token_hash in enumerate(token_hashes):
        rolling_hash = (
            rotate_left(rolling_hash, 1)
            ^ token_hash
            ^ (rotate_left(token_hashes[pos - k], k) if pos >= k else 0)
        )
        hashes += [to_signed_int64(rolling_hash)] * (pos >= k - 1)
    starts = range(max(len(hashes) - window + 1, 1)) if hashes else []
    windows = (range(start, min(start + window, len(hashes))) for start in starts)
    return [
        (hashes[pos], pos)
        for pos in sorted(
            {min(span, key=lambda pos: (hashes[pos] >> 32, -pos)) for span in windows}
        )
    ]


def compare_fingerprints(spark, pairs):
    fingerprints_df = create_small_df(spark, pairs, "a string, b string").select(
        winnow("a").alias("a"), winnow("b").alias("b")
    )
    return fingerprints_df.select(
        fingerprint_similarity("a", "b"),
        shared_positions("a", "b"),
        format_fingerprint("a"),
    ).collect()


@pytest.mark.parametrize(("k", "window"), [(4, 8), (5, 7), (1, 1)])
def test_fingerprints_match_reference_implementation(spark, k, window):
    texts = [*TEXTS, *TEXTS[:5], plain.random_text("long", 100_000)]
    docs_df = create_small_df(spark, [(text,) for text in texts], "text string")
    docs_df = docs_df.withColumns(
        dict.fromkeys(["fingerprint", "tokens", "hashes", "position"], lit("mine"))
    )
    rows = with_fingerprints(docs_df, k, window).collect()
    assert [row.fingerprint for row in rows] == [
        reference_winnow(text, k, window) for text in texts
    ]
    assert {row.tokens for row in rows} == {"mine"}


def test_shared_eleven_word_sequence_is_always_detected_at_its_position(spark):
    def embed_shared_text(side, seed):
        return f"{plain.random_text(f'{side}{seed}', seed)} {plain.random_text(seed, 11)} {plain.random_text(f'{seed}{side}', 30)}"

    rows = compare_fingerprints(
        spark,
        [
            (embed_shared_text("a", seed), embed_shared_text("b", seed))
            for seed in range(200)
        ],
    )
    assert all(
        any(start <= pos <= start + 7 for pos in positions)
        for start, (_, positions, _) in enumerate(rows)
    )


def test_similarity_of_short_empty_and_unrelated_texts(spark):
    pairs = [
        ("Two words", "two\twords"),
        ("two words", "two others"),
        (None, ""),
        ("", "a"),
        (TEXTS[-1], TEXTS[-2]),
    ]
    rows = compare_fingerprints(spark, pairs)
    assert [row[:2] for row in rows] == [
        (1.0, [0]),
        (0.0, []),
        (1.0, []),
        (0.0, []),
        (0.0, []),
    ]
    assert rows[0][2].endswith("@0") and rows[2][2] == ""


def test_empty_input(spark):
    assert with_fingerprints(create_small_df(spark, [], "text string")).collect() == []
