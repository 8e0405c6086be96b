"""Test that BPE encoding and decoding match the `tokenizers` library."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from platterhouse.llm.bpe import BytePairCodec, decode_ids, encode_texts
from platterhouse.operators.rows import create_small_df
from tests.llm import plain

TEXTS = [
    *("", " ", "It's they'RE 'll !'s", "ΟΔΟΣ İstanbul ǅ e\u0301 ß ÿÞ.", "語😀 12,5"),
    "a\x1cb\x85c\xa0d\u3000e\u200bf\0",
    *(
        "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
        "</w> x</w>",
        "a" * 5_001,
        "ha" * 700,
        "=" * 333,
    ),
    plain.random_text(0, 400).replace(" ", ""),
    " ".join(
        f"{chr(code)} a{chr(code)}B, {chr(code)}{chr(code)}!" for code in range(0x300)
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return BytePairCodec(path), Tokenizer.from_file(str(path))


def expected(reference, texts):
    encodings = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    return [
        (ids, reference.decode(ids, skip_special_tokens=False)) for ids in encodings
    ]


def assert_matches_reference(tokenizer_pair, texts):
    codec, reference = tokenizer_pair
    ids = codec.encode(pa.array(["unused", *texts], pa.string())[1:])
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == expected(
        reference, texts
    )


def test_edge_case_texts_match_reference(both):
    assert_matches_reference(both, TEXTS)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("abehnrst' \n.é"), max_size=5))
def test_arbitrary_texts_match_reference(both, texts):
    assert_matches_reference(both, texts)


def test_forced_cuts_align_with_token_boundaries(both):
    codec, reference = both
    word = "".join(random.Random(0).choices("qxzjkvéßжя語", k=2_000))
    tokens = [token.removesuffix("</w>") for token in reference.encode(word).tokens]
    split_offsets = np.flatnonzero(
        codec.forced_cuts(np.array([ord(char) for char in "".join(tokens)]))
    )
    assert len(split_offsets) > 500
    assert set(split_offsets) <= {0, *np.cumsum([len(token) for token in tokens])}


def test_handles_null_duplicate_and_long_texts_on_spark(shuffling_spark, both):
    codec, reference = both
    texts = [None, *TEXTS, *TEXTS, plain.random_text(1, 200_000)]
    docs = create_small_df(shuffling_spark, [(text,) for text in texts], "text string")
    docs = docs.withColumns(dict.fromkeys(["ids", "decoded"], lit("mine")))
    for result_df in (
        decode_ids(encode_texts(docs, codec), codec),
        encode_texts(docs, codec, decode=True),
    ):
        assert result_df.drop("text").collect() == expected(reference, texts)
    assert decode_ids(encode_texts(docs.limit(0), codec), codec).collect() == []


def test_unknown_ids_are_skipped(spark, both):
    codec, reference = both
    ids_df = create_small_df(
        spark, [(None,), ([300, 10**6, None, -1, 200],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(ids_df, codec).collect()] == [
        "",
        reference.decode([300, 200]),
    ]
