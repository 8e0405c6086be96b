"""Byte-pair encoding that splits words at boundaries no token can span and merges each fragment independently."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from platterhouse.llm.frames import pack_rows, limit_arrow_batch_size, unpack_rows

# Approximate number of text bytes, or tokens, that a task processes at a time.
_SLICE_SIZE = 4 << 20

# Fragments up to this length use the vectorised merge. Longer ones use a heap.
_SHORT_FRAGMENT = 48

# Latin-1 letters with at most one trailing punctuation mark. These words are normalised with a per-character lookup.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,:;!?]?)")


def encode_texts(
    docs: DataFrame, codec: BytePairCodec, decode: bool = False
) -> DataFrame:
    """Tokenise `text` into an `ids` column that exactly matches the output of the `tokenizers` library.

    If `decode` is set, also add the round-tripped text as `decoded` in the same pass.

    Special tokens in the text are recognised, but none are added. There is no truncation and no shuffle.
    Null or empty text yields no tokens. Duplicate rows are preserved, empty input gives empty output, and
    existing columns with the same names as the output columns are replaced.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)] if decode else [ids]

    output_ddl = "ids array<int>, decoded string" if decode else "ids array<int>"
    return _with_computed_columns(
        docs, coalesce("text", lit("")), pc.binary_length, encode_batch, output_ddl
    )


def decode_ids(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode `ids`, including special tokens, into a `decoded` column, replacing any existing one.

    Null and unknown ids are skipped. A null or empty list decodes to an empty string.
    """
    ids = coalesce("ids", array().cast("array<int>"))
    return _with_computed_columns(
        df,
        ids,
        pc.list_value_length,
        lambda batch: [codec.decode(batch)],
        "decoded string",
    )


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE tokenizer file, with or without an end-of-word suffix.

    The file's normaliser and pre-tokeniser split text into words and map each byte to one character.
    This class handles fragmenting, merging and decoding. Its lookup tables scale with the vocabulary, not the corpus.
    """

    def __init__(self, path: str | Path) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        model = config["model"]
        vocab = tokenizer.get_vocab()
        _validate_tokenizer_config(config)
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        supports_fast_path = self._split(" aB \t\n\v\f\rCd, ") == ["ab", "cd", ","]
        self.drops_spaces = supports_fast_path and not re.search(
            r"\s", "".join(self.special)
        )
        self.plain_spelling = {
            code: "".join(self._split(chr(code))) for code in range(256)
        }

        suffix = model["end_of_word_suffix"] or ""
        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        code_points = _to_code_points("".join(alphabet))
        self.inner_id, self.final_id = np.zeros((2, code_points[-1] + 1), np.int64)
        self.inner_id[code_points] = [vocab[char] for char in alphabet]
        self.final_id[code_points] = [vocab[char + suffix] for char in alphabet]

        vocab_codes = _to_code_points(
            " ".join(
                token.removesuffix(suffix)
                for token in vocab
                if token not in self.special
            )
        )
        self.joinable = np.zeros((code_points[-1] + 1,) * 2, bool)
        self.joinable[vocab_codes[:-1], vocab_codes[1:]] = True

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        keys = np.array(
            [*(vocab[left] << 32 | vocab[right] for left, right in pairs), 1 << 62]
        )
        self.no_merge = len(pairs)
        self.pair_ranks = np.argsort(keys, kind="stable")
        self.pair_keys = keys[self.pair_ranks]
        self.merged_id = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )

        self.joins_bytes = config["decoder"] is not None
        tokens = [
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(vocab.values()) + 1)
        ]
        # Printable bytes map to themselves. The rest map, in order, to code points starting at 256.
        unprintable = dict(
            enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
        )
        self.pieces = pa.array(
            (
                token.translate(unprintable).encode("latin-1")
                if self.joins_bytes and token not in self.special
                else token.encode()
            )
            for token in tokens
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. If whitespace is only a delimiter, each distinct segment is encoded once."""
        if not self.drops_spaces:
            return self._encode_each(texts.to_pylist())
        segments = pc.ascii_split_whitespace(texts)
        dict_encoded = segments.flatten().dictionary_encode()
        ids = self._encode_each(dict_encoded.dictionary.to_pylist()).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(ids.offsets.take(segments.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. If the tokenizer has no decoder, tokens are joined with spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid = (flat_ids >= 0) & (flat_ids < len(self.pieces))
        offsets = ids.offsets.to_numpy()
        pieces = pa.ListArray.from_arrays(
            _sizes_to_offsets(valid)[offsets - offsets[0]],
            self.pieces.take(flat_ids[valid]),
        )
        if not self.joins_bytes:
            return pc.binary_join(pieces, b" ").cast(pa.string())
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in pc.binary_join(pieces, b"").to_pylist()
            ],
            pa.string(),
        )

    def forced_cuts(self, code_points: np.ndarray) -> np.ndarray:
        """Flag each byte that must start a token because it never follows the previous byte within any token."""
        is_boundary = np.ones(len(code_points), bool)
        is_boundary[1:] = ~self.joinable[code_points[:-1], code_points[1:]]
        return is_boundary

    def _words(self, text: str) -> list[str]:
        if self.drops_spaces and (match := _PLAIN_WORD.fullmatch(text)):
            return [match[1].translate(self.plain_spelling), *match[2]]
        return self._split(text)

    def _split(self, text: str) -> list[str]:
        normalized = (
            self.normalizer.normalize_str(text) if self.normalizer is not None else text
        )
        return [word for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)]

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        words = []
        text_offsets = [0]
        special_ids_by_index = {}
        for text in texts:
            for part in self.special_pattern.split(text):
                if part in self.special:
                    special_ids_by_index[len(words)] = self.special[part]
                    words.append("!")
                else:
                    words += self._words(part)
            text_offsets.append(len(words))

        code_points = _to_code_points("".join(words))
        word_offsets = _sizes_to_offsets(
            np.fromiter(map(len, words), np.int32, len(words))
        )
        symbols = self.inner_id[code_points]
        word_ends = word_offsets[1:] - 1
        symbols[word_ends] = self.final_id[code_points[word_ends]]
        symbols[word_offsets[list(special_ids_by_index)]] = list(
            special_ids_by_index.values()
        )

        is_boundary = self.forced_cuts(code_points)
        is_boundary[word_offsets[:-1]] = True
        starts = np.flatnonzero(is_boundary)
        lengths = np.diff(starts, append=len(code_points))
        is_short = lengths <= _SHORT_FRAGMENT
        self._merge_side_by_side(
            symbols, np.flatnonzero(np.repeat(is_short, lengths)), lengths[is_short]
        )
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            self._merge_with_heap(symbols[start : start + length])

        valid = symbols >= 0
        return pa.ListArray.from_arrays(
            _sizes_to_offsets(valid)[word_offsets[text_offsets]],
            symbols[valid].astype(np.int32),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], self.no_merge
        )

    def _merge_side_by_side(
        self, symbols: np.ndarray, positions: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Repeatedly merge the leftmost lowest-rank pair in all fragments at once. Consumed symbols become -1."""
        ranks = np.full(len(positions), self.no_merge)
        stale_idx = np.arange(len(positions) - 1)
        while len(positions):
            offsets = _sizes_to_offsets(lengths)
            ranks[stale_idx] = self._ranks(
                symbols[positions[stale_idx]], symbols[positions[stale_idx + 1]]
            )
            ranks[offsets[1:] - 1] = self.no_merge
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(positions)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < self.no_merge
            merge_idx = best_pairs[can_merge] & 0xFFFFFFFF
            symbols[positions[merge_idx]], symbols[positions[merge_idx + 1]] = (
                self.merged_id[ranks[merge_idx]],
                -1,
            )
            ranks[merge_idx] = ranks[merge_idx - 1] = -1
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_idx + 1] = False
            positions = positions[keep_mask]
            ranks = ranks[keep_mask]
            lengths = lengths[can_merge] - 1
            stale_idx = np.flatnonzero(ranks[:-1] < 0)

    def _merge_with_heap(self, symbols: np.ndarray) -> None:
        """Apply BPE merges in place to one fragment of any length in O(n log n). Consumed symbols become -1."""
        size = len(symbols)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        ranks = [*self._ranks(symbols[:-1], symbols[1:]).tolist(), self.no_merge]
        heap = sorted(zip(ranks, range(size)))
        while (entry := heapq.heappop(heap))[0] < self.no_merge:
            rank, left = entry
            if ranks[left] != rank:
                continue
            right = next_pos[left]
            symbols[left], symbols[right], ranks[right] = self.merged_id[rank], -1, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left) if prev_pos[left] >= 0 else (left,):
                has_next = next_pos[pos] < size
                ranks[pos] = (
                    int(self._ranks(symbols[pos], symbols[next_pos[pos]]))
                    if has_next
                    else self.no_merge
                )
                heapq.heappush(heap, (ranks[pos], pos))


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        or any(
            token["normalized"] and config["normalizer"]
            for token in config["added_tokens"]
        )
        or (config["decoder"] or {"type": "ByteLevel"})["type"] != "ByteLevel"
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, dtype=np.int32, out=offsets[1:])
    return offsets


def _with_computed_columns(
    df: DataFrame,
    input_col: Column,
    size_fn: Callable,
    compute_fn: Callable,
    output_ddl: str,
) -> DataFrame:
    """Add the `output_ddl` columns by applying `compute_fn` to slices of `input_col`, streaming out each result."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)

    @arrow_udf(schema)
    def compute_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            split_points = (
                np.flatnonzero(
                    np.diff(np.cumsum(size_fn(batch).to_numpy()) // _SLICE_SIZE)
                )
                + 1
            )
            for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
                yield pa.StructArray.from_arrays(
                    compute_fn(batch[start:end]), schema.names
                )
                pa.default_memory_pool().release_unused()

    return unpack_rows(
        pack_rows(df, made=compute_in_slices(input_col)).select("row", "made.*"),
        *schema.names,
    )
