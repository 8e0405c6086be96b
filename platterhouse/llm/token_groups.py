"""Task-level helpers for the Jaccard join: shingle hashing, document grouping and candidate verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# A group is emitted once it reaches this many members or total tokens. This bounds memory per task.
MAX_GROUP_MEMBERS = 256
MAX_GROUP_TOKENS = 1 << 17

# Maximum number of groups a task keeps open for new members.
_MAX_OPEN_GROUPS = 8

# An odd 64-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

GROUP_FIELDS = (
    "ids array<bigint>, leaders array<bigint>, tokens array<bigint>, members binary"
)


def shingle_set(text: bytes | None, n: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all word n-grams. Fewer than `n` words form one shingle."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    shingles = np.zeros(len(words) - width + bool(words), np.uint64)
    for offset in range(width):
        shingles = (
            shingles + hashes[offset : offset + len(shingles)]
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> 32
    return _sorted_unique(shingles.view(np.int64))


def select_anchors(token_sets: list[np.ndarray]) -> list[int]:
    """Select each set's minimum token as its anchor, so similar sets are likely to get the same one.

    If most of a set's tokens also occur in other sets in the batch, only those shared tokens are considered.
    Otherwise, in a large cluster of near-duplicates, any copy whose unique edit has a low hash would be isolated.
    """
    all_tokens = np.sort(np.concatenate(token_sets))
    repeated = np.append(
        _sorted_unique(all_tokens[1:][all_tokens[1:] == all_tokens[:-1]]),
        np.iinfo(np.int64).max,
    )
    anchors = []
    for tokens in token_sets:
        shared = tokens[repeated[repeated.searchsorted(tokens)] == tokens]
        anchors.append(
            int((shared if 2 * len(shared) > len(tokens) else tokens)[0])
            if len(tokens)
            else 0
        )
    return anchors


class Member(NamedTuple):
    anchor: int
    doc_id: int
    tokens: np.ndarray


@dataclass(frozen=True)
class Group:
    """A group of similar documents, with the sorted union of their `tokens` and a document-token `matrix`.

    Members of the same connected component within the group share a leader: the component's smallest id.
    """

    ids: np.ndarray
    leaders: np.ndarray
    tokens: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, members: list[Member], threshold_pct: int) -> Group:
        ids = np.array([member.doc_id for member in members])
        all_tokens = _sorted_unique(
            np.concatenate([member.tokens for member in members])
        )
        matrix = np.zeros((len(members), len(all_tokens)), bool)
        for row, member in zip(matrix, members):
            row[all_tokens.searchsorted(member.tokens)] = True
        sizes = matrix.sum(axis=1)
        overlap, union = _compute_overlap_sizes(matrix, sizes, matrix, sizes)
        adjacency = 100 * overlap >= threshold_pct * union
        leaders = ids
        while not np.array_equal(
            leaders,
            new_leaders := np.where(adjacency, leaders, leaders.max()).min(axis=1),
        ):
            leaders = new_leaders
        return cls(ids, leaders, all_tokens, matrix)

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> Group:
        ids, leaders, tokens = (
            row[name].values.to_numpy() for name in ("ids", "leaders", "tokens")
        )
        bits = np.unpackbits(
            np.frombuffer(row["members"].as_buffer(), np.uint8),
            count=len(ids) * len(tokens),
        )
        return cls(ids, leaders, tokens, bits.view(bool).reshape(len(ids), -1))

    def as_row(self) -> tuple:
        return self.ids, self.leaders, self.tokens, np.packbits(self.matrix).tobytes()

    def postings(
        self, shared_tokens: np.ndarray, threshold_pct: int
    ) -> Iterator[np.ndarray]:
        """Yield prefix-filter postings as rows of (token, leader, size, reach).

        `shared_tokens` holds the tokens that also occur in other groups, rarest first. A token is emitted if it
        could be the first one a member shares with a match. The number of tokens remaining from that position
        gives an upper bound on the size of the match (the reach). Members with the same leader are aggregated
        to their minimum size and maximum reach.
        """
        sizes = self.matrix.sum(axis=1, keepdims=True)
        has_token = self.matrix[:, self.tokens.searchsorted(shared_tokens)]
        remaining = np.cumsum(has_token[:, ::-1], axis=1)[:, ::-1]
        match_size_bound = remaining * (100 + threshold_pct) // threshold_pct - sizes
        in_prefix = has_token & (100 * match_size_bound >= threshold_pct * sizes)
        for leader in set(self.leaders[in_prefix.any(axis=1)].tolist()):
            in_component = self.leaders == leader
            min_size = np.where(
                in_prefix[in_component], sizes[in_component], sizes.max()
            ).min(axis=0)
            max_bound = np.where(
                in_prefix[in_component], match_size_bound[in_component], 0
            ).max(axis=0)
            yield np.column_stack(
                [
                    shared_tokens,
                    np.full(len(shared_tokens), leader),
                    min_size,
                    max_bound,
                ]
            )[max_bound > 0]

    def search(
        self, queries: Group, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, member indices and Jaccard similarities of all matches with `queries`.

        A query's overlap with the group's token union is an upper bound on its overlap with any member.
        Exact similarities are computed only for queries whose bound meets the threshold.
        """
        _, query_cols, member_cols = np.intersect1d(
            queries.tokens, self.tokens, assume_unique=True, return_indices=True
        )
        query_sizes = queries.matrix.sum(axis=1)
        sizes = self.matrix.sum(axis=1)
        in_union = queries.matrix[:, query_cols]
        candidates = np.flatnonzero(
            100 * in_union.sum(axis=1)
            >= threshold_pct * np.maximum(query_sizes, sizes.min())
        )
        if not len(candidates):
            return candidates, candidates, np.empty(0)
        overlap, union = _compute_overlap_sizes(
            in_union[candidates],
            query_sizes[candidates],
            self.matrix[:, member_cols],
            sizes,
        )
        query_idx, member_idx = np.nonzero(100 * overlap >= threshold_pct * union)
        return (
            candidates[query_idx],
            member_idx,
            overlap[query_idx, member_idx] / union[query_idx, member_idx],
        )

    def links_from(self, queries: Group, threshold_pct: int) -> set[tuple[int, int]]:
        """Return the distinct (query leader, member leader) pairs for the matches found by `search`."""
        query_idx, member_idx, _ = self.search(queries, threshold_pct)
        return set(
            zip(queries.leaders[query_idx].tolist(), self.leaders[member_idx].tolist())
        )


def form_groups(
    members: Iterable[Member], threshold_pct: int, max_members: int
) -> Iterator[Group]:
    """Group documents sorted by anchor. Each joins a group whose first member shares at least half its tokens."""
    for _, anchor_members in groupby(members, lambda member: member.anchor):
        open_groups: list[list[Member]] = []
        for member in anchor_members:
            matches = (
                idx
                for idx, group in enumerate(open_groups)
                if _has_half_overlap(group[0].tokens, member.tokens)
            )
            group = [] if (idx := next(matches, None)) is None else open_groups.pop(idx)
            group.append(member)
            if (
                len(group) >= max_members
                or len(group) * len(member.tokens) >= MAX_GROUP_TOKENS
            ):
                yield Group.of(group, threshold_pct)
            else:
                open_groups.insert(0, group)
            if len(open_groups) > _MAX_OPEN_GROUPS:
                yield Group.of(open_groups.pop(), threshold_pct)
        yield from (Group.of(group, threshold_pct) for group in open_groups)


def _has_half_overlap(tokens: np.ndarray, other_tokens: np.ndarray) -> bool:
    return 2 * len(np.intersect1d(tokens, other_tokens, assume_unique=True)) >= max(
        len(tokens), len(other_tokens)
    )


def _compute_overlap_sizes(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise intersection and union sizes for the rows of two set membership matrices."""
    exact_dtype = np.float32 if left.shape[1] < 1 << 24 else np.float64
    overlap = (left.astype(exact_dtype) @ right.astype(exact_dtype).T).astype(np.int64)
    return overlap, left_sizes[:, None] + right_sizes - overlap


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
