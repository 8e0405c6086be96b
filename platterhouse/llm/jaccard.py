"""Exact Jaccard similarity self-join on word n-grams, using a token-group matrix.

The matrix follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). A token is
the 64-bit hash of a shingle.

1. Prefilter documents that have too many unique tokens to match any other document.
2. Cluster the remaining documents into groups of bounded size. Each group stores the union of its tokens.
3. Index which groups contain each token. Scanning tokens from rarest to most frequent finds the groups that
   could overlap enough, so boilerplate shared by many documents generates no candidate pairs.
4. For each candidate pair, use each query's overlap with the union to decide whether to search the group.

Each group is first compared only with the best candidate for each of its tokens, which connects a cluster
of duplicates at linear cost. All later comparisons are between different connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    sha2,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platterhouse.llm.frames import pack_rows, limit_arrow_batch_size, unpack_rows
from platterhouse.llm.token_groups import (
    GROUP_FIELDS,
    MAX_GROUP_MEMBERS,
    Group,
    Member,
    select_anchors,
    form_groups,
    shingle_set,
)
from platterhouse.operators.components import find_component_roots
from platterhouse.operators.rows import deduplicate_by_key
from platterhouse.operators.side_tables import SideTable
from platterhouse.operators.skew import skew_join
from platterhouse.storage.scratch import materialize

# A task flushes its buffered rows once they hold about this many values.
_BATCH_VALUES = 1 << 20

_LINKABLE = "doc_id IS NOT NULL AND n_shingles > 0"
_SIZE_FILTER = "size <= other_reach AND other_size <= reach"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their `n`-word shingle sets is at least `percent` percent."""

    n: int = 5
    percent: int = 80
    group_members: int = MAX_GROUP_MEMBERS

    def __post_init__(self) -> None:
        if self.n < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the similarity lies from 1 to 100 percent."
            )


def find_jaccard_components(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the minimum id in its connected component.

    Expects an integer `doc_id` and a `text` column. Words are split on ASCII whitespace, and A-Z are lowercased.
    A text with fewer than `n` words has one shingle. A null, empty or blank text has none and never matches.
    Texts are never truncated, and the threshold is inclusive. Barring 64-bit hash collisions, the components
    are the same as those from an all-pairs comparison.

    Rows that share an id are all returned, and form one node with the edges of all their texts. A row with a
    null id never matches and has a null component. Empty input gives empty output. Other columns are ignored.
    """
    singletons, token_sets = _prefilter_documents(docs, similarity)
    groups = materialize(_build_groups(token_sets.where(_LINKABLE), similarity))
    member_edges = (
        groups.selectExpr("inline(arrays_zip(ids, leaders))")
        .toDF("id", "other")
        .where("id != other")
    )

    postings = _with_hubs(materialize(_build_postings(groups, similarity)))
    hub_pairs = _distinct_pairs(postings.where(_SIZE_FILTER))
    components = find_component_roots(
        member_edges.union(_opened(hub_pairs, groups, similarity))
    )
    postings = components.joined_to(
        postings.withColumnRenamed("leader", "id"), ["id"], "left"
    )
    candidates = _find_cross_component_candidates(
        postings.withColumn("class", coalesce("leader", "id"))
    )
    remaining_pairs = _distinct_pairs(
        hub_pairs.joined_to(candidates, ["group_id", "other_id"], "left_anti")
    )
    if (
        remaining_pairs.count
        and (new_edges := SideTable(_opened(remaining_pairs, groups, similarity))).count
    ):
        components = find_component_roots(components.rows.union(new_edges.rows))

    component_ids = SideTable(
        components.rows.groupBy("leader").agg(F.min("id").alias("component_id"))
    )
    sizes = token_sets.selectExpr("doc_id AS id", "n_shingles")
    labeled = component_ids.joined_to(
        components.joined_to(sizes, ["id"], "left"), ["leader"], "left"
    )
    labeled_singletons = singletons.withColumn("component_id", col("doc_id"))
    return labeled_singletons.union(
        labeled.selectExpr("id", "n_shingles", "coalesce(component_id, id)")
    )


def find_jaccard_edges(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return matching pairs as `doc_id`, a greater `other_id` and their `jaccard` similarity.

    Documents with identical shingle sets are linked to their minimum id, which represents them all. Every edge
    between distinct sets is returned, so n near duplicates of one text produce n * (n - 1) / 2 rows; use
    `find_jaccard_components` for large clusters. Edge cases are handled as in that function.
    """
    token_sets = (
        _prefilter_documents(docs, similarity)[1]
        .where(_LINKABLE)
        .withColumn("digest", sha2("tokens", 256))
    )
    token_sets = SideTable(
        token_sets.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    ).joined_to(token_sets, ["digest"])
    groups = materialize(
        _build_groups(token_sets.where("doc_id = first_id"), similarity)
    )
    postings = _with_hubs(materialize(_build_postings(groups, similarity))).withColumn(
        "class", col("group_id")
    )
    pairs = _distinct_pairs(_find_cross_component_candidates(postings)).rows.union(
        groups.where("size(ids) > 1").select("group_id", "group_id")
    )

    def find_matches(batch: pa.RecordBatch) -> Iterator[tuple]:
        for payloads in zip(*batch.columns):
            queries, group = map(Group.from_row, payloads)
            query_idx, member_idx, jaccard = group.search(queries, similarity.percent)
            yield queries.ids[query_idx], group.ids[member_idx], jaccard

    schema = "a array<bigint>, b array<bigint>, jaccard array<double>"
    matches = _map_partitions(
        _join_group_payloads(SideTable(pairs), groups),
        _make_batch_mapper(find_matches),
        schema,
    )
    edges = matches.selectExpr("inline(arrays_zip(a, b, jaccard))").union(
        token_sets.selectExpr("first_id", "doc_id", "1D")
    )
    edges_by_pair = edges.where("a != b").groupBy(
        least("a", "b").alias("doc_id"), greatest("a", "b").alias("other_id")
    )
    return edges_by_pair.agg(F.max("jaccard").alias("jaccard"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the rows with the minimum `doc_id` in each component from `find_jaccard_components`.

    Rows with the same id and text are deduplicated. Rows with a null id are all kept, as are all columns.
    """
    components = (
        find_jaccard_components(docs, similarity)
        .dropna()
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = components.where("doc_id != component_id OR count > 1")
    duplicates = SideTable(
        duplicates.selectExpr("doc_id", "doc_id = component_id AS first")
    )
    packed = pack_rows(docs, doc_id=col("doc_id").cast("bigint"), digest=md5("text"))
    flagged = duplicates.joined_to(packed, ["doc_id"], "left")
    deduplicated = flagged.where("first IS NULL")
    if not duplicates.rows.where("first").isEmpty():
        deduplicated = deduplicated.union(
            deduplicate_by_key(
                flagged.where("first"), ["doc_id", "digest"], [md5(to_json("row"))]
            )
        )
    return unpack_rows(deduplicated)


def _prefilter_documents(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle counts of proven singletons and the materialized token sets of all other documents."""
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "binary(text) AS text")
    prefiltered = materialize(
        _with_singleton_sizes(texts.where("doc_id IS NOT NULL"), similarity)
    )
    candidates = SideTable(
        prefiltered.where("n_shingles IS NULL").selectExpr("doc_id", "true AS suspect")
    )
    candidate_texts = candidates.joined_to(texts, ["doc_id"], "left").where(
        "suspect OR doc_id IS NULL"
    )
    return prefiltered.where("n_shingles IS NOT NULL"), materialize(
        _build_token_sets(candidate_texts, similarity)
    )


def _with_singleton_sizes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return every id, with `n_shingles` set if the document provably has no match and null otherwise.

    A match can lack at most (100 - percent)% of a document's tokens, so a larger share of unique tokens rules
    one out. Only a fixed slice of the hash space is checked, wide enough to decide most documents. Skipped
    tokens and collisions between truncated hashes can only cause a singleton to be missed.
    """
    sample_threshold = int(
        2**16 * min(1.0, 0.02 + 1.5 * (100 - similarity.percent) / 100)
    )

    def sample_tokens(batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            tokens = shingle_set(text.as_py(), similarity.n)
            yield doc_id, len(tokens), tokens[tokens & 0xFFFF < sample_threshold] >> 16

    tokens = _map_partitions(
        texts,
        _make_batch_mapper(sample_tokens),
        "doc_id bigint, size bigint, tokens array<bigint>",
    )
    token_stats = tokens.selectExpr(
        "explode(tokens) AS token", "doc_id", "size"
    ).groupBy("token")
    token_stats = token_stats.agg(
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
        count("*").alias("n"),
    )
    # A row with a size represents a token unique to the document; a null size represents the document itself.
    token_and_doc_rows = (
        token_stats.where("n = 1")
        .select("doc_id", "size")
        .union(texts.select("doc_id", lit(None)))
    )
    is_singleton = f"count_if(size IS NULL) = 1 AND 100 * count(size) > {100 - similarity.percent} * min(size)"
    return token_and_doc_rows.groupBy("doc_id").agg(
        expr(f"if({is_singleton}, min(size), NULL) AS n_shingles")
    )


def _build_token_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        token_sets = [shingle_set(text.as_py(), similarity.n) for text in batch["text"]]
        for doc_id, tokens, anchor in zip(
            batch["doc_id"].to_pylist(), token_sets, select_anchors(token_sets)
        ):
            yield doc_id, len(tokens), anchor, tokens.tobytes()

    schema = "doc_id bigint, n_shingles bigint, anchor bigint, tokens binary"
    return _map_partitions(
        texts.select("doc_id", "text"), _make_batch_mapper(tokenize_batch), schema
    )


def _build_groups(token_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Group similar token sets. Range partitioning splits the sets of a hot anchor across tasks."""

    def group_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        members = (
            Member(
                anchor.as_py(), doc_id.as_py(), np.frombuffer(tokens.as_py(), np.int64)
            )
            for batch in batches
            for anchor, doc_id, tokens in zip(*batch.columns)
        )
        return (
            group.as_row()
            for group in form_groups(
                members, similarity.percent, similarity.group_members
            )
        )

    sort_cols = ["anchor", "n_shingles", "doc_id"]
    sorted_sets = (
        token_sets.select(*sort_cols, "tokens")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    groups = _map_partitions(
        sorted_sets.select("anchor", "doc_id", "tokens"), group_partition, GROUP_FIELDS
    )
    return groups.withColumn("group_id", monotonically_increasing_id())


def _build_postings(groups: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build postings for the tokens that can be the first overlap between two groups; see `Group.postings`."""
    matrix = groups.selectExpr("explode(tokens) AS token", "group_id")
    shared_tokens = materialize(matrix.groupBy("token").count().where("count > 1"))
    rarest_first = expr(
        "sort_array(collect_list(struct(count, token))).token AS shared"
    )
    tokens_by_group = (
        skew_join(matrix, shared_tokens, ["token"], "inner")
        .groupBy("group_id")
        .agg(rarest_first)
    )

    def emit_postings(batch: pa.RecordBatch) -> Iterator[tuple]:
        for group_id, tokens, group in zip(*batch.columns):
            for postings in Group.from_row(group).postings(
                tokens.values.to_numpy(), similarity.percent
            ):
                yield group_id.as_py(), *postings.T

    posting_cols = ["token", "leader", "size", "reach"]
    schema = ", ".join(
        ["group_id bigint", *(f"{name} array<bigint>" for name in posting_cols)]
    )
    postings = _map_partitions(
        tokens_by_group.join(_select_group_payloads(groups), "group_id"),
        _make_batch_mapper(emit_postings),
        schema,
    )
    return postings.select("group_id", inline(arrays_zip(*posting_cols)))


def _with_hubs(postings: DataFrame) -> DataFrame:
    """Prune postings by size bounds and attach each token's hub, the posting with the highest reach / size."""
    hub = expr(
        "max(struct(reach / size, group_id AS other_id, size AS other_size, reach AS other_reach)) AS hub"
    )
    bounds = [
        F.min("size").alias("least"),
        F.max("reach").alias("furthest"),
        count("*").alias("n"),
    ]
    hubs = (
        postings.groupBy("token").agg(hub, *bounds).where("n > 1 AND least <= furthest")
    )
    hubs = SideTable(
        hubs.select(
            "token",
            "least",
            "furthest",
            "hub.other_id",
            "hub.other_size",
            "hub.other_reach",
        )
    )
    return materialize(
        hubs.joined_to(postings, ["token"]).where("size <= furthest AND least <= reach")
    )


def _find_cross_component_candidates(postings: DataFrame) -> DataFrame:
    """Pair postings from different components (`class`), pruning per component before joining to its groups."""
    postings = postings.select("token", "group_id", "class", "size", "reach")
    # The smaller document of a matching pair always has size <= reach, so only those postings need probing.
    targets = postings.where("size <= reach").selectExpr(
        "token",
        "class AS other_class",
        "group_id AS other_id",
        "size AS other_size",
        "reach AS other_reach",
    )
    bounds = [
        F.min("other_size").alias("other_size"),
        F.max("other_reach").alias("other_reach"),
    ]
    candidates = SideTable(
        targets.groupBy("token", "other_class").agg(*bounds)
    ).joined_to(postings, ["token"])
    candidates = candidates.where(f"class != other_class AND {_SIZE_FILTER}").drop(
        "other_size", "other_reach"
    )
    return (
        SideTable(targets)
        .joined_to(candidates, ["token", "other_class"])
        .where(_SIZE_FILTER)
    )


def _distinct_pairs(candidates: DataFrame) -> SideTable:
    return SideTable(
        candidates.where("group_id != other_id")
        .select("group_id", "other_id")
        .distinct()
    )


def _opened(
    pairs: SideTable, groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Query group `other_id` with the members of `group_id` and return the resulting edges between leaders."""

    def verify_pairs(batch: pa.RecordBatch) -> Iterator[tuple]:
        for queries, group in zip(*batch.columns):
            yield from Group.from_row(group).links_from(
                Group.from_row(queries), similarity.percent
            )

    return _map_partitions(
        _join_group_payloads(pairs, groups),
        _make_batch_mapper(verify_pairs),
        "id bigint, other bigint",
    )


def _join_group_payloads(pairs: SideTable, groups: DataFrame) -> DataFrame:
    """Return both group payloads for each pair. Unpaired groups are not shuffled, and a skew join spreads hot hubs."""
    paired_ids = SideTable(
        pairs.rows.selectExpr("explode(array(group_id, other_id)) AS group_id")
    )
    payloads = _select_group_payloads(
        paired_ids.joined_to(groups, ["group_id"], "left_semi")
    )
    other_payloads = payloads.toDF("other_id", "other_body")
    joined = skew_join(
        pairs.rows.join(payloads, "group_id"),
        other_payloads,
        ["other_id"],
        "inner",
        hot_in=pairs.rows,
    )
    return joined.select("body", "other_body")


def _select_group_payloads(groups: DataFrame) -> DataFrame:
    return groups.selectExpr(
        "group_id", "struct(ids, leaders, tokens, members) AS body"
    )


def _make_batch_mapper(
    batch_fn: Callable[[pa.RecordBatch], Iterable[tuple]],
) -> Callable:
    return lambda batches: (
        row for batch in batches if batch.num_rows for row in batch_fn(batch)
    )


def _map_partitions(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `partition_fn` to each partition and return its tuples to Spark in Arrow batches of bounded size."""
    limit_arrow_batch_size(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_record_batch(buffer: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(values, field.type)
                for values, field in zip(zip(*buffer), arrow_schema)
            ],
            arrow_schema,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for row in partition_fn(batches):
            buffer.append(row)
            buffer_size += sum(
                len(value) if isinstance(value, np.ndarray | bytes) else 8
                for value in row
            )
            if buffer_size >= _BATCH_VALUES:
                yield to_record_batch(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return rows.mapInArrow(process_partition, schema)
