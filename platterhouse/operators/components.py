"""Connected components for graphs of any size and diameter."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from platterhouse.operators.side_tables import SideTable
from platterhouse.storage.scratch import materialize

# Number of Arrow batches of edges that a task holds in memory at once.
BATCHES_SETTING = "spark.platterhouse.linkBatches"
DEFAULT_BATCHES = 200


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `group` column holding the `id` of a representative node in each row's connected component."""
    joined_df = find_component_roots(edges).joined_to(nodes, ["id"], "left")
    return joined_df.withColumn("group", coalesce("leader", "id")).drop("leader")


def find_component_roots(edges: DataFrame) -> SideTable:
    """Map each node `id` in `edges` to the root (`leader`) of its connected component.

    `edges` has two id columns. In each pass, every task merges its edges into local components. Nodes seen
    by multiple tasks connect those components, forming a much smaller edge set for the next pass, which is
    partitioned by root. Each root is the component's first node in a pseudo-random order that is reseeded
    every pass, so even a long chain converges in a logarithmic number of passes. Once the remaining edges
    fit in one Arrow batch, they are merged in a single task.
    """
    conf = edges.sparkSession.conf
    max_batches = int(conf.get(BATCHES_SETTING, str(DEFAULT_BATCHES)))
    pending_edges = SideTable(edges.toDF("a", "b"))
    passes = []

    def merge_locally(df: DataFrame, batches_per_chunk: int | None) -> DataFrame:
        hashed_df = df.selectExpr(
            "a", "b", f"xxhash64({len(passes)}, a)", f"xxhash64({len(passes)}, b)"
        )
        return hashed_df.mapInArrow(
            _make_local_merger(batches_per_chunk), "id bigint, root bigint"
        )

    while pending_edges.count:
        if passes and pending_edges.count <= int(
            conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        ):
            passes.append(
                SideTable(
                    merge_locally(pending_edges.rows.coalesce(1), None).toDF(
                        "id", "leader"
                    )
                )
            )
            break
        local_roots = materialize(
            merge_locally(
                (
                    pending_edges.rows.hint("rebalance", "b")
                    if passes
                    else pending_edges.rows
                ),
                max_batches,
            )
        )
        min_root = expr(f"min_by(root, xxhash64({len(passes)}, root)) AS leader")
        passes.append(SideTable(local_roots.groupBy("id").agg(min_root)))
        pending_edges = SideTable(
            passes[-1]
            .joined_to(local_roots, ["id"])
            .selectExpr("root AS a", "leader AS b")
            .filter("a != b")
        )

    roots = (
        passes.pop() if passes else SideTable(pending_edges.rows.toDF("id", "leader"))
    )
    while passes:
        joined_df = roots.joined_to(
            passes.pop().rows.toDF("member", "id"), ["id"], "left"
        )
        roots = SideTable(
            joined_df.selectExpr("member AS id", "coalesce(leader, id) AS leader")
        )
    return roots


def _make_local_merger(batches_per_chunk: int | None) -> Callable:
    """Build the per-task union-find function. It is self-contained, so executors do not need this package installed."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            a, b, hash_a, hash_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            # Hashing a single 64-bit value is collision-free, so the hash serves as both node identifier and sort key.
            _, first_idx, inverse_idx = np.unique(
                np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
            )
            ids = np.concatenate([a, b])[first_idx]
            endpoints = inverse_idx.reshape(2, -1)
            parent = np.arange(len(ids))
            while endpoints.size:
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while not np.array_equal(parent, grandparent := parent[parent]):
                    parent = grandparent
                endpoints = parent[endpoints]
                endpoints = endpoints[:, endpoints[0] != endpoints[1]]
            yield pa.record_batch([ids, ids[parent]], names=["id", "root"])

    return merge
