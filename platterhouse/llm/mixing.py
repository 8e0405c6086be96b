"""Temperature-based source mixing: flatten the token distribution, then fill each source's quota block by block."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from platterhouse.llm.frames import pack_rows, unpack_rows
from platterhouse.llm.ordering import with_prefix_sums
from platterhouse.llm.words import split_words_sql
from platterhouse.operators.side_tables import SideTable
from platterhouse.storage.scratch import materialize

_BISECTION_STEPS = 50


@dataclass(frozen=True)
class Mixture:
    """The resampled `rows`, the selected `exponent`, and each source's token count, weight and quota."""

    rows: DataFrame
    exponent: float
    sources: DataFrame


def mix_sources(
    docs: DataFrame,
    target_entropy: float = 1.0,
    max_epochs: float = 4.0,
    budget: int | None = None,
    tokens: Column | None = None,
    block_tokens: int = 65_536,
    seed: int = 0,
) -> Mixture:
    """Resample rows with `doc_id`, `source` and `text` so each source's share is proportional to tokens ** exponent.

    The exponent is lowered from 1 until the weights reach `target_entropy`, a fraction of the entropy of
    uniform weights, or until a source would be read more than `max_epochs` times. The mixture has `budget`
    tokens, by default the input total. `tokens` is the per-row count, by default its words plus an end token.

    Each source is hashed into blocks of about `block_tokens`, which are reshuffled every epoch.
    Sampling stops before the first document that would exceed the source's quota. A row is returned once for
    each `epoch` that samples it, with `n_tokens`, its source's `weight`, its `block` and a `position`
    from 0 to 1. Sorting by position keeps blocks contiguous and interleaves sources evenly.

    A null source is treated as a separate source. Every row counts as at least one token, even with null or
    empty text. Rows with the same id and text, including nulls, are sampled together. Empty input gives empty
    output. Input columns that share a name with an output column are overwritten.
    """
    token_count = (
        expr(f"size({split_words_sql('text')}) + 1") if tokens is None else tokens
    )
    packed = pack_rows(
        docs,
        source_key=expr(f"xxhash64({seed}, source, source IS NULL)"),
        doc_key=expr(f"xxhash64({seed}, doc_id, text)"),
        n_tokens=greatest(token_count.cast("bigint"), lit(1)),
    )
    doc_sizes = materialize(
        packed.select("row.source", "source_key", "doc_key", "n_tokens")
    )
    source_sizes = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("n_tokens").alias("tokens")
    )

    # Equal-sized sources share a weight. With T tokens in total, there are fewer than sqrt(2 T) distinct sizes.
    sources_by_size = dict(source_sizes.groupBy("tokens").count().collect())
    budget = (
        sum(size * count for size, count in sources_by_size.items())
        if budget is None
        else budget
    )
    exponent = find_exponent(sources_by_size, budget, target_entropy, max_epochs)
    normalizer = (
        math.fsum(count * size**exponent for size, count in sources_by_size.items())
        or 1.0
    )
    sources = source_sizes.withColumn("weight", F.pow("tokens", exponent) / normalizer)
    sources = sources.withColumn(
        "quota", F.round(col("weight") * budget).cast("bigint")
    )

    plan = SideTable(
        sources.selectExpr(
            "source_key",
            "weight",
            f"ceil(tokens / {block_tokens}) AS n_blocks",
            "int(quota div tokens) AS whole_epochs",
            "quota % tokens AS rest",
        )
    )
    keyed_docs = _with_last_epoch_sort_key(
        SideTable(_with_epoch_cutoffs(doc_sizes, plan)).joined_to(
            packed, ["source_key"]
        )
    )
    n_epochs = (
        "whole_epochs + int((draw, block, doc_key) < (stop_draw, stop_block, stop_key))"
    )
    replicated = keyed_docs.selectExpr(
        "*", f"posexplode(array_repeat(0, {n_epochs})) AS (epoch, unused)"
    )
    position = f"(epoch + {_hash_to_fraction_sql(_epoch_sort_key_sql('epoch'))}) / (whole_epochs + {_hash_to_fraction_sql('stop_draw')})"
    mixed = unpack_rows(
        replicated.withColumn("position", expr(position)),
        "n_tokens",
        "weight",
        "epoch",
        "block",
        "position",
    )
    return Mixture(mixed, exponent, sources.drop("source_key"))


def find_exponent(
    sources_by_size: Mapping[int, int],
    budget: int,
    target_entropy: float,
    max_epochs: float,
) -> float:
    """Return the largest exponent in [0, 1] that meets `target_entropy`, raised as needed to respect `max_epochs`."""
    if not sources_by_size:
        return 1.0
    sizes, counts = np.array(sorted(sources_by_size.items()), dtype=float).T
    if not 0 <= budget <= max_epochs * (sizes @ counts):
        raise ValueError(
            f"A budget of {budget} tokens cannot be filled within {max_epochs} epochs."
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def meets_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(weights * np.log(weights)) @ counts >= target_entropy * np.log(
            counts.sum()
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= max_epochs

    return max(
        _bisect(meets_target_entropy, safe=0.0, wanted=1.0),
        _bisect(is_within_max_epochs, safe=1.0, wanted=0.0),
    )


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Find the value closest to `wanted` that satisfies `predicate`, which must be monotonic and true at `safe`."""
    if predicate(wanted):
        return wanted
    for _ in range(_BISECTION_STEPS):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def _with_epoch_cutoffs(doc_sizes: DataFrame, plan: SideTable) -> DataFrame:
    """Add each source's cutoff to the plan: the first document in its last epoch that would exceed the quota."""
    keyed_docs = _with_last_epoch_sort_key(plan.joined_to(doc_sizes, ["source_key"]))
    blocks = keyed_docs.groupBy("source_key", "draw", "block", "rest").agg(
        F.sum("n_tokens").alias("tokens")
    )
    blocks, _ = with_prefix_sums(blocks, ["source_key", "draw", "block"], "tokens")
    source_offsets = SideTable(
        blocks.groupBy("source_key").agg(F.min("tokens_before").alias("start"))
    )
    blocks = source_offsets.joined_to(blocks, ["source_key"]).withColumn(
        "room", expr("rest - (tokens_before - start)")
    )
    cutoff_blocks = SideTable(
        blocks.filter("room >= 0 AND room < tokens").select(
            "source_key", "block", "room"
        )
    )

    cutoff_block_docs = cutoff_blocks.joined_to(keyed_docs, ["source_key", "block"])
    cutoff_block_docs = cutoff_block_docs.groupBy(
        "source_key", "draw", "block", "room", "doc_key"
    ).agg(F.sum("n_tokens").alias("tokens"))
    running_tokens = F.sum("tokens").over(
        Window.partitionBy("source_key").orderBy("doc_key")
    )
    over_quota = cutoff_block_docs.withColumn("filled", running_tokens).filter(
        "filled > room"
    )
    cutoffs = over_quota.groupBy("source_key", "draw", "block").agg(F.min("doc_key"))
    return plan.joined_to(
        cutoffs.toDF("source_key", "stop_draw", "stop_block", "stop_key"),
        ["source_key"],
    )


def _with_last_epoch_sort_key(df: DataFrame) -> DataFrame:
    return df.withColumn("block", expr("pmod(doc_key, n_blocks)")).withColumn(
        "draw", expr(_epoch_sort_key_sql("whole_epochs"))
    )


def _epoch_sort_key_sql(epoch: str) -> str:
    """Return SQL for the hash that orders a source's blocks within an epoch."""
    return f"xxhash64(source_key, {epoch}, block)"


def _hash_to_fraction_sql(hash_expr: str) -> str:
    return f"({hash_expr} / pow(2, 64) + 0.5D)"
