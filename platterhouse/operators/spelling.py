"""Fuzzy matching within an edit distance of two, without comparing all pairs in a block.

Each text is split into segments. Two edits affect at most two segments, so a match must be identical
outside some pair of segments. Each pair therefore yields a signature, and only texts that share
a signature are compared. More segments mean more signatures but fewer false positives, so the
segment count grows with the block size.

Texts with a long common substring form an oversized signature bucket. They differ only in the two excluded
segments, so the search continues on that remainder: long remainders are segmented again, and short ones
are matched by deleting up to two characters.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, levenshtein, lit, xxhash64

from platterhouse.operators.rows import union_by_name
from platterhouse.operators.skew import skew_join, spread
from platterhouse.storage.scratch import materialize

MAX_EDITS = 2
MAX_SEGMENTS = 16

# A signature bucket with more texts than this is oversized.
MAX_SIGNATURE_TEXTS_SETTING = "spark.platterhouse.crowdedSignatureTexts"
DEFAULT_MAX_SIGNATURE_TEXTS = 16

# Remainders up to this length use deletion signatures.
SHORT_REMAINDER_LENGTH = 16

# Alignments of a text with an equal-length or shorter match: (total extra length, extra length in the first edited segment).
_ALIGNMENTS = ((0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 1))


def find_fuzzy_matches(probes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return distinct (`block`, `text`, `match`) rows for each probe's equal-length or shorter matches in its block.

    Both inputs must contain distinct (`block`, `text`) pairs. An edit inserts, deletes or replaces one
    code point.
    """
    matches = generate_candidate_pairs(probes, texts).filter(
        levenshtein("text", "match", MAX_EDITS) >= 0
    )
    return matches.distinct()


def generate_candidate_pairs(probes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the (`block`, `text`, `match`) candidates to compare, with one row per shared signature."""
    max_bucket_size = int(
        texts.sparkSession.conf.get(
            MAX_SIGNATURE_TEXTS_SETTING, str(DEFAULT_MAX_SIGNATURE_TEXTS)
        )
    )
    segment_count_expr = (
        f"int(least(greatest(ceil(sqrt(count(*)) / 5), 2), {MAX_SEGMENTS})) AS pieces"
    )
    blocks = texts.groupBy("block").agg(expr(segment_count_expr))

    def build_signatures(
        df: DataFrame, alignments: Sequence[tuple[int, int]]
    ) -> DataFrame:
        return _segment_signatures(spread(materialize(df), "block", "text"), alignments)

    def join_on_signature(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
        matches = index_df.selectExpr("signature", "block", "text AS match").hint(
            "merge"
        )
        return probe_df.join(matches, ["signature", "block"]).select(
            "block", "text", "match"
        )

    initial_cols = {"rest": col("text"), "signature": xxhash64("block")}
    sides = [
        skew_join(df, blocks, ["block"], "inner").withColumns(initial_cols)
        for df in (probes, texts)
    ]
    pairs = []
    while True:
        sides = [
            build_signatures(sides[0], _ALIGNMENTS),
            build_signatures(sides[1], [(0, 0)]),
        ]
        buckets = (
            sides[1]
            .groupBy("signature")
            .agg(count("*").alias("texts"), expr("max(length(rest)) AS longest"))
        )
        oversized = materialize(
            buckets.filter(f"texts > {max_bucket_size}").drop("texts")
        )
        if oversized.isEmpty():
            return union_by_name([*pairs, join_on_signature(*sides)])
        pairs.append(
            join_on_signature(
                *(skew_join(df, oversized, ["signature"], "left_anti") for df in sides)
            )
        )
        sides = [
            materialize(skew_join(df, oversized, ["signature"], "inner"))
            for df in sides
        ]
        pairs.append(
            join_on_signature(
                *(
                    _deletion_signatures(
                        df.filter(f"longest <= {SHORT_REMAINDER_LENGTH}")
                    )
                    for df in sides
                )
            )
        )
        sides = [
            df.filter(f"longest > {SHORT_REMAINDER_LENGTH}").withColumn(
                "pieces", lit(8)
            )
            for df in sides
        ]


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Generate signatures by deleting up to two characters, so remainders within two edits share a signature."""
    positions = "sequence({}, length(rest) + 1)"
    variant = "concat(left(rest, one - 1), substr(rest, one + 1, other - one - 1), substr(rest, other + 1))"
    variants = f"flatten(transform({positions.format(1)}, one -> transform({positions.format('one')}, other -> {variant})))"
    exploded = spread(texts, "block", "text").selectExpr(
        "*", f"explode(array_distinct({variants})) AS variant"
    )
    return exploded.selectExpr(
        "block", "text", "xxhash64(signature, variant) AS signature"
    )


def _segment_signatures(
    texts: DataFrame, alignments: Sequence[tuple[int, int]]
) -> DataFrame:
    """Generate the signatures a match of each `rest` would have under each alignment, with the new remainders.

    Adjacent segments have no text between them to shift, so they need only one alignment per length difference.
    """

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * size div pieces)"

    alignment_structs = ", ".join(
        f"struct({extra} AS extra, {shift} AS shift)" for extra, shift in alignments
    )
    prefix = f"left(rest, {offset_sql('one')})"
    middle = f"substr(rest, {offset_sql('one + 1')} + shift + 1, {offset_sql('other')} - {offset_sql('one + 1')})"
    suffix = f"right(rest, size - {offset_sql('other + 1')})"
    first = f"substr(rest, {offset_sql('one')} + 1, {offset_sql('one + 1')} - {offset_sql('one')} + shift)"
    second = f"substr(rest, {offset_sql('other')} + shift + 1, {offset_sql('other + 1')} - {offset_sql('other')} + extra - shift)"
    signature = f"xxhash64(signature, size, one, other, {prefix}, {middle}, {suffix})"
    return (
        texts.selectExpr("*", f"inline(array({alignment_structs}))")
        .selectExpr(
            "*",
            "length(rest) - extra AS size",
            "explode(sequence(0, pieces - 2)) AS one",
        )
        .selectExpr("*", "explode(sequence(one + 1, pieces - 1)) AS other")
        .filter("other > one + 1 OR shift = extra div 2")
        .selectExpr(
            "block",
            "text",
            f"{signature} AS signature",
            f"concat({first}, {second}) AS rest",
        )
    )
