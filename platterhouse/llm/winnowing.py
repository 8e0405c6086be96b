"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from platterhouse.llm.words import SPACES, let, rolling_hashes_sql, sliding_reduce_sql

# Longer words count as several tokens, so that scripts without spaces also have k-grams.
TOKEN_CHARS = 24

_LOW_BITS = f"{2**32 - 1}L"


def with_fingerprints(docs: DataFrame, k: int = 4, window: int = 8) -> DataFrame:
    """Add the `fingerprint` of each row's `text`; see `winnow`. Nothing is shuffled.

    Repeated rows get equal fingerprints, no rows give no rows, and an input column of that name is replaced.
    """
    return docs.withColumn("fingerprint", winnow("text", k, window))


def winnow(text: str, k: int = 4, window: int = 8) -> Column:
    """The fingerprint of the text column of that name: an array of (hash, position), by position.

    Tokens are the lower-cased words. Every run of `k` tokens gets a rolling hash, and of every `window`
    neighbouring hashes the least is kept, judged by its upper 32 bits, and the rightmost in a tie.
    Positions count tokens from 0. Two texts that share a run of `k + window - 1` tokens are sure to share
    a hash from inside it, and runs shorter than `k` never match. About 2 in `window + 1` hashes are kept.

    A text too short for one window keeps its least hash, and one with fewer than `k` tokens a hash of them
    all. A null, empty or blank text has an empty fingerprint. The cost is linear in a text's length.
    """
    if window < 1:
        raise ValueError("A window holds at least one hash.")
    # The lower half of a key holds the position, inverted, so that the plain minimum settles ties to the right.
    keys = f"transform(hashes, (hash, position) -> (hash | {_LOW_BITS}) ^ position)"
    minima = sliding_reduce_sql(
        "keys", window, lambda left, right, _: f"least({left}, {right})"
    )
    winners = let(
        "keys",
        keys,
        f"if(size(keys) < {window}, array(array_min(keys)), array_distinct({minima}))",
    )
    position = f"int(~winner & {_LOW_BITS})"
    marks = f"transform({winners}, winner -> named_struct('hash', hashes[{position}], 'position', {position}))"
    chosen = f"""CASE
        WHEN size(tokens) >= {k} THEN {let("hashes", rolling_hashes_sql("tokens", k), marks)}
        WHEN size(tokens) > 0 THEN array(named_struct('hash', xxhash64(tokens), 'position', 0))
        ELSE array() END"""
    tokens = f"regexp_extract_all(lower(coalesce({text}, '')), r'[^{SPACES}]{{1,{TOKEN_CHARS}}}', 0)"
    return expr(let("tokens", tokens, chosen))


def fingerprint_similarity(one: str, other: str) -> Column:
    """The Jaccard similarity of the hashes in two fingerprint columns. Two empty fingerprints are alike."""
    both = f"size(array_intersect({one}.hash, {other}.hash))"
    either = f"size(array_union({one}.hash, {other}.hash))"
    return expr(f"coalesce(try_divide({both}, {either}), 1D)")


def shared_positions(one: str, other: str) -> Column:
    """The token positions in the first text of the marks whose hash the second has too: where a match lies."""
    ours = f"transform({one}, mark -> struct(mark.hash, mark.position))"
    theirs = f"transform(array_intersect({one}.hash, {other}.hash), hash -> named_struct('hash', hash, 'position', -1))"
    # Once sorted, each shared hash heads the run of its marks, and the next head or the end closes that run.
    heads = "filter(sequence(0, size(marks)), at -> NOT get(marks, at).hash <=> get(marks, at - 1).hash)"
    runs = (
        "transform(heads, (at, run) -> if(get(marks, at).position < 0, "
        "slice(marks, at + 2, heads[run + 1] - at - 1).position, array()))"
    )
    found = let("heads", heads, f"sort_array(flatten({runs}))")
    return expr(let("marks", f"sort_array(concat({ours}, {theirs}))", found))


def format_fingerprint(fingerprint: str) -> Column:
    """A fingerprint column written out as `HASH@position`, with hexadecimal hashes, parted by spaces."""
    marks = f"transform({fingerprint}, mark -> concat(hex(mark.hash), '@', string(mark.position)))"
    return expr(f"concat_ws(' ', {marks})")
