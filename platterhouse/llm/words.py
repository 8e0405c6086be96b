"""SQL expression builders for word-level text processing. Arguments are column names or lambda variables."""

from __future__ import annotations

from collections.abc import Callable

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
SPACES = r"\x20\x09-\x0D"


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds `name` to `value` within `body`, so `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def split_words_sql(text: str) -> str:
    """Return SQL that splits `text` on whitespace. Null text gives an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), r'[^{SPACES}]+', 0)"


def sliding_reduce_sql(
    values: str, width: int, combine: Callable[[str, str, int], str]
) -> str:
    """Return SQL that reduces each sliding window of `width` array elements, in about log2(width) passes.

    `combine(left, right, right_width)` merges the results of two adjacent sub-windows.
    """
    if width == 1:
        return values
    left_width = width - 1 if width % 2 else width // 2
    subwindows = f"runs_of_{left_width}"
    n_windows = f"greatest(size({values}) - {width - 1}, 0)"
    left_slice = f"slice({subwindows}, 1, {n_windows})"
    right_slice = (
        f"slice({values if width % 2 else subwindows}, {left_width + 1}, {n_windows})"
    )
    combined = f"zip_with({left_slice}, {right_slice}, (lhs, rhs) -> {combine('lhs', 'rhs', width - left_width)})"
    return let(subwindows, sliding_reduce_sql(values, left_width, combine), combined)


def rolling_hashes_sql(words: str, width: int) -> str:
    """Return SQL for the 64-bit rolling hash of each window of `width` words. `width` must be below 64.

    The hash is the cyclic polynomial h = rotate(h, 1) ^ rotate(outgoing word, width) ^ incoming word. Array
    functions carry no state between elements, so the same values are computed by combining shorter windows.
    """
    if not 0 < width < 64:
        raise ValueError("A rolling hash covers 1 to 63 words.")

    def combine_hashes(left: str, right: str, shift: int) -> str:
        return f"(shiftleft({left}, {shift}) | shiftrightunsigned({left}, {64 - shift})) ^ {right}"

    return let(
        "word_hashes",
        f"transform({words}, word -> xxhash64(word))",
        sliding_reduce_sql("word_hashes", width, combine_hashes),
    )
