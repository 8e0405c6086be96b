"""Naive reference implementations of the operators, and a synthetic text generator for test inputs."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

SYLLABLES = "ba ke li mo nu ra se ti vo zu an el".split()
VOCABULARY = [
    "".join(parts) for length in (2, 3) for parts in product(SYLLABLES, repeat=length)
]

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def random_text(seed, n_words):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, n=5):
    tokens = words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, 1))}
        if tokens
        else set()
    )


def jaccard_components(rows, n=5, threshold_percent=80):
    """Return (doc_id, n_shingles, component_id) for each (doc_id, text) row, using brute-force pairwise comparison."""
    shingle_sets = [(doc_id, shingles(text, n)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [doc for doc in shingle_sets if doc[0] is not None and doc[1]], 2
    ):
        overlap = len(left & right)
        if (
            100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
            and components[left_id] is not components[right_id]
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_set), min(components[doc_id]))
        for doc_id, shingle_set in shingle_sets
    ]


def text_statistics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for the text."""
    tokens = words(text)
    line_counts = Counter(line for line in (text or "").split("\n") if words(line))
    ngram_starts = defaultdict(list)
    for i in range(len(tokens) - 4):
        ngram_starts[tuple(tokens[i : i + 5])].append(i)
    repeated_positions = {
        i + offset
        for starts in ngram_starts.values()
        if len(starts) > 1
        for i in starts
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        line_counts.total() - len(line_counts),
        len(repeated_positions),
    )


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
