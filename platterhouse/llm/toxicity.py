"""A toxicity classifier trained not to flag text merely for mentioning an identity group.

Training uses a counterfactual logit pairing penalty (Garg et al., 2019).
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, compress, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, expr, xxhash64

from platterhouse.llm.frames import limit_arrow_batch_size
from platterhouse.operators.side_tables import SideTable
from platterhouse.storage.scratch import materialize

# Each tuple holds interchangeable identity terms and ends with a neutral term.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
        "transgender",
        "trans",
        "local",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
        "local",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
        "local",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "nigerian",
        "turkish",
        "german",
        "french",
        "local",
    ),
    (
        "male",
        "female",
        "nonbinary",
        "disabled",
        "deaf",
        "blind",
        "autistic",
        "elderly",
        "young",
        "local",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "hindus",
        "immigrants",
        "refugees",
        "gays",
        "lesbians",
        "women",
        "men",
        "people",
    ),
    ("woman", "man", "girl", "boy", "jew", "immigrant", "refugee", "person"),
)

# Passages are sliding windows of 2 * STRIDE words that start STRIDE words apart.
STRIDE = 64

# A word's terms are the word itself and its prefixes of these lengths, so inflected forms share features.
STEM_LENGTHS = (4, 5, 6, 7)

_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"[.!?\n]")

# Approximate size at which a task clears its word cache or flushes its term counts.
_MAX_CACHED_WORDS = 300_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `max_rows` limits the sample size and `max_terms` the vocabulary size."""

    max_rows: int = 30_000
    max_terms: int = 4_000
    pairing_penalty: float = 1.0
    sparsity_penalty: float = 0.4
    steps: int = 600
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model in which a passage's logit is `bias` plus the `weights` of its terms.

    A word counts once per distinct preceding word, other than itself. An insult therefore adds weight
    in each new context, but not through consecutive repeats or duplicated lines.
    """

    weights: Mapping[str, float]
    bias: float

    def scores(self, texts: Iterable[str | None]) -> Iterator[float]:
        """Yield each text's toxicity probability, taken as the maximum over all its passages."""
        term_cache = _TermIdCache(self.weights)
        weights = list(self.weights.values())
        for text in texts:
            logits = (
                sum(weights[term_id] for term_id in passage)
                for passage in term_cache.passages(_words(text))
            )
            yield float(_sigmoid(self.bias + max(logits, default=0.0)))


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a `score` from 0 to 1 for the full `text`, and `predicted`, which is 1 if `score >= threshold`.

    Scoring uses only the text and needs no shuffle. Null or empty text scores the same as text with no
    known terms. Duplicate rows get the same score, empty input gives empty output, and existing columns
    with the output names are overwritten.
    """
    limit_arrow_batch_size(docs_df.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text.as_py() for text in texts), pa.float64())

    return docs_df.withColumn("score", score("text")).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def fit_toxicity(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the rows of `docs_df` (`doc_id`, `text`) labelled in `labels_df` (`doc_id`, `toxic` 0 or 1).

    At most `config.max_rows` ids are sampled by hash. Spark counts their terms, selects those associated with
    toxic texts, and converts each text to its distinct passages containing those terms. It also swaps the
    identity terms in every sentence and counts the swaps, grouped by the terms removed and added. Training
    minimises the log loss of each text's highest-scoring passage plus `pairing_penalty` times the squared
    logit difference caused by a swap.

    Null ids and labels are ignored. Duplicate ids and identical texts count once, with their mean label.
    If there is no labelled text, the model scores every text 0.1.
    """
    limit_arrow_batch_size(docs_df.sparkSession)
    mean_labels_df = (
        labels_df.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("avg(int(toxic)) AS toxic"))
    )
    sampled_labels = SideTable(
        mean_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_rows)
    )
    labelled_df = sampled_labels.joined_to(docs_df.select("doc_id", "text"), ["doc_id"])
    sample_df = materialize(
        labelled_df.groupBy("text").agg(avg("toxic").alias("toxic"))
    )
    terms = _select_predictive_terms(sample_df, config.max_terms)
    swaps = _count_identity_swaps(sample_df, terms, config.identity_terms)
    weights, bias = _fit_weights(
        _build_training_examples(sample_df, terms), swaps, len(terms), config
    )
    return ToxicityModel(
        {term: float(weight) for term, weight in zip(terms, weights) if weight > 0},
        bias,
    )


def generate_counterfactuals(
    text: str | None, substitutes: Mapping[str, Sequence[str]]
) -> Iterator[tuple[list[str], list[str]]]:
    """For each sentence with an identity term, yield its words and a copy with the identity terms swapped."""
    rng = random.Random(text or "")
    for sentence in _SENTENCE_END.split(text or ""):
        words = _words(sentence)
        if not substitutes.keys().isdisjoint(words):
            yield words, [
                rng.choice(substitutes[word]) if word in substitutes else word
                for word in words
            ]


class _TermIdCache(dict):
    """A lazily populated mapping from each word to the ids of its in-vocabulary terms."""

    def __init__(self, terms: Iterable[str]) -> None:
        super().__init__()
        self.numbers = {term: term_id for term_id, term in enumerate(terms)}
        self.openings = {term.rstrip("-")[: STEM_LENGTHS[0]] for term in self.numbers}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        terms = _extract_terms(word) if word[: STEM_LENGTHS[0]] in self.openings else ()
        self[word] = term_ids = tuple(
            self.numbers[term] for term in terms if term in self.numbers
        )
        return term_ids

    def terms_of(self, words: Sequence[str]) -> tuple[int, ...]:
        return self._terms_at(words, range(len(words)))

    def passages(self, words: Sequence[str]) -> Iterator[tuple[int, ...]]:
        """Return the term ids of each passage that contains in-vocabulary terms."""
        hits = defaultdict(list)
        for pos in compress(count(), map(self.__getitem__, words)):
            hits[pos // STRIDE].append(pos)
        return (
            self._terms_at(words, chain(positions, hits.get(block + 1, ())))
            for block, positions in hits.items()
        )

    def _terms_at(
        self, words: Sequence[str], positions: Iterable[int]
    ) -> tuple[int, ...]:
        bigrams = {(words[pos - 1] if pos else None, words[pos]) for pos in positions}
        return tuple(
            sorted(
                chain.from_iterable(
                    self[word] for prev_word, word in bigrams if prev_word != word
                )
            )
        )


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _extract_terms(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}-" for length in STEM_LENGTHS if length < len(word)),
    ]


def _sigmoid(logit: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)


def _select_predictive_terms(sample_df: DataFrame, max_terms: int) -> list[str]:
    """Return the terms whose texts are toxic well above the base rate, most significant first."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (text.as_py(), toxic.as_py())
            for batch in batches
            for text, toxic in zip(*batch.columns)
        )
        while head := list(islice(rows, 1)):
            doc_freq, toxic_freq = Counter(), Counter()
            for text, toxic in chain(head, rows):
                terms = set(chain.from_iterable(map(_extract_terms, set(_words(text)))))
                doc_freq.update(terms)
                toxic_freq.update(terms if toxic else ())
                if len(doc_freq) >= _MAX_CACHED_WORDS:
                    break
            counts = {
                "term": list(doc_freq),
                "texts": list(doc_freq.values()),
                "toxic": [toxic_freq[term] for term in doc_freq],
            }
            yield pa.record_batch(
                counts,
                pa.schema(
                    {"term": pa.string(), "texts": pa.int64(), "toxic": pa.int64()}
                ),
            )

    binarized_df = sample_df.selectExpr("text", "toxic >= 0.5 AS toxic")
    base_rate = binarized_df.selectExpr(
        "(count_if(toxic) + 0.5D) / (count(*) + 1)"
    ).first()[0]
    counts_df = (
        binarized_df.mapInArrow(count_terms, "term string, texts bigint, toxic bigint")
        .groupBy("term")
        .sum()
    )
    min_toxic_rate = 3 * base_rate / (1 + 2 * base_rate)  # Three times the base odds.
    predictive_df = counts_df.toDF("term", "texts", "toxic").filter(
        f"toxic >= 2 AND toxic / texts >= {min_toxic_rate}D"
    )
    top_terms_df = predictive_df.orderBy(
        expr(f"({base_rate}D * texts - toxic) / sqrt(texts)"), "term"
    ).limit(max_terms)
    return [row.term for row in top_terms_df.collect()]


def _build_training_examples(sample_df: DataFrame, terms: Sequence[str]) -> pa.Table:
    """Return each text's label and the term ids of its distinct `passages`."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_cache = _TermIdCache(terms)
        passages_type = pa.list_(pa.list_(pa.int32()))
        for batch in batches:
            passages = [
                sorted(set(term_cache.passages(_words(text.as_py())))) or [()]
                for text in batch["text"]
            ]
            yield pa.record_batch(
                [batch["toxic"], pa.array(passages, passages_type)],
                names=["toxic", "passages"],
            )

    examples_df = sample_df.mapInArrow(
        featurize, "toxic double, passages array<array<int>>"
    )
    return (
        examples_df.selectExpr("*", "xxhash64(*) AS place").toArrow().sort_by("place")
    )


def _count_identity_swaps(
    sample_df: DataFrame, terms: Sequence[str], identity_terms: Sequence[Sequence[str]]
) -> pa.Table:
    """Count `sentences` by the term ids that an identity swap removes (`lost`) and adds (`gained`)."""
    substitutes = {
        term: [x for x in category if x != term]
        for category in identity_terms
        for term in category[:-1]
    }

    def count_swaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_cache = _TermIdCache(terms)
        term_ids_type = pa.list_(pa.int32())
        schema = pa.schema(
            {"lost": term_ids_type, "gained": term_ids_type, "sentences": pa.int64()}
        )
        for batch in batches:
            swap_counts = Counter()
            for pair in chain.from_iterable(
                generate_counterfactuals(text.as_py(), substitutes)
                for text in batch["text"]
            ):
                original, swapped = (
                    Counter(term_cache.terms_of(sentence)) for sentence in pair
                )
                swap_counts[
                    tuple((original - swapped).elements()),
                    tuple((swapped - original).elements()),
                ] += 1
            if swap_counts:
                yield pa.record_batch(
                    [*zip(*swap_counts), list(swap_counts.values())], schema=schema
                )

    counts_df = sample_df.select("text").mapInArrow(
        count_swaps, "lost array<int>, gained array<int>, sentences bigint"
    )
    swaps_df = counts_df.groupBy("lost", "gained").agg(
        F.sum("sentences").alias("sentences")
    )
    return (
        swaps_df.selectExpr("*", "xxhash64(size(lost), lost, gained) AS place")
        .toArrow()
        .sort_by("place")
    )


class _TermCountMatrix:
    """A sparse count matrix with one column per term and one row per list of term ids."""

    def __init__(self, rows: pa.ListArray, n_terms: int) -> None:
        self.row = rows.value_parent_indices().to_numpy()
        self.term = rows.flatten().to_numpy()
        self.n_rows, self.n_terms = len(rows), n_terms

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.term], self.n_rows)

    def gradient(self, row_grad: np.ndarray) -> np.ndarray:
        return np.bincount(self.term, row_grad[self.row], self.n_terms)


def _fit_weights(
    examples: pa.Table, swaps: pa.Table, n_terms: int, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Adam. Weights are non-negative so benign words cannot offset an insult."""
    labels = examples["toxic"].to_numpy()
    passages_by_text = examples["passages"].combine_chunks()
    passages = _TermCountMatrix(passages_by_text.flatten(), n_terms)
    text_idx = passages_by_text.value_parent_indices().to_numpy()
    removed, added = (
        _TermCountMatrix(swaps[name].combine_chunks(), n_terms)
        for name in ("lost", "gained")
    )
    sentence_counts = swaps["sentences"].to_numpy()
    pairing_scale = (
        2
        * config.pairing_penalty
        * len(labels)
        * sentence_counts
        / max(sentence_counts.sum(), 1)
    )

    params, first_moment, second_moment = np.zeros((3, n_terms + 1))
    weights = params[:-1]
    for step in range(1, config.steps + 1):
        logits = passages.times(weights)
        max_logits = np.zeros(len(labels))
        np.maximum.at(max_logits, text_idx, logits)
        error = _sigmoid(max_logits + params[-1]) - labels
        is_max = logits == max_logits[text_idx]
        passage_grad = (
            is_max * (error / np.bincount(text_idx, is_max, len(labels)))[text_idx]
        )
        swap_grad = pairing_scale * (removed.times(weights) - added.times(weights))
        grad = (
            passages.gradient(passage_grad)
            + removed.gradient(swap_grad)
            - added.gradient(swap_grad)
            + config.sparsity_penalty
        )
        # A pseudo-example with no terms and label 0.1 keeps the bias finite.
        grad = np.append(grad, error.sum() + _sigmoid(params[-1]) - 0.1)

        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.05 * (grad**2 - second_moment)
        learning_rate = 0.15 * (1 - step / config.steps)
        params -= (
            learning_rate
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(params[-1])
