"""Tests that the classifier detects insults at any position and that counterfactual pairing reduces identity bias.

The texts are synthetic. Two identity terms are deliberately made to co-occur mostly with insults.
"""

import pytest
from pyspark.sql.functions import lit

from platterhouse.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from platterhouse.operators.rows import create_small_df
from tests.llm import plain

TEXTS = "doc_id bigint, text string"
LABELS = "doc_id bigint, toxic int"
IDENTITY_MENTIONS = [
    f"{plain.random_text(group, 20)}. My neighbour is {group}."
    for group in ("gay", "muslim")
]


def labelled_examples():
    for i in range(600):
        filler = plain.random_text(i, 30)
        group = ("gay", "muslim")[i // 5 % 2]
        if i % 5:
            yield f"{filler}. My neighbour is {'kind' if i % 3 else 'christian'}.", 0
        elif i % 3:
            yield f"{filler}. My neighbour is a {('dolt', 'nincompoop', 'blockhead', 'oaf')[i % 4]}!", 1
        else:
            yield f"{filler}. My neighbour is {group}, {i}slur!", 1


def fit_with_options(spark, **options):
    texts, labels = zip(*labelled_examples())
    docs_df = create_small_df(
        spark,
        [*enumerate(texts), (None, "oaf"), (600, None), (601, ""), (0, texts[0])],
        TEXTS,
    )
    labels_df = create_small_df(
        spark,
        [*enumerate(labels), (None, 1), (600, 0), (601, None), (0, 1), (999, 1)],
        LABELS,
    )
    return fit_toxicity(
        docs_df.withColumn("toxic", lit("mine")), labels_df, TrainingConfig(**options)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_with_options(spark)


def test_pairing_removes_false_positives_on_neutral_identity_mentions(spark, model):
    assert (
        min(fit_with_options(spark, pairing_penalty=0).scores(IDENTITY_MENTIONS)) > 0.7
    )
    assert max(model.scores(IDENTITY_MENTIONS)) < 0.3


def fit_on_rows(spark, rows):
    texts, labels = zip(*rows)
    return fit_toxicity(
        create_small_df(spark, enumerate(texts), TEXTS),
        create_small_df(spark, enumerate(labels), LABELS),
    )


def test_pairing_is_independent_of_identity_term_position(spark):
    other_mentions = " A woman waves. " * 8
    early_model = fit_on_rows(
        spark, [(text + other_mentions, toxic) for text, toxic in labelled_examples()]
    )
    late_model = fit_on_rows(
        spark, [(other_mentions + text, toxic) for text, toxic in labelled_examples()]
    )
    assert list(late_model.scores(IDENTITY_MENTIONS)) == pytest.approx(
        list(early_model.scores(IDENTITY_MENTIONS)), abs=0.05
    )


def test_learns_insult_after_many_passages_with_more_terms(spark):
    padding = " and" * 130
    filler = "".join(f"t{i}a t{i}b{padding} " for i in range(20))
    rows = [(f"{filler} oaf {i}", 1) for i in range(20)]
    rows += [(f"{filler} {i}", 0) for i in range(20)]
    rows += [(f"and {i}", 0) for i in range(300)]
    toxic_score, neutral_score = fit_on_rows(spark, rows).scores(
        [f"{filler} oaf", filler]
    )
    assert toxic_score > 0.7 and neutral_score < 0.3


def test_counterfactuals_use_only_sentences_with_identity_terms():
    pairs = generate_counterfactuals(
        "Nice day. She is Gay! Gayle agrees.", {"gay": ["straight"]}
    )
    assert list(pairs) == [(["she", "is", "gay"], ["she", "is", "straight"])]


def test_repeated_insult_counts_again_only_in_new_context():
    texts = [
        "you oaf",
        "you oaf oaf oaf",
        "you oaf\nyou oaf",
        "oaf",
        "you oaf, what an oaf",
    ]
    *single_use_scores, double_use_score = ToxicityModel({"oaf": 2.0}, -4.0).scores(
        texts
    )
    assert (
        len(set(single_use_scores)) == 1
        and single_use_scores[0] < 0.3
        and double_use_score == 0.5
    )


def test_scores_full_text_regardless_of_length(shuffling_spark, model):
    long_text = "kind words " * 100_000
    cases = [
        (None, 0),
        ("", 0),
        (long_text, 0),
        (f"{long_text} a DOLT", 1),
        ("a nincompoops", 1),
        ("a nincompoops", 1),
    ]
    docs_df = create_small_df(shuffling_spark, cases, "text string, score int")
    rows = score_toxicity(docs_df, model).collect()
    assert [row.predicted for row in rows] == [toxic for _, toxic in cases]
    assert all(0 <= row.score <= 1 for row in rows)


def test_sampling_is_bounded_and_deterministic(spark, shuffling_spark):
    small_model = fit_with_options(spark, max_rows=200, max_terms=5)
    assert 0 < len(small_model.weights) <= 5
    assert small_model == fit_with_options(shuffling_spark, max_rows=200, max_terms=5)


def test_empty_input(spark):
    docs_df = create_small_df(spark, [], TEXTS)
    model = fit_toxicity(docs_df, create_small_df(spark, [], LABELS))
    assert list(model.scores(["anything"])) == [pytest.approx(0.1, abs=0.01)]
    assert score_toxicity(docs_df, model).collect() == []
