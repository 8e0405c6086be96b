"""Test that text statistics match the reference implementation and the covariance estimate is robust to outliers."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from platterhouse.llm.covariance import RobustCovariance, chi_square_quantile
from platterhouse.llm.quality import (
    STATISTICS,
    evaluate_quality,
    compute_text_statistics,
)
from platterhouse.operators.rows import create_small_df
from tests.llm import plain
from tests.support import collect_sorted


def test_statistics_match_reference(spark):
    long_text = plain.random_text(0, 60_000)
    texts = [
        None,
        "",
        " \n \n ",
        "a " * 5,
        "a " * 6,
        "x\n\nx\nx \r\nx \r",
        "é😀 <b>#|\x0bz",
        f"{long_text} {long_text[:900]}",
    ]
    texts += ["a b c d e f x a b c d e y b c d e f", "A b c d e a b c d e"]
    docs = create_small_df(
        spark, [(1, text, None, None) for text in texts], plain.DOCUMENT_SCHEMA
    )
    assert compute_text_statistics(docs).select(*STATISTICS).collect() == list(
        map(plain.text_statistics, texts)
    )


def test_chi_square_quantiles_match_tabulated_values():
    actual = [chi_square_quantile(0.975, dof) for dof in (1, 2, 3, 4, 7)]
    assert actual == pytest.approx([5.024, 7.378, 9.348, 11.143, 16.013], abs=1e-3)


def test_mean_and_correlation_are_robust_to_25_percent_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = [[1, 0.9], [0.9, 1]]
    points = np.vstack(
        [
            rng.multivariate_normal([0, 0], covariance, 1_500),
            rng.normal([3, -3], 0.8, (500, 2)),
        ]
    )
    rows = [
        (cohort, *(point + 100 * cohort).tolist())
        for cohort in (0, 1)
        for point in points
    ]
    models = RobustCovariance([0.01, 0.01]).fit(
        create_small_df(spark, rows, "cohort bigint, x_0 double, x_1 double")
    )
    assert models.count == 2
    for model in models.rows.collect():
        assert [model.mean_0, model.mean_1] == pytest.approx(
            [100 * model.cohort] * 2, abs=0.1
        )
        assert model.root_1_0 / np.hypot(
            model.root_1_0, model.root_1_1
        ) == pytest.approx(0.9, abs=0.03)


def test_evaluates_documents_against_their_own_cohort(any_spark):
    def make_long_word_text(seed):
        return " ".join(word * 3 for word in plain.random_text(seed, 80).split())

    # The low-quality documents are synthetic.
    cases = [(plain.random_text(seed, 80), "en", "web", True) for seed in range(60)]
    cases += [
        (plain.random_text(seed, 80).replace(" ", "## "), "en", "web", False)
        for seed in range(15)
    ]
    cases += [(make_long_word_text(seed), None, None, True) for seed in range(40)]
    cases += [
        (make_long_word_text(0), "en", "tiny", False),
        (plain.random_text(0, 50_000), "en", "tiny", True),
    ]
    cases += [
        (make_long_word_text(0), "rare", "web", True),
        (None, "en", "web", False),
        ("spam " * 50, "en", "web", False),
    ]
    rows = [(doc_id or None, *case[:3]) for doc_id, case in enumerate(cases)]
    docs = create_small_df(any_spark, rows + rows[:2], plain.DOCUMENT_SCHEMA)
    docs = docs.withColumns(dict.fromkeys(["kept", "words", "cohort"], lit("mine")))
    expected = [(row[0], case[3]) for row, case in zip(rows, cases)]
    assert collect_sorted(evaluate_quality(docs), "doc_id", "kept") == plain.sort_rows(
        expected + expected[:2]
    )


def test_base_rules_at_threshold_boundaries(spark):
    def make_repeated_ngram_text(n_filler_words):
        return f"a b c d e {plain.random_text(0, n_filler_words)} a b c d e"

    texts = [
        plain.random_text(0, 9),
        plain.random_text(0, 10),
        make_repeated_ngram_text(39),
        make_repeated_ngram_text(40),
    ]
    docs = create_small_df(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        plain.DOCUMENT_SCHEMA,
    )
    assert collect_sorted(evaluate_quality(docs), "doc_id", "base_failed") == [
        (0, True),
        (1, False),
        (2, True),
        (3, False),
    ]


def test_handles_empty_input(spark):
    assert (
        evaluate_quality(create_small_df(spark, [], plain.DOCUMENT_SCHEMA)).collect()
        == []
    )
