"""Rejecting documents whose statistics lie far from those of their language and source, in SQL functions alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platterhouse.llm.covariance import RobustCovariance, chi_square_quantile
from platterhouse.llm.words import SPACES, let, rolling_hashes_sql, split_words_sql
from platterhouse.operators.side_tables import SideTable
from platterhouse.storage.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WORDS = 5

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each statistic on a scale where its spread is about even, with the least deviation that it is granted.
# Length is left out, since a long document is no worse than a short one.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_dup_lines / (n_lines + 4)))": 0.12,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
}


def evaluate_quality(
    docs: DataFrame,
    confidence: float = 0.9999,
    support: float = 0.7,
    min_cohort: int = 30,
) -> DataFrame:
    """A verdict for each row of `doc_id`, `lang`, `source` and `text`, beside the figures of `text_statistics`.

    A text with fewer than 10 words, or over 20% of them in repeats, is `base_failed`. All others shape a
    minimum-covariance-determinant estimate for their language and source, which junk cannot pull towards
    itself while it stays under 1 - `support` of them. A document is `kept` unless its Mahalanobis
    `distance` lies outside the region that holds the share `confidence` of a normal cloud.

    A source with fewer than `min_cohort` usable documents in a language is held against the whole language.
    If that is too small as well, the distance is null and only the base rules apply.

    A null language or source is a value of its own, and a null or empty text fails the base rules. Every row
    is judged and returned, also repeated ones and those without an id; equal rows get equal verdicts.
    No rows give no rows, and other input columns are ignored. Texts are read once and never shuffled.
    """
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    measured = materialize(compute_text_statistics(docs)).selectExpr(
        "*",
        f"{failed} AS base_failed",
        "xxhash64(to_json(struct(lang))) AS language",
        "xxhash64(to_json(struct(lang)), to_json(struct(source))) AS origin",
        *(
            f"if({failed}, NULL, {feature}) AS x_{i}"
            for i, feature in enumerate(FEATURES)
        ),
    )
    usable = measured.filter("NOT base_failed")

    counts = usable.groupBy("origin", "language").count()
    totals = SideTable(counts.groupBy("language").agg(F.sum("count").alias("total")))
    cohort = f"CASE WHEN count >= {min_cohort} THEN origin WHEN total >= {min_cohort} THEN language END AS cohort"
    cohorts = SideTable(
        totals.joined_to(counts, ["language"]).selectExpr("origin", cohort).dropna()
    )
    needed = SideTable(cohorts.rows.select("cohort").distinct())
    points = usable.selectExpr(
        "explode(array(origin, language)) AS cohort",
        *(f"x_{i}" for i in range(len(FEATURES))),
    )

    estimator = RobustCovariance(list(FEATURES.values()), support)
    models = estimator.fit(materialize(needed.joined_to(points, ["cohort"])))
    assigned = cohorts.joined_to(measured, ["origin"], "left")
    scored = estimator.with_distance(models.joined_to(assigned, ["cohort"], "left"))
    inside = f"squared_distance <= {chi_square_quantile(confidence, len(FEATURES))}D"
    return scored.selectExpr(
        "doc_id",
        *STATISTICS,
        "base_failed",
        f"NOT base_failed AND coalesce({inside}, true) AS kept",
        "sqrt(squared_distance) AS distance",
        "lang",
        "source",
    )


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text, beside `doc_id`, `lang` and `source`.

    They are its words, the code points in them, its characters among `#*$%&|<>`, its lines with a word,
    those equal to an earlier line, and the words in runs of five that occur twice or more. Runs are
    compared by 64-bit hashes. The cost is that of sorting a text's words.
    """
    lines = (
        rf"filter(split(coalesce(text, ''), '\n'), line -> line RLIKE r'[^{SPACES}]')"
    )
    parts = docs.selectExpr(
        "doc_id",
        "lang",
        "source",
        "text",
        f"{split_words_sql('text')} AS words",
        f"{lines} AS lines",
    )
    return parts.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "bigint(regexp_count(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"{_repeated_word_count_sql('words')} AS n_repeat_words",
    )


def _repeated_word_count_sql(words: str) -> str:
    """Sorted by hash, equal runs become neighbours. Each then covers the words up to the next such run."""
    ordered = "sort_array(transform(runs, (hash, at) -> named_struct('hash', hash, 'at', at)))"
    twice = "filter(ordered, (run, i) -> run.hash = get(ordered, i - 1).hash OR run.hash = get(ordered, i + 1).hash)"
    covered = (
        f"transform(starts, (at, i) -> least(get(starts, i + 1) - at, {REPEAT_WORDS}))"
    )
    total = let(
        "starts",
        f"sort_array({twice}.at)",
        f"aggregate({covered}, 0L, (total, more) -> total + more)",
    )
    counted = f"if(size(array_distinct(runs)) = size(runs), 0L, {let('ordered', ordered, total)})"
    return let("runs", rolling_hashes_sql(words, REPEAT_WORDS), counted)
