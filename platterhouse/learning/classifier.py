"""Logistic regression helpers for fitting named coefficients, scoring in SQL and evaluating predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from platterhouse.operators.rows import create_small_df, union_by_name

INTERCEPT = "intercept"

# Summation order affects only the trailing decimals, so rounding makes coefficients reproducible across runs.
COEFFICIENT_DECIMALS = 4

# Number of risk score bins used to compute the area under the ROC curve.
RISK_BINS = 10_000


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], ridge: float
) -> dict[str, float]:
    """Fit coefficients on rows with a boolean `label`, a `weight` and `features`, imputing null features as 0.

    One all-zero example per class acts as a prior, keeping the coefficients finite even if a class is missing.
    """
    prior_df = create_small_df(
        train_df.sparkSession, [(True, 1), (False, 1)], "label boolean, weight bigint"
    )
    imputed_features = (f"coalesce(double({name}), 0) AS {name}" for name in features)
    prepared_df = union_by_name([train_df, prior_df]).selectExpr(
        "double(label) AS label", "weight", *imputed_features
    )
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        prepared_df
    )
    model = LogisticRegression(
        weightCol="weight", regParam=ridge, maxIter=50, tol=1e-5
    ).fit(vectors)
    coefficients = {
        INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray(), strict=True)),
    }
    return {
        name: round(float(value), COEFFICIENT_DECIMALS)
        for name, value in coefficients.items()
    }


def log_odds_sql(coefficients: Mapping[str, float]) -> str:
    """Build SQL that computes log odds from the feature columns and `fit_logistic` coefficients."""
    terms = [
        f"{value}D * coalesce({name}, 0)"
        for name, value in sorted(coefficients.items())
        if name != INTERCEPT
    ]
    return f"({coefficients[INTERCEPT]}D + {' + '.join(terms)})"


def sigmoid_sql(log_odds: str) -> str:
    """Build SQL that converts log odds to a probability, clipped so that it is never exactly 0 or 1."""
    return f"(1 / (1 + exp(-least(greatest({log_odds}, -20), 20))))"


def logit_sql(probability: str) -> str:
    """Build SQL that converts a probability to log odds."""
    return f"(ln({probability}) - log1p(-({probability})))"


def quality(
    scored_df: DataFrame, label_col: str, base_rate: float
) -> dict[str, float | None]:
    """Compute the AUC and log loss of `risk` against `label_col`, plus the log loss of always predicting `base_rate`."""
    bins = scored_df.groupBy(expr(f"floor(risk * {RISK_BINS})")).agg(
        count_if(label_col),
        count_if(~col(label_col)),
        expr(f"-sum(ln(IF({label_col}, risk, 1 - risk)))"),
    )
    _, positives, negatives, losses = np.reshape(sorted(bins.collect()), (-1, 4)).T
    num_positives = float(positives.sum())
    num_negatives = float(negatives.sum())
    concordant_pairs = positives @ (np.cumsum(negatives) - negatives / 2)
    baseline_loss = -num_positives * np.log(base_rate) - num_negatives * np.log1p(
        -base_rate
    )

    def safe_divide(total: float, count: float) -> float | None:
        return float(total / count) if count else None

    return {
        "examples": num_positives + num_negatives,
        "positives": num_positives,
        "auc": safe_divide(concordant_pairs, num_positives * num_negatives),
        "log_loss": safe_divide(losses.sum(), num_positives + num_negatives),
        "constant_log_loss": safe_divide(baseline_loss, num_positives + num_negatives),
    }


def base_rate(train_df: DataFrame) -> float:
    """Return the weighted positive rate of the training data, using the same prior as `fit_logistic`."""
    return train_df.selectExpr(
        "coalesce((sum(IF(label, weight, 0)) + 1) / (sum(weight) + 2), 0.5D)"
    ).first()[0]
