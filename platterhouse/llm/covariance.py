"""Minimum-covariance-determinant estimates for many cohorts at once, in SQL functions alone.

The concentration steps are those of Rousseeuw and Van Driessen (1999), from fixed starts and with a ridge,
so that the result can be repeated and exists even where a feature is constant. A model is a row of means
`mean_i` and the Cholesky factor `root_i_j` of the covariance; a point is a row of `cohort` and features `x_i`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit

from platterhouse.operators.rows import deduplicate_by_key
from platterhouse.operators.side_tables import SideTable

# Points are summed in rings of distance, so many for each doubling, and never sorted.
_RINGS_PER_DOUBLING = 16

# The search ends when no log-determinant undercuts its record by this much. The ridge bounds it, so it does end.
_CONVERGENCE_TOLERANCE = 0.01


class RobustCovariance:
    """Fits the centre and spread of the `support` share of each cohort that has the smallest determinant.

    `floors` has the least standard deviation of each feature; its square is added to the variance.
    """

    def __init__(self, floors: Sequence[float], support: float = 0.7) -> None:
        if not 0.5 <= support < 1 or min(floors) <= 0:
            raise ValueError(
                "The support lies from 0.5 to below 1, and floors are positive."
            )
        self.floors, self.support = floors, support
        self.axes = range(len(floors))
        self.pairs = [(i, j) for i in self.axes for j in range(i + 1)]
        self.parameters = [
            *(f"mean_{i}" for i in self.axes),
            *(f"root_{i}_{j}" for i, j in self.pairs),
        ]

    def fit(self, points: DataFrame) -> SideTable:
        """One model per cohort, from all of its points. They are read once per step, so pass a stored table."""
        models = SideTable(self._starts(points))
        while True:
            models = SideTable(
                self._concentrated(
                    self.with_distance(models.joined_to(points, ["cohort"]))
                )
            )
            if models.rows.filter(
                f"record - log_det > {_CONVERGENCE_TOLERANCE}"
            ).isEmpty():
                best = deduplicate_by_key(models.rows, ["cohort"], ["log_det", "start"])
                return SideTable(best.select("cohort", *self.parameters))

    def with_distance(self, rows: DataFrame) -> DataFrame:
        """Add the `squared_distance`, after Mahalanobis, to rows that hold a point and a model."""
        for i in self.axes:
            explained = "".join(f" - root_{i}_{j} * z_{j}" for j in range(i))
            rows = rows.withColumn(
                f"z_{i}", expr(f"(x_{i} - mean_{i}{explained}) / root_{i}_{i}")
            )
        return rows.withColumn(
            "squared_distance", expr(" + ".join(f"z_{i} * z_{i}" for i in self.axes))
        )

    def _starts(self, points: DataFrame) -> DataFrame:
        """Two first guesses: the mean with the plain deviations, and the median with the floors."""
        summaries = [
            expr(f"{summary} AS {name}_{i}")
            for i in self.axes
            for name, summary in (
                ("average", f"avg(x_{i})"),
                ("variance", f"var_pop(x_{i})"),
                ("median", f"round(percentile_approx(x_{i}, 0.5, 1000), 2)"),
            )
        ]
        both = (
            points.groupBy("cohort")
            .agg(*summaries)
            .withColumn("start", expr("explode(array(0, 1))"))
        )
        spread = [
            f"sqrt(if(start = 0, variance_{i}, 0) + {floor**2}D)"
            for i, floor in enumerate(self.floors)
        ]
        return both.selectExpr(
            "cohort",
            "start",
            *(f"if(start = 0, average_{i}, median_{i}) AS mean_{i}" for i in self.axes),
            *(
                f"{spread[i] if i == j else '0D'} AS root_{i}_{j}"
                for i, j in self.pairs
            ),
            "double('inf') AS log_det",
            "double('inf') AS record",
        )

    def _concentrated(self, scored: DataFrame) -> DataFrame:
        """Each model fitted anew to its nearest points. The ring in which the support ends counts in part."""
        products = {f"sum_{i}": f"x_{i}" for i in self.axes} | {
            f"sum_{i}_{j}": f"x_{i} * x_{j}" for i, j in self.pairs
        }
        ring = expr(
            f"floor({_RINGS_PER_DOUBLING} * log2(squared_distance + 0.01)) AS ring"
        )
        rings = scored.groupBy(
            "cohort", "start", least("log_det", "record").alias("record"), ring
        ).agg(
            count("*").alias("n"),
            *(expr(f"sum({value}) AS {name}") for name, value in products.items()),
        )
        model = Window.partitionBy("cohort", "start")
        wanted = (
            self.support * F.sum("n").over(model)
            - F.sum("n").over(model.orderBy("ring"))
            + col("n")
        )
        rings = rings.withColumn("part", least(wanted / col("n"), lit(1.0))).filter(
            "part > 0"
        )
        moments = rings.groupBy("cohort", "start", "record").agg(
            *(
                expr(
                    f"sum(part * {name}) / sum(part * n) AS {name.replace('sum', 'mean')}"
                )
                for name in products
            )
        )
        log_det = " + ".join(f"2 * ln(root_{i}_{i})" for i in self.axes)
        return self._with_roots(moments).selectExpr(
            "cohort", "start", "record", *self.parameters, f"{log_det} AS log_det"
        )

    def _with_roots(self, moments: DataFrame) -> DataFrame:
        # The inner share of a normal cloud is narrower than the whole by this factor.
        n = len(self.floors)
        widening = self.support / chi_square_cdf(
            chi_square_quantile(self.support, n), n + 2
        )
        for i, j in self.pairs:
            rest = f"{widening}D * (mean_{i}_{j} - mean_{i} * mean_{j})"
            rest += "".join(f" - root_{i}_{k} * root_{j}_{k}" for k in range(j))
            root = (
                f"sqrt({rest} + {self.floors[i] ** 2}D)"
                if i == j
                else f"({rest}) / root_{j}_{j}"
            )
            moments = moments.withColumn(f"root_{i}_{j}", expr(root))
        return moments


def chi_square_cdf(value: float, degrees: int) -> float:
    """The chance that a chi-square variable stays below a positive `value`."""
    half = value / 2
    chance = math.erf(math.sqrt(half)) if degrees % 2 else -math.expm1(-half)
    for lower in range(2 - degrees % 2, degrees, 2):
        chance -= math.exp(
            lower / 2 * math.log(half) - half - math.lgamma(lower / 2 + 1)
        )
    return chance


def chi_square_quantile(chance: float, degrees: int) -> float:
    low, high = 0.0, 100.0 * degrees
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees) < chance
            else (low, middle)
        )
    return high
