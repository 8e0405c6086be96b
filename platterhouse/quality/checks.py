"""Data quality checks for any DataFrame. Each returns its failures, so an empty result means it passed.

Nulls fail only `not_null` and `valid_coordinates`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnull, lit, when

from platterhouse.operators.rows import with_literal_columns, union_by_name

LATITUDES = (-90, 90)
LONGITUDES = (-180, 180)


def find_condition_failures(
    rows: DataFrame, conditions: Mapping[str | int, Column], label_column: str
) -> DataFrame:
    """Return each row once per condition it matches, with the condition's key in a leading `label_column`.

    All conditions are evaluated in one scan and pushed down to Parquet, which uses its statistics to skip
    row groups with no matches.
    """
    any_matched = lit(False)
    for condition in conditions.values():
        any_matched |= condition
    matched_keys = array(
        *(when(condition, lit(key)) for key, condition in conditions.items())
    )
    return (
        rows.filter(any_matched)
        .select(explode(matched_keys).alias(label_column), "*")
        .dropna(subset=[label_column])
    )


def not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null value in `columns`, with the column name in `failed_column`."""
    return find_condition_failures(
        rows, {name: isnull(name) for name in columns}, "failed_column"
    )


def unique(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values, with their row count in `n_records`."""
    return unique_combination(rows.dropna(subset=[column]), [column])


def unique_combination(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of `columns`, with their row count in `n_records`. Nulls compare as equal."""
    return _count_by(rows, *columns).filter("n_records > 1")


def relationships(
    child_df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return orphaned foreign keys in `column`, with `n_records`. Aggregating before the join avoids key skew."""
    parent_keys = parent_df.select(col(parent_column).alias(column))
    return _count_by(child_df.dropna(subset=[column]), column).join(
        parent_keys, column, "left_anti"
    )


def accepted_values(rows: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Return values outside the accepted list, with their row count in `n_records`."""
    return _count_by(rows.filter(~col(column).isin(*values)), column)


def is_out_of_range(
    column: str, low: float | None, high: float | None, inclusive: bool = True
) -> Column:
    """Build a predicate that is true for values outside the bounds. One of the bounds may be None."""
    below_op, above_op = ("<", ">") if inclusive else ("<=", ">=")
    predicates = [
        f"{column} {op} {bound}"
        for op, bound in ((below_op, low), (above_op, high))
        if bound is not None
    ]
    return expr(" OR ".join(predicates))


def accepted_range(
    rows: DataFrame,
    column: str,
    low: float | None = None,
    high: float | None = None,
    inclusive: bool = True,
    where: str = "true",
) -> DataFrame:
    """Return the rows that match `where` and have a value outside the bounds."""
    return rows.filter(where).filter(is_out_of_range(column, low, high, inclusive))


def no_future_dates(dates_by_source: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Return `date_value` and `source` for rows dated after `as_of`. Each input must have only a date column."""
    dates_df = union_by_name(
        with_literal_columns(df.toDF("date_value"), source=source)
        for source, df in dates_by_source.items()
    )
    return dates_df.filter(col("date_value") > lit(as_of)).select(
        "date_value", "source"
    )


def valid_coordinates(report: DataFrame) -> DataFrame:
    """Return the outlets in a report whose coordinates are null or out of range."""
    is_valid = col("outlet_latitude").between(*LATITUDES) & col(
        "outlet_longitude"
    ).between(*LONGITUDES)
    return (
        report.filter(~is_valid.eqNullSafe(True))
        .select("outlet_id", "outlet_latitude", "outlet_longitude")
        .distinct()
    )


def _count_by(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).count().withColumnRenamed("count", "n_records")
