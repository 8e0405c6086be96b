"""Rate and tier expressions for the daily report. Each function takes column names or SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

NO_DATA = "No Data"

# Each tier is (exclusive upper bound, label); the last tier is unbounded.
RATING_TIERS = ((3.5, "Low"), (4.2, "Medium"), (None, "High"))
ORDER_VOLUME_TIERS = (
    (1, "No Orders"),
    (10, "Low Volume"),
    (50, "Medium Volume"),
    (None, "High Volume"),
)
TEMPERATURE_TIERS = ((10, "Cold"), (25, "Moderate"), (None, "Hot"))
WIND_TIERS = ((10, "Calm"), (30, "Moderate Wind"), (None, "Strong Wind"))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return the quotient as a double, or null if the denominator is 0 or null."""
    return expr(f"try_divide({numerator}, {denominator})")


def rounded_rate(count: str, total: str) -> Column:
    """Return `count / total` rounded half-up to four decimals, or null unless `total` is positive.

    Rounding uses integer arithmetic, so exact ties always round up.
    """
    return expr(
        f"IF({total} > 0, ((20000 * {count} + {total}) div (2 * {total})) / 10000, NULL)"
    )


def tier(
    value: str, tiers: tuple[tuple[float | None, str], ...], missing: str
) -> Column:
    """Return the label of the first tier whose upper bound exceeds `value`, or `missing` for null."""
    when_clauses = " ".join(
        f"WHEN {value} < {bound} THEN '{label}'" for bound, label in tiers[:-1]
    )
    return expr(
        f"CASE WHEN {value} IS NULL THEN '{missing}' {when_clauses} ELSE '{tiers[-1][1]}' END"
    )


def rating_tier(average_rating: str) -> Column:
    """Return the tier for an average rating. Unrated listings fall in the lowest tier."""
    return tier(average_rating, RATING_TIERS, missing="Low")


def order_volume_tier(orders: str) -> Column:
    """Return the tier for a daily order count."""
    return tier(orders, ORDER_VOLUME_TIERS, missing="No Orders")


def temperature_category(mean_celsius: str) -> Column:
    """Return the category for a daily mean temperature."""
    return tier(_stabilize_mean_sql(mean_celsius), TEMPERATURE_TIERS, missing=NO_DATA)


def wind_category(mean_kmh: str) -> Column:
    """Return the category for a daily mean wind speed."""
    return tier(_stabilize_mean_sql(mean_kmh), WIND_TIERS, missing=NO_DATA)


def has_variance(value: str) -> Column:
    """Return an aggregate that checks whether a group's values differ by more than floating-point error."""
    return expr(
        f"max({value}) - min({value}) > 1e-12 * greatest(abs(max({value})), abs(min({value})))"
    )


def _stabilize_mean_sql(mean: str) -> str:
    """Offset a mean to compare as if rounded to nine decimals, since its low bits depend on summation order."""
    return f"({mean} + 0.5e-9)"
