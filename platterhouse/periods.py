"""Date bounds for jobs. Without an explicit date, a job uses either all rows or its run date."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def get_run_date() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def filter_through_date(report: DataFrame, end_date: date | None) -> DataFrame:
    """Return the report rows on or before `end_date`, or all rows if it is None."""
    return report if end_date is None else report.filter(col("report_date") <= end_date)
