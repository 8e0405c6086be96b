"""Queries that return failure counts and failing rows for the declared data quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from platterhouse.functions.text import ORDER_STATUSES
from platterhouse.functions.times import parse_day, parse_time
from platterhouse.operators.rows import with_literal_columns, union_by_name
from platterhouse.periods import get_run_date
from platterhouse.plans.models import Models
from platterhouse.plans.staging import with_parsed_times
from platterhouse.quality import checks, declared, suite
from platterhouse.sources.raw import RawTables

# Per raw table: the entity id column and the inclusive bounds of its measures.
RAW_BOUNDS = {
    "outlets": ("id", {"latitude": checks.LATITUDES, "longitude": checks.LONGITUDES}),
    "orders_daily": ("listing_id", {"cnt_orders": (0, None)}),
    "rank_snapshots": ("listing_id", {"rank_pos": (0, None)}),
    "ratings_agg": ("listing_id", {"cnt_ratings": (0, None), "avg_rating": (0, 5)}),
}

# The expected unique keys of the raw daily feeds and the weather table.
RAW_KEYS = {
    "orders_daily": ("listing_id", "dt"),
    "rank_snapshots": ("listing_id", "dt", "ts"),
    "ratings_agg": ("listing_id", "dt"),
    "weather": ("outlet_id", "ts"),
}

# The raw columns that hold date (`dt`) or timestamp strings.
TIME_STRING_COLUMNS = {
    "orgs": ("ts",),
    "outlets": ("ts",),
    "listings": ("ts",),
    "listing_orders": ("placed_at",),
    "orders_daily": ("dt", "ts"),
    "rank_snapshots": ("dt", "ts"),
    "ratings_agg": ("dt",),
}


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each check on the raw tables."""
    return suite.count_failures(Models.read(spark, data_dir), declared.SOURCE_CHECKS)


def staging_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of each check on the staging models."""
    return suite.count_failures(Models.read(spark, data_dir), declared.STAGING_CHECKS)


def report_checks(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count the failures of each check on the daily models and the report."""
    return _count_failures_with_report_checks(Models.read(spark, data_dir), [], as_of)


def all_checks(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Count the failures of every declared check, without storing any failing rows."""
    return _count_failures_with_report_checks(
        Models.read(spark, data_dir),
        [*declared.SOURCE_CHECKS, *declared.STAGING_CHECKS],
        as_of,
    )


def _count_failures_with_report_checks(
    models: Models, extra_checks: list[suite.Check], as_of: date | None
) -> DataFrame:
    models.store(*suite.get_shared_models(extra_checks))
    models.narrow("daily_reporting", declared.CHECKED_REPORT_COLUMNS)
    models.store("daily_reporting")
    return suite.count_failures(
        models, [*extra_checks, *declared.report_checks(as_of or get_run_date())]
    )


def orders_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw orders that lack a required id, once per missing id."""
    return checks.not_null(
        RawTables(spark, data_dir)["listing_orders"], "order_id", "listing_id"
    )


def repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids in the raw tables. `n_versions` counts distinct rows, so 1 means exact duplicates."""
    raw_tables = RawTables(spark, data_dir)

    def find_duplicate_ids(table: str, column: str) -> DataFrame:
        versions = (
            raw_tables[table]
            .dropna(subset=[column])
            .groupBy(*raw_tables[table].columns)
            .count()
        )
        id_counts = versions.groupBy(col(column).alias("id")).agg(
            F.sum("count").alias("n_records"), count("*").alias("n_versions")
        )
        return with_literal_columns(id_counts.filter("n_records > 1"), target=table)

    return union_by_name(
        find_duplicate_ids(check.target, check.column)
        for check in declared.SOURCE_CHECKS
        if check.name == "unique"
    )


def missing_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign keys in the staging models that have no matching staged parent row."""
    models = Models.read(spark, data_dir)
    return union_by_name(
        with_literal_columns(
            check.find(models).toDF("missing_id", "child_rows"),
            target=check.target,
            column_name=check.column,
        )
        for check in declared.STAGING_CHECKS
        if check.name == "relationships"
    )


def unknown_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalised order statuses outside the accepted list, with their row counts."""
    return checks.accepted_values(
        Models.read(spark, data_dir).stg_orders, "status", ORDER_STATUSES
    )


def values_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-range raw values, most of which staging would silently drop."""
    raw_tables = RawTables(spark, data_dir)

    def find_out_of_range(
        table: str, id_column: str, column: str, low: float, high: float | None
    ) -> DataFrame:
        violations = checks.accepted_range(
            raw_tables[table], column, low, high
        ).selectExpr(
            f"{id_column} AS entity_id",
            f"double({column}) AS bad_value",
            f"IF({column} < {low}, 'below', 'above') AS side",
        )
        return with_literal_columns(violations, target=table, column_name=column)

    return union_by_name(
        find_out_of_range(table, id_column, column, *bounds)
        for table, (id_column, bounds_by_column) in RAW_BOUNDS.items()
        for column, bounds in bounds_by_column.items()
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the raw daily feeds and the weather table."""
    raw_tables = RawTables(spark, data_dir)
    column_mapping = {
        "listing_id": "entity_id",
        "outlet_id": "entity_id",
        "dt": "key_day",
        "ts": "key_time",
    }
    duplicates_by_table = {
        table: checks.unique_combination(with_parsed_times(raw_tables[table]), key)
        for table, key in RAW_KEYS.items()
    }
    duplicates_df = union_by_name(
        with_literal_columns(df.withColumnsRenamed(column_mapping), target=table)
        for table, df in duplicates_by_table.items()
    )
    return duplicates_df.select(
        "target", "entity_id", "key_day", "key_time", "n_records"
    )


def future_dates(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the date and source of each row in the four daily models dated after `as_of` (default: today)."""
    as_of = as_of or get_run_date()
    return suite.no_future_dates(as_of).find(
        Models(RawTables(spark, data_dir).from_day(as_of))
    )


def unlocated_outlets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlets that appear in the daily report without valid coordinates."""
    return checks.valid_coordinates(Models.read(spark, data_dir).report("outlet"))


def time_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each date and timestamp string column: null, malformed and valid counts, and the valid min and max.

    Order timestamps have a fallback value, so malformed ones are counted but do not fail the check.
    """
    raw_tables = RawTables(spark, data_dir)

    def profile_table(table: str, columns: tuple[str, ...]) -> DataFrame:
        parse_exprs = {
            f"_{name}": parse_day(name) if name == "dt" else parse_time(name)
            for name in columns
        }
        parsed_df = raw_tables[table].withColumns(parse_exprs)
        stats_exprs = [f"""struct(
                '{name}' AS column_name,
                count(*) - count({name}) AS null_rows,
                count({name}) - count(_{name}) AS malformed_rows,
                count(_{name}) AS valid_rows,
                cast(min(_{name}) AS timestamp_ntz) AS earliest,
                cast(max(_{name}) AS timestamp_ntz) AS latest
            )""" for name in columns]
        return with_literal_columns(
            parsed_df.selectExpr(f"inline(array({', '.join(stats_exprs)}))"),
            target=table,
        )

    profiles = union_by_name(
        profile_table(table, columns) for table, columns in TIME_STRING_COLUMNS.items()
    )
    return profiles.withColumn(
        "passed", expr("malformed_rows = 0 OR column_name = 'placed_at'")
    )
