"""Audits and reconciliations of dropped or inconsistent rows between the raw tables and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct, to_json

from platterhouse.functions.times import EPOCH_DAY
from platterhouse.operators.rows import with_literal_columns, union_by_name
from platterhouse.operators.skew import split_and_repartition
from platterhouse.plans import daily
from platterhouse.plans.models import Models
from platterhouse.plans.staging import RULES, StagingRules, with_parsed_times
from platterhouse.session import map_concurrently
from platterhouse.sources.raw import RawTables
from platterhouse.storage.tables import Warehouse

DROP_REASONS = ("missing_key", "invalid_value", "superseded")

# For each feed, the predicate that is true when a daily report row has data from that feed.
COVERAGE_CONDITIONS = {
    "orders": "actual_orders > 0",
    "orders_daily": "reported IS NOT NULL",
    "ratings": "cumulative_rating_count IS NOT NULL",
    "ranks": "avg_daily_rank IS NOT NULL",
    "weather": "weather_reading_count IS NOT NULL",
}


def find_dropped_rows(raw_df: DataFrame, rules: StagingRules) -> DataFrame:
    """Return the raw rows that staging drops: the `reason`, the `raw_row` as JSON, and its number of `copies`."""
    with_raw_row_df = raw_df.withColumn("raw_row", struct(*raw_df.columns))
    classified_df = with_parsed_times(with_raw_row_df).select(
        rules.fault().alias("reason"), "raw_row", expr("1L AS copies")
    )
    dropped_df = classified_df.filter("reason IS NOT NULL")
    if rules.key:
        dropped_df = dropped_df.unionByName(
            with_literal_columns(
                _find_superseded_rows(with_raw_row_df, rules), reason="superseded"
            )
        )
    return dropped_df.withColumn(
        "raw_row", to_json("raw_row", {"ignoreNullFields": "false"})
    )


def _find_superseded_rows(df: DataFrame, rules: StagingRules) -> DataFrame:
    """Return the rows removed by deduplication, by subtracting the retained rows from the valid rows.

    Using `row_number` over all rows of a key instead would sort a hot key in a single task.
    """
    valid_df = rules.candidates(df).selectExpr("raw_row", "1L AS copies")
    deduplicated_df = rules.winners(df).selectExpr("raw_row", "-1L AS copies")
    return (
        valid_df.union(deduplicated_df)
        .groupBy("raw_row")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )


def staging_row_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the raw rows that each staging model keeps and drops, broken down by drop reason.

    The dropped rows are written to `quarantine/dropped_by_staging`.
    """
    raw_tables = RawTables(spark, data_dir)

    def find_dropped_for_model(model: str) -> DataFrame:
        return with_literal_columns(
            find_dropped_rows(raw_tables[RULES[model].table], RULES[model]), model=model
        )

    quarantine_table = Warehouse.at(spark, warehouse_dir).table(
        "quarantine", "dropped_by_staging"
    )
    dropped_df = quarantine_table.replace(
        union_by_name(map_concurrently(spark, find_dropped_for_model, RULES))
    ).read()
    raw_counts = [
        with_literal_columns(
            raw_tables[rules.table].selectExpr("count(*) AS copies"),
            model=model,
            reason="raw_rows",
        )
        for model, rules in RULES.items()
    ]
    sum_exprs = [
        expr(f"sum(IF(reason = '{name}', copies, 0)) AS {name}")
        for name in ("raw_rows", *DROP_REASONS)
    ]
    audit_df = union_by_name([dropped_df, *raw_counts]).groupBy("model").agg(*sum_exprs)
    return audit_df.withColumn("kept", expr(" - ".join(("raw_rows", *DROP_REASONS))))


def orders_missing_from_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders excluded from the daily report, per listing and reason."""
    models = Models.read(spark, data_dir)
    orders = models.stg_orders.select("listing_id", "order_id", "order_date")
    orders = models.with_listing(orders, "created_at", "true AS known")
    reason_sql = f"""
        CASE
            WHEN known IS NULL THEN 'unknown_listing'
            WHEN created_at IS NULL THEN 'no_creation_time'
            WHEN order_date = {EPOCH_DAY} THEN 'unreadable_time'
            ELSE 'before_creation'
        END AS reason"""
    missing_df = orders.filter("created_at IS NULL OR date(created_at) > order_date")
    classified_df = missing_df.selectExpr(
        "listing_id", reason_sql, "order_id", "order_date"
    ).distinct()
    return classified_df.groupBy("listing_id", "reason").agg(
        count("*").alias("missing_orders"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
    )


def order_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing and day where the reported order count differs from the number of orders received."""
    models = Models.read(spark, data_dir)
    counts = daily.reconcile_order_counts(
        models.stg_orders_daily, models.stg_orders
    ).selectExpr(
        *daily.LISTING_DAY_KEY,
        "aggregated_orders AS reported",
        "actual_orders AS recounted",
        "actual_orders - coalesce(aggregated_orders, 0) AS difference",
    )
    mismatch_kind_sql = """
        CASE
            WHEN reported IS NULL THEN 'not_reported'
            WHEN recounted = 0 THEN 'no_orders'
            WHEN difference > 0 THEN 'under_reported'
            ELSE 'over_reported'
        END"""
    return counts.filter("difference != 0").withColumn("kind", expr(mismatch_kind_sql))


def order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with conflicting messages, which the daily metrics count more than once.

    An order is counted once per distinct listing and day in its messages, `times_counted` in total. If
    its outcomes conflict, it is counted as both completed and cancelled.
    """
    messages = Models.read(spark, data_dir).stg_orders.selectExpr(
        "order_id",
        *daily.LISTING_DAY_KEY,
        "status <=> 'completed' AS completed",
        "status <=> 'cancelled' AS cancelled",
    )
    return union_by_name(
        map(
            _find_order_conflicts,
            split_and_repartition(messages, ["order_id"], daily.LISTING_DAY_KEY),
        )
    )


def _find_order_conflicts(messages: DataFrame) -> DataFrame:
    order_listing_days = messages.groupBy("order_id", *daily.LISTING_DAY_KEY).agg(
        count("*").alias("messages"),
        expr("bool_or(completed) AS completed"),
        expr("bool_or(cancelled) AS cancelled"),
    )
    orders = order_listing_days.groupBy("order_id").agg(
        F.sum("messages").alias("messages"),
        count("*").alias("times_counted"),
        expr("min(listing_id) < max(listing_id) AS listing_differs"),
        expr("min(order_date) < max(order_date) AS day_differs"),
        expr("bool_or(completed) AND bool_or(cancelled) AS outcome_differs"),
    )
    return orders.filter("times_counted > 1 OR outcome_differs")


def platform_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of listings covered per platform, feed and report date, to detect partial deliveries.

    `dropped` flags dates on which coverage is below half of `usual_coverage`, the median over all dates.
    """
    models = Models.read(spark, data_dir)
    reported_keys = (
        models.dated_rows("stg_orders_daily")
        .distinct()
        .withColumn("reported", lit(True))
    )
    report = models.report("weather", "recount", "ratings", "rank")
    report = report.join(reported_keys, ["listing_id", "report_date"], "left")
    coverage_counts = report.groupBy("platform_id", "report_date").agg(
        count("*").alias("listings"),
        *(
            expr(f"count_if({sql}) AS {feed}")
            for feed, sql in COVERAGE_CONDITIONS.items()
        ),
    )
    unpivoted_df = coverage_counts.unpivot(
        ["platform_id", "report_date", "listings"],
        list(COVERAGE_CONDITIONS),
        "feed",
        "covered",
    )
    coverage_df = unpivoted_df.selectExpr(
        "platform_id",
        "report_date",
        "feed",
        "listings",
        "covered",
        "covered / listings AS coverage",
        "median(covered / listings) OVER (PARTITION BY platform_id, feed) AS usual_coverage",
    )
    return coverage_df.withColumn(
        "dropped", expr("2 * coverage < usual_coverage - 1e-9")
    )
