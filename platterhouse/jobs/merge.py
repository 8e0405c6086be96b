"""Incrementally merge late-arriving data into the daily report.

Late rows affect the report in two ways. Facts change the metrics for specific listings and dates, and only
those are re-aggregated, from the raw rows of the affected listings. Snapshots change a listing's attributes
on all of its dates; in that case the existing metrics are kept and joined to the listing's new profile.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead

from platterhouse.operators.rows import union_by_name
from platterhouse.operators.skew import skew_join
from platterhouse.plans import report
from platterhouse.plans.models import DAILY_MODELS, LAYERS, REPORT_FEEDS, Models
from platterhouse.plans.report import REPORT_COLUMNS, REPORT_KEY
from platterhouse.plans.staging import RULES
from platterhouse.session import map_concurrently, run_concurrently
from platterhouse.sources.raw import RawTables
from platterhouse.sources.schemas import MODEL_SOURCES
from platterhouse.storage.scratch import materialize
from platterhouse.storage.tables import Table, with_load_time

_VALUES_STRUCT_SQL = (
    f"struct({', '.join(name for name in REPORT_COLUMNS if name not in REPORT_KEY)})"
)

# Maps each id column in a listing's profile to its snapshot table.
_SNAPSHOT_MODELS_BY_KEY = {
    "listing_id": "listings",
    "outlet_id": "outlets",
    "org_id": "orgs",
    "platform_id": "platforms",
}


def merge_late_rows(
    table: Table, raw: RawTables, late_rows: Mapping[str, DataFrame]
) -> DataFrame:
    """Merge unprocessed `late_rows` into the report so that it matches a full rebuild from `raw`.

    Only date partitions with changes are rewritten, and unchanged rows keep their load timestamp. Returns
    the changed keys with their `before` values (null for inserts) and `after` values (null for deletes).
    """
    late_models = Models(
        raw.replacing(
            **{
                name: late_rows.get(name, raw[name].filter("false"))
                for name in MODEL_SOURCES
            }
        )
    )
    models, target_df = Models(raw), table.read()
    models.store("stg_listing")
    profiles = materialize(models.listing_profiles("owner", "platform"))
    keys, changed_profiles = run_concurrently(
        raw.spark,
        lambda: materialize(find_affected_keys(models, late_models, target_df)),
        lambda: materialize(
            _filter_profiles_with_late_snapshots(profiles, late_models)
        ),
    )
    dates = sorted(
        day for (day,) in keys.selectExpr("string(report_date)").distinct().collect()
    )
    before = target_df.filter(col("report_date").isin(dates)).join(
        keys, keys.columns, "left_semi"
    )
    after = (
        _build_partial_report(
            keys.join(profiles.drop("created_at"), "listing_id"), dates, raw
        )
        if dates
        else before
    )
    if not changed_profiles.isEmpty():
        reusable_rows = target_df.join(
            changed_profiles, "listing_id", "left_semi"
        ).join(keys, keys.columns, "left_anti")
        fact_columns = [
            name
            for name in REPORT_COLUMNS
            if name == "listing_id" or name not in changed_profiles.columns
        ]
        before = before.unionByName(reusable_rows)
        after = union_by_name(
            [
                after,
                report.active(
                    reusable_rows.select(fact_columns).join(
                        changed_profiles, "listing_id"
                    )
                ),
            ]
        )

    comparison = before.selectExpr(*REPORT_KEY, f"{_VALUES_STRUCT_SQL} AS before").join(
        after.selectExpr(*REPORT_KEY, f"{_VALUES_STRUCT_SQL} AS after"),
        ["listing_id", "report_date"],
        "full",
    )
    changes = materialize(comparison.filter("NOT before <=> after"))
    upserts = changes.filter("after IS NOT NULL").select(*REPORT_KEY, "after.*")
    table.replace_keys(
        changes.select("listing_id", "report_date"), with_load_time(upserts)
    )
    return changes


def describe_merge(
    table: Table, changes: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return every key present before or after a merge, with `columns` and the `action` applied to them."""

    def build_struct_sql(side: str) -> str:
        return f"struct({', '.join(f'{side}.{name}' for name in columns)})"

    action_sql = f"""
        CASE
            WHEN before IS NULL THEN 'insert'
            WHEN after IS NULL THEN 'delete'
            WHEN NOT {build_struct_sql("before")} <=> {build_struct_sql("after")} THEN 'update'
        END AS action"""
    actions = changes.selectExpr(*REPORT_KEY, action_sql)
    merged = table.read().join(actions, ["listing_id", "report_date"], "full")
    return merged.selectExpr(
        *REPORT_KEY, "coalesce(action, 'same') AS action", *columns
    )


def find_affected_keys(
    models: Models, late_models: Models, target_df: DataFrame
) -> DataFrame:
    """Return the keys of the report rows whose metrics must be recomputed.

    Includes rows with late facts or weather, rows whose rating change depends on a late rating, all rows for
    dates new to the report, and all rows for listings whose current snapshot is late. Dates before a listing's
    creation, such as the fallback date for unparseable timestamps, are never reported and so add no work.
    """
    listings = models.stg_listing.select("listing_id", "outlet_id", "created_at")
    fact_keys = materialize(
        union_by_name(map(late_models.dated_rows, REPORT_FEEDS)).distinct()
    )
    weather_keys = late_models.stg_weather.selectExpr(
        "outlet_id", "weather_date AS report_date"
    ).distinct()

    late_ratings = late_models.dated_rows("stg_ratings_agg").distinct()
    rating_keys = (
        models.dated_rows("stg_ratings_agg")
        .join(late_ratings, "listing_id", "left_semi")
        .distinct()
    )
    listing_window = Window.partitionBy("listing_id").orderBy("report_date")
    with_next_date = rating_keys.withColumn(
        "next", lead("report_date").over(listing_window)
    ).join(late_ratings, list(REPORT_KEY))
    next_rating_keys = with_next_date.selectExpr("listing_id", "next AS report_date")

    new_dates = (
        fact_keys.select("report_date")
        .distinct()
        .subtract(target_df.select("report_date").distinct())
    )
    key_dfs = [
        report.active(
            union_by_name([fact_keys, next_rating_keys]).join(listings, "listing_id")
        ),
        report.active(skew_join(listings, weather_keys, ["outlet_id"], "inner")),
        report.listing_days(listings, new_dates),
    ]
    snapshots = late_models.candidates("stg_listing").selectExpr(
        "id AS listing_id", "ts AS created_at"
    )
    updated_listings = listings.join(snapshots, snapshots.columns, "left_semi")
    if start_date := updated_listings.selectExpr(
        "string(date(min(created_at)))"
    ).first()[0]:
        key_dfs.append(
            report.listing_days(
                updated_listings, Models(models.raw.from_day(start_date)).report_days()
            )
        )
    return union_by_name(key_dfs).select("listing_id", "report_date").distinct()


def _filter_profiles_with_late_snapshots(
    profiles: DataFrame, late_models: Models
) -> DataFrame:
    """Return the profiles whose listing, outlet, owner or platform has a late snapshot."""
    late_ids = {
        key: late_models[table].selectExpr(f"id AS {key}").distinct()
        for key, table in _SNAPSHOT_MODELS_BY_KEY.items()
    }
    return union_by_name(
        skew_join(profiles, ids, [key], "left_semi") for key, ids in late_ids.items()
    ).distinct()


def _build_partial_report(
    spine: DataFrame, dates: Sequence[str], raw: RawTables
) -> DataFrame:
    """Build the report for a listing-date spine with profiles, first filtering out other listings and earlier dates."""
    spine, recent_raw = materialize(spine), raw.from_day(dates[0])

    def build_summary(model: str) -> DataFrame:
        date_col, join_key = DAILY_MODELS[model]
        affected_ids = spine.select(join_key).distinct()
        tables = [RULES[source].table for source in LAYERS["intermediate"][model]]
        filtered_raw = recent_raw.replacing(
            **{
                table: skew_join(
                    recent_raw[table], affected_ids, [join_key], "left_semi"
                )
                for table in tables
            }
        )
        return materialize(
            Models(filtered_raw)[model].filter(col(date_col).isin(dates))
        )

    orders, ratings, rank, weather = map_concurrently(
        raw.spark, build_summary, DAILY_MODELS
    )
    report_df = report.with_orders(report.with_weather(spine, weather, spine), orders)
    return report.with_rank(report.with_ratings(report_df, ratings), rank).select(
        *REPORT_COLUMNS
    )
