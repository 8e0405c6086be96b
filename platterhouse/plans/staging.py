"""Staging models: each parses, filters and deduplicates one raw table, and adds a load timestamp.

Invalid rows are dropped before deduplication, so an older valid row is kept over a newer invalid one.
Every ordering has enough tie-breakers to make deduplication deterministic. Malformed date and
timestamp strings parse to null; with `strict`, they fail the job instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, desc, expr, when
from pyspark.sql.types import StringType, StructType

from platterhouse.functions.text import (
    normalize_country_sql,
    normalize_status_sql,
    strip_sql,
)
from platterhouse.functions.times import (
    EPOCH,
    EPOCH_DAY,
    to_utc_date,
    day_sql,
    time_sql,
)
from platterhouse.operators.rows import deduplicate_by_key, with_column_no_pushdown
from platterhouse.sources.schemas import SCHEMAS
from platterhouse.storage.tables import LOADED_AT, with_load_time


@dataclass(frozen=True)
class StagingRules:
    """Validation and deduplication rules for a staging model. All rules refer to the parsed raw columns.

    required: columns that must not be null.
    valid: a SQL predicate that rows must satisfy; a null result counts as a failure.
    key: the deduplication key; empty to keep duplicates.
    preference: the sort order that selects one row per key, with a leading minus for descending. Nulls
        sort first when ascending and last when descending.
    """

    table: str
    required: tuple[str, ...]
    valid: str = "true"
    key: tuple[str, ...] = ()
    preference: tuple[str, ...] = ()

    @property
    def complete(self) -> str:
        """The SQL predicate checking that no required column is null."""
        return " AND ".join(f"{name} IS NOT NULL" for name in self.required)

    def order(self) -> list[Column]:
        return [
            desc(name[1:]) if name.startswith("-") else asc(name)
            for name in self.preference
        ]

    def candidates(self, raw_df: DataFrame, strict: bool = False) -> DataFrame:
        """Return the parsed rows that pass validation, before deduplication."""
        return with_parsed_times(raw_df, strict).filter(
            f"{self.complete} AND {self.valid}"
        )

    def winners(self, raw_df: DataFrame, strict: bool = False) -> DataFrame:
        """Return the parsed rows that pass validation, deduplicated by `key` if one is set."""
        valid_df = self.candidates(raw_df, strict)
        return (
            deduplicate_by_key(valid_df, self.key, self.order())
            if self.key
            else valid_df
        )

    def fault(self) -> Column:
        """Return the rejection reason for a parsed row: 'missing_key', 'invalid_value', or null if it is valid."""
        is_invalid = expr(f"({self.valid}) IS NOT TRUE")
        return when(~expr(self.complete), "missing_key").when(
            is_invalid, "invalid_value"
        )


RULES = {
    "stg_listing": StagingRules(
        "listings", ("id",), key=("id",), preference=("-ts", "outlet_id", "platform_id")
    ),
    "stg_outlet": StagingRules(
        "outlets",
        ("id",),
        valid="latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180",
        key=("id",),
        preference=("-ts", "name", "org_id", "latitude", "longitude"),
    ),
    "stg_org": StagingRules("orgs", ("id",), key=("id",), preference=("-ts", "name")),
    "stg_platform": StagingRules("platforms", ("id",)),
    "stg_orders": StagingRules("listing_orders", ("order_id", "listing_id")),
    "stg_orders_daily": StagingRules(
        "orders_daily",
        ("listing_id", "dt"),
        key=("listing_id", "dt"),
        preference=("-ts", "-cnt_orders"),
    ),
    "stg_rank": StagingRules(
        "rank_snapshots",
        ("listing_id", "dt"),
        valid="rank_pos >= 0",
        key=("ts", "listing_id", "dt"),
        preference=("rank_pos", "-is_online"),
    ),
    "stg_ratings_agg": StagingRules(
        "ratings_agg",
        ("listing_id", "dt"),
        valid="cnt_ratings >= 0 AND avg_rating BETWEEN 0 AND 5",
        key=("listing_id", "dt"),
        preference=("-cnt_ratings", "-avg_rating"),
    ),
    "stg_weather": StagingRules("weather", ("outlet_id", "ts")),
}

_PLACED_AT = f"coalesce({time_sql('placed_at')}, {EPOCH})"

# The output columns of each model, as SQL expressions over its parsed and filtered raw rows.
COLUMNS = {
    "stg_listing": ("id AS listing_id", "outlet_id", "platform_id", "ts AS created_at"),
    "stg_outlet": (
        "id AS outlet_id",
        "org_id",
        f"{strip_sql('name')} AS outlet_name",
        "latitude",
        "longitude",
        "ts AS created_at",
    ),
    "stg_org": ("id AS org_id", f"{strip_sql('name')} AS org_name", "ts AS created_at"),
    "stg_platform": (
        "id AS platform_id",
        f"{strip_sql('grp')} AS platform_group",
        f"{strip_sql('name')} AS platform_name",
        f"{normalize_country_sql('country')} AS country_code",
    ),
    "stg_orders": (
        "order_id",
        "listing_id",
        "placed_at",
        "date(placed_at) AS order_date",
        f"{normalize_status_sql('status')} AS status",
    ),
    "stg_orders_daily": (
        "dt AS order_date",
        "listing_id",
        "cnt_orders AS daily_orders",
        "ts AS snapshot_at",
    ),
    "stg_rank": (
        "listing_id",
        "dt AS rank_date",
        "ts AS snapshot_at",
        "is_online",
        "rank_pos AS rank",
    ),
    "stg_ratings_agg": (
        "dt AS rating_date",
        "listing_id",
        "cnt_ratings AS rating_count",
        "avg_rating AS average_rating",
    ),
    "stg_weather": (
        "outlet_id",
        "ts AS weather_timestamp",
        "date(ts) AS weather_date",
        "bigint(hour(ts)) AS weather_hour",
        "wind_speed_10m",
        "temperature_2m",
        "relative_humidity_2m",
    ),
}


def with_parsed_times(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the string columns `dt` and `ts`, where present, into a date and a timestamp."""
    parse_exprs = {
        name: expr(sql)
        for name, sql in _time_parse_exprs(raw_df.schema, strict).items()
    }
    if not parse_exprs:
        return raw_df
    # The generator blocks predicate pushdown, so malformed strings also raise in rows that are filtered out later.
    return (
        raw_df.withColumns(parse_exprs).selectExpr("inline(array(struct(*)))")
        if strict
        else raw_df.withColumns(parse_exprs)
    )


def staging_sql(model: str, source_table: str) -> str:
    """Build the SQL query that defines the model as a view over the raw catalog table `source_table`."""
    rules = RULES[model]
    parse_exprs = {
        "placed_at": _PLACED_AT,
        **_time_parse_exprs(SCHEMAS[rules.table], strict=False),
    }
    select_list = ", ".join(
        f"{parse_exprs.get(name, name)} AS {name}"
        for name in SCHEMAS[rules.table].names
    )
    from_clause = f"(SELECT {select_list} FROM {source_table}) WHERE {rules.complete} AND {rules.valid}"
    if rules.key:
        order_by = ", ".join(
            f"{name[1:]} DESC" if name.startswith("-") else name
            for name in rules.preference
        )
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(rules.key)} ORDER BY {order_by})"
        from_clause = (
            f"(SELECT *, {row_number_sql} AS place FROM {from_clause}) WHERE place = 1"
        )
    return f"SELECT {', '.join(COLUMNS[model])}, current_timestamp() AS {LOADED_AT} FROM {from_clause}"


def stage_listings(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the latest snapshot of each listing. `created_at` is the time of that snapshot, not of the first."""
    return _staged("stg_listing", raw_df, strict)


def stage_outlets(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the latest snapshot with valid coordinates for each outlet. (0, 0) counts as valid."""
    return _staged("stg_outlet", raw_df, strict)


def stage_orgs(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the latest snapshot of each organisation, with its name trimmed."""
    return _staged("stg_org", raw_df, strict)


def stage_platforms(raw_df: DataFrame) -> DataFrame:
    """Return the platform list with trimmed strings and uppercase country codes."""
    return _staged("stg_platform", raw_df)


def stage_orders(raw_df: DataFrame) -> DataFrame:
    """Return order messages that have both ids, including duplicates. Unparseable timestamps become 1970-01-01."""
    return _staged("stg_orders", raw_df.withColumn("placed_at", expr(_PLACED_AT)))


def drop_unknown_order_times(orders: DataFrame) -> DataFrame:
    """Drop staged orders with the 1970-01-01 sentinel date, so it is not mistaken for a real order date."""
    return with_column_no_pushdown(
        orders, "order_date", to_utc_date("placed_at")
    ).filter(f"order_date != {EPOCH_DAY}")


def stage_reported_orders(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the latest platform-reported order count per listing and day."""
    return _staged("stg_orders_daily", raw_df, strict)


def stage_ranks(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the best non-negative search rank per listing, business date and snapshot timestamp."""
    return _staged("stg_rank", raw_df, strict)


def stage_ratings(raw_df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid cumulative rating row with the highest count per listing and day."""
    return _staged("stg_ratings_agg", raw_df, strict)


def stage_weather(raw_df: DataFrame) -> DataFrame:
    """Return weather readings, including duplicates, with their UTC date and hour."""
    return _staged("stg_weather", raw_df)


def _staged(model: str, raw_df: DataFrame, strict: bool = False) -> DataFrame:
    return with_load_time(
        RULES[model].winners(raw_df, strict).selectExpr(*COLUMNS[model])
    )


def _time_parse_exprs(schema: StructType, strict: bool) -> dict[str, str]:
    parsers = {"dt": day_sql, "ts": time_sql}
    string_columns = [
        field.name
        for field in schema
        if field.name in parsers and isinstance(field.dataType, StringType)
    ]
    return {name: parsers[name](name, strict) for name in string_columns}
