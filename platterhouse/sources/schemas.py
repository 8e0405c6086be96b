"""Explicit schemas for the raw tables. Nothing is inferred, so types cannot drift between deliveries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
TIME = TimestampNTZType()

WEATHER_MEASURES = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "platforms": _build_schema(id=LONG, grp=TEXT, name=TEXT, country=TEXT),
    "orgs": _build_schema(id=LONG, name=TEXT, ts=TEXT),
    "outlets": _build_schema(
        id=LONG, org_id=LONG, name=TEXT, latitude=DOUBLE, longitude=DOUBLE, ts=TEXT
    ),
    "listings": _build_schema(id=LONG, outlet_id=LONG, platform_id=LONG, ts=TEXT),
    "listing_orders": _build_schema(
        order_id=LONG, listing_id=LONG, placed_at=TEXT, status=TEXT
    ),
    "orders_daily": _build_schema(dt=TEXT, listing_id=LONG, cnt_orders=LONG, ts=TEXT),
    "rank_snapshots": _build_schema(
        listing_id=LONG, dt=TEXT, ts=TEXT, is_online=BOOLEAN, rank_pos=LONG
    ),
    "ratings_agg": _build_schema(
        dt=TEXT, listing_id=LONG, cnt_ratings=LONG, avg_rating=DOUBLE
    ),
    "weather": _build_schema(
        outlet_id=LONG, ts=TIME, **dict.fromkeys(WEATHER_MEASURES, DOUBLE)
    ),
    "weather_responses": _build_schema(
        outlet_id=LONG, fetched_at=TIME, http_status=LONG, payload=TEXT
    ),
    "csv_lines": _build_schema(file_id=LONG, line_no=LONG, feed=TEXT, line=TEXT),
}


@dataclass(frozen=True)
class Feed:
    """A CSV export whose fields match the column order and types of its target raw table."""

    name: str
    table: str
    header: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return SCHEMAS[self.table]


# The eight CSV exports and their expected headers.
FEEDS = {
    feed.name: feed
    for feed in (
        Feed("platform", "platforms", ("id", "group", "name", "country")),
        Feed("org", "orgs", ("id", "name", "timestamp")),
        Feed(
            "outlet",
            "outlets",
            ("id", "org_id", "name", "latitude", "longitude", "timestamp"),
        ),
        Feed("listing", "listings", ("id", "outlet_id", "platform_id", "timestamp")),
        Feed(
            "orders",
            "listing_orders",
            ("order_id", "listing_id", "placed_at", "status"),
        ),
        Feed(
            "orders_daily",
            "orders_daily",
            ("date", "listing_id", "orders", "timestamp"),
        ),
        Feed(
            "rank",
            "rank_snapshots",
            ("listing_id", "date", "timestamp", "is_online", "rank"),
        ),
        Feed(
            "ratings_agg",
            "ratings_agg",
            ("date", "listing_id", "cnt_ratings", "avg_rating"),
        ),
    )
}

# The nine raw tables from which the models are built.
MODEL_SOURCES = (*(feed.table for feed in FEEDS.values()), "weather")
