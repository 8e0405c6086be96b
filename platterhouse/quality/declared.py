"""The seventy data quality checks declared for the warehouse. Register new checks here."""

from __future__ import annotations

from datetime import date

from platterhouse.functions.text import ORDER_STATUSES
from platterhouse.plans.models import DAILY_MODELS
from platterhouse.plans.report import REPORT_KEY
from platterhouse.quality import order_checks
from platterhouse.quality.checks import LATITUDES, LONGITUDES
from platterhouse.quality.suite import (
    Check,
    accepted_range,
    no_future_dates,
    not_null,
    relationships,
    unique,
    unique_combination,
    valid_coordinates,
)

# Snapshot tables have duplicate ids by design, so their `unique` checks measure what staging has to deduplicate.
SOURCE_CHECKS = [
    *not_null("platforms", "id"),
    unique("platforms", "id"),
    *not_null("orgs", "id"),
    unique("orgs", "id"),
    *not_null("outlets", "id", "org_id"),
    unique("outlets", "id"),
    *not_null("listings", "id"),
    unique("listings", "id"),
    *order_checks.ids_not_null("listing_orders"),
    order_checks.unique_ids("listing_orders"),
    *not_null("orders_daily", "dt", "listing_id"),
    *not_null("rank_snapshots", "dt", "listing_id"),
    *not_null("ratings_agg", "dt", "listing_id"),
    *not_null("weather", "outlet_id", "ts"),
]

STAGING_CHECKS = [
    *not_null("stg_platform", "platform_id"),
    unique("stg_platform", "platform_id"),
    *not_null("stg_org", "org_id"),
    unique("stg_org", "org_id"),
    *not_null("stg_outlet", "outlet_id", "org_id", "latitude", "longitude"),
    unique("stg_outlet", "outlet_id"),
    relationships("stg_outlet", "org_id", parent="stg_org"),
    accepted_range("stg_outlet", "latitude", *LATITUDES),
    accepted_range("stg_outlet", "longitude", *LONGITUDES),
    *not_null("stg_listing", "listing_id", "outlet_id", "platform_id"),
    unique("stg_listing", "listing_id"),
    relationships("stg_listing", "outlet_id", parent="stg_outlet"),
    relationships("stg_listing", "platform_id", parent="stg_platform"),
    *order_checks.ids_not_null("stg_orders"),
    order_checks.unique_ids("stg_orders"),
    order_checks.listings_exist(),
    order_checks.accepted_statuses(ORDER_STATUSES),
    *not_null("stg_orders_daily", "order_date", "listing_id"),
    relationships("stg_orders_daily", "listing_id", parent="stg_listing"),
    accepted_range("stg_orders_daily", "daily_orders", 0),
    *not_null("stg_ratings_agg", "average_rating"),
    accepted_range("stg_ratings_agg", "average_rating", 0, 5),
]

REPORT_KEY_CHECKS = [
    *not_null("daily_reporting", *REPORT_KEY),
    unique_combination("daily_reporting", *REPORT_KEY),
]

# The only report columns that the checks read.
CHECKED_REPORT_COLUMNS = (
    *REPORT_KEY,
    "outlet_id",
    "platform_id",
    "completion_rate",
    "cumulative_average_rating",
    "outlet_latitude",
    "outlet_longitude",
)


def report_checks(as_of: date) -> list[Check]:
    """Return the checks on the daily models and the report. Dates after `as_of` count as future dates."""
    return [
        *(
            check
            for model, key in DAILY_MODELS.items()
            for check in not_null(model, *key)
        ),
        *(unique_combination(model, *key) for model, key in DAILY_MODELS.items()),
        no_future_dates(as_of),
        *REPORT_KEY_CHECKS,
        *not_null("daily_reporting", "outlet_id", "platform_id"),
        accepted_range("daily_reporting", "completion_rate", 0, 1),
        accepted_range("daily_reporting", "cumulative_average_rating", 0, 5),
        valid_coordinates("daily_reporting"),
    ]


def checks_by_layer(as_of: date) -> dict[str, list[Check]]:
    """Return all declared checks, grouped by warehouse layer."""
    return {
        "source": SOURCE_CHECKS,
        "staging": STAGING_CHECKS,
        "report": report_checks(as_of),
    }
