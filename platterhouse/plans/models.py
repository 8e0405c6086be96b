"""The fifteen models built from one set of raw tables, and their dependencies."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from platterhouse.operators.rows import union_by_name
from platterhouse.operators.skew import (
    split_and_repartition,
    fits_broadcast,
    skew_join,
    estimate_task_count,
)
from platterhouse.plans import daily, report, staging
from platterhouse.session import map_concurrently, run_concurrently, shuffle_partitions
from platterhouse.sources.raw import RawTables
from platterhouse.sources.schemas import SCHEMAS
from platterhouse.storage.scratch import materialize

# The models that feed the daily report, with their keys: the date, then the listing or outlet ID.
DAILY_MODELS = {
    "int_daily_orders": ("order_date", "listing_id"),
    "int_daily_ratings": ("rating_date", "listing_id"),
    "int_daily_rank": ("rank_date", "listing_id"),
    "int_daily_weather": ("weather_date", "outlet_id"),
}

# The models in each layer, in build order, with their upstream dependencies.
LAYERS = {
    "staging": dict.fromkeys(staging.RULES, ()),
    "intermediate": {
        "int_daily_orders": ("stg_orders_daily", "stg_orders"),
        "int_daily_rank": ("stg_rank",),
        "int_daily_ratings": ("stg_ratings_agg",),
        "int_daily_weather": ("stg_weather",),
        "int_hourly_weather": ("stg_weather",),
    },
    "marts": {
        "daily_reporting": (
            "stg_listing",
            "stg_outlet",
            "stg_org",
            "stg_platform",
            *DAILY_MODELS,
        )
    },
}

# The staging models that determine which dates the report covers.
REPORT_FEEDS = ("stg_orders", "stg_orders_daily", "stg_ratings_agg", "stg_rank")


class _DailySummary(NamedTuple):
    """A `model` with one row per listing and `day` in its `feeds`, and the function that joins it to the report."""

    model: str
    day: str
    feeds: tuple[str, ...]
    join: Callable[[DataFrame, DataFrame], DataFrame]


_DAILY_SUMMARIES = {
    "orders": _DailySummary(
        "int_daily_orders",
        "order_date",
        ("stg_orders", "stg_orders_daily"),
        report.with_orders,
    ),
    "recount": _DailySummary(
        "recounted_orders", "order_date", ("stg_orders",), report.with_orders
    ),
    "ratings": _DailySummary(
        "int_daily_ratings", "rating_date", ("stg_ratings_agg",), report.with_ratings
    ),
    "rank": _DailySummary(
        "int_daily_rank", "rank_date", ("stg_rank",), report.with_rank
    ),
}


class Models:
    """Exposes each model as a DataFrame, accessed as `models.stg_listing` or `models["stg_listing"]`.

    Raw tables are loaded lazily, only for the models a job requests.
    """

    def __init__(self, raw: RawTables, strict: bool = False):
        self.spark = raw.spark
        self.raw = raw
        self.strict = strict
        self._stored: set[str] = set()

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, strict: bool = False) -> Models:
        return cls(RawTables(spark, data_dir), strict)

    def __getitem__(self, name: str) -> DataFrame:
        """Return a model or raw table by name."""
        return self.raw[name] if name in SCHEMAS else getattr(self, name)

    def use(self, model: str, rows: DataFrame) -> None:
        """Replace a model with materialized rows, which all models built afterwards will read."""
        setattr(self, model, rows)
        self._stored.add(model)

    def store(self, *models: str) -> None:
        """Materialize models so that a job can read them repeatedly without recomputation."""
        pending = [model for model in models if model not in self._stored]
        map_concurrently(
            self.spark, lambda model: self.use(model, materialize(self[model])), pending
        )

    def narrow(self, model: str, columns: Iterable[str]) -> None:
        """Prune a model to the columns a job needs, before the job materializes it."""
        setattr(self, model, self[model].select(*columns))

    def candidates(self, model: str) -> DataFrame:
        """Return a staging model's typed raw rows before deduplication. Reading them requires no shuffle."""
        rules = staging.RULES[model]
        return rules.candidates(self.raw[rules.table], self.strict)

    @cached_property
    def stg_listing(self) -> DataFrame:
        return staging.stage_listings(self.raw["listings"], self.strict)

    @cached_property
    def stg_outlet(self) -> DataFrame:
        return staging.stage_outlets(self.raw["outlets"], self.strict)

    @cached_property
    def stg_org(self) -> DataFrame:
        return staging.stage_orgs(self.raw["orgs"], self.strict)

    @cached_property
    def stg_platform(self) -> DataFrame:
        return staging.stage_platforms(self.raw["platforms"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stage_orders(self.raw["listing_orders"])

    @cached_property
    def timed_orders(self) -> DataFrame:
        """`stg_orders` excluding orders with an unparseable timestamp."""
        return staging.drop_unknown_order_times(self.stg_orders)

    @cached_property
    def stg_orders_daily(self) -> DataFrame:
        return staging.stage_reported_orders(self.raw["orders_daily"], self.strict)

    @cached_property
    def stg_rank(self) -> DataFrame:
        return staging.stage_ranks(self.raw["rank_snapshots"], self.strict)

    @cached_property
    def stg_ratings_agg(self) -> DataFrame:
        return staging.stage_ratings(self.raw["ratings_agg"], self.strict)

    @cached_property
    def stg_weather(self) -> DataFrame:
        return staging.stage_weather(self.raw["weather"])

    @cached_property
    def int_daily_orders(self) -> DataFrame:
        return daily.daily_orders(self.stg_orders_daily, self.stg_orders)

    @cached_property
    def int_daily_rank(self) -> DataFrame:
        if "stg_rank" in self._stored:
            return daily.daily_rank(self.stg_rank)
        # Partitioning by listing lets deduplication and aggregation run without additional shuffles.
        subsets = split_and_repartition(self.candidates("stg_rank"), ["listing_id"])
        return union_by_name(
            daily.daily_rank(staging.stage_ranks(df)) for df in subsets
        )

    @cached_property
    def int_daily_ratings(self) -> DataFrame:
        return daily.daily_ratings(self.stg_ratings_agg)

    @cached_property
    def int_daily_weather(self) -> DataFrame:
        return daily.daily_weather(self.stg_weather)

    @cached_property
    def int_hourly_weather(self) -> DataFrame:
        return daily.aggregate_hourly_weather(self.stg_weather)

    @cached_property
    def recounted_orders(self) -> DataFrame:
        """Only the recomputed counts of `int_daily_orders`, for jobs that do not need the reported counts."""
        return daily.count_orders(self.stg_orders, daily.LISTING_DAY_KEY)

    @cached_property
    def repeated_order_ids(self) -> DataFrame:
        """Each `order_id` duplicated in the raw orders, with its row counts in `listing_orders` and `stg_orders`."""
        staged_expr = f"{staging.RULES['stg_orders'].complete} AS staged"
        ids = (
            self.raw["listing_orders"]
            .dropna(subset=["order_id"])
            .selectExpr("order_id", staged_expr)
        )
        counts = count("*").alias("listing_orders"), count_if("staged").alias(
            "stg_orders"
        )
        counts_by_id = union_by_name(
            df.groupBy("order_id").agg(*counts)
            for df in split_and_repartition(ids, ["order_id"])
        )
        return counts_by_id.filter("listing_orders > 1")

    @cached_property
    def order_tallies(self) -> DataFrame:
        """Row counts (`n_records`) per listing and raw status. Orders rejected by staging are kept in full in `dropped`."""
        orders = self.raw["listing_orders"]
        dropped_expr = f"IF({staging.RULES['stg_orders'].complete}, NULL, struct({', '.join(orders.columns)})) AS dropped"
        return orders.groupBy("listing_id", "status", expr(dropped_expr)).agg(
            count("*").alias("n_records")
        )

    @cached_property
    def daily_reporting(self) -> DataFrame:
        df = self.report("owner", "platform", "orders", "ratings", "rank", "weather")
        return df.selectExpr(*report.REPORT_COLUMNS)

    def with_listing(
        self,
        facts: DataFrame,
        *columns: str,
        how: str = "left",
        hot_in: DataFrame | None = None,
    ) -> DataFrame:
        """Join `stg_listing` columns to facts that may be heavily skewed by listing. See `skew_join`."""
        return skew_join(
            facts,
            self.stg_listing.selectExpr("listing_id", *columns),
            ["listing_id"],
            how,
            hot_in,
        )

    def dated_rows(self, feed: str) -> DataFrame:
        """Return `report_date` and `listing_id` for each row in one of the `REPORT_FEEDS`, including duplicates.

        Deduplication never eliminates a (listing, date) pair, so this reads the filtered raw rows directly.
        """
        df, date_col = (
            (self.stg_orders, "order_date")
            if feed == "stg_orders"
            else (self.candidates(feed), "dt")
        )
        return df.selectExpr(f"{date_col} AS report_date", "listing_id")

    def report_days(self, feeds: Iterable[str] = REPORT_FEEDS) -> DataFrame:
        """Return the distinct `report_date` values across the given feeds."""
        return union_by_name(
            self.dated_rows(feed).select("report_date") for feed in feeds
        ).distinct()

    def listing_profiles(self, *subjects: str) -> DataFrame:
        """Return the listings with the report columns for any requested subjects: 'platform', 'outlet' or 'owner'."""
        if subjects and not fits_broadcast(self.raw["listings"]):
            # Each join to a large dimension first scans the listings for hot keys.
            self.store("stg_listing")
        df = self.stg_listing.select(
            "listing_id", "outlet_id", "platform_id", "created_at"
        )
        if "platform" in subjects:
            df = report.with_platform(df, self.stg_platform)
        if "outlet" in subjects or "owner" in subjects:
            df = report.with_outlet(df, self.stg_outlet)
        return report.with_owner(df, self.stg_org) if "owner" in subjects else df

    def report(self, *subjects: str) -> DataFrame:
        """Build the daily report with columns for the given subjects, or just the listing-date grid if there are none.

        The subjects are 'owner', 'platform', 'weather', 'orders', 'ratings' and 'rank'; 'outlet' is 'owner'
        without the organisation, and 'recount' is 'orders' without the reported count. This call materializes
        their daily summaries to avoid reading a raw table twice, since they supply both the report's dates
        and its metrics.
        """
        if unknown := set(subjects) - {
            "owner",
            "outlet",
            "platform",
            "weather",
            *_DAILY_SUMMARIES,
        }:
            raise ValueError(f"Unknown report subjects: {sorted(unknown)}")
        summaries = [
            _DAILY_SUMMARIES[subject]
            for subject in subjects
            if subject in _DAILY_SUMMARIES
        ]
        to_materialize = [summary.model for summary in summaries] + (
            ["int_daily_weather"] if "weather" in subjects else []
        )
        if not to_materialize:
            return report.listing_days(
                self.listing_profiles(*subjects), self.report_days()
            )

        other_feeds = [
            feed
            for feed in REPORT_FEEDS
            if all(feed not in summary.feeds for summary in summaries)
        ]
        _, listings, date_dfs = run_concurrently(
            self.spark,
            lambda: self.store(*to_materialize),
            lambda: materialize(self.listing_profiles(*subjects)),
            lambda: [materialize(self.report_days(other_feeds))] if other_feeds else [],
        )
        date_dfs += [
            self[summary.model].selectExpr(f"{summary.day} AS report_date")
            for summary in summaries
        ]
        df = report.listing_days(listings, union_by_name(date_dfs).distinct())
        if "weather" in subjects:
            df = report.with_weather(df, self.int_daily_weather, listings)
        num_tasks = estimate_task_count(
            union_by_name([listings, *(self[summary.model] for summary in summaries)])
        )
        if summaries and num_tasks > self.spark.sparkContext.defaultParallelism:
            # The joins shuffle the summaries to match the grid's partitioning, which bounds the data each task sorts.
            df = df.repartition(
                max(num_tasks, shuffle_partitions(self.spark)),
                "listing_id",
                "report_date",
            )
        for summary in summaries:
            df = summary.join(df, self[summary.model])
        return df
