"""Test ingesting deliveries into a warehouse. The malformed lines and failing rows are synthetic."""

from dataclasses import replace
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql.functions import expr

from platterhouse import cli
from platterhouse.jobs.build import BuildFailed, daily_reporting, report_table
from platterhouse.jobs.load import load_delivery, read_delivery
from platterhouse.jobs.publish import (
    publish_delivery,
    rejected_lines_table,
    ingest_delivery,
)
from platterhouse.plans import daily
from platterhouse.plans.models import Models
from platterhouse.sources.raw import RawTables
from platterhouse.sources.schemas import FEEDS
from platterhouse.storage.tables import Warehouse
from tests.support import (
    add_file,
    assert_tables_equal,
    collect_sorted,
    write_exports,
    write_tables,
)

PLATFORM = "1,Delivery,Beta,de"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def raw(spark, tmp_path):
    rows_by_table = {
        "platforms": [(1, "Delivery", "Alpha", "de")],
        "listings": [(1, 1, 1, "2024-01-01")],
        "listing_orders": [(1, 1, "2024-03-01", "completed")],
    }
    return RawTables(spark, write_tables(tmp_path / "raw", **rows_by_table))


def test_duplicate_key_preserves_report_and_corrected_delivery_is_ingested_once(
    spark, raw, warehouse, tmp_path
):
    def publish(dir_name, platforms):
        exports_dir = write_exports(
            tmp_path / dir_name,
            platform=platforms,
            orders=["2,1,2024-03-01,"] * 2 + ["x"],
        )
        publish_delivery(read_delivery(spark, exports_dir), raw, warehouse, "7")

    daily_reporting(spark, raw.folder, warehouse.root)
    with pytest.raises(BuildFailed, match="not filled and unique"):
        publish("doubled", [PLATFORM, PLATFORM])
    assert collect_sorted(
        report_table(warehouse).read(), "platform_name", "actual_orders"
    ) == [("Alpha", 1)]

    publish("corrected", [PLATFORM])
    assert collect_sorted(
        report_table(warehouse).read(), "platform_name", "actual_orders"
    ) == [("Beta", 2)]
    assert collect_sorted(
        spark.table(f"{warehouse.name}_raw.listing_orders"), "order_id"
    ) == [(1,), (2,), (2,)]
    [(file, *rejection)] = collect_sorted(
        rejected_lines_table(warehouse).read(), "file", "line_no", "problem", "load"
    )
    assert file.endswith("corrected/orders.csv") and rejection == [
        4,
        "field_count",
        "delivery_7",
    ]


def test_failed_write_leaves_raw_table_unchanged(spark, raw, warehouse, tmp_path):
    delivery = read_delivery(
        spark, write_exports(tmp_path / "exports", orders=["2,1,2024-03-01,"])
    )
    ingest_delivery(delivery, raw, warehouse, "first")
    failing_df = delivery.rows[FEEDS["orders"]].withColumn(
        "status", expr("string(raise_error('disk full'))")
    )
    for delivery_id in ("first", "second"):
        with pytest.raises(Exception, match="disk full"):
            ingest_delivery(
                replace(delivery, rows={FEEDS["orders"]: failing_df}),
                raw,
                warehouse,
                delivery_id,
            )
        assert collect_sorted(
            RawTables(spark, warehouse.folder("raw"))["listing_orders"], "order_id"
        ) == [(1,), (2,)]
    with pytest.raises(ValueError, match="delivery id"):
        ingest_delivery(delivery, raw, warehouse, "../elsewhere")


def test_incremental_deliveries_append_to_full_load(spark, warehouse, tmp_path):
    full_load_dir = write_exports(
        tmp_path / "full", listing=["1,1,1,2024-01-01"], orders=["1,1,2024-03-01,"]
    )
    delivery = read_delivery(spark, full_load_dir)
    with pytest.raises(ValueError, match="no loaded tables"):
        ingest_delivery(
            delivery, RawTables(spark, warehouse.folder("raw")), warehouse, "1"
        )
    load_delivery(delivery, warehouse)
    for i in (2, 3):
        exports_dir = write_exports(
            tmp_path / str(i), platform=[PLATFORM], orders=[f"{i},1,2024-03-01,"]
        )
        assert (
            cli.main(
                [
                    "publish",
                    f"--warehouse={warehouse.root}",
                    f"--exports={exports_dir}",
                    f"--run-id={i}",
                ]
            )
            == 0
        )
    assert collect_sorted(report_table(warehouse).read(), "actual_orders") == [(3,)]
    raw_orders = collect_sorted(
        spark.table(f"{warehouse.name}_raw.listing_orders"), "order_id", "load"
    )
    assert raw_orders == [(1, "initial"), (2, "delivery_2"), (3, "delivery_3")]


@pytest.fixture
def history(tmp_path):
    days = [f"2024-03-0{day}" for day in (1, 2, 3)]
    rows_by_table = {
        "listings": [(1, 1, 1, "1969-01-01"), (2, 1, 1, "2024-01-01")],
        "listing_orders": [
            (order_id, 1, day, "completed")
            for order_id, day in enumerate([*days, "unreadable"])
        ],
        "orders_daily": [(day, 2, 5, day) for day in days],
        "rank_snapshots": [(1, day, day, True, 9) for day in days],
        "ratings_agg": [(day, 1, 10, 4.0) for day in days],
        "weather": [(1, datetime(2024, 3, 1), 5.0, 50.0, 3.0)],
    }
    write_tables(tmp_path / "past 100%", **rows_by_table)
    return tmp_path / "past 100%"


def assert_report_equals_a_rebuild(warehouse, data_dir):
    weather_df = RawTables(warehouse.spark, data_dir)["weather"]
    rebuilt_df = Models(
        RawTables(warehouse.spark, warehouse.folder("raw")).replacing(
            weather=weather_df
        )
    ).daily_reporting
    assert_tables_equal(
        report_table(warehouse).read().select(rebuilt_df.columns).toArrow(),
        rebuilt_df.toArrow(),
    )


def test_publish_aggregates_only_affected_dates_and_matches_full_rebuild(
    spark, history, warehouse, tmp_path
):
    def publish(delivery_id, **lines_by_feed):
        delivery = read_delivery(
            spark, write_exports(tmp_path / delivery_id, **lines_by_feed)
        )
        publish_delivery(delivery, RawTables(spark, history), warehouse, delivery_id)

    daily_reporting(spark, str(history), warehouse.root)
    publish(
        "first",
        orders=["1,1,2024-03-01 23:30:00-02:00,cancelled", "3,1,soon,"],
        ratings_agg=["2024-03-02,1,12,4"],
    )
    with patch("platterhouse.plans.models.daily", wraps=daily) as spy:
        publish(
            "second",
            rank=["1,2024-03-03,2024-03-03,false,2"],
            orders_daily=["2024-03-02,2,7,2024-03-04"],
        )
    spy.daily_weather.assert_not_called()
    assert collect_sorted(*spy.daily_rank.call_args.args, "rank_date", "rank") == [
        (date(2024, 3, 3), 2)
    ]
    assert collect_sorted(
        spy.daily_orders.call_args.args[0], "order_date", "daily_orders"
    ) == [(date(2024, 3, 2), 7)]
    assert_report_equals_a_rebuild(warehouse, history)


def test_stale_aggregates_are_not_reused_after_raw_tables_change(
    spark, history, warehouse, tmp_path
):
    daily_reporting(spark, str(history), warehouse.root)
    add_file(history, "listing_orders", [(9, 2, "2024-03-01", "completed")])
    add_file(history, "weather", [(1, datetime(2024, 3, 2), 7.0, 60.0, 4.0)])
    delivery = read_delivery(
        spark, write_exports(tmp_path / "exports", orders=["8,1,2024-03-03,"])
    )
    publish_delivery(delivery, RawTables(spark, history), warehouse, "1")
    assert_report_equals_a_rebuild(warehouse, history)
