"""Test that streams converge to the batch result regardless of arrival order, restarts or a mid-batch failure."""

import json
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from platterhouse.definitions import get_definition_sql
from platterhouse.sources.schemas import WEATHER_MEASURES
from platterhouse.storage import tables
from platterhouse.storage.tables import Table, Warehouse
from platterhouse.streaming import alerts, feeds, orders
from platterhouse.streaming.runner import Pace
from tests import awkward
from tests.support import (
    add_file,
    assert_tables_equal,
    collect_sorted,
    run_sql,
    write_tables,
)

# Maps each stream to its SQL definition name and its streaming source tables.
STREAMS = {
    orders.stream_orders_clean: ("stream_orders_clean", ["listing_orders"]),
    orders.stream_daily_orders: (
        "int_daily_orders",
        ["listing_orders", "orders_daily"],
    ),
    orders.stream_platform_hourly_orders: (
        "stream_platform_hourly_orders",
        ["listing_orders"],
    ),
    orders.stream_orders_weather: (
        "stream_orders_weather",
        ["listing_orders", "weather"],
    ),
    alerts.stream_cancellation_alerts: (
        "stream_cancellation_alerts",
        ["listing_orders"],
    ),
    alerts.stream_order_rushes: ("stream_order_rushes", ["listing_orders"]),
    feeds.stream_daily_ratings: ("int_daily_ratings", ["ratings_agg"]),
    feeds.stream_weather_ingest: ("stream_weather_ingest", ["weather_responses"]),
    feeds.stream_listing_state: ("stream_listing_state", ["rank_snapshots"]),
}

# The last delivery is small so that it affects only a subset of the existing keys.
DELIVERIES = [(0, 0.5), (0.45, 0.97), (0.97, 1)]


def run_in_deliveries(stream, spark, folder):
    definition_name, source_tables = STREAMS[stream]
    rows = {
        table: random.Random(3).sample(records, len(records))
        for table, records in awkward.tables().items()
    }
    data_dir = write_tables(
        folder, **{table: rows[table] for table in rows if table not in source_tables}
    )
    for batch_id, (start, end) in enumerate(DELIVERIES):
        for table in source_tables:
            add_file(
                folder,
                table,
                rows[table][
                    int(start * len(rows[table])) : int(end * len(rows[table]))
                ],
            )
        result_df = stream(spark, data_dir, str(folder / "warehouse"))
        if batch_id == 1:
            remove_checkpoint_commit(folder, batch_id)
    assert_tables_equal(
        result_df.toArrow(), run_sql(get_definition_sql(definition_name), data_dir)
    )
    return Warehouse.at(spark, str(folder / "warehouse"))


def remove_checkpoint_commit(folder, batch_id):
    """Delete a batch's checkpoint commit file to simulate a crash between its last write and its commit."""
    [commits_dir] = folder.glob("warehouse/streams/*/checkpoint/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module", params=["spark", "strained_spark"])
def runs(request, tmp_path_factory):
    spark = request.getfixturevalue(request.param)
    with ThreadPoolExecutor(len(STREAMS)) as pool:
        folders = {
            stream: tmp_path_factory.mktemp(stream.__name__) for stream in STREAMS
        }
        return {
            stream: pool.submit(run_in_deliveries, stream, spark, folder)
            for stream, folder in folders.items()
        }


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_matches_batch_result_with_late_and_duplicate_rows(runs, stream):
    runs[stream].result()


def test_invalid_responses_are_quarantined(runs):
    quarantine = (
        runs[feeds.stream_weather_ingest]
        .result()
        .table("streams/weather_ingest", "quarantine", "batch")
    )
    assert (
        quarantine.read().filter("outcome = 'bad_json' AND payload = '<html>'").count()
        > 0
    )


def test_replayed_batch_quarantines_order_only_once(spark, tmp_path):
    warehouse = Warehouse.at(spark, str(tmp_path / "warehouse"))
    assert orders.stream_orders_clean(spark, str(tmp_path), warehouse.root).isEmpty()
    add_file(
        tmp_path,
        "listing_orders",
        [(None, 1, "2024-03-01", "completed"), (2, 1, "2024-03-01", None)],
    )
    orders.stream_orders_clean(spark, str(tmp_path), warehouse.root)
    remove_checkpoint_commit(tmp_path, 0)

    assert collect_sorted(
        orders.stream_orders_clean(spark, str(tmp_path), warehouse.root), "order_id"
    ) == [(2,)]
    assert (
        warehouse.table("streams/orders_clean", "quarantine", "batch").read().count()
        == 1
    )


def test_running_stream_ingests_new_files_regardless_of_modification_time(
    spark, tmp_path
):
    def add_backdated_file(order_id):
        add_file(
            tmp_path / "incoming", "listing_orders", [(order_id, 1, "9999-12-31", None)]
        )
        [file] = (tmp_path / "incoming").rglob("part-*")
        os.utime(file, (0, 1e9 / order_id))
        file.rename(tmp_path / "listing_orders.parquet" / f"{order_id}.parquet")

    (tmp_path / "listing_orders.parquet").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            orders.stream_orders_clean,
            spark,
            str(tmp_path),
            pace=Pace(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for order_id in (1, 2):
                add_backdated_file(order_id)
                query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted(future.result(), "order_id") == [(1,), (2,)]


def test_late_order_merges_sessions_across_midnight(spark, tmp_path):
    def ingest_and_collect_rushes(*timestamps):
        add_file(
            tmp_path,
            "listing_orders",
            [(int(ts[-5:-3]), 1, ts, "pending") for ts in timestamps],
        )
        return collect_sorted(
            alerts.stream_order_rushes(
                spark, str(tmp_path), str(tmp_path / "warehouse")
            )
        )

    assert (
        ingest_and_collect_rushes(
            "2024-03-01 23:39:00", "2024-03-01 23:40:00", "2024-03-02 00:10:00"
        )
        == []
    )
    assert ingest_and_collect_rushes("2024-03-01 23:55:00") == [
        (1, datetime(2024, 3, 1, 23, 39), datetime(2024, 3, 2, 0, 10), 4)
    ]


def test_late_orders_retract_previous_day_alert(spark, tmp_path):
    def ingest_and_count_alerts(order_ids, status):
        add_file(
            tmp_path,
            "listing_orders",
            [(order_id, 1, "2024-03-02 00:30:00", status) for order_id in order_ids],
        )
        return alerts.stream_cancellation_alerts(
            spark, str(tmp_path), str(tmp_path / "warehouse")
        ).count()

    assert ingest_and_count_alerts(range(5), "cancelled") == 6
    assert ingest_and_count_alerts(range(5, 11), "completed") == 0


def weather_answer(outlet, day, n):
    hourly = {"time": [f"{day}T12:00"], **dict.fromkeys(WEATHER_MEASURES, [n])}
    return outlet, datetime(2024, 4, n), 200, json.dumps({"hourly": hourly})


# Maps each stream to a source table and a factory that builds one row for a given listing or outlet and date.
ONE_ROW_CASES = {
    feeds.stream_weather_ingest: ("weather_responses", weather_answer),
    feeds.stream_listing_state: (
        "rank_snapshots",
        lambda listing_id, day, n: (listing_id, day, day, True, 9 - n),
    ),
    feeds.stream_daily_ratings: (
        "ratings_agg",
        lambda listing_id, day, n: (day, listing_id, n, 4.0),
    ),
    orders.stream_daily_orders: (
        "listing_orders",
        lambda listing_id, day, n: (n, listing_id, day, "completed"),
    ),
}


@pytest.mark.parametrize("stream", ONE_ROW_CASES)
def test_single_row_batch_has_bounded_read_and_write_amplification(
    spark, tmp_path, monkeypatch, stream
):
    def count_rows_by_file():
        part_files = (path for path in (tmp_path / "warehouse").rglob("part-*.parquet"))
        return {
            path.name + str(path.parent): pq.read_metadata(path).num_rows
            for path in part_files
        }

    table, make_row = ONE_ROW_CASES[stream]
    rows = [
        make_row(listing_id, f"2024-03-{day}", 1)
        for listing_id in range(1_000)
        for day in range(10, 30)
    ]
    data_dir = write_tables(tmp_path, **{table: rows})
    stream(spark, data_dir, str(tmp_path / "warehouse"))
    counts_before = count_rows_by_file()
    read_counts = []
    original_read = Table.read

    def read_and_count(self, partitions=None):
        read_counts.append(original_read(self, partitions).count())
        return original_read(self, partitions)

    monkeypatch.setattr(Table, "read", read_and_count)
    add_file(tmp_path, table, [make_row(7, "2024-03-29", 2)])
    stream(spark, data_dir, str(tmp_path / "warehouse"))
    rows_written = sum(
        count
        for file_key, count in count_rows_by_file().items()
        if file_key not in counts_before
    )
    assert 0 < rows_written < 0.1 * sum(counts_before.values())
    assert 0 < sum(read_counts[:-1]) < 0.1 * sum(counts_before.values())


def test_ledger_is_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "SPARE_FILES", 2)
    for _ in range(3):
        add_file(
            tmp_path, "listing_orders", [(1, 1, "2024-03-02 12:30:00", "cancelled")]
        )
    alerts.stream_cancellation_alerts(
        spark, str(tmp_path), str(tmp_path / "warehouse"), Pace(files_per_batch=1)
    )
    [file] = tmp_path.glob("warehouse/streams/*/ledger.parquet/*/*/part-*")
    assert pq.read_metadata(file).num_rows == 1
