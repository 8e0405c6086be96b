"""Tests for batch job outputs, failure recovery and idempotency."""

import json
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from platterhouse.definitions import get_definition_sql
from platterhouse.jobs import backfill, build, check, merge, upsert
from platterhouse.operators.rows import create_small_df
from platterhouse.plans.models import LAYERS, Models
from platterhouse.quality.audits import staging_row_audit
from platterhouse.sources.raw import RawTables
from platterhouse.sources.schemas import MODEL_SOURCES, SCHEMAS, WEATHER_MEASURES
from platterhouse.storage.tables import LOADED_AT, Table, Warehouse
from platterhouse.weather.readings import weather_flatten
from tests import awkward
from tests.support import (
    assert_tables_equal,
    collect_sorted,
    run_sql,
    stopping_after,
    write_tables,
)

LISTING = (1, 1, 1, "2024-01-01")
ORDER = (1, 1, "2024-03-01 10:00:00", "completed")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


def test_backfill_retry_does_not_append_duplicates(
    spark, awkward_dir, warehouse, tmp_path
):
    with stopping_after(backfill, "append_readings"):
        backfill.weather_backfill(spark, awkward_dir, warehouse.root)
    appended_count = backfill.backfill(RawTables(spark, awkward_dir), warehouse)

    expected = run_sql(get_definition_sql("weather_backfill"), awkward_dir)
    assert_tables_equal(
        backfill.weather_table(warehouse).read().drop("load").toArrow(), expected
    )
    landing_table = pq.read_table(
        tmp_path / "warehouse/landing/weather_2024-02-29_2024-04-03.parquet"
    )
    assert landing_table.schema.field("ts").type.unit == "ms"
    assert (
        appended_count
        == landing_table.num_rows
        == expected.num_rows - len(awkward.tables()["weather"])
    )
    assert (
        warehouse.table("quarantine", "weather_answers")
        .read()
        .select("outcome")
        .distinct()
        .count()
        == 6
    )


def answer(*timestamps):
    measures = dict.fromkeys(WEATHER_MEASURES, [1] * len(timestamps))
    return (
        1,
        datetime(2024, 4, 1),
        200,
        json.dumps({"hourly": {"time": timestamps, **measures}}),
    )


def test_incremental_backfill_appends_only_new_responses_copies_and_dates(
    spark, warehouse, tmp_path
):
    def backfill_and_get_hours(**rows):
        weather_df = backfill.weather_backfill(
            spark, write_tables(tmp_path, **rows), warehouse.root
        )
        return [ts.hour for (ts,) in collect_sorted(weather_df, "ts")]

    response = answer("2024-03-01T01:00", "2024-03-02T03:00")
    outlet = (1, 1, "Corner", 1.0, 2.0, None)
    assert backfill_and_get_hours(
        outlets=[outlet], listing_orders=[ORDER], weather_responses=[response]
    ) == [1]
    assert backfill_and_get_hours(weather_responses=[answer("2024-03-01T02:00")]) == [
        1,
        2,
    ]
    assert backfill_and_get_hours() == [1, 2]
    assert backfill_and_get_hours(
        weather_responses=[response], listing_orders=[(2, 1, "2024-03-02", None)]
    ) == [1, 1, 2, 3, 3]


def test_quarantines_responses_with_trailing_text_after_json(
    spark, warehouse, tmp_path
):
    *metadata, valid_payload = answer("2024-03-01T01:00")
    # These payloads are corrupted on purpose.
    malformed = [
        valid_payload + suffix
        for suffix in (
            ',"elevation":3',
            ',"complete":true} junk',
            ",{}",
            ',{"seal":1}]}',
            "]}",
        )
    ]
    payloads = [
        f" {valid_payload}\n",
        *malformed,
        '{},"x":1',
        f"[{valid_payload}]",
        "null",
    ]
    data_dir = write_tables(
        tmp_path, weather_responses=[(*metadata, payload) for payload in payloads]
    )
    assert weather_flatten(spark, data_dir, warehouse.root).count() == 1
    quarantined = collect_sorted(
        warehouse.table("quarantine", "weather_answers").read(), "payload", "outcome"
    )
    assert quarantined == sorted((payload, "bad_json") for payload in payloads[1:])


def test_extra_values_and_unknown_fields_do_not_invalidate_response(spark, tmp_path):
    *metadata, valid_payload = answer("2024-03-01T01:00")
    # Synthetic payloads with wrongly typed values in positions that do not map to a reading.
    extra_values = (
        '"x"',
        "true",
        '{"a": [1, 2]}',
        "[1, 2]",
        'null, "NaN"',
        "1e999",
        "1" + "0" * 400,
    )
    extra_fields = (
        '"seal": "x"',
        '"seal": {}',
        '"misfit": 1',
        '"Hourly": 5',
        '"sealed": []',
    )
    payloads = [valid_payload.replace("[1]", f"[1, {value}]") for value in extra_values]
    payloads += [
        f"{{{field}, {payload[1:]}"
        for field in extra_fields
        for payload in (valid_payload, payloads[0])
    ]
    invalid_payloads = [
        valid_payload.replace("hourly", "Hourly"),
        valid_payload.replace("time", "Time"),
        valid_payload.replace("[1]", '["1", 1]'),
    ]
    rows = [
        (outlet_id, *metadata[1:], payload)
        for outlet_id, payload in enumerate(payloads + invalid_payloads)
    ]
    readings = weather_flatten(spark, write_tables(tmp_path, weather_responses=rows))
    assert collect_sorted(readings) == [
        (outlet_id, datetime(2024, 3, 1, 1), 1.0, 1.0, 1.0)
        for outlet_id in range(len(payloads))
    ]


def test_backfill_without_readings_loads_nothing(spark, warehouse, tmp_path):
    assert (
        backfill.backfill(
            RawTables(spark, write_tables(tmp_path, listing_orders=[ORDER])), warehouse
        )
        == 0
    )
    assert [
        path.name
        for path in (tmp_path / "warehouse/raw/weather.parquet").glob("load=*")
    ] == ["load=initial"]


def test_rejects_readings_with_null_outlet_id(spark, warehouse, tmp_path):
    readings = create_small_df(
        spark, [(None, datetime(2024, 3, 1), 1.0, 2.0, 3.0)], SCHEMAS["weather"].toDDL()
    )
    backfill.write_readings(readings, str(tmp_path / "landed"))
    with pytest.raises(ValueError, match="lack outlet_id or ts"):
        backfill.append_readings(
            str(tmp_path / "landed"), backfill.weather_table(warehouse), "first"
        )
    assert not backfill.weather_table(warehouse).exists()


def test_build_registers_every_model_and_overwrites_report(spark, warehouse, tmp_path):
    earlier_dir = write_tables(
        tmp_path / "earlier",
        listings=[LISTING],
        listing_orders=[(7, 1, "2024-02-02", None)],
    )
    later_dir = write_tables(
        tmp_path / "later", listings=[LISTING], listing_orders=[ORDER]
    )
    for data_dir in (earlier_dir, later_dir):
        build.warehouse_build(spark, data_dir, warehouse.root, strict=True)

    assert all(
        spark.catalog.tableExists(model)
        for models in LAYERS.values()
        for model in models
    )
    [(day, orders, loaded_at)] = collect_sorted(
        spark.table(f"{warehouse.name}_marts.daily_reporting"),
        "report_date",
        "actual_orders",
        LOADED_AT,
    )
    assert (day, orders) == (date(2024, 3, 1), 1)
    assert loaded_at is not None


def test_strict_mode_failure_preserves_report_and_skips_downstream_models(
    spark, warehouse, tmp_path
):
    rows = {
        "listings": [LISTING],
        "listing_orders": [ORDER],
        "rank_snapshots": [(1, "2024-03-01", "noon", True, 1)],
    }
    data_dir = write_tables(tmp_path, **rows)
    build.daily_reporting(spark, data_dir, warehouse.root)
    original_report = collect_sorted(build.report_table(warehouse).read())

    with pytest.raises(Exception, match="Malformed time text: noon"):
        build.daily_reporting(spark, data_dir, warehouse.root, strict=True)
    with pytest.raises(build.BuildFailed, match="stg_rank"):
        build.warehouse_build(spark, data_dir, warehouse.root, strict=True)

    unbuilt_models = collect_sorted(
        warehouse.table("logs", "build").read().filter("status != 'built'"),
        "model",
        "status",
    )
    assert unbuilt_models == [
        ("daily_reporting", "skipped"),
        ("int_daily_rank", "skipped"),
        ("stg_rank", "failed"),
    ]
    assert collect_sorted(build.report_table(warehouse).read()) == original_report


def test_checks_write_failing_rows_and_summary(spark, warehouse, tmp_path):
    check.warehouse_test(
        spark, write_tables(tmp_path, listing_orders=[ORDER, ORDER]), warehouse.root
    )

    failing_rows = collect_sorted(
        warehouse.table("checks", "staging_failures").read(),
        "check_name",
        "failing_row",
        "failures",
    )
    assert [
        (name, json.loads(row), failures) for name, row, failures in failing_rows
    ] == [
        ("relationships", {"listing_id": 1, "n_records": 2}, 2),
        ("unique", {"order_id": 1, "n_records": 2}, 1),
    ]
    assert warehouse.table("checks", "results").read().count() == 70
    assert collect_sorted(
        check.check_summary_table(warehouse).read(), "checks_failed", "passed"
    ) == [(3, False)]


def test_audit_quarantines_rows_dropped_by_staging(spark, warehouse, tmp_path):
    orgs = [(1, "A", "2024-01-02")] * 3 + [(1, "B", "2024-01-01"), (None, "C", None)]
    staging_row_audit(spark, write_tables(tmp_path, orgs=orgs), warehouse.root)
    dropped = collect_sorted(
        warehouse.table("quarantine", "dropped_by_staging").read(),
        "reason",
        "raw_row",
        "copies",
    )
    actual = [
        (reason, json.loads(row)["name"], copies) for reason, row, copies in dropped
    ]
    assert actual == [
        ("missing_key", "C", 1),
        ("superseded", "A", 2),
        ("superseded", "B", 1),
    ]


@pytest.mark.parametrize("job", [upsert.outlet_upsert, upsert.weather_upsert])
def test_upsert_is_idempotent_after_interruption(spark, awkward_dir, warehouse, job):
    with stopping_after(Table, "rewrite"):
        job(spark, awkward_dir, warehouse.root)
    expected = run_sql(get_definition_sql(job.__name__), awkward_dir).drop_columns(
        "action"
    )
    assert_tables_equal(
        job(spark, awkward_dir, warehouse.root).drop("action").toArrow(), expected
    )


def test_merging_late_rows_matches_full_rebuild(spark, warehouse, tmp_path):
    rng, existing, late = random.Random(2), {}, {}
    for table, rows in awkward.tables().items():
        shuffled = rng.sample(rows, len(rows))
        late_count = {"platforms": 1, "orgs": 6, "outlets": 40}.get(table, 2)
        late[table], existing[table] = shuffled[:late_count], shuffled[late_count:]
    late["listings"] = [(1, 2, 2, "2024-03-25"), (21, 1, 1, "2024-03-26")]
    all_dir = write_tables(
        tmp_path / "all", **{table: existing[table] + late[table] for table in existing}
    )
    build.daily_reporting(
        spark, write_tables(tmp_path / "known", **existing), warehouse.root
    )
    table, late_tables = build.report_table(warehouse), RawTables(
        spark, write_tables(tmp_path / "late", **late)
    )

    def run_merge():
        return merge.merge_late_rows(
            table,
            RawTables(spark, all_dir),
            {name: late_tables[name] for name in MODEL_SOURCES},
        )

    change_types = run_merge().selectExpr("before IS NULL", "after IS NULL").distinct()
    assert change_types.count() == 3
    assert_tables_equal(
        table.read().drop(LOADED_AT).toArrow(),
        run_sql(get_definition_sql("daily_reporting"), all_dir),
    )
    assert run_merge().isEmpty()


def test_merging_first_listing_adds_dates_missing_from_report(
    spark, warehouse, tmp_path
):
    build.daily_reporting(
        spark, write_tables(tmp_path / "known", listing_orders=[ORDER]), warehouse.root
    )
    raw = RawTables(
        spark,
        write_tables(tmp_path / "all", listing_orders=[ORDER], listings=[LISTING]),
    )
    merge.merge_late_rows(
        build.report_table(warehouse), raw, {"listings": raw["listings"]}
    )
    assert collect_sorted(
        spark.table(f"{warehouse.name}_marts.daily_reporting"),
        "listing_id",
        "actual_orders",
    ) == [(1, 1)]


def test_affected_keys_include_late_snapshot_and_ignore_malformed_timestamp(
    spark, warehouse, tmp_path
):
    existing = {
        "listings": [LISTING, (2, 1, 1, "2024-01-01")],
        "listing_orders": [ORDER, (2, 2, "2024-03-02", None)],
    }
    report_df = build.daily_reporting(
        spark, write_tables(tmp_path / "all", **existing), warehouse.root
    )
    late = {
        "listings": [(2, 5, 1, "2024-03-02")],
        "listing_orders": [(3, 1, "noon", None)],
    }
    models = [
        Models.read(spark, write_tables(tmp_path / subdir, **late))
        for subdir in ("all", "late")
    ]
    assert collect_sorted(merge.find_affected_keys(*models, report_df)) == [
        (2, date(2024, 3, 2))
    ]


def test_outlet_upsert_quarantines_invalid_csv_lines(spark, warehouse, tmp_path):
    lines = [
        "header",
        "1,1,Corner,48,11,2024-01-01",
        "2,1,Pole,91,0,2024-01-01",
        "x,1,Text,0,0,",
        "3,1",
    ]
    data_dir = write_tables(
        tmp_path,
        csv_lines=[
            (1, line_no, "outlet", line) for line_no, line in enumerate(lines, 1)
        ],
    )
    assert collect_sorted(
        upsert.outlet_upsert(spark, data_dir, warehouse.root), "outlet_id", "action"
    ) == [(1, "insert")]
    quarantined = collect_sorted(
        warehouse.table("quarantine", "unmerged_outlets").read(), "line_no", "problem"
    )
    assert quarantined == [(3, "invalid_value"), (4, "bad_number"), (5, "field_count")]


def test_new_session_reads_every_model_from_catalog(spark, awkward_dir, warehouse):
    build.warehouse_build(spark, awkward_dir, warehouse.root)
    new_session = spark.newSession()
    for layer, models in LAYERS.items():
        for model in models:
            expected = run_sql(get_definition_sql(model), awkward_dir)
            df = new_session.table(f"{warehouse.name}_{layer}.{model}")
            assert_tables_equal(df.select(expected.column_names).toArrow(), expected)


def test_strict_mode_raises_on_malformed_timestamp_in_dropped_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, rank_snapshots=[(1, "2024-03-01", "noon", True, -1)]
    )
    with pytest.raises(Exception, match="Malformed time text: noon"):
        Models.read(spark, data_dir, strict=True).int_daily_rank.collect()
