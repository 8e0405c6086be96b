"""End-to-end CLI tests, from CSV files to a validated report."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from platterhouse import cli
from platterhouse.jobs import refresh
from platterhouse.storage.tables import Warehouse
from tests.support import (
    add_file,
    collect_sorted,
    stopping_after,
    write_exports,
    write_tables,
)

EXPORTS = {
    "platform": ["1,Delivery,Alpha,de"],
    "org": ["1,Owner,2024-01-01"],
    "outlet": ["1,1,Corner,48.1,11.5,2024-01-01"],
    "listing": ["1,1,1,2024-01-01"],
    "orders": [
        "1,1,2024-03-01 10:00:00,completed",
        "2,1,2024-03-01 11:00:00,cancelled",
    ],
}
HOURLY = {
    "time": ["2024-03-01T10:00"],
    "temperature_2m": [5],
    "relative_humidity_2m": [60],
    "wind_speed_10m": [12],
}


@pytest.fixture
def folders(spark, tmp_path):
    add_file(
        tmp_path / "weather",
        "weather_responses",
        [(1, 0, 200, json.dumps({"hourly": HOURLY}))],
    )
    write_exports(tmp_path / "exports", **EXPORTS)
    return {
        name: f"--{name}={tmp_path / name}"
        for name in ("warehouse", "exports", "weather", "output")
    }


def test_refresh_resumes_from_first_incomplete_stage(
    spark, folders, tmp_path, monkeypatch
):
    command = [
        "refresh",
        folders["warehouse"],
        folders["exports"],
        folders["weather"],
        "--run-id=first",
    ]
    with stopping_after(refresh, "backfill"):
        cli.main(command)
    monkeypatch.setattr(
        refresh,
        "load_delivery",
        lambda *_: pytest.fail("the finished load was repeated"),
    )

    assert cli.main(command) == 0
    totals_df = refresh.report_totals(Warehouse.at(spark, str(tmp_path / "warehouse")))
    assert collect_sorted(
        totals_df, "report_date", "actual_orders", "weather_readings"
    ) == [(date(2024, 3, 1), 2, 1)]


def test_stages_can_run_individually(folders, tmp_path):
    assert cli.main(["load", folders["warehouse"], folders["exports"]]) == 0
    assert cli.main(["backfill", folders["warehouse"], folders["weather"]]) == 0
    assert (
        cli.main(
            [
                "query",
                "weather.coverage.weather_gaps",
                folders["warehouse"],
                folders["output"],
            ]
        )
        == 0
    )
    assert sorted(pq.read_table(tmp_path / "output")["missing_hours"].to_pylist()) == [
        10,
        13,
    ]
    assert cli.main(["check", folders["warehouse"], "--as-of=2024-02-29"]) == 1


def test_query_parameters_can_be_overridden(folders, awkward_dir, tmp_path):
    command = [
        "query",
        "analytics.ranks.rank_daily_movers",
        folders["warehouse"],
        f"--data={awkward_dir}",
    ]
    assert cli.main([*command, "--set=places=2", folders["output"]]) == 0
    assert set(pq.read_table(tmp_path / "output")["place"].to_pylist()) == {1, 2}
    with pytest.raises(SystemExit, match="no parameter radius_km"):
        cli.main([*command, "--set=radius_km=2"])


def test_merge_includes_late_arriving_order_for_past_date(spark, folders, tmp_path):
    initial_rows = {
        "listings": [(1, 1, 1, "2024-01-01")],
        "listing_orders": [(1, 1, "2024-02-01", None)],
    }
    data_dir = write_tables(tmp_path / "raw", **initial_rows)
    assert (
        cli.main(
            [
                "query",
                "jobs.build.daily_reporting",
                folders["warehouse"],
                f"--data={data_dir}",
            ]
        )
        == 0
    )
    for folder in ("raw", "delivery"):
        add_file(tmp_path / folder, "listing_orders", [(2, 1, "2024-02-01", None)])
    assert (
        cli.main(
            [
                "merge",
                folders["warehouse"],
                f"--data={data_dir}",
                f"--delivery={tmp_path / 'delivery'}",
            ]
        )
        == 0
    )
    assert collect_sorted(
        refresh.report_totals(Warehouse.at(spark, str(tmp_path / "warehouse"))),
        "actual_orders",
    ) == [(2,)]
