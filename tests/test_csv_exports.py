"""Tests for loading CSV exports from a folder. The malformed lines are synthetic."""

import pytest

from platterhouse.jobs.load import raw_csv_load, rejected_lines
from platterhouse.operators.rows import create_small_df
from platterhouse.session import temporary_setting
from platterhouse.sources.csv_exports import (
    InvalidDeliveryError,
    read_delivery_from_folder,
    parse_lines,
)
from platterhouse.sources.schemas import FEEDS
from platterhouse.storage.tables import Warehouse
from tests.support import collect_sorted, write_exports

NULL_ROW = (None,) * 6


@pytest.mark.parametrize(
    ("feed", "records"),
    [
        (
            "outlet",
            {
                '1,2,"Curry, ""Hot""",1.5,-2e1, noon ': (
                    1,
                    2,
                    'Curry, "Hot"',
                    1.5,
                    -20.0,
                    " noon ",
                    None,
                ),
                '"-1",,"",,,': (-1, None, None, None, None, None, None),
                "1,2,a,1,1": (*NULL_ROW, "field_count"),
                "1,2,a,1,1,t,": (*NULL_ROW, "field_count"),
                "1.5,2,a,1,1,t": (*NULL_ROW, "bad_number"),
                "9223372036854775808,2,a,1,1,t": (*NULL_ROW, "bad_number"),
                "1,2,a,NaN,1,t": (*NULL_ROW, "bad_number"),
                "1,2,a,1e999,1,t": (*NULL_ROW, "bad_number"),
                "1,2,a,1d,1,t": (*NULL_ROW, "bad_number"),
            },
        ),
        (
            "rank",
            {
                "1,d,t,TRUE,0": (1, "d", "t", True, 0, None),
                "1,d,t,yes,0": (*NULL_ROW[:5], "bad_boolean"),
            },
        ),
    ],
)
def test_line_is_fully_parsed_or_rejected(spark, feed, records):
    lines_df = create_small_df(spark, [(line,) for line in records], "line string")
    assert {
        line: tuple(values)
        for line, *values in parse_lines(lines_df, FEEDS[feed]).collect()
    } == records


def test_load_overwrites_tables_and_stores_rejected_lines(spark, tmp_path):
    warehouse_dir = str(tmp_path / "warehouse")
    raw_csv_load(
        spark,
        write_exports(tmp_path / "first", org=["9,Gone,2023-01-01"]),
        warehouse_dir,
    )
    exports_dir = write_exports(
        tmp_path / "second",
        org=["1,A,2024-01-01", "", "x,B,2024-01-01", "1,A,2024-01-01", "2,,"],
    )
    profile_df = raw_csv_load(spark, exports_dir, warehouse_dir)

    assert collect_sorted(
        profile_df.filter("feed = 'org' AND column_name = 'name'")
    ) == [("org", "name", 3, 1, 1, 1)]
    assert collect_sorted(
        spark.table(f"{Warehouse.at(spark, warehouse_dir).name}_raw.orgs"), "id"
    ) == [(1,), (1,), (2,)]
    [(feed, file_path, *rejection_details)] = collect_sorted(
        rejected_lines(Warehouse.at(spark, warehouse_dir)).read()
    )
    assert (feed, file_path.rsplit("/", 1)[1], *rejection_details) == (
        "org",
        "org.csv",
        4,
        "x,B,2024-01-01",
        "bad_number",
    )


def test_line_numbers_are_correct_when_file_spans_multiple_partitions(spark, tmp_path):
    lines = [
        f"{line_no},name" if line_no % 97 == 0 else f"{line_no},name,2024-01-01"
        for line_no in range(2, 1000)
    ]
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "3000"):
        rejected_df = read_delivery_from_folder(
            spark, write_exports(tmp_path, org=lines)
        ).rejected
    assert collect_sorted(rejected_df, "line_no", "line") == [
        (line_no, f"{line_no},name") for line_no in range(97, 1000, 97)
    ]


def test_multiline_mode_preserves_newlines_and_reads_empty_strings_as_null(
    spark, tmp_path
):
    exports_dir = write_exports(tmp_path, org=['1,"two\nlines",', '2,"", x ', "3"])
    delivery = read_delivery_from_folder(spark, exports_dir, multiline=True)
    assert collect_sorted(delivery.rows[FEEDS["org"]]) == [
        (1, "two\nlines", None),
        (2, None, " x "),
    ]
    assert collect_sorted(delivery.rejected, "line_no", "problem") == [
        (4, "field_count")
    ]


def test_missing_feed_fails_load_before_any_write(spark, tmp_path, empty_dir):
    for exports_dir in (write_exports(tmp_path / "exports", rank=None), empty_dir):
        with pytest.raises(InvalidDeliveryError, match="rank"):
            raw_csv_load(spark, exports_dir, str(tmp_path / "warehouse"))
    assert not (tmp_path / "warehouse").exists()


def test_swapped_columns_fail_header_validation(spark, tmp_path):
    exports_dir = write_exports(tmp_path)
    (tmp_path / "listing.csv").write_text(
        "id,platform_id,outlet_id,timestamp\n1,2,3,2024-01-01\n"
    )
    with pytest.raises(InvalidDeliveryError, match="header"):
        read_delivery_from_folder(spark, exports_dir)
