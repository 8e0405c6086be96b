"""Test that table writes are crash-safe at every step and that scratch data is stored in the shared directory."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from platterhouse.operators.rows import create_small_df
from platterhouse.session import temporary_setting
from platterhouse.storage import files, scratch
from platterhouse.storage.tables import Table, Warehouse
from tests.support import collect_sorted, stopping_after

MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
STORED = [(MONDAY, None, "old"), (MONDAY, 1, "old"), (TUESDAY, 1, "old")]


def frame(spark, rows):
    return create_small_df(spark, rows, "day date, id bigint, value string")


@pytest.fixture(params=["day", None])
def table(request, spark, tmp_path):
    return (
        Warehouse.at(spark, str(tmp_path))
        .table("layer", "facts", request.param)
        .replace(frame(spark, STORED))
    )


def test_upsert_matches_null_keys(spark, table):
    table.upsert(
        frame(spark, [(MONDAY, None, "new"), (MONDAY, 2, "new")]), ["day", "id"]
    )
    assert collect_sorted(table.read()) == [
        (MONDAY, None, "new"),
        STORED[1],
        (MONDAY, 2, "new"),
        STORED[2],
    ]


def test_replace_keys_deletes_last_remaining_row_for_date(spark, table):
    table.replace_keys(frame(spark, STORED[2:]).select("day", "id"), frame(spark, []))
    assert collect_sorted(table.read()) == STORED[:2]


@pytest.mark.parametrize(("notes_written", "value"), [(1, "old"), (2, "new")])
def test_interrupted_upsert_is_atomic(spark, table, notes_written, value):
    with stopping_after(files, "write_note", notes_written):
        table.upsert(
            frame(spark, [(MONDAY, 1, "new"), (TUESDAY, 1, "new")]), ["day", "id"]
        )
    assert collect_sorted(table.read()) == [
        STORED[0],
        (MONDAY, 1, value),
        (TUESDAY, 1, value),
    ]


def test_read_after_interrupted_upsert_does_not_modify_files(spark, table, tmp_path):
    with stopping_after(files, "write_note", 2):
        table.upsert(frame(spark, [(MONDAY, 1, "new")]), ["day", "id"])
    paths_before = set(tmp_path.rglob("*"))
    assert table.exists() and table.read().count() == 3
    assert set(tmp_path.rglob("*")) == paths_before
    table.append(frame(spark, []))
    assert (MONDAY, 1, "new") in collect_sorted(
        spark.read.parquet(table.path), "day", "id", "value"
    )


def test_replace_preserves_existing_rows_on_write_or_validation_failure(spark, table):
    def fail_validation(written_df):
        raise ValueError(f"refused {written_df.count()} row")

    with pytest.raises(Exception, match="broken"):
        table.replace(
            frame(spark, STORED).selectExpr(
                "day", "id", "string(raise_error('broken')) AS value"
            )
        )
    with pytest.raises(ValueError, match="refused 1 row"):
        table.replace(frame(spark, STORED[:1]), fail_validation)
    assert (
        collect_sorted(table.read())
        == collect_sorted(spark.read.parquet(table.path), "day", "id", "value")
        == STORED
    )


def test_warehouses_are_isolated_in_catalog(spark, tmp_path):
    tables = [
        Warehouse.at(spark, f"{tmp_path}/{subdir}/my store").listed_table(
            "marts", "facts"
        )
        for subdir in "ab"
    ]
    for num_rows, table in enumerate(tables, 1):
        table.replace(frame(spark, STORED[:num_rows]))
    assert [spark.table(table.catalog_name).count() for table in tables] == [1, 2]

    Warehouse.at(spark, str(tmp_path / "a"), "taken").database("marts")
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse.at(spark, str(tmp_path / "b"), "taken").database("marts")


def test_upsert_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "facts"), "day").replace(frame(spark, STORED))
    paths_before = set(Path(table.path, f"day={TUESDAY}").iterdir())
    table.upsert(frame(spark, [(MONDAY, 1, "new")]), ["day", "id"])
    assert set(Path(table.path, f"day={TUESDAY}").iterdir()) == paths_before


def test_append_ignores_orphaned_files_from_interrupted_write(spark, tmp_path):
    table = Table(spark, str(tmp_path / "facts")).replace(frame(spark, STORED))
    orphaned_task_dir = Path(
        table.path, "_temporary", "0", "task_202403040000_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    shutil.copy(
        next(Path(table.path).glob("part-*")),
        orphaned_task_dir / "part-left-behind.parquet",
    )
    table.append(frame(spark, STORED[:1]))
    assert table.read().count() == 4


def test_scratch_tables_use_shared_directory_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "foreign.txt").write_text("not made by the library")
    session = spark.newSession()
    with temporary_setting(
        session, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    ):
        session.conf.set(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    with scratch.short_lived_scratch(session):
        assert collect_sorted(scratch.materialize(frame(session, STORED))) == STORED
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "foreign.txt"
    ]
