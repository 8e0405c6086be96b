"""Test helpers for writing small raw tables, simulating job crashes, and comparing results."""

import inspect
from contextlib import contextmanager
from datetime import date
from functools import partial
from itertools import count

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from platterhouse.operators.rows import create_small_df
from platterhouse.sources.schemas import FEEDS, SCHEMAS

# Dates that match the sample tables and the SQL definitions, keyed by query parameter name.
SAMPLE_DATE_PARAMS = {
    "as_of": date(2024, 3, 31),
    "through": date(2024, 3, 31),
    "first_day": date(2024, 3, 25),
    "holdout_start": date(2024, 3, 25),
    "cutoff": date(2024, 3, 17),
}


def bind_sample_dates(query):
    """Return the query with its date parameters bound to the sample dates."""
    parameters = inspect.signature(query).parameters
    return partial(
        query,
        **{
            name: value
            for name, value in SAMPLE_DATE_PARAMS.items()
            if name in parameters
        },
    )


def write_tables(folder, **rows):
    """Write every raw table to `folder` and return its path. Tables with no rows given are written empty."""
    for table in SCHEMAS:
        add_file(folder, table, rows.get(table, []))
    return str(folder)


def add_file(folder, table, rows):
    """Append `rows` to a raw table as a new Parquet part file."""
    schema = to_arrow_schema(SCHEMAS[table])
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        path / f"part-{len(list(path.iterdir()))}.parquet",
    )


def write_exports(folder, **lines_by_feed):
    """Write the eight CSV exports with the given lines, skipping feeds set to None, and return the folder path."""
    folder.mkdir(exist_ok=True)
    for feed in FEEDS.values():
        if (records := lines_by_feed.get(feed.name, [])) is not None:
            (folder / f"{feed.name}.csv").write_text(
                "\n".join([",".join(feed.header), *records, ""])
            )
    return str(folder)


def run_sql(statement, data_dir):
    """Run a DuckDB statement against the raw tables in `data_dir` and return an Arrow table."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        return connection.sql(statement).to_arrow_table()


def evaluate(spark, expression, schema, values):
    """Evaluate a column expression for each input, given as a single value or a tuple."""
    df = create_small_df(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in values],
        schema,
    )
    return [row[0] for row in df.select(expression).collect()]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_after(owner, method, calls=1):
    """Patch a method to raise after call number `calls` completes, and assert that the `with` block fails with that error."""
    original = getattr(owner, method)
    counter = count(1)

    def call_then_crash(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == calls:
            raise SimulatedCrash("stopped on purpose")
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, call_then_crash)
        yield


def collect_sorted(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order and float rounding error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(f"{name} differs:\n{actual_row}\n{expected_row}")


def _sort_table(table):
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_columns = [
        pc.round(column, 6)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(i): column for i, column in enumerate([*exact_columns, *rounded_columns])}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
