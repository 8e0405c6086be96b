"""Test Hilbert curve indexing, shard assignment and shard pruning."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from platterhouse.llm.ordering import quantiles
from platterhouse.llm.sharding import hilbert_index, assign_hilbert_shards, write_shards
from platterhouse.operators.rows import create_small_df
from tests.support import collect_sorted


def slots_by_shard(sharded_df):
    assignments = collect_sorted(sharded_df, "shard", "slot")
    return {
        shard: [slot for _, slot in group]
        for shard, group in itertools.groupby(assignments, lambda row: row[0])
    }


@pytest.mark.parametrize(("n", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, n, bits):
    cells = [(cell,) for cell in itertools.product(range(1 << bits), repeat=n)]
    path = collect_sorted(
        create_small_df(spark, cells, "cell array<int>").select(
            hilbert_index(col("cell"), n, bits), "cell"
        )
    )
    assert [index for index, _ in path] == list(range(len(cells)))
    assert (np.abs(np.diff([cell for _, cell in path], axis=0)).sum(axis=1) == 1).all()


def test_quantiles_are_exact_and_repeat_a_frequent_value(spark):
    df = create_small_df(
        spark, [(value,) for value in [*"aaaabcdd", None]], "value string"
    )
    assert quantiles(df, "value", 4) == ["a", "a", "c", "d"]


def test_shards_are_balanced_with_nulls_duplicates_and_skew(any_spark):
    rows = (
        [("hot", 1, "mine")] * 70
        + [(None, None, None)] * 9
        + [("é" * size, size, "") for size in range(22)]
    )
    docs = create_small_df(
        any_spark, rows, "source string, weight bigint, `row.shard` string"
    )
    docs = docs.withColumn("slot", lit("x"))
    sharded_df = assign_hilbert_shards(docs, ["source", "weight"], 7)
    shard_slots = slots_by_shard(sharded_df)
    assert list(shard_slots) == list(range(7))
    assert all(
        slots == list(range(len(slots))) and len(slots) in (14, 15)
        for slots in shard_slots.values()
    )
    assert collect_sorted(
        sharded_df.drop("curve_index", "shard", "slot")
    ) == collect_sorted(docs.drop("slot"))


def test_shard_weights_are_balanced_to_within_one_row(spark):
    sizes = random.Random(0).choices(range(1, 200), k=300)
    sharded_df = assign_hilbert_shards(
        create_small_df(spark, [(size,) for size in sizes], "size int"),
        ["size"],
        5,
        weight="size",
    )
    assert all(
        abs(total - sum(sizes) / 5) < 200
        for _, total in sharded_df.groupBy("shard").sum("size").collect()
    )


@pytest.mark.parametrize("count", [0, 2])
def test_fewer_rows_than_shards(spark, count):
    assert (
        list(
            slots_by_shard(
                assign_hilbert_shards(spark.range(count), ["id"], 24)
            ).values()
        )
        == [[0]] * count
    )


def test_manifest_supports_pruning_on_each_dimension(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr("id % 32 AS x", "id div 32 AS y")
    manifest_df = write_shards(
        assign_hilbert_shards(grid_df, ["x", "y"], 16),
        str(tmp_path / "shards"),
        ["x", "y"],
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == 16
    assert [
        manifest_df.filter(f"5 BETWEEN min_{axis} AND max_{axis}").count()
        for axis in "xy"
    ] == [4, 4]
