"""Hilbert curve sharding that preserves locality across multiple metadata dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    call_function,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
    transform,
)

from platterhouse.llm.frames import pack_rows, unpack_rows
from platterhouse.llm.ordering import (
    constant_array,
    count_below,
    quantiles,
    with_prefix_sums,
)
from platterhouse.operators.side_tables import SideTable
from platterhouse.storage.scratch import materialize


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: str | None = None,
    ties: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Add `curve_index`, `shard` and `slot` (the consecutive position within the shard) to every row.

    Each dimension is quantised into 2**bits cells by its exact quantiles, so a value found in a third
    of the rows spans a third of its axis. Rows are ranked along the Hilbert curve through those cells
    and split into `n_shards` contiguous ranges. Shard row counts differ by at most one. If `weight` names
    an integer column, each shard's total weight is instead within one row's weight of an equal share.
    A dense cell can be split across shards. All columns are shuffled, so pass only metadata and join
    the text afterwards.

    Null dimension values map to the lowest cell, and null or negative weights count as 0. Rows within a
    cell are ordered by the `ties` columns, then by input order. Duplicate rows each get their own slot.
    Empty input gives empty output, and existing columns with the output names are overwritten.
    """
    if (
        n_shards < 1
        or not 0 < len(dimensions) <= 12
        or not 0 < len(dimensions) * bits <= 62
    ):
        raise ValueError(
            "Ask for at least one shard, 1 to 12 dimensions and at most 62 bits in all."
        )
    axes = {f"axis_{i}": col(name) for i, name in enumerate(dimensions)}
    tie_keys = {f"tie_{i}": col(name) for i, name in enumerate(ties)}
    row_weight = greatest(col(weight).cast("bigint"), lit(0)) if weight else lit(1)
    packed_df = materialize(
        pack_rows(
            df,
            **axes,
            **tie_keys,
            arrival=monotonically_increasing_id(),
            weight=row_weight,
        )
    )

    dtypes = dict(packed_df.dtypes)
    cells = [
        count_below(quantiles(packed_df, axis, 1 << bits), col(axis), dtypes[axis])
        for axis in axes
    ]
    packed_df = packed_df.withColumn("cells", array(*cells)).drop(*axes)
    packed_df = packed_df.withColumns(
        {"curve_index": hilbert_index(col("cells"), len(axes), bits), "rows": lit(1)}
    )
    ranked_df, totals = with_prefix_sums(
        packed_df.drop("cells"), ["curve_index", *tie_keys, "arrival"], "rows", "weight"
    )

    shard_sql = f"cast(weight_before AS decimal(20)) * {n_shards} div {max(totals['weight'], 1)}"
    ranked_df = ranked_df.withColumn(
        "shard", expr(f"int(least({shard_sql}, {n_shards - 1}))")
    )
    shard_offsets = SideTable(
        ranked_df.groupBy("shard").agg(F.min("rows_before").alias("start"))
    )
    sharded_df = shard_offsets.joined_to(ranked_df, ["shard"]).withColumn(
        "slot", expr("rows_before - start")
    )
    return unpack_rows(sharded_df, "curve_index", "shard", "slot")


def hilbert_index(cells: Column, n_dims: int, bits: int) -> Column:
    """Return the Hilbert curve index for an array of `n_dims` cell coordinates, each below 2**bits.

    Bits are processed from most to least significant. At each level, the cell's corner is transformed into
    the coordinate frame of the current sub-cube, which is defined by the curve's entry corner and exit axis
    (Hamilton, "Compact Hilbert Indices", 2006).
    """
    gray_codes = [step ^ step >> 1 for step in range(1 << n_dims)]
    inverse_gray = constant_array(
        sorted(range(1 << n_dims), key=gray_codes.__getitem__), "int"
    )
    entry_corners = constant_array(
        [gray_codes[max(step - 1, 0) & ~1] for step in range(1 << n_dims)], "int"
    )
    directions = constant_array(
        [
            _count_trailing_ones(step - 1 | 1) if step else 0
            for step in range(1 << n_dims)
        ],
        "int",
    )

    def rotate_left(corner: Column, shift: Column) -> Column:
        shifted = call_function("shiftleft", corner, shift)
        return shifted.bitwiseOR(shiftright(shifted, n_dims)).bitwiseAND(
            (1 << n_dims) - 1
        )

    def get_corner(level: Column) -> Column:
        return sum(bit_get(cells[axis], level) * (1 << axis) for axis in range(n_dims))

    def update_state(state: Column, corner: Column) -> Column:
        shift = (state["axis"] + 1) % n_dims
        step = inverse_gray[
            rotate_left(corner.bitwiseXOR(state["entry"]), n_dims - shift)
        ]
        return struct(
            (state["index"] * (1 << n_dims) + step).alias("index"),
            state["entry"]
            .bitwiseXOR(rotate_left(entry_corners[step], shift))
            .alias("entry"),
            ((shift + directions[step]) % n_dims).alias("axis"),
        )

    corners = transform(sequence(lit(bits - 1), lit(0)), get_corner)
    return aggregate(
        corners, expr("named_struct('index', 0L, 'entry', 0, 'axis', 0)"), update_state
    )["index"]


def write_shards(
    sharded_df: DataFrame, output_dir: str, dimensions: Sequence[str]
) -> DataFrame:
    """Write one Parquet file per shard, sorted by slot, to a new directory and return the manifest.

    The manifest holds each shard's row count and the min and max of each dimension, so readers can
    skip shards whose ranges do not match their filter.
    """
    sharded_df.repartition("shard").sortWithinPartitions("shard", "slot").write.parquet(
        output_dir, partitionBy="shard"
    )
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        output_dir
    )
    min_max_aggs = [
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    ]
    return written_df.groupBy("shard").agg(count("*").alias("n_rows"), *min_max_aggs)


def _count_trailing_ones(number: int) -> int:
    return (number ^ number + 1).bit_length() - 1
