"""Skew-aware operators that process each key's rows in time order.

A window partitioned by key sorts all of a key's rows in one task. That is fine for one row per day, but not
for raw events, where a single listing may account for a third of a table. These operators split hot keys
into short time buckets and process them separately. Each bucket receives one summary row with the
aggregates it needs from the others. Only those summaries, at most one per minute, are sorted per key.

The `hot_keys` argument holds the key values to bucket, as returned by `find_hot_keys`. It does not
affect results. Keys and timestamps must be non-null.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, floor, lit, when

from platterhouse.functions.times import to_epoch_minute
from platterhouse.operators.rows import union_by_name
from platterhouse.operators.skew import find_hot_keys, repartition_by_size, skew_join
from platterhouse.storage.scratch import materialize

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and its SQL input expression.
AggregateSpec = tuple[Callable[[str], Column], str]

# Up to this many periods per key, joining and filtering is cheaper than sorting the events.
SMALL_PERIOD_COUNT = 32


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_keys: Collection,
    before: Mapping[str, AggregateSpec],
    after: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Add running aggregates per key over the rows strictly `before` and strictly `after` each row.

    `order_by` must start with a timestamp column. `hot_keys` holds values of the first column in `keys`.
    """
    after = after or {}
    specs = [(name, agg, asc) for name, (agg, _) in before.items()]
    specs += [(name, agg, desc) for name, (agg, _) in after.items()]

    def accumulate(
        source: DataFrame,
        group_by: Sequence[str],
        sort_by: Sequence[str],
        sort_prefix: Sequence[str] = (),
    ) -> DataFrame:
        window = Window.partitionBy(*group_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return source.withColumns(
            {
                name: agg(name).over(
                    window.orderBy(*sort_prefix, *map(direction, sort_by))
                )
                for name, agg, direction in specs
            }
        )

    inputs = df.withColumns(
        {name: F.expr(expr) for name, (_, expr) in {**before, **after}.items()}
    )
    if not hot_keys:
        return accumulate(inputs, keys, order_by)

    is_hot = col(keys[0]).isin(list(hot_keys))
    bucketed = inputs.withColumn("_slice", when(is_hot, to_epoch_minute(order_by[0])))
    bucket_totals = (
        bucketed.filter(is_hot)
        .groupBy(*keys, "_slice")
        .agg(*(agg(name).alias(name) for name, agg, _ in specs))
    )
    summaries = accumulate(bucket_totals, keys, ["_slice"])
    combined = union_by_name(
        [
            bucketed.withColumn("_own", lit(True)),
            summaries.withColumn("_own", lit(False)),
        ]
    )
    return (
        accumulate(combined, ["_slice", *keys], order_by, sort_prefix=["_own"])
        .filter("_own")
        .drop("_own", "_slice")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    hot_keys: Collection,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Unmatched rows get nulls. `right` must have one row per key and timestamp. Both sides are unioned into
    one timeline, so the cost scales with the sum of their sizes rather than the product.
    """
    right_cols = ", ".join(
        [right_time, *(name for name in right.columns if name not in (key, right_time))]
    )

    def match_latest(
        probes: DataFrame, states: DataFrame, bucketed_keys: Collection
    ) -> DataFrame:
        states = states.selectExpr(
            key,
            f"{right_time} AS {left_time}",
            f"struct({right_cols}) AS _state",
            "false AS _probe",
        )
        timeline = union_by_name([probes.withColumn("_probe", lit(True)), states])
        matched = with_running_totals(
            timeline,
            [key],
            [left_time, "_probe"],
            bucketed_keys,
            {"_state": (F.max, "_state")},
        )
        return matched.filter("_probe").select(*probes.columns, "_state.*")

    if not hot_keys:
        return match_latest(left, right, ())

    # Many rows of a hot key may share a timestamp, which time bucketing cannot split. Match each
    # distinct timestamp once, then attach the results with a salted join.
    is_hot = col(key).isin(list(hot_keys))
    probes = materialize(
        left.filter(is_hot).withColumn("_minute", to_epoch_minute(left_time))
    )
    join_keys = ["_minute", key, left_time]
    matches = materialize(
        match_latest(
            probes.select(join_keys).distinct(),
            materialize(right.filter(is_hot)),
            hot_keys,
        )
    )
    hot_df = skew_join(probes, matches, join_keys).drop("_minute")
    return match_latest(left.filter(~is_hot), right.filter(~is_hot), ()).unionByName(
        hot_df
    )


def collapse_state_periods(
    df: DataFrame,
    key: str,
    time_col: str,
    state_cols: Sequence[str],
    hot_keys: Collection,
) -> DataFrame:
    """Collapse each key's consecutive rows with the same `state_cols` into periods, using null-safe equality.

    `df` must have one row per key and timestamp. Each output row has the key, the state columns, a 1-based
    `period` number, `started_at`, `ended_at` (the start of the next period; null for the last)
    and the row count as `observations`.
    """
    current_state = f"struct({', '.join(state_cols)})"

    def collapse(subset: DataFrame, bucketed_keys: Collection) -> DataFrame:
        previous_spec = {
            "_previous": (F.max, f"struct({time_col}, {current_state} AS state)")
        }
        annotated = with_running_totals(
            subset,
            [key],
            [time_col],
            bucketed_keys,
            previous_spec,
            after={"_later": (F.sum, "1")},
        )
        period_starts = annotated.filter(
            f"NOT _previous.state <=> {current_state}"
        ).selectExpr(
            key,
            *state_cols,
            f"{time_col} AS started_at",
            "coalesce(_later, 0) + 1 AS _remaining",
        )
        periods = with_running_totals(
            materialize(period_starts) if bucketed_keys else period_starts,
            [key],
            ["started_at"],
            bucketed_keys,
            before={"_earlier": (F.sum, "1")},
            after={"_next": (F.min, "struct(started_at, _remaining)")},
        )
        return periods.selectExpr(
            key,
            *state_cols,
            "coalesce(_earlier, 0) + 1 AS period",
            "started_at",
            "_next.started_at AS ended_at",
            "_remaining - coalesce(_next._remaining, 0) AS observations",
        )

    if not hot_keys:
        return collapse(df, ())
    # Time bucketing reads its input twice and shuffles at every step, so apply it only to hot keys.
    is_hot = col(key).isin(list(hot_keys))
    return collapse(df.filter(~is_hot), ()).unionByName(
        collapse(materialize(df.filter(is_hot)), hot_keys)
    )


def join_events_to_periods(
    events: DataFrame, periods: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join each event by key to the period containing its timestamp, dropping unmatched events.

    A key's periods must not overlap. Each covers [`started_at`, `ended_at`), with a null `ended_at` for
    an open period. `periods` is read more than once, so it should be materialized.
    """
    if periods.groupBy(key).count().filter(f"count > {SMALL_PERIOD_COUNT}").isEmpty():
        joined = skew_join(events, periods, [key], "inner")
    else:
        joined = asof_join(
            events,
            periods,
            key,
            time_col,
            "started_at",
            find_hot_keys(key, events, periods),
        )
    return joined.filter(
        f"{time_col} >= started_at AND (ended_at IS NULL OR {time_col} < ended_at)"
    )


def sessionize(
    df: DataFrame,
    key: str,
    time_col: str,
    gap_minutes: int,
    hot_keys: Collection,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Return the key, `started_at` and `aggregates` per session. A gap over `gap_minutes` starts a new session."""

    def with_session_start(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
        window = f"OVER (PARTITION BY {key} ORDER BY {start_col})"
        start_expr = f"IF({start_col} <= lag({end_col}) {window} + INTERVAL {int(gap_minutes)} MINUTES, NULL, {start_col})"
        return spans.selectExpr("*", f"{start_expr} AS _opens").selectExpr(
            "*", f"max(_opens) {window} AS started_at"
        )

    is_hot = col(key).isin(list(hot_keys))
    subsets = [
        with_session_start(
            repartition_by_size(df.filter(~is_hot), key), time_col, time_col
        )
    ]
    if hot_keys:
        # A bucket no longer than the gap cannot span two sessions, so its first and last timestamps are sufficient.
        bucketed = df.filter(is_hot).withColumn(
            "_slice", floor(to_epoch_minute(time_col) / gap_minutes)
        )
        bounds = bucketed.groupBy(key, "_slice").agg(
            F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
        )
        session_starts = materialize(
            with_session_start(bounds, "_first", "_last").select(
                key, "_slice", "started_at"
            )
        )
        subsets.append(
            repartition_by_size(
                skew_join(bucketed, session_starts, ["_slice", key]), *df.columns
            )
        )
    return union_by_name(
        subset.groupBy(key, "started_at").agg(*aggregates) for subset in subsets
    )
