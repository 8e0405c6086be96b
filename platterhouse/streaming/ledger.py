"""Exact incremental results over streams with arbitrarily late or duplicate rows.

With unbounded lateness, no watermark can evict state, so a state store would retain every order forever.
Each job keeps its state in a ledger instead: a table of cleaned input rows, partitioned by date and hash
bucket. A batch reads only the affected buckets and writes their results once. Executors hold no state
between batches, and buckets that accumulate many files are compacted.

Results must be unaffected by duplicate rows, so that replaying a batch after a failure is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from platterhouse.storage.scratch import materialize
from platterhouse.streaming.runner import StreamJob


class IncrementalView:
    """A materialized view that keeps a job's `result` table equal to `compute` applied to its `ledger` table.

    Both tables have the `day` and `bucket_by` columns. Rows that differ in either must be independent of each other.
    Set `arranged` to skip the shuffle on write when `compute` already leaves only a few dates per task.
    """

    def __init__(
        self,
        job: StreamJob,
        compute: Callable[[DataFrame], DataFrame],
        day: str,
        bucket_by: str,
        arranged: bool = False,
    ):
        self.ledger = job.table("ledger", day, bucket_by)
        self.result = replace(
            job.table("result", day, bucket_by), buckets_like=self.ledger
        )
        self.compute = compute
        self.arranged = arranged

    def enter(self, batch_df: DataFrame) -> None:
        """Append a batch to the ledger and update the result table."""
        if not self.result.exists():
            self.ledger.append(batch_df)
            self.result.replace(
                self.compute(self.ledger.read()), arranged=self.arranged
            )
            return
        deduplicated_df = materialize(batch_df.distinct())
        if affected_partitions := self.ledger.partitions_of(deduplicated_df):
            self.ledger.append(deduplicated_df)
            self.ledger.compact(affected_partitions)
            self.revise(deduplicated_df, affected_partitions)

    def revise(self, batch_df: DataFrame, affected_partitions: set[str]) -> None:
        """Recompute the result partitions affected by the batch. Override for cross-partition dependencies."""
        self.result.put_partitions(
            affected_partitions,
            self.compute(self.ledger.read(affected_partitions)),
            self.arranged,
        )
