"""How many tasks share a table, so that a task's memory doesn't grow with it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def tasks_for(rows: DataFrame, per_task: int = 500_000) -> int:
    """Enough tasks to give each about ``per_task`` of the ``rows``, and one per core at least.

    Spark itself merges small shuffle partitions up to a size in compressed bytes, and
    narrow rows take many times that in a sort or a hash table.  Counting the rows
    of Parquet files reads their footers only.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // per_task))
