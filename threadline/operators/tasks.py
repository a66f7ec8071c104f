"""How many tasks a large table is dealt over.

Table files compress well, so one task may read tens of millions of rows.  An aggregate over keys
that hardly repeat then keeps all of them in memory before the shuffle, for nothing.  Dealing the rows
by key first, over tasks of a fixed number of rows, keeps that memory the same for tables of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def task_count(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Tasks of about ``rows_per_task`` rows each, and no fewer than Spark runs at once."""
    at_once = rows.sparkSession.sparkContext.defaultParallelism
    return max(at_once, -(-rows.count() // rows_per_task))
