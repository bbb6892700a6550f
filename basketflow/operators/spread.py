"""How many tasks share the rows of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a log that a task sorts or groups at a time, in about 100 MB of memory.
ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame) -> int:
    """How many tasks to deal ``rows`` to, so that the memory of one doesn't grow with the table.

    Left alone, Spark goes by compressed bytes and the number of cores, and a log compresses so well
    that a task may get tens of millions of rows. Counting a Parquet table reads no column.
    """
    return rows.count() // ROWS_PER_TASK + 1
