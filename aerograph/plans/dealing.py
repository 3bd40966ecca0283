"""Dealing rows over tasks whose memory doesn't grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Grouping by two ids takes about 200 bytes of a task's memory for each row.
ROWS_PER_TASK = 500_000


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Shuffle ``df``, of at most ``rows`` rows, by ``keys`` before they are grouped by them.

    Spark sizes tasks by compressed bytes, and pairs of ids compress to a few
    bytes a row.  Here the number of tasks grows with the rows.  Tables that
    need no more tasks than there are cores are left as they are.
    """
    tasks = rows // ROWS_PER_TASK
    return df.repartition(tasks, *keys) if tasks > df.sparkSession.sparkContext.defaultParallelism else df
