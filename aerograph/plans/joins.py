"""Join strategy helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a filtered dimension may have and still be broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    Used for small filtered vertex sets (hubs, continents, countries) that
    join against the edge table on a skewed key: broadcasting them keeps the
    edge table from being shuffled at all, so one hot key cannot overload a
    task.  The size is checked with a bounded count (it reads at most
    ``max_rows + 1`` rows); above the bound the frame is returned unchanged
    and Spark plans a shuffle join, with adaptive execution splitting skewed
    partitions.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
