"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables above this many rows are joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is measured, so the broadcast side has a proven bound. The
    measured table is persisted first, so the count and the join read it once
    instead of recomputing its lineage. A larger side is returned unmarked and
    the planner falls back to a shuffle join, where adaptive execution can
    still split skewed partitions.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame (a global aggregate) to every row of ``df``.

    The one-row side is broadcast; its size is fixed by construction. Spark
    plans this as a broadcast nested-loop join against that single row, which
    streams the large side without any shuffle.
    """
    key = F.lit(1).alias("_one_row_key")
    joined = df.select("*", key).join(F.broadcast(one_row.select("*", key)), on="_one_row_key", how="inner")
    return joined.drop("_one_row_key")
