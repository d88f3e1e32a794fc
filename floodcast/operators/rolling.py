"""Row-count rolling sums that stay parallel when one group holds most rows.

A frame of "this row and the N rows before it" over a whole gauge or district
would put every row of that group into one window task. Instead rows are cut
into time blocks (a day by default). Each block sums the frame inside itself,
and the rows of earlier blocks that the frame reaches (at most N, the "halo")
come from a small table of block tails: the last N rows of every block. That
table is bounded by N rows per block, whatever the reading volume, so its
per-group window is cheap.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def trailing_rows_sum(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    preceding: int = 5,
    block: Column | None = None,
) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over the row and up to ``preceding`` earlier rows.

    Rows are ordered by ``order_cols`` within ``partition_cols`` and the frame
    runs across blocks, days and gaps. ``block`` must be non-decreasing along the
    order (for example the day of the first order column). Rows equal in all
    order columns must carry equal values; then the result does not depend on
    how such ties are broken.
    """
    part = list(partition_cols)
    order = list(order_cols)
    if block is None:
        block = F.date_trunc("day", F.col(order[0]))
    x = df.withColumn("_blk", block)
    w_blk = Window.partitionBy(*part, "_blk").orderBy(*order)
    x = (
        x.withColumn("_in_sum", F.sum(value_col).over(w_blk.rowsBetween(-preceding, 0)))
        .withColumn("_rn", F.row_number().over(w_blk))
        .withColumn("_n_blk", F.count(F.lit(1)).over(Window.partitionBy(*part, "_blk")))
    )

    # Last `preceding` rows of every block, then for every block the values of the
    # `preceding` rows just before it (taken from the tails of earlier blocks).
    tails = x.where(F.col("_n_blk") - F.col("_rn") < preceding).select(
        *part, "_blk", *order, value_col, (F.col("_n_blk") - F.col("_rn")).alias("_from_end")
    )
    w_tail = Window.partitionBy(*part).orderBy(*order)
    tails = tails.withColumn(
        "_suffix", F.collect_list(F.col(value_col)).over(w_tail.rowsBetween(-(preceding - 1), 0))
    )
    ends = tails.where(F.col("_from_end") == 0).select(*part, "_blk", "_suffix")
    halo = ends.withColumn(
        "_halo", F.lag("_suffix").over(Window.partitionBy(*part).orderBy("_blk"))
    ).select(*part, "_blk", "_halo")

    joined = x.join(halo, on=[*part, "_blk"], how="left")
    # Rows near the start of a block need the last (preceding + 1 - rn) halo values.
    need = F.greatest(F.lit(0), F.lit(preceding + 1) - F.col("_rn"))
    halo_size = F.coalesce(F.size("_halo"), F.lit(0))
    take = F.least(need, halo_size)
    halo_part = F.when(
        take > 0,
        F.aggregate(
            F.slice(F.col("_halo"), halo_size - take + 1, take),
            F.lit(0).cast(joined.schema[value_col].dataType),
            lambda acc, v: acc + v,
        ),
    ).otherwise(F.lit(0).cast(joined.schema[value_col].dataType))
    out = joined.withColumn(out_col, F.col("_in_sum") + halo_part)
    return out.drop("_blk", "_in_sum", "_rn", "_n_blk", "_halo")


# Rows before a row that its rolling sum spans.
SPAN = 5
PIECE = "piece bigint, total double, largest double, inner double, readings bigint, head array<double>, tail array<double>"


def block_peaks(df: DataFrame, key: str, day: str, order_cols: Sequence[str], value_col: str, units: float) -> DataFrame:
    """Per ``key`` and ``day``: total, largest value, largest sum of a row and up to 5 earlier ones, and readings.

    The totals are in whole ``1 / units`` of the value. Rows are ordered by ``order_cols``, whose first column
    lies in ``day``, and sums run across days and gaps; rows without a key share none across days. Rows
    without a day are left out.
    Each row is shuffled and sorted once. Sorted rows are folded batch by batch, so that no day is
    ever held whole; the ends of the batches then complete the sums that cross them.
    """
    rows = df.select(key, day, *order_cols, F.col(value_col).cast("double").alias("_v"))
    # The order of the days doesn't matter here, and a number tells them apart faster than their key.
    rows = rows.repartition(key, day).withColumn("_day", F.xxhash64(key, day))
    rows = rows.sortWithinPartitions("_day", key, day, *order_cols).select(key, day, "_v")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, batch in enumerate(b for b in batches if b.num_rows):
            keys, days, values = batch.columns
            names, dates = (np.asarray(c.dictionary_encode().indices.fill_null(-1)) for c in (keys, days))
            values = values.to_numpy(zero_copy_only=False)
            whole = np.rint(values * units)
            starts = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (dates[1:] != dates[:-1])))
            sizes = np.diff(starts, append=len(values))
            sums = np.full(len(values), -np.inf)
            sums[SPAN:] = sum(whole[i : len(whole) - SPAN + i] for i in range(SPAN + 1)) if len(whole) > SPAN else 0
            few = np.minimum(sizes, SPAN)
            offsets = np.append(0, np.cumsum(few)).astype("int32")
            nth = np.arange(offsets[-1]) - np.repeat(offsets[:-1], few)
            sums[np.repeat(starts, few) + nth] = -np.inf  # these reach into earlier rows
            head, tail = (pa.ListArray.from_arrays(offsets, whole[np.repeat(at, few) + nth]) for at in (starts, starts + sizes - few))
            yield pa.RecordBatch.from_arrays(
                [keys.take(pa.array(starts)), days.take(pa.array(starts)), pa.array(np.full(len(starts), piece)),
                 pa.array(np.add.reduceat(whole, starts)), pa.array(np.maximum.reduceat(values, starts)),
                 pa.array(np.maximum.reduceat(sums, starts)), pa.array(sizes.astype("int64")), head, tail],
                names=[key, day, "piece", "total", "largest", "inner", "readings", "head", "tail"],
            )

    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in (key, day))
    pieces = rows.mapInArrow(fold, f"{kinds}, {PIECE}").where(F.col(day).isNotNull())
    together = Window.partitionBy(key, F.when(F.col(key).isNull(), F.col(day))).orderBy(day, "piece")
    pieces = pieces.withColumn("_halo", F.flatten(F.collect_list("tail").over(together.rowsBetween(-SPAN, -1))))
    pieces = pieces.withColumn("_halo", F.slice("_halo", F.greatest(F.size("_halo") - SPAN + 1, F.lit(1)), SPAN))
    near = pieces.withColumn("_near", F.concat("_halo", "head"))
    first = F.transform(
        F.sequence(F.size("_halo") + 1, F.size("_near")),
        lambda at: F.aggregate(F.slice("_near", F.greatest(at - SPAN, F.lit(1)), F.least(at, F.lit(SPAN + 1))), F.lit(0.0), lambda a, v: a + v),
    )
    return near.withColumn("_first", F.array_max(first)).groupBy(key, day).agg(
        F.sum("total").alias("total"), F.max("largest").alias("largest"),
        F.max(F.greatest("inner", "_first")).alias("largest_sum"), F.sum("readings").alias("readings"),
    )
