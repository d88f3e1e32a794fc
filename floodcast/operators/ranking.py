"""Global ordering helpers that never gather a table into one partition.

A running total over a sorted column is the core of rank metrics (ROC AUC,
average precision) and of global ordinals. Instead of a window without
partitioning (or with one huge partition per group), values are cut into
buckets at approximate quantiles of each group, each bucket sums its own rows,
the few bucket totals become offsets, and each row adds its bucket offset to
the running sum inside its bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodcast.operators.joins import broadcast_if_small


def prefix_sums(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    descending: bool = False,
    buckets: int = 64,
    suffix: str = "_cum",
    tie_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<value><suffix>`` = running total of each value over rows ordered by ``order_col``.

    Within each group of ``group_cols``, (``order_col``, ``tie_cols``) must be
    unique (aggregate ties first) and non-null. Totals include the current row.
    With ``descending`` the running total starts at the largest value; tie
    columns always sort ascending.
    """
    groups = list(group_cols)
    sign = -1.0 if descending else 1.0
    x = df.withColumn("_ord", F.col(order_col).cast("double") * F.lit(sign))
    probs = [i / buckets for i in range(1, buckets)]
    if groups:
        bounds = x.groupBy(*groups).agg(F.percentile_approx("_ord", probs, 1000).alias("_bounds"))
        x = x.join(broadcast_if_small(bounds), on=groups, how="left")
    else:
        row = x.agg(F.percentile_approx("_ord", probs, 1000).alias("b")).first()
        vals = sorted(set(row["b"] or [])) if row is not None else []
        x = x.withColumn("_bounds", F.array(*[F.lit(float(b)) for b in vals]).cast("array<double>"))
    x = x.withColumn("_bkt", F.size(F.filter("_bounds", lambda b: b < F.col("_ord"))).cast("int")).drop("_bounds")
    totals = x.groupBy(*groups, "_bkt").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    # At most `buckets` rows per group: a small window turns bucket totals into offsets.
    w_b = Window.partitionBy(*groups).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bkt", *[F.coalesce(F.sum(f"_t_{v}").over(w_b), F.lit(0)).alias(f"_o_{v}") for v in value_cols]
    )
    x = x.join(broadcast_if_small(offsets), on=[*groups, "_bkt"], how="left")
    primary = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w_in = Window.partitionBy(*groups, "_bkt").orderBy(primary, *[F.col(c).asc() for c in tie_cols])
    w_in = w_in.rowsBetween(Window.unboundedPreceding, 0)
    for v in value_cols:
        x = x.withColumn(v + suffix, F.col(f"_o_{v}") + F.sum(v).over(w_in))
    return x.drop("_ord", "_bkt", *[f"_o_{v}" for v in value_cols])


def global_row_number(df: DataFrame, order_col: str, out_col: str, buckets: int = 64) -> DataFrame:
    """1-based position of each row when sorted by the unique column ``order_col``."""
    x = df.withColumn("_one", F.lit(1).cast("bigint"))
    x = prefix_sums(x, order_col, ["_one"], buckets=buckets)
    return x.withColumnRenamed("_one_cum", out_col).drop("_one")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, salt_buckets: int = 64,
    salt_cols: Sequence[str] | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), with ``_rank`` 1..k.

    Two phases: rows are spread over salt buckets inside each group and each
    bucket keeps its own first k; only those survivors (at most k per bucket)
    meet in the per-group ranking. A huge group is therefore never one task.
    """
    groups = list(group_cols)
    salt_src = [F.col(c) for c in (salt_cols or df.columns)]
    x = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(salt_buckets)))
    local = x.withColumn("_r", F.row_number().over(Window.partitionBy(*groups, "_salt").orderBy(*order)))
    survivors = local.where(F.col("_r") <= k).drop("_r", "_salt")
    ranked = survivors.withColumn("_rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return ranked.where(F.col("_rank") <= k)
