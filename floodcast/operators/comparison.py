"""Comparison of two sets of values and of scores under a warning budget."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from floodcast.operators.joins import broadcast_if_small
from floodcast.operators.ranking import prefix_sums


def distribution_distance(values: DataFrame, group: str, side: str, sides: tuple[str, str], value: str = "value") -> DataFrame:
    """Per group, how far the distributions of two sides lie apart: (group, n_a, n_b, mean_a, mean_b, ks).

    ``ks`` is the two-sample Kolmogorov-Smirnov distance, the largest difference between the
    shares of both sides at or below any value. Equal values are counted first, then running
    counts over the merged distinct values give both shares. Null and NaN values are left
    out. Without values on one side its mean and ``ks`` are null; a group without any value has no row.
    """
    v = F.col(value).cast("double")
    of = lambda name: F.col(side) == name
    counts = values.where(v.isNotNull() & ~F.isnan(v)).groupBy(group, v.alias("_v")).agg(
        F.count_if(of(sides[0])).alias("_a"), F.count_if(of(sides[1])).alias("_b")
    ).checkpoint()
    mean = lambda n: F.try_divide(F.sum(F.col("_v") * F.col(n)), F.sum(n))
    totals = counts.groupBy(group).agg(F.sum("_a").alias("n_a"), F.sum("_b").alias("n_b"), mean("_a").alias("mean_a"), mean("_b").alias("mean_b"))
    running = prefix_sums(counts, "_v", ["_a", "_b"], group_cols=[group]).join(broadcast_if_small(totals), group)
    apart = F.abs(F.try_divide("_a_cum", "n_a") - F.try_divide("_b_cum", "n_b"))
    return totals.join(running.groupBy(group).agg(F.max(apart).alias("ks")), group, "left")


def caught_within_budget(scored: DataFrame, day: str, score: str, label: str, budgets: Sequence[int]) -> DataFrame:
    """Per budget, how many positives are among the ``budget`` highest scores of each day: (budget, warnings, caught).

    Of rows that tie for the last places each counts as places left / tied rows, so their
    order doesn't matter. Null scores rank lowest. Rows are first merged by day and score.
    """
    levels = scored.groupBy(day, F.col(score).alias("_s")).agg(F.count("*").alias("_n"), F.sum(F.col(label).cast("bigint")).alias("_y"))
    above = Window.partitionBy(day).orderBy(F.col("_s").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("_above", F.coalesce(F.sum("_n").over(above), F.lit(0)))
    each = levels.withColumn("budget", F.explode(F.array(*map(F.lit, budgets))))
    places = F.least(F.greatest(F.col("budget") - F.col("_above"), F.lit(0)), F.col("_n"))
    return each.groupBy("budget").agg(F.sum(places).alias("warnings"), F.sum(F.col("_y") * places / F.col("_n")).alias("caught"))
