"""Mixing of sources to target weights by Efraimidis-Spirakis sampling.

Every source has a budget of words. Whole copies of the source (epochs) fill it
first. The rest is drawn without replacement: each document gets an exponential
key divided by its quality weight, and the documents with the smallest keys are
taken until the running sum of their sizes meets the rest of the budget.

The running sums are split: each source's documents are cut into key ranges, the
ranges' totals are summed up, and only the range in which a budget ends is sorted
document by document. No task holds a whole source, however large.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodcast.llm.common import checkpointed, uniform

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
MIN_QUALITY = 0.25


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words that each source gives to a mix as large as the whole input.

    ``sizes`` has one row per source: (source, source_size). Sources in code point
    order, null last, have the given weights, repeating. A target stops at
    ``max_epochs`` times the source's size; the excess goes to the other sources by
    weight until none is above its limit. That ends with one common rate of words per
    unit of weight for all sources below their limits, found here directly: sources
    reach their limits in the order of limit / weight.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((nth - 1) % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(max_epochs))
    ordered = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    later = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    rates = limits.withColumn("rate", left / F.sum("weight").over(later))
    fits = F.col("rate") * F.col("weight") <= F.col("limit")
    rate = F.min(F.when(fits, F.struct(F.col("limit") / F.col("weight"), F.col("rate")))).over(everything)["rate"]
    return rates.withColumn("common", F.coalesce(rate, F.lit(float("inf")))).select(
        "source", "source_size", F.least("limit", F.col("common") * F.col("weight")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    quality: Column,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 17,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with the number of copies of each row that the mix takes.

    ``size`` is the words of a row (null: 0) and ``quality`` its weight in the draw,
    held between ``MIN_QUALITY`` and 1 (null: ``MIN_QUALITY``). Adds ``size``,
    ``source_size`` and ``target`` (both of the row's source) and ``copies``. A source's
    taken words differ from its target by at most half of the document at which the
    budget ends. The same input, seed and weights give the same mix. Rows that repeat an id and its size
    share one decision. Rows with a null source form a source of their own.
    """
    quality = F.least(F.greatest(F.coalesce(quality, F.lit(MIN_QUALITY)), F.lit(MIN_QUALITY)), F.lit(1.0))
    key = -F.log(uniform(seed, id_col)) / quality
    sized = docs.withColumns({"__size": F.coalesce(size, F.lit(0)).cast("bigint"), "__key": key})
    drawn = checkpointed(
        sized.select(
            F.col(source_col).alias("source"), F.col(id_col).alias("id"), F.col("__size").alias("size"), F.col("__key").alias("key")
        )
    )
    # As many ranges as rows in each: neither the totals nor the range that is sorted grow faster than the root of the rows.
    ranges = max(1, math.isqrt(drawn.count()))
    # Keys are exponential with rates between MIN_QUALITY and 1, so this spreads them over the ranges.
    key_range = lambda k: F.floor((1 - F.exp(-MIN_QUALITY * k)) * ranges)
    ranged = drawn.withColumn("range", key_range(F.col("key")))
    totals = checkpointed(ranged.groupBy("source", "range").agg(F.sum("size").alias("words")))
    targets = source_targets(totals.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    def with_budget(df: DataFrame, other: DataFrame) -> DataFrame:
        other = other.withColumnRenamed("source", "__source")
        return df.join(other, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")

    so_far = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    last_range = with_budget(totals.withColumn("so_far", so_far), budgets).filter(
        (F.col("so_far") >= F.col("rest")) & (F.col("so_far") - F.col("words") < F.col("rest"))
    )
    ends = last_range.select("source", F.col("range").alias("end_range"), (F.col("so_far") - F.col("words")).alias("before"), "rest")
    inside = with_budget(ranged, ends).filter(F.col("range") == F.col("end_range"))
    in_range = Window.partitionBy("source").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(in_range) - F.col("size") / 2
    over = (
        inside.withColumn("middle", middle)
        .filter(F.col("middle") >= F.col("rest"))
        .groupBy("source")
        .agg(F.min(F.struct("key", "id")).alias("__over"))
    )
    # One row per source: its budget and where the draw ends.
    limits = budgets.select(F.col("source").alias("__source"), *(F.col(c).alias(f"__{c}") for c in ("source_size", "target", "epochs")))
    for more in (ends.select(F.col("source").alias("__s"), F.col("end_range").alias("__end")), over.withColumnRenamed("source", "__s")):
        limits = limits.join(more, F.col("__source").eqNullSafe(F.col("__s")), "left").drop("__s")
    limits = checkpointed(limits)
    place = key_range(F.col("__key"))
    before_end = F.col("__over").isNull() | (F.struct(F.col("__key").alias("key"), F.col(id_col).alias("id")) < F.col("__over"))
    taken = (place < F.col("__end")) | ((place == F.col("__end")) & before_end)
    found = {
        "size": F.col("__size"),
        "source_size": F.col("__source_size"),
        "target": F.col("__target"),
        "copies": (F.col("__epochs") + F.coalesce(taken, F.lit(False)).cast("int")).cast("int"),
    }
    joined = sized.join(limits, F.col(source_col).eqNullSafe(F.col("__source")), "left")
    return joined.withColumns(found).drop(*limits.columns, "__size", "__key")
