"""Exact quantiles without keeping all distinct values in one place.

Equal values are merged first. If few distinct values remain, Spark's ``percentile`` takes them
as they are. Otherwise the ranks that the quantiles need are selected: a sketch cuts the
values of a group into cells, exact counts tell which cells hold a wanted rank, and only
those cells are cut again, until each is small enough to be sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct values (over all groups) that one aggregation may hold; those left in a cell when it is sorted.
DISTINCT_VALUES, CELL_VALUES = 1_000_000, 1_000
#: Cells that one round cuts a cell into.
CELLS = 64


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], group: str) -> DataFrame:
    """(group, quantiles array<double>): the quantiles ``probs`` of each group's non-null values.

    Between two values the quantile is interpolated linearly, as ``percentile`` does. There may be
    many rows and values, but only a limited number of groups (such as features). A null group counts as one too;
    a group without values has no row.
    """
    v = F.col(value).cast("double")
    merged = df.where(v.isNotNull()).groupBy(F.col(group).alias("g"), v.alias("v")).agg(F.count("*").alias("n"))
    merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
    if merged.limit(DISTINCT_VALUES + 1).count() <= DISTINCT_VALUES:
        found = merged.groupBy("g").agg(F.percentile("v", [float(p) for p in probs], F.col("n")).alias("quantiles"))
        return found.withColumnRenamed("g", group)
    spark = df.sparkSession
    sizes = merged.groupBy("g").agg(F.sum("n").alias("n")).collect()
    places = [[(r["n"] - 1) * float(p) for p in probs] for r in sizes]
    wanted = {i: sorted({f(x) for x in row for f in (math.floor, math.ceil)}) for i, row in enumerate(places)}
    kind = merged.schema["g"].dataType.simpleString()
    names = spark.createDataFrame([(r["g"], i) for i, r in enumerate(sizes)], f"g {kind}, cell int")
    cells = merged.join(F.broadcast(names), merged["g"].eqNullSafe(names["g"])).select("cell", "v", "n")
    ranked = select_ranks(cells, wanted)
    merged.unpersist()
    rows = []
    for i, r in enumerate(sizes):
        low, high = ([ranked[i, f(x)] for x in places[i]] for f in (math.floor, math.ceil))
        rows.append((r["g"], [a if a == b else (math.ceil(x) - x) * a + (x - math.floor(x)) * b for x, a, b in zip(places[i], low, high)]))
    return spark.createDataFrame(rows, f"{group} {kind}, quantiles array<double>")


def select_ranks(values: DataFrame, wanted: dict[int, list[int]]) -> dict[tuple[int, int], float]:
    """The values of the wanted ranks (from 0) of each cell; ``values`` has (cell, v, n) with n equal values ``v`` per row."""
    # Cell of the current round -> (cell that was asked for, rank there, rank here).
    asked = {cell: [(cell, rank, rank) for rank in ranks] for cell, ranks in wanted.items()}
    found: dict[tuple[int, int], float] = {}
    while asked:
        probs = [i / CELLS for i in range(1, CELLS)]
        bounds = values.groupBy("cell").agg(F.percentile_approx("v", probs, 10 * CELLS).alias("bounds"))
        part = F.size(F.filter("bounds", lambda b: b < F.col("v")))
        cut = values.join(F.broadcast(bounds), "cell").select("cell", part.alias("part"), "v", "n").persist(StorageLevel.MEMORY_AND_DISK)
        counts = cut.groupBy("cell", "part").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).orderBy("cell", "part").collect()
        small, large, before = {}, {}, dict.fromkeys(asked, 0)
        for r in counts:
            start = before[r["cell"]]
            before[r["cell"]] = start + r["n"]
            inside = [(cell, rank, here - start) for cell, rank, here in asked[r["cell"]] if start <= here < start + r["n"]]
            if inside:
                (small if r["distinct"] <= CELL_VALUES else large)[r["cell"], r["part"]] = inside
        numbers = {key: i for i, key in enumerate([*small, *large])}
        keys = values.sparkSession.createDataFrame([(*key, i) for key, i in numbers.items()], "cell int, part int, next int")
        left = cut.join(F.broadcast(keys), ["cell", "part"]).select(F.col("next").alias("cell"), "v", "n")
        sorted_cells = left.where(F.col("cell") < len(small)).toPandas().sort_values(["cell", "v"])
        for number, rows in sorted_cells.groupby("cell"):
            ends = np.cumsum(rows["n"].to_numpy())
            for cell, rank, here in small[[*small][number]]:
                found[cell, rank] = float(rows["v"].iloc[np.searchsorted(ends, here, side="right")])
        asked = {numbers[key]: inside for key, inside in large.items()}
        values = left.where(F.col("cell") >= len(small)).checkpoint()
        cut.unpersist()
    return found
