"""Connected components of a graph given as edges, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floodcast.llm.common import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) but the smallest of each component.

    ``component`` is the smallest node that can be reached. Each round links the
    neighbours of a node to their smallest neighbour, first the larger ones, then the
    smaller ones; the number of rounds grows with the logarithm of the longest path. Self loops and
    repeated edges have no effect. All steps are joins and sums that Spark spreads;
    each round is checkpointed, so a lost executor costs one round at most.
    """
    stars = checkpointed(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    )
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        large = both.join(lowest, "node").filter("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        # Every larger node now has an edge to a node below it; each keeps its smallest.
        large = large.distinct()
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(lowest, "node").filter("to <> low").select(F.col("to").alias("node"), F.col("low").alias("to"))
        stars = checkpointed(small.unionByName(lowest.withColumnRenamed("low", "to")).distinct())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            return stars.withColumnRenamed("to", "component")
        state = now
