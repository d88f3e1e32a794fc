"""Approximate nearest neighbours with an inverted multi-index.

Both halves of the vectors are quantised separately, so few centroids make many
cells: every pair of a first and a second centroid is one. A query walks over the
pairs in the order of their summed distance with a heap until the cells hold enough
rows, and the rows of those cells are ranked by their exact distance.

The rows of a first centroid are stored in blocks of bounded size; a query is sent once
to each block that it needs, with the second centroids it reached there.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodcast.llm.common import checkpointed, uniform
from floodcast.llm.vectors import answers, best_per_query, distinct_queries, equal_vectors, k_best, one_vector_per_id

#: Centroids of each half, and the number of vectors (chosen by a hash of the id) that they are fitted to.
CENTROIDS, SAMPLE_ROWS = 32, 20_000
#: Share of all rows that a query ranks. High-dimensional vectors without clusters need a large one.
PROBE_SHARE, LEAST_PROBED = 0.6, 200
BLOCK_ROWS, BLOCK_QUERIES = 4096, 512


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centroids.T + (centroids**2).sum(axis=1)


def k_means(rows: np.ndarray, k: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """At most ``k`` centroids of ``rows``; one that loses all its rows stays where it is."""
    distinct = np.unique(rows, axis=0)
    centroids = np.random.default_rng(seed).permutation(distinct)[:k].copy()
    for _ in range(rounds):
        nearest = squared_distances(rows, centroids).argmin(axis=1)
        for c in np.unique(nearest):
            centroids[c] = rows[nearest == c].mean(axis=0)
    return centroids


@dataclass
class MultiIndex:
    """The centroids of both halves and the number of rows in each cell."""

    first: np.ndarray
    second: np.ndarray
    rows: np.ndarray | None = None

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return squared_distances(vectors[:, :cut], self.first), squared_distances(vectors[:, cut:], self.second)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.distances(vectors)
        return a.argmin(axis=1), b.argmin(axis=1)

    def walk(self, to_first: np.ndarray, to_second: np.ndarray, wanted: int) -> dict[int, list[int]]:
        """First centroid -> second centroids of the nearest cells that hold ``wanted`` rows together.

        The heap holds the border of the cells seen: a cell enters it when a neighbour
        that is nearer in one half has been taken.
        """
        a, b = np.argsort(to_first), np.argsort(to_second)
        heap, seen, found = [(to_first[a[0]] + to_second[b[0]], 0, 0)], {(0, 0)}, {}
        while heap and wanted > 0:
            _, i, j = heapq.heappop(heap)
            if count := int(self.rows[a[i], b[j]]):
                found.setdefault(int(a[i]), []).append(int(b[j]))
                wanted -= count
            for x, y in ((i + 1, j), (i, j + 1)):
                if x < len(a) and y < len(b) and (x, y) not in seen:
                    seen.add((x, y))
                    heapq.heappush(heap, (to_first[a[x]] + to_second[b[y]], x, y))
        return found


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int, probe_share: float = PROBE_SHARE, id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """The ``k`` nearest rows found for each query by Euclidean distance, itself excluded.

    Returns (query_id, rank, vec_id, score), the score in double precision on the original
    vectors, ties in favour of the smaller id. Null vectors, zero vectors, vectors with null or
    non-finite components and null ids take no part, nor do vectors whose length isn't the
    most common one of the sample. A repeated row counts once; of several vectors of one id the
    smallest does. Copies of a vector are indexed and compared once.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector_col, lambda x: x != 0)
    columns = (F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query"))
    valid = checkpointed(one_vector_per_id(vectors.filter(usable).select(*columns)))
    sample = [r["vector"] for r in valid.orderBy(uniform(0, "id"), "id").select("vector").limit(SAMPLE_ROWS).collect()]
    lengths = np.bincount([len(v) for v in sample] or [0])
    width = int(lengths.argmax())
    valid = valid.filter(F.size("vector") == width)
    rows = np.array([v for v in sample if len(v) == width])
    if not len(rows):
        return valid.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    index = MultiIndex(k_means(rows[:, : width // 2], CENTROIDS), k_means(rows[:, width // 2 :], CENTROIDS))

    @F.pandas_udf("first int, second int")
    def cell(found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("first", "second"), index.cells(np.stack(found)))), dtype="int32")

    indexed = checkpointed(equal_vectors(valid, k + 1).withColumn("cell", cell("vector")).select("cell.*", "vector", "ids"))
    index.rows = np.zeros((len(index.first), len(index.second)), np.int64)
    for r in indexed.groupBy("first", "second").count().collect():
        index.rows[r["first"], r["second"]] = r["count"]
    wanted = max(LEAST_PROBED, int(np.ceil(probe_share * index.rows.sum())))

    @F.pandas_udf("array<struct<first int, second array<int>>>")
    def probes(asked: pd.Series) -> pd.Series:
        return pd.Series([[*index.walk(a, b, wanted).items()] for a, b in zip(*index.distances(np.stack(asked)))])

    # Blocks of each first centroid; a query goes to all blocks of the centroids it reached.
    blocks = F.array(*(F.lit(max(1, -(-int(n) // BLOCK_ROWS))) for n in index.rows.sum(axis=1)))
    number = F.get(blocks, F.col("first"))
    stored = indexed.groupBy("first", F.pmod(F.xxhash64("vector"), number).alias("block")).agg(
        *(F.collect_list(c).alias(c) for c in ("second", "vector", "ids"))
    )
    asked = distinct_queries(valid)
    parts = max(1, -(-asked.count() // BLOCK_QUERIES))
    sent = (
        asked.select("query", "vector", F.explode(probes("vector")).alias("probe"))
        .select("query", F.col("vector").alias("wanted"), "probe.first", F.col("probe.second").alias("reached"))
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), (number - 1).cast("bigint"))))
        .groupBy("first", "block", F.pmod(F.xxhash64("query"), F.lit(parts)).alias("part"))
        .agg(*(F.collect_list(c).alias(c) for c in ("query", "wanted", "reached")))
    )

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for second, vector, ids, query, wanted, reached in (row for batch in batches for row in batch.itertuples(index=False)):
            rows, found = np.stack(vector), []
            for name, target, cells in zip(query, wanted, reached):
                near = np.flatnonzero(np.isin(second, cells))
                if not len(near):
                    continue
                away = rows[near] - target
                distance = np.sqrt(np.einsum("ij,ij->i", away, away))
                if len(near) > k + 1:
                    best = np.flatnonzero(distance <= np.partition(distance, k)[k])
                    near, distance = near[best], distance[best]
                top, scores = k_best(k + 1, [ids[i] for i in near], distance)
                found.append((np.full(len(top), name), top, scores))
            if found:
                yield pd.DataFrame(dict(zip(("query", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    pairs = stored.join(sent, ["first", "block"]).select("second", "vector", "ids", "query", "wanted", "reached")
    found = pairs.mapInPandas(rank, "query bigint, vec_id bigint, score double")
    return answers(valid, asked, best_per_query(found, k + 1, F.col("score")), k)
