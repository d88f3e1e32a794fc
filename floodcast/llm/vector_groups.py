"""Near-duplicate vectors by spherical k-means and blocked cosine products.

Equal vectors are one class. k-means on a sample gives cells; each class is stored in
the cell of its nearest centroid. A vector near the border of its cell is also compared
in the cells behind that border, since a near duplicate may lie there. Large cells are cut
into blocks, and every task multiplies one block of stored vectors with one block of
compared ones, so a crowded cell is spread over many tasks.

A block returns the number of links of each vector and a spanning forest of the links,
never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodcast.llm.common import checkpointed, uniform
from floodcast.llm.components import connected_components

#: Vectors (chosen by a hash of the id) that the centroids are fitted to, and the most centroids.
SAMPLE_ROWS, MOST_CELLS = 20_000, 1024
#: Stored vectors that a cell should have, and the most in a block. A vector is sent once to every block that
#: it is compared with, so larger blocks mean less shuffled data.
CELL_ROWS, BLOCK_ROWS = 65_536, 65_536
#: Cosines that a task holds at once.
PRODUCTS = 1 << 23
#: How many standard deviations of a near duplicate's random offset the border zone of a cell covers.
BORDER = 4.0


def spherical_k_means(rows: np.ndarray, k: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """At most ``k`` unit centroids of unit ``rows`` by largest cosine; one that loses all its rows stays where it is."""
    centroids = np.random.default_rng(seed).permutation(np.unique(rows, axis=0))[:k].copy()
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        for c in np.unique(nearest):
            total = rows[nearest == c].sum(axis=0)
            if length := np.linalg.norm(total):
                centroids[c] = total / length
    return centroids


def cells_of(rows: np.ndarray, centroids: np.ndarray, min_cosine: float) -> list[np.ndarray]:
    """The nearest cell of each unit vector, then all others in which a vector of at least ``min_cosine`` may lie.

    Such a vector is the first one turned by a small angle in some direction. The turn has to
    carry it over the plane between two centroids; of all directions, only a small share does
    that if the plane is far away. In few dimensions every direction counts.
    """
    to_centroid = rows @ centroids.T
    home = to_centroid.argmax(axis=1)
    apart = np.linalg.norm(centroids[:, None] - centroids, axis=2)[home]
    to_plane = (to_centroid.max(axis=1)[:, None] - to_centroid) / np.where(apart > 0, apart, np.inf)
    cosine = max(min_cosine, 1e-9)
    turn = np.sqrt(1 - min(cosine, 1) ** 2) / cosine
    reach = turn * min(1.0, BORDER / np.sqrt(max(1, rows.shape[1] - 1)))
    near = to_plane <= reach
    near[np.arange(len(rows)), home] = False
    return [np.append(h, np.flatnonzero(n)) for h, n in zip(home, near)]


def block_links(nodes: np.ndarray, rows: np.ndarray, stored: np.ndarray, sizes: np.ndarray, others: np.ndarray, min_cosine: float) -> pd.DataFrame:
    """(a, b, links): vectors linked to a node with its representative in the block, and edges between representatives.

    ``links`` counts the vectors of all linked classes, the node's own class included.
    """
    group, found = np.arange(len(stored)), []
    place = {node: at for at, node in enumerate(stored.tolist())}
    step = max(1, PRODUCTS // len(stored))
    for start in range(0, len(nodes), step):
        linked = rows[start : start + step] @ others.T >= min_cosine
        for row, node in enumerate(nodes[start : start + step].tolist()):
            if node in place:
                linked[row, place[node]] = True
        for row in np.flatnonzero(linked.any(axis=1)):
            at = np.flatnonzero(linked[row])
            groups = np.unique(group[at])
            found.append((nodes[start + row], stored[groups[0]], sizes[at].sum()))
            if len(groups) > 1:
                found += [(stored[g], stored[groups[0]], 0) for g in groups[1:]]
                group[np.isin(group, groups[1:])] = groups[0]
    return pd.DataFrame(found, columns=["a", "b", "links"], dtype="int64")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(id, n_links, component) of every id: its direct links and the smallest id that links lead to.

    Two vectors are linked if their cosine in double precision is at least ``min_cosine``, which
    must be above 0. Null vectors, zero vectors, those with null or non-finite components and those whose
    length isn't the most common one of the sample link with nothing. Of several vectors of one id
    the smallest counts; rows without an id are left out. In many dimensions a few links across the
    border of two cells can be missed, see ``BORDER``; none is returned that doesn't hold.
    """
    valid = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = valid & F.exists(vector_col, lambda x: x != 0)
    # Floats are kept as they are and widened only where cosines are computed: half as much to shuffle.
    floats = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    kept = F.when(usable, F.col(vector_col).cast("array<float>" if floats else "array<double>"))
    named = vectors.filter(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.min(kept).alias("vector"))
    named = checkpointed(named)
    classes = named.filter("vector is not null").groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("size"))
    classes = checkpointed(classes)
    sample = [r["vector"] for r in classes.orderBy(uniform(0, "node"), "node").select("vector").limit(SAMPLE_ROWS).collect()]
    if not sample:
        return named.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    width = int(np.bincount([len(v) for v in sample]).argmax())
    classes = classes.filter(F.size("vector") == width)
    centroids = spherical_k_means(unit([v for v in sample if len(v) == width]), min(MOST_CELLS, -(-classes.count() // CELL_ROWS)))

    @F.pandas_udf("array<int>")
    def cells(column: pd.Series) -> pd.Series:
        return pd.Series(cells_of(unit(column), centroids, min_cosine))

    placed = checkpointed(classes.withColumn("cells", cells("vector")))
    visits = placed.select("node", "vector", F.posexplode("cells").alias("place", "cell"))
    rows = visits.groupBy("cell").agg(F.count("*").alias("all"), F.count_if(F.col("place") == 0).alias("stored")).collect()
    # Enough parts to keep all cores busy, but none much smaller than that takes.
    part_rows = min(BLOCK_ROWS, max(BLOCK_ROWS // 16, sum(r["all"] for r in rows) // named.sparkSession.sparkContext.defaultParallelism))
    stored, compared = np.ones(len(centroids), int), np.ones(len(centroids), int)
    for r in rows:
        stored[r["cell"]], compared[r["cell"]] = max(1, -(-r["stored"] // BLOCK_ROWS)), -(-r["all"] // max(1, part_rows))

    def blocks(numbers: np.ndarray) -> tuple[Column, Column]:
        """The block of a node in its cell, and all blocks of the cell."""
        number = F.get(F.array(*(F.lit(int(n)) for n in numbers)), F.col("cell"))
        return F.pmod(F.xxhash64("node"), number).cast("int"), F.sequence(F.lit(0), number - 1)

    (own_stored, all_stored), (own_compared, all_compared) = blocks(stored), blocks(compared)
    left = placed.withColumn("cell", F.get("cells", F.lit(0))).select(
        "cell", own_stored.alias("block"), F.explode(all_compared).alias("part"), "node", "size", "vector"
    )
    right = visits.select("cell", F.explode(all_stored).alias("block"), own_compared.alias("part"), "node", F.lit(None).cast("bigint").alias("size"), "vector")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of one part of a cell's visitors, which have no size here, with one block of its stored vectors."""
        block, part = rows[rows["size"].notna()], rows[rows["size"].isna()]
        if block.empty or part.empty:
            return pd.DataFrame({"a": [], "b": [], "links": []}, dtype="int64")
        ids, sizes = block["node"].to_numpy(), block["size"].to_numpy().astype("int64")
        return block_links(part["node"].to_numpy(), unit(part["vector"]), ids, sizes, unit(block["vector"]), min_cosine)

    pairs = left.unionByName(right).groupBy("cell", "block", "part")
    found = checkpointed(pairs.applyInPandas(compare, "a bigint, b bigint, links bigint"))
    links = found.groupBy(F.col("a").alias("node")).agg((F.sum("links") - 1).alias("n_links"))
    reached = placed.select("vector", "node").join(links, "node").join(connected_components(found.select("a", "b")), "node", "left")
    labelled = reached.select("vector", "n_links", F.coalesce("component", "node").alias("component"))
    return named.join(labelled, "vector", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), F.coalesce("component", "id").alias("component")
    )


def unit(vectors) -> np.ndarray:
    """The vectors as rows of length 1; the largest component is divided out first, so that no square overflows."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
