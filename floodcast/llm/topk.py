"""Exact top-k search by inner product, term at a time over sparse integer vectors.

A term is a component of a vector. Candidates are cut into blocks, queries into
blocks of their own, and every query block meets every candidate block once. For each
term the weights of the queries are scattered over the term's postings into a dense
array of scores; then the best scores of the block are selected, and the blocks'
selections are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodcast.llm.common import checkpointed
from floodcast.llm.vectors import answers, best_per_query, distinct_queries, equal_vectors, k_best, one_vector_per_id

BLOCK_ROWS, BLOCK_QUERIES = 4096, 1024
LONG = np.iinfo(np.int64)


def blocks(vectors: DataFrame, count: int, rows: int, name: str, *columns: str) -> tuple[DataFrame, int]:
    """``vectors`` in blocks of about ``rows`` rows, one row per block with a list per column; and their number."""
    number = max(1, -(-count // rows))
    block = F.pmod(F.xxhash64("vector"), F.lit(number)).alias(name)
    return vectors.groupBy(block).agg(*(F.collect_list(c).alias(f"{name}_{c}") for c in columns)), number


def accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores (row, query) of all rows, term by term, in the narrowest numbers that hold every sum.

    Sums that a long may not hold are added up as Python numbers and then limited to its range.
    """
    largest = int(np.abs(queries).max(initial=0)) * int(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    kind = np.int32 if largest < 2**31 else np.int64 if largest < 2**63 else object
    queries, rows = queries.astype(kind), rows.astype(kind)
    scores = np.zeros((len(rows), len(queries)), kind)
    for term in np.flatnonzero((queries != 0).any(axis=0)):
        weights = queries[:, term]
        posting = np.flatnonzero(rows[:, term])
        for part in np.array_split(posting, 1 + len(posting) // 256):  # small enough to stay in the cache
            scores[part] += rows[part, term, None] * weights
    return np.clip(scores, LONG.min, LONG.max).astype(np.int64) if kind is object else scores


def padded(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """The vectors as rows of whole numbers, filled up with zeros; Python numbers if one is beyond 2**62."""
    small = all(np.abs(v.astype(np.float64)).max(initial=0) < 2**62 for v in vectors)
    out = np.zeros((len(vectors), width), np.int64 if small else object)
    for row, v in zip(out, vectors):
        row[: len(v)] = v if small else [int(x) for x in v]
    return out


def exact_top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` has ids and arrays of whole numbers, as integers or doubles; missing components
    count as 0. Returns (query_id, rank, vec_id, score), ties in favour of the smaller id. The score is exact; one
    beyond the range of a long counts as the end of that range. Rows whose vector or id is null, or whose
    vector holds a null or non-finite component, take no part. A repeated row counts once; of
    several vectors of one id the smallest does.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    usable = F.forall(vector_col, lambda x: F.coalesce(finite(x), F.lit(False)))
    columns = (F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("is_query"))
    valid = checkpointed(one_vector_per_id(vectors.filter(usable).select(*columns)))
    asked = distinct_queries(valid)
    rows, row_blocks = blocks(equal_vectors(valid, k + 1), valid.count(), BLOCK_ROWS, "block", "vector", "ids")
    queries, _ = blocks(asked, asked.count(), BLOCK_QUERIES, "part", "vector", "query")
    everywhere = queries.withColumn("block", F.explode(F.sequence(*(F.lit(n).cast("bigint") for n in (0, row_blocks - 1)))))
    columns = ("block_vector", "block_ids", "part_vector", "part_query")
    # A block of candidates stays in one task, which all queries are sent to.
    pairs = rows.repartition(row_blocks, "block").join(everywhere.repartition(row_blocks, "block"), "block").select(*columns)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for vectors, ids, wanted, names in (pair for batch in batches for pair in batch.itertuples(index=False)):
            width = max(len(v) for v in (*vectors, *wanted))
            order = np.argsort([i[0] for i in ids])  # equal scores then stand in the order of their smallest id
            scores = np.ascontiguousarray(accumulate(padded(wanted, width), padded([vectors[i] for i in order], width)).T)
            found = []
            for name, row in zip(names, scores):
                best = np.arange(len(row))
                if len(row) > k + 1:
                    least = np.partition(row, len(row) - k - 1)[len(row) - k - 1]
                    above, ties = np.flatnonzero(row > least), np.flatnonzero(row == least)
                    best = np.concatenate([above, ties[: k + 1 - len(above)]])
                top, worst_first = k_best(k + 1, [ids[order[i]] for i in best], -row[best].astype(np.int64))
                found.append((np.full(len(top), name), top, -worst_first))
            yield pd.DataFrame(dict(zip(("query", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    found = pairs.mapInPandas(search, "query bigint, vec_id bigint, score bigint")
    return answers(valid, asked, best_per_query(found, k + 1, F.col("score").desc()), k)
