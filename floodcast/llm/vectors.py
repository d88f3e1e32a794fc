"""Classes of equal vectors, so that copies are compared once however many there are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from floodcast.llm.common import checkpointed


def one_vector_per_id(vectors: DataFrame) -> DataFrame:
    """(id, vector, is_query) with one row per id: of several vectors the smallest."""
    return vectors.filter("id is not null").groupBy("id").agg(F.min("vector").alias("vector"), F.max("is_query").alias("is_query"))


def distinct_queries(vectors: DataFrame) -> DataFrame:
    """(query, vector) for every distinct vector that is asked for."""
    asked = vectors.filter("is_query").select("vector").distinct()
    return checkpointed(asked.withColumn("query", F.monotonically_increasing_id()))


def k_best(k: int, ids: list[np.ndarray], scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` smallest scores, ties to the smaller id; ``ids`` has all ids of each score."""
    scored, found = np.repeat(scores, [len(i) for i in ids]), np.concatenate(ids)
    top = np.lexsort((found, scored))[:k]
    return found[top], scored[top]


def equal_vectors(vectors: DataFrame, keep: int) -> DataFrame:
    """(vector, ids) with the ``keep`` smallest ids of every distinct vector of (id, vector).

    Copies of a vector are equally near to any query, so no more of them can be among
    the ``keep`` nearest. Only the smallest ids of each task are shuffled.
    """
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    kept = vectors.withColumn("place", place).filter(F.col("place") <= keep)
    return kept.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))


def best_per_query(found: DataFrame, k: int, nearest: Column) -> DataFrame:
    """(query, found array<struct<vec_id, score>>): the ``k`` best rows of each query in the order ``nearest``, vec_id.

    ``found`` may hold partial results of many tasks; each passes on its ``k`` best at most.
    """
    order = Window.partitionBy("query").orderBy(nearest, "vec_id")
    best = found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)
    rows = F.sort_array(F.collect_list(F.struct("place", "vec_id", "score")))
    return best.groupBy("query").agg(F.transform(rows, lambda r: F.struct(r["vec_id"], r["score"])).alias("found"))


def answers(vectors: DataFrame, asked: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the results of each query's vector without the query itself.

    ``found`` has one result more than asked for, to make up for the query.
    """
    others = F.slice(F.filter("found", lambda r: r["vec_id"] != F.col("id")), 1, k)
    queries = vectors.filter("is_query").join(asked.join(found, "query"), "vector")
    rows = queries.select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "hit"))
    return rows.select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
