"""Exact nearest neighbours by inner product, term at a time.

A vector is a sparse row of (dimension, weight) terms. Within a block of candidates each
dimension has a posting list of weights. A query adds every one of its terms' weighted
postings to a dense array of scores, the best are picked out by partition, and the blocks'
lists are merged. Queries and candidates meet block by block, so a task holds one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecast.llm.corpus import read_table

CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 1024


def quantised(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component as long; NULL if any component is missing or not finite."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(whole, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def best_in_block(query: np.ndarray, postings: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray,
                  own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the query's ``k`` best candidates; ``ids`` ascend, so ties keep the smaller."""
    scores = np.zeros(len(ids), np.int64)
    for term in np.flatnonzero(query[:len(postings)]):
        rows, weights = postings[term]
        scores[rows] += query[term] * weights
    others = np.flatnonzero(ids != own_id)
    found = scores[others]
    if len(found) > k:
        least = np.partition(found, len(found) - k)[len(found) - k]
        above, equal = np.flatnonzero(found > least), np.flatnonzero(found == least)
        others = others[np.concatenate((above, equal[:k - len(above)]))]
    return ids[others], scores[others]


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of one length, shorter vectors filled with zeros."""
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def top_k(candidates: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int = 10) -> DataFrame:
    """Each query's ``k`` candidates of largest inner product, ties to the smaller id.

    Both tables hold a long id and an array of whole numbers. Returns ``query_id``, ``rank``
    (from 1), the candidate's id as ``vec_id`` and ``score``. A candidate with the query's own
    id never counts; fewer candidates than ``k`` give fewer rows. Rows with a NULL id or vector
    take no part, repeated rows count once, a shorter vector counts as filled up with zeros,
    and an empty table gives an empty result. Other columns are ignored.
    """
    def rows(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
                .where("id is not null and vector is not null").dropDuplicates(["id"]))

    def blocked(df: DataFrame, size: int) -> tuple[DataFrame, int]:
        count = max(1, -(-df.count() // size))
        return df.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")), count

    held, n_blocks = blocked(rows(candidates), CANDIDATE_BLOCK)
    asked, n_query_blocks = blocked(rows(queries), QUERY_BLOCK)
    sides = (held.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1))))
             .select("id", "vector", "block", "query_block", F.lit(False).alias("is_query"))
             .unionByName(asked.withColumnRenamed("block", "query_block")
                          .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
                          .withColumn("is_query", F.lit(True))))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        held_rows = block[~block["is_query"]].sort_values("id")
        asked_rows = block[block["is_query"]]
        ids = held_rows["id"].to_numpy()
        postings = [(rows := np.flatnonzero(column), column[rows]) for column in _matrix(held_rows["vector"]).T]
        out = []
        for own, query in zip(asked_rows["id"], _matrix(asked_rows["vector"]), strict=True):
            best, scores = best_in_block(query, postings, ids, own, k)
            out.append(pd.DataFrame({"query_id": own, "vec_id": best, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    found = sides.groupBy("query_block", "block").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest vectors of every vector whose id is divisible by 100, on a 1/1024 grid."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("grid"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), "vec_id", "grid", 10)
