"""Exact top-k inner products by reading sorted lists without random access.

Each component of the vectors is a list sorted by value. Queries read all
lists from their better end, a run of entries at a time, and keep for every
vector the sum of what was read of it and a bound on what was not. A query
stops when no vector outside a small remainder can reach its k-th best score;
only then are the remainder's scores completed. The bounds of many queries are
computed together, as one matrix product each.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbusql.sources.tables import read_table

#: Vectors and queries of one task. A task holds one block of each, whatever their number.
BLOCK_VECTORS, BLOCK_QUERIES = 16384, 1024
#: Queries whose bounds are computed together.
TOGETHER = 256
#: Shares of the lists read before each look at the bounds.
DEPTHS = (0.125, 0.25, 0.375, 0.5, 0.625, 0.75)
RESULT = "query_id long, vec_id long, score long"


class SortedLists:
    """The components of a block of vectors, each sorted by value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        rising = np.argsort(vectors, axis=0, kind="stable")
        self.place = np.empty_like(rising)
        np.put_along_axis(self.place, rising, np.arange(len(ids))[:, None], 0)
        self.values = np.take_along_axis(vectors, rising, 0).astype(np.float32)

    def _bounds(self, read: int) -> tuple[np.ndarray, np.ndarray]:
        """Components as far as known after ``read`` entries from either end of each list, at worst and at best.

        Positive weights read a list from its largest value and negative ones
        from its smallest, so every component stands there twice. What a list
        still holds is no better than its next entry and no worse than its last.
        """
        n, exact = len(self.ids), self.vectors.astype(np.float32)
        seen = np.hstack([self.place >= n - read, self.place < read])
        exact = np.hstack([exact, exact])
        last, following = np.hstack([self.values[0], self.values[-1]]), np.hstack([self.values[n - 1 - read], self.values[read]])
        return np.where(seen, exact, last), np.where(seen, exact, following)

    def top(self, queries: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and scores of the ``k`` best vectors of another id than its own; ties to the smaller id."""
        n = len(self.ids)
        alive = self.ids[None, :] != own[:, None]
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(np.float32)
        slack = 1e-5 * (np.abs(queries) @ np.abs(self.vectors).max(axis=0)).astype(np.float32)[:, None] + 1e-6
        open_ = np.arange(len(queries))
        for depth in DEPTHS if n > 4 * k else ():
            worst, best = self._bounds(int(n * depth))
            lower = np.where(alive[open_], weights[open_] @ worst.T - slack[open_], -np.inf)
            reached = np.partition(lower, n - k, axis=1)[:, n - k, None]
            alive[open_] &= weights[open_] @ best.T + slack[open_] >= reached
            open_ = open_[alive[open_].sum(axis=1) > max(4 * k, n // 16)]
            if not len(open_):
                break
        found = []
        for query, left in zip(queries, alive, strict=True):
            left = np.flatnonzero(left)
            scores = self.vectors[left] @ query
            first = np.lexsort((self.ids[left], -scores))[:k]
            found.append((self.ids[left][first], scores[first]))
        return found


def _matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    out = np.zeros((len(vectors), dims), np.int64)
    for row, v in zip(out, vectors, strict=True):
        row[: len(v)] = v
    return out


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id, rank, vec_id, score``.

    Both frames have ``vec_id`` and an ``array<long>`` ``vector``; a query is
    not compared with the vector of its own id. Ties go to the smaller id, and
    rows that repeat an id each take a rank of their own.
    Rows with a null id, vector or component take no part, and components that
    the shorter of two vectors lacks count as 0. Blocks of vectors meet blocks
    of queries, so memory is bounded and no side is broadcast.
    """
    sound = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(F.exists("vector", lambda x: x.isNull()), F.lit(False))
    vectors, queries = (x.filter(sound).select(F.col("vec_id").cast("long"), "vector") for x in (vectors, queries))
    n_rows, n_queries = math.ceil(vectors.count() / BLOCK_VECTORS) or 1, math.ceil(queries.count() / BLOCK_QUERIES) or 1
    block = lambda n, seed: F.pmod(F.xxhash64("vec_id", "vector", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("a", block(n_rows, 1)).withColumn("b", every(n_queries))
    right = queries.withColumn("b", block(n_queries, 2)).withColumn("a", every(n_rows))

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        dims = max(1, rows["vector"].map(len).max(), asked["vector"].map(len).max())
        lists, found = SortedLists(rows["vec_id"].to_numpy(), _matrix(rows["vector"], dims)), []
        queries, own = _matrix(asked["vector"], dims), asked["vec_id"].to_numpy()
        for at in range(0, len(own), TOGETHER):
            for query, (ids, scores) in zip(own[at:], lists.top(queries[at : at + TOGETHER], own[at : at + TOGETHER], k), strict=False):
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores}))
        return pd.concat(found)

    found = left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInPandas(search, RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """Components scaled by 1024 and rounded down; vectors with a missing or infinite one are left out."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.filter(F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")).cast("long")).alias("vector")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches, among all other vectors, of every vector whose id is divisible by 100."""
    vectors = whole_vectors(read_table(spark, root, "embeddings"))
    return top_scores(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
