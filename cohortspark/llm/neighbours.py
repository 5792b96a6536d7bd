"""Nearest neighbours by a block matrix join: 8-bit tiles bound all distances, survivors are measured exactly."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.vectors import best, blocks, heap_table, matrix, offer, tiles, usable
from cohortspark.session import materialize

QUERY_ROWS, BLOCK_ROWS, TILE = 8192, 8192, 1024


class Quantised:
    """Vectors as 8-bit integers times a scale each, with the length of what rounding left out."""

    def __init__(self, x: np.ndarray):
        self.scale = np.maximum(np.abs(x).max(axis=1), np.finfo(float).tiny) / 127
        whole = np.rint(x / self.scale[:, None]).astype(np.int8)
        self.error = np.linalg.norm(x - whole * self.scale[:, None], axis=1)
        self.values = whole.astype(np.float32 if x.shape[1] <= 1024 else np.float64)  # products of a tile stay exact
        self.norm = np.linalg.norm(whole.astype(float), axis=1) * self.scale

    def bounds(self, other: Quantised, rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest possible distances between two ranges of vectors."""
        product = (self.values[rows] @ other.values[columns].T).astype(float)
        product *= self.scale[rows, None] * other.scale[columns]
        near = np.sqrt(np.maximum(self.norm[rows, None]**2 + other.norm[columns]**2 - 2 * product, 0))
        slack = self.error[rows, None] + other.error[columns] + 1e-7 * (self.norm[rows, None] + other.norm[columns])
        return near - slack, near + slack


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> list[list]:
    """Each query's k nearest of a block, as a heap of ``(-distance, -id, distance)``.

    Tile after tile, a pair survives if its least distance is within both the k-th greatest possible distance
    of the tile and the k-th distance found so far.
    """
    heaps: list[list] = [[] for _ in query_ids]
    q, c = Quantised(queries), Quantised(x)
    for rows in tiles(len(queries), TILE):
        limit = np.full(len(queries[rows]), np.inf)
        for columns in tiles(len(x), TILE):
            least, most = q.bounds(c, rows, columns)
            own = query_ids[rows, None] == ids[columns]
            least[own] = most[own] = np.inf
            if most.shape[1] >= k:
                limit = np.minimum(limit, np.partition(most, k - 1, axis=1)[:, k - 1])
            for i in np.flatnonzero((least <= limit[:, None]).any(axis=1)):
                near = np.flatnonzero((least[i] <= limit[i]) & ~own[i]) + columns.start
                distance = np.sqrt(((x[near] - queries[rows.start + i])**2).sum(axis=1))
                heap = heaps[rows.start + i]
                for j in np.lexsort((ids[near], distance))[:k]:
                    offer(heap, (-float(distance[j]), -int(ids[near[j]]), float(distance[j])), k)
                if len(heap) == k:
                    limit[i] = min(limit[i], -heap[0][0])
    return heaps


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """Each query's k nearest other vectors by Euclidean distance: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on ``vec_id``.  Null, empty and zero vectors and
    those with null or non-finite components take no part, and vectors of different lengths are never compared.  Ties
    go to the smaller id.  Results are exact: the 8-bit products only rule pairs out.

    Queries and vectors form blocks of a few thousand, and each task compares one block of either kind.  So memory is
    bounded, every vector is sent once per block of queries, and no group of equal vectors meets in one task.
    """
    spark = vectors.sparkSession
    kept = materialize(spark, usable(vectors, zero=False).withColumn("size", F.size("x")), "vectors")
    queries = kept.where(is_query)
    n_queries, n_blocks = blocks(queries.count(), QUERY_ROWS), blocks(kept.count(), BLOCK_ROWS)
    key, other = F.pmod(F.xxhash64("vec_id"), F.lit(n_queries)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_blocks))
    left = queries.select("vec_id", "x", "size", key.alias("q"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("c"))
    right = kept.select("vec_id", "x", "size", other.cast("int").alias("c"), F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))).alias("q"))
    names = ["query_id", "vec_id", "score"]

    def join(a: pa.Table, b: pa.Table) -> pa.Table:
        if not len(a) or not len(b):
            return heap_table([], np.empty(0), names)
        ids = a["vec_id"].to_numpy()
        return heap_table(search_block(ids, matrix(a["x"]), b["vec_id"].to_numpy(), matrix(b["x"]), k), ids, names)

    cell = ["size", "q", "c"]
    right = right.withColumn("q", F.col("q").cast("long"))
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(join, "query_id long, vec_id long, score double")
    return best(found, k, F.col("score"))
