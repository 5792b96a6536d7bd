"""Exact largest inner products by a pivot-distance index.

One more component makes all vectors equally long, and then the largest inner product is the smallest distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.vectors import best, blocks, heap_table, matrix, offer, tiles, usable
from cohortspark.session import materialize

PIVOTS, PIVOT_SAMPLE, CELL_ROWS, QUERY_ROWS, TILE = 16, 2000, 8192, 8192, 32
#: The bound of a query for which fewer than k products are known.
UNBOUND = -2**63
#: Below this length, products of whole numbers stay exact as doubles.
EXACT = 2.0**52


def spread_pivots(sample: np.ndarray, n: int) -> np.ndarray:
    """Rows of the sample that lie far from each other: each next one is the farthest from those before."""
    chosen = [0]
    gap = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < n and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def search_cell(queries: np.ndarray, own: np.ndarray, bounds: np.ndarray, x: np.ndarray, ids: np.ndarray, distance: np.ndarray,
                length: float, pivot: np.ndarray, k: int) -> list[list]:
    """The k largest products of each query in one cell, whose vectors are sorted by distance from its pivot.

    By the triangle inequality, a vector is at least as far from a query as their distances from the pivot differ.  That
    leaves a ring of vectors whose products can reach the query's bound.  Queries whose rings begin close to each other
    are multiplied with the vectors of all their rings at once.
    """
    heaps: list[list] = [[] for _ in own]
    square = np.array([q @ q for q in queries], float)
    at = np.array([np.sqrt(((q - pivot[:-1])**2).sum() + pivot[-1]**2) for q in queries])
    reach = np.sqrt(np.maximum(square + length - 2 * bounds.astype(float), 0)) * (1 + 1e-9) + 1e-6 * np.sqrt(length + square)
    low, high = np.searchsorted(distance, at - reach), np.searchsorted(distance, at + reach, side="right")
    order = np.argsort(low)
    order = order[low[order] < high[order]]
    for some in (order[tile] for tile in tiles(len(order), TILE)):
        ring = slice(low[some].min(), high[some].max())
        products, least = queries[some] @ x[ring].T, bounds[some]
        if (least == UNBOUND).any() and products.shape[1] > k:  # one of the k + 1 largest may be the query itself
            least = np.maximum(least, np.partition(products, -k - 1, axis=1)[:, -k - 1])
        large = products >= least[:, None]
        for i in np.flatnonzero(large.any(axis=1)):
            near = np.flatnonzero(large[i] & (ids[ring] != own[some[i]]))
            found, others = products[i, near], ids[ring][near]
            for j in np.lexsort((others, -found))[:k]:
                offer(heaps[some[i]], (int(found[j]), -int(others[j]), int(found[j])), k)
    return heaps


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's k largest inner products with other vectors: ``query_id, rank, vec_id, score``.

    Every component x becomes ``floor(scale * x)`` and products are whole numbers.  ``vectors`` has ``vec_id`` and
    ``embedding``; ``is_query`` is a condition on ``vec_id``.  Null or empty vectors and those with null or non-finite
    components take no part; vectors of zeros do.  Vectors of different lengths are never compared.  Ties go to the
    smaller id.  Products must fit into 64 bits.

    Vectors are keyed by the nearest of 16 pivots, which are chosen in a sample of 2,000, and by their distance from it.
    A pivot's vectors are dealt over cells of bounded size, each sorted by distance.  A query first searches one cell
    of its nearest pivot.  What it finds there bounds the search of all other cells.  The queries of a cell form blocks
    of bounded size too, and the cell is sent once to each, so memory doesn't grow with the number of queries.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col("x").cast("array<double>"), lambda c: F.floor(c * scale).cast("double"))
    kept = materialize(spark, usable(vectors, zero=True).select("vec_id", whole.alias("x")).select(
        "vec_id", "x", F.size("x").alias("size"), F.aggregate("x", F.lit(0.0), lambda a, c: a + c * c).alias("square")), "vectors")
    parts = [_of_size(kept.where(F.col("size") == n), is_query, k, length) for n, length in
             kept.groupBy("size").agg(F.max("square")).orderBy("size").collect()]
    found = parts[0] if parts else spark.createDataFrame([], "query_id long, vec_id long, score long")
    for part in parts[1:]:
        found = found.union(part)
    return best(found, k, F.desc("score"))


def _of_size(kept: DataFrame, is_query: Column, k: int, length: float) -> DataFrame:
    spark = kept.sparkSession
    sample = kept.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("x", "square").toArrow()
    pivots = spread_pivots(np.column_stack([matrix(sample["x"]), np.sqrt(np.maximum(length - sample["square"].to_numpy(), 0))]), PIVOTS)
    exact = np.float64 if length < EXACT else np.int64

    def keyed(batches):
        for batch in batches:
            x = matrix(batch.column("x"))
            last = np.sqrt(np.maximum(length - (x**2).sum(axis=1), 0))
            gaps = np.stack([np.sqrt(((x - p[:-1])**2).sum(axis=1) + (last - p[-1])**2) for p in pivots], axis=1)
            flat = np.stack([np.sqrt(((x - p[:-1])**2).sum(axis=1) + p[-1]**2) for p in pivots], axis=1)
            yield pa.record_batch([batch.column("vec_id"), batch.column("x"), pa.array(gaps.argmin(axis=1)), pa.array(gaps.min(axis=1)),
                                   pa.array(flat.argmin(axis=1))], ["vec_id", "x", "pivot", "distance", "nearest"])

    index = materialize(spark, kept.select("vec_id", "x").mapInArrow(
        keyed, "vec_id long, x array<double>, pivot long, distance double, nearest long"), "index")
    counted = index.groupBy("pivot").agg(F.ceil(F.count("*") / CELL_ROWS).alias("cells"), F.count_if(is_query).alias("queries")).collect()
    # one entry a pivot, so it is a constant of the plan and needs no join
    cells = F.create_map(*[F.lit(n).cast("long") for r in counted for n in (r.pivot, r.cells)])
    cell = F.pmod(F.xxhash64("vec_id"), cells[F.col("pivot")]).alias("cell")
    placed = index.select("vec_id", "x", "distance", "pivot", cell)
    nearest = F.when(F.map_contains_key(cells, F.col("nearest")), F.col("nearest")).otherwise(counted[0].pivot)
    queries = index.where(is_query).select("vec_id", "x", nearest.alias("pivot")).select("vec_id", "x", "pivot", cell)

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(a) or not len(b):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        b = b.sort_by("distance")
        x, ids, distance = matrix(b["x"], exact), b["vec_id"].to_numpy(), b["distance"].to_numpy()
        pivot, own, bounds = pivots[b["pivot"][0].as_py()], a["query_id"].to_numpy(), a["bound"].fill_null(UNBOUND).to_numpy().astype(exact)
        heaps = search_cell(matrix(a["query"], exact), own, bounds, x, ids, distance, length, pivot, k)
        table = heap_table(heaps, own, names)
        return table.set_column(2, "score", table["score"].cast(pa.int64()))

    def searched(asked: DataFrame, among: DataFrame) -> DataFrame:
        """Both tables say in ``blocks`` how many blocks the queries of each cell are dealt over."""
        block = ["pivot", "cell", "block"]
        asked = asked.select(F.col("vec_id").alias("query_id"), F.col("x").alias("query"), "bound", "pivot", "cell",
                             F.pmod(F.xxhash64("vec_id", F.lit(1)), "blocks").alias("block"))
        each = among.select("vec_id", "x", "distance", "pivot", "cell", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
        return asked.groupBy(*block).cogroup(each.groupBy(*block)).applyInArrow(search, "query_id long, vec_id long, score long")

    asks = F.broadcast(queries.groupBy("pivot", "cell").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("blocks")))
    first = queries.withColumn("bound", F.lit(None).cast("long"))
    begun = materialize(spark, searched(first.join(asks, ["pivot", "cell"]), placed.join(asks, ["pivot", "cell"])), "found")
    bounds = begun.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("bound"))
    # each query gets its bound before it is repeated for all cells but its first
    rest = queries.join(bounds, queries.vec_id == bounds.query_id, "left").select(
        "vec_id", "x", "bound", F.struct("pivot", "cell").alias("first"), F.explode(cells).alias("pivot", "cells")).select(
        "vec_id", "x", "bound", "first", "pivot", F.explode(F.expr("sequence(0, cells - 1)")).alias("cell")).where(
        F.struct("pivot", "cell") != F.col("first"))
    n_blocks = F.lit(blocks(sum(r.queries for r in counted), QUERY_ROWS)).cast("long")
    return begun.union(searched(rest.withColumn("blocks", n_blocks), placed.withColumn("blocks", n_blocks)))
