"""Vectors of Arrow columns as NumPy matrices, and the best few of many scored candidates."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def usable(vectors: DataFrame, zero: bool) -> DataFrame:
    """``vec_id, x`` of the vectors with finite components only; ``zero`` keeps vectors of zeros.

    An id names one vector: of repeated ids, the smallest vector counts.
    """
    x = F.col("embedding").cast("array<double>")
    finite = ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    if not zero:
        kept = kept.where(F.exists(x, lambda c: c != 0))
    return kept.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("x"))


def matrix(column: pa.ChunkedArray | pa.Array, kind: type = np.float64) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def heap_table(heaps: list[list], queries: np.ndarray, names: list[str]) -> pa.Table:
    """The entries ``(-rank value, -vec_id, score)`` of each query's heap as rows."""
    rows = [(int(q), -entry[1], entry[2]) for q, heap in zip(queries, heaps) for entry in heap]
    ids, others, scores = zip(*rows) if rows else ((), (), ())
    kind = pa.int64() if heaps and any(isinstance(s, int) for s in scores[:1]) else pa.float64()
    return pa.table([pa.array(ids, pa.int64()), pa.array(others, pa.int64()), pa.array(scores, kind)], names)


def offer(heap: list, entry: tuple, k: int) -> None:
    """Keep the k largest entries."""
    if len(heap) < k:
        heapq.heappush(heap, entry)
    elif entry > heap[0]:
        heapq.heapreplace(heap, entry)


def best(found: DataFrame, k: int, score: F.Column) -> DataFrame:
    """Rank each query's candidates by ``score``, then by id, and keep k; tasks cut down to k before they shuffle."""
    order = W.partitionBy("query_id").orderBy(score, "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def blocks(n: int, rows: int) -> int:
    return max(1, -(-n // rows))


def tiles(n: int, rows: int) -> Iterator[slice]:
    return (slice(i, i + rows) for i in range(0, n, rows))
