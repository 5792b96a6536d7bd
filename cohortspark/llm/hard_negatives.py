"""Hard negatives for contrastive training: vectors of another label that score nearly as high as an anchor's positives.

Both searches cut a length bucket down by its sorted coordinate lists before they multiply anything.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortspark.llm.vectors import matrix
from cohortspark.session import materialize

CELL_ROWS, ANCHOR_ROWS, GROUPS, FOCUS = 8192, 4096, 16, 4
#: Below this squared length, products of whole numbers stay exact as doubles.
EXACT = 2.0**52
CELL = ["size", "group", "bucket", "cell", "block"]


class SortedCoordinates:
    """The vectors of one cell, with a sorted list of the values of every coordinate, scaled to length 1."""

    def __init__(self, x: np.ndarray):
        self.x = x
        lengths = np.sqrt((x.astype(float)**2).sum(axis=1))
        self.longest = lengths.max()
        self.unit = x / np.maximum(lengths, np.finfo(float).tiny)[:, None]
        self.order: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray:
        """The places of all vectors whose product with the query can reach ``least``, and maybe of a few others.

        Such a vector lies within some angle of the query.  So in each coordinate its value lies in a known range,
        which is narrowest where the query's own value is largest.  The ranges of these focus coordinates are intersected.
        """
        length = float(np.sqrt((query.astype(float)**2).sum()))
        if least <= 0:
            return np.arange(len(self.x))
        cosine = least / max(length * self.longest, np.finfo(float).tiny) - 1e-9
        if cosine > 1:
            return np.empty(0, np.int64)
        unit, angle = query / length, np.arccos(cosine)
        inside = np.zeros(len(self.x), np.int8)
        focus = np.argsort(-np.abs(unit))[:FOCUS]
        for f in focus:
            if f not in self.order:
                order = np.argsort(self.unit[:, f])
                self.order[f] = order, self.unit[order, f]
            order, values = self.order[f]
            own = np.arccos(np.clip(unit[f], -1, 1))
            low, high = np.cos(min(np.pi, own + angle)) - 1e-9, np.cos(max(0, own - angle)) + 1e-9
            inside[order[np.searchsorted(values, low):np.searchsorted(values, high, "right")]] += 1
        return np.flatnonzero(inside == len(focus))


def _top(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The k highest scores' places, ties by smaller id."""
    if len(places) > k:
        worst = np.partition(scores, len(scores) - k)[len(scores) - k]
        places, scores = places[scores >= worst], scores[scores >= worst]
    return places[np.lexsort((ids[places], -scores))[:k]]


def _prepared(vectors: DataFrame, scale: int) -> DataFrame:
    x = F.col("embedding").cast("array<double>")
    finite = ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(x.alias("x"), F.col("label").cast("string").alias("label")).alias("v"))
    kept = kept.groupBy("vec_id").agg(F.min("v").alias("v")).select(
        "vec_id", "v.label", F.transform("v.x", lambda c: F.floor(c * scale).cast("double")).alias("x"))
    square = F.aggregate("x", F.lit(0.0), lambda a, c: a + c * c)
    return kept.select("*", F.size("x").alias("size"), F.sqrt(square).alias("length"),
                       F.pmod(F.xxhash64("label"), F.lit(GROUPS)).alias("group"),
                       F.when(square > 0, F.floor(F.log2(square) * 2)).otherwise(-1).alias("bucket"))


class _Search:
    """Anchors against all vectors, which lie in cells of one label group, one class of lengths and bounded size."""

    def __init__(self, vectors: DataFrame, exact: type):
        self.vectors, self.exact = vectors, exact
        #: One row per size, label group and class of lengths: four classes to each doubling, whatever the number of vectors.
        self.buckets = materialize(vectors.sparkSession, vectors.groupBy("size", "group", "bucket").agg(
            F.ceil(F.count("*") / CELL_ROWS).alias("cells"), F.max("length").alias("longest")), "buckets")

    def run(self, asked: DataFrame, function, schema: str) -> DataFrame:
        """Apply ``function`` to every block of anchors and every cell that ``asked`` (with size, group, bucket and cell) names."""
        blocks = asked.groupBy(*CELL[:4]).agg(F.ceil(F.count("*") / ANCHOR_ROWS).alias("blocks"))
        asked = asked.join(blocks, CELL[:4]).withColumn("block", F.pmod(F.xxhash64("anchor_id", F.lit(1)), "blocks")).drop("blocks")
        asked = asked.select([F.col(c).alias(c) for c in asked.columns])  # columns of their own, since both sides come from one table
        placed = self.vectors.join(self.buckets, ["size", "group", "bucket"]).withColumn("cell", F.pmod(F.xxhash64("vec_id"), "cells"))
        placed = placed.join(blocks, CELL[:4]).select("vec_id", "x", "label", *CELL[:4], F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"))
        return asked.groupBy(*CELL).cogroup(placed.groupBy(*CELL)).applyInArrow(function, schema)


def _positives(search: _Search, anchors: DataFrame, k: int) -> DataFrame:
    """Each anchor's k best vectors of its own label: ``anchor_id, positive_id, positive_score``."""
    exact = search.exact

    def best(a: pa.Table, b: pa.Table) -> pa.Table:
        out = []
        if len(a) and len(b):
            labels, ids, x = np.array(b["label"].to_pylist(), object), b["vec_id"].to_numpy(), matrix(b["x"], exact)
            cells = {label: (np.flatnonzero(labels == label)) for label in set(a["label"].to_pylist())}
            lists = {label: SortedCoordinates(x[at]) for label, at in cells.items() if len(at)}
            for anchor, label, q in zip(a["anchor_id"].to_pylist(), a["label"].to_pylist(), matrix(a["x"], exact)):
                if label not in lists:
                    continue
                own, known = ids[cells[label]], lists[label]
                first = np.flatnonzero(own[:20 * k] != anchor)  # any k others bound the k-th best from below
                seed = np.sort(known.x[first] @ q)[::-1]
                near = known.candidates(q, float(seed[k - 1]) if len(seed) >= k else -np.inf)
                near = near[own[near] != anchor]
                scores = known.x[near] @ q
                for j in _top(np.arange(len(near)), scores, own[near], k):
                    out.append((anchor, int(own[near[j]]), int(scores[j])))
        return _rows(out, ["anchor_id", "positive_id", "positive_score"])

    buckets = search.buckets.select("size", "group", "bucket", F.explode(F.expr("sequence(0, cells - 1)")).alias("cell"))
    asked = anchors.drop("bucket", "length").join(buckets, ["size", "group"])
    found = search.run(asked, best, "anchor_id long, positive_id long, positive_score long")
    order = W.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def _rows(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * len(names))], names)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, scale: int = 256,
                   percent: int = 80) -> DataFrame:
    """Each anchor's hard negatives: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are ignored; ``is_anchor`` is a condition on
    ``vec_id``.  Components become ``floor(scale * x)``, and a score is the whole-number inner product with the anchor.  An
    anchor's positives are its best other vectors of the same label.  For each, the negatives are the best vectors of
    other labels that score at least ``percent`` / 100 of the positive and no more than it.  Ties go to the smaller id.

    Rows without id, label or vector and those with null or non-finite components take no part; vectors of zeros do.  Of repeated
    ids, the smallest vector counts.  Vectors of different sizes are never compared.  An anchor without positives, or a
    positive without such negatives (always if it scores below 0), has no rows.

    An anchor is sent only to the cells whose longest vector can reach its least useful score.
    """
    spark = vectors.sparkSession
    kept = materialize(spark, _prepared(vectors, scale), "vectors")
    longest = kept.agg(F.max("length")).first()[0] or 0
    exact = np.float64 if longest**2 < EXACT else np.int64
    search = _Search(kept, exact)
    anchors = kept.where(is_anchor).withColumnRenamed("vec_id", "anchor_id")
    found = materialize(spark, _positives(search, anchors, positives), "positives")
    wanted = found.where("positive_score >= 0").groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("positive_score", "positive_id"))).alias("wanted"))

    def best(a: pa.Table, b: pa.Table) -> pa.Table:
        out = []
        if len(a) and len(b):
            labels, ids, known = np.array(b["label"].to_pylist(), object), b["vec_id"].to_numpy(), SortedCoordinates(matrix(b["x"], exact))
            for anchor, label, pairs, q in zip(*(a[c].to_pylist() for c in ("anchor_id", "label", "wanted")), matrix(a["x"], exact)):
                near = known.candidates(q, pairs[0]["positive_score"] * percent / 100)
                near = near[labels[near] != label]
                scores = known.x[near] @ q
                for pair in pairs:
                    top = pair["positive_score"]
                    fit = np.flatnonzero((100 * scores >= percent * top) & (scores <= top))
                    out += [(anchor, pair["positive_id"], int(ids[near[j]]), top, int(scores[j])) for j in _top(fit, scores[fit], ids[near], negatives)]
        return _rows(out, names)

    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]
    asked = anchors.join(wanted, "anchor_id").withColumn("group", F.explode(F.expr(f"sequence(0L, {GROUPS - 1}L)")))
    reach = F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("wanted")[0]["positive_score"] * (percent / 100)
    asked = asked.drop("bucket").join(search.buckets, ["size", "group"]).where(reach).select(
        "anchor_id", "x", "label", "wanted", "size", "group", "bucket", F.explode(F.expr("sequence(0, cells - 1)")).alias("cell"))
    pairs = search.run(asked, best, ", ".join(f"{n} long" for n in names))
    order = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
