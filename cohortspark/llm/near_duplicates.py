"""Near-duplicate documents: one-permutation MinHash with optimal densification, banded buckets and star-shaped
candidate edges that are confirmed on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortspark.llm.components import components
from cohortspark.llm.words import PLACES, mix, shingle_set, word_hashes
from cohortspark.session import materialize

#: 64 bands of 8 bins miss a pair of similarity 0.8 about once in 100,000 and rarely let in one below 0.4.
BIN_BITS, BAND_ROWS = 9, 8
BINS = 1 << BIN_BITS
#: Rounds of comparing a bucket with its centre, and the most texts that a rare shingle may have.
STAR_ROUNDS, SHARED_BY = 2, 16
SKETCH = "id long, n_shingles long, print_1 long, print_2 long, bands array<long>"


@cache
def _tries() -> np.ndarray:
    """``[t, i]``: the bin that the empty bin i asks as its try t."""
    return np.argsort(np.random.default_rng(5).random((BINS, BINS)), axis=0)


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """The band keys of sorted sets of 64-bit shingle hashes, one row each; those of an empty set mean nothing.

    A hash's top bits choose its bin and the smallest hash of a bin is its value.  An empty bin takes the
    value of the first filled one in its own random order, the same for all documents.  That keeps the chance
    that two sets agree in a bin at their similarity, also for sets much smaller than the number of bins.
    """
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bins = (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.append(True, (bins[1:] != bins[:-1]) | (owner[1:] != owner[:-1]))[:len(bins)]
    values, filled = np.zeros((len(sets), BINS), np.uint64), np.zeros((len(sets), BINS), bool)
    values[owner[first], bins[first]] = hashes[first]
    filled[owner[first], bins[first]] = True
    row, empty = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for order in _tries():
        if not len(row):
            break
        lender = order[empty]
        found = filled[row, lender]
        values[row[found], empty[found]] = values[row[found], lender[found]]
        row, empty = row[~found], empty[~found]
    bands = values.reshape(len(sets), -1, BAND_ROWS)
    return mix((bands * PLACES[:BAND_ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64))


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, words in word_hashes(batch.column(1)):
                sets = [shingle_set(words[a:b], size) for a, b in zip(bounds[:-1], bounds[1:])]
                ends = np.cumsum([0, *map(len, sets)])
                prints = []
                for place in PLACES[:2]:
                    sums = np.append(np.uint64(0), np.cumsum(mix(np.concatenate(sets) + place), dtype=np.uint64))
                    prints.append(pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)))
                keys = band_keys(sets).view(np.int64)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * keys.shape[1]), keys.ravel())
                yield pa.record_batch([batch.column(0).slice(first, len(sets)), pa.array(np.diff(ends)), *prints, bands],
                                      ["id", "n_shingles", "print_1", "print_2", "bands"])
    return run


def _linked(size: int, percent: int):
    """Keep the pairs whose full shingle sets are similar enough."""
    def sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, bounds, words in word_hashes(texts):
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield shingle_set(words[a:b], size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(sets(batch.column(2)), sets(batch.column(3))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def _shared_buckets(reps: DataFrame) -> DataFrame:
    """Members of the buckets that hold two texts or more, each with the number of meetings in all its buckets."""
    spark = reps.sparkSession
    member = reps.select("id", "n_shingles", F.explode("bands").alias("key"))
    full = member.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    member = materialize(spark, member.join(full, "key"), "buckets")
    meetings = member.groupBy("id").agg(F.sum("size").alias("meetings"))
    return materialize(spark, member.drop("size").join(meetings, "id"), "buckets")


def _mixed(member: DataFrame, root: DataFrame) -> DataFrame:
    """Members, with their component so far, of the buckets that hold more than one component."""
    live = member.join(root, member.id == root.node, "left").select(
        "key", "id", "n_shingles", "meetings", F.coalesce("component", "id").alias("component"))
    mixed = live.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return materialize(member.sparkSession, live.join(mixed.select("key"), "key"), "buckets")


def _centres(live: DataFrame) -> DataFrame:
    """The member of each bucket with the most meetings, which is most often the original of a group of copies."""
    best = live.groupBy("key").agg(F.max(F.struct("meetings", F.negate("id").alias("minus"), "id", "n_shingles", "component")).alias("c"))
    return best.select("key", "c.id", "c.n_shingles", "c.component")


def _linked_pairs(pairs: DataFrame, texts: DataFrame, root: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirm pairs on the full shingle sets, and join the components of those that are linked."""
    found = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
             .select("a", "b", "text_a", "text_b").mapInArrow(_linked(size, percent), "a long, b long"))
    up = root.toDF("a", "root_a"), root.toDF("b", "root_b")
    links = materialize(pairs.sparkSession, found.join(up[0], "a", "left").join(up[1], "b", "left").select(
        F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")), "links")
    return root if links.isEmpty() else components(links.union(root.toDF("a", "b")))


def _rare_shingles(ids: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The shingles that at most 16 of the texts hold: ``id, shingle, n, place, rare, allowed``.

    ``n`` counts the texts that hold it, ``place`` its rank in its text from the rarest on, and ``rare`` such shingles of the text.
    ``allowed`` is one more than the number of shingles that a text can have apart from one linked with it.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, words in word_hashes(batch.column(1)):
                found = [shingle_set(words[a:b], size) for a, b in zip(bounds[:-1], bounds[1:])]
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found).view(np.int64)))
                yield pa.record_batch([batch.column(0).slice(first, len(found)), lists], ["id", "shingles"])

    spark = texts.sparkSession
    held = materialize(spark, texts.join(ids.select("id"), "id", "left_semi").mapInArrow(sets, "id long, shingles array<long>"), "shingles")
    held = held.select("id", (F.size("shingles") * (100 - percent) / 100 + 1).cast("int").alias("allowed"), F.explode("shingles").alias("shingle"))
    total = ids.agg(F.sum("n_shingles")).first()[0]
    # at most 100,000 shingles can be that common, so they are broadcast, and no key is left that a task couldn't take
    hot = held.groupBy("shingle").count().where(F.col("count") > max(1024, total / 100_000)).select("shingle")
    n, own = F.count("*").over(W.partitionBy("shingle")), W.partitionBy("id")
    rare = held.join(F.broadcast(hot), "shingle", "left_anti").withColumn("n", n).where(F.col("n") <= SHARED_BY)
    return materialize(spark, rare.withColumn("place", F.row_number().over(own.orderBy("n", "shingle"))).withColumn(
        "rare", F.count("*").over(own)), "rare")


def _remaining_pairs(live: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs of different components that may still be linked, without comparing all members of a bucket.

    Linked texts share one of the first ``allowed`` shingles of either, counted from the rarest on.  So the texts of a
    shared rare shingle among these are paired.  Two texts that share none have only common shingles together, as many as the
    one with fewer common ones at most.  That only suffices if both consist of common shingles nearly throughout and their sizes
    fit.  Such texts are paired if some buckets of theirs have the same centre, by classes of fitting sizes, unless both belong
    to the component that most texts of this centre have joined.
    """
    ids = live.select("id", "n_shingles", "component").distinct()
    rare = _rare_shingles(ids, texts, size, percent)
    first = rare.where("place <= allowed and n > 1").select("shingle", "id").join(ids, "id")
    x, y = first.alias("x"), first.alias("y")
    fits = f"100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles)"
    by_rare = x.join(y, "shingle").where("x.id < y.id and x.component != y.component").where(fits).select("x.id", "y.id").toDF("a", "b")

    counted = rare.groupBy("id").agg(F.first("rare").alias("rare"), F.first("allowed").alias("allowed"))
    common = ids.join(counted, "id", "left").where("rare is null or rare < allowed")
    common = common.select("id", "n_shingles", "component", (F.col("n_shingles") - F.coalesce("rare", F.lit(0))).alias("common"))
    hubs = live.select("key", "id").join(_centres(live).select("key", F.col("id").alias("hub")), "key").select("hub", "id").distinct()
    members = hubs.join(common, "id").withColumn("reach", F.expr(f"common * {(100 + percent) / percent} - n_shingles"))
    main = members.groupBy("hub", "component").count().groupBy("hub").agg(F.max(F.struct("count", "component")).alias("m"))
    members = materialize(live.sparkSession, members.join(main.select("hub", F.col("m.component").alias("main")), "hub"), "members")
    # sizes that fit lie in the same class or in neighbouring ones
    own = F.floor(F.log("n_shingles") / float(np.log(100 / percent)) + 1e-9)
    x = members.where("component != main").withColumn("class", F.explode(F.sequence(own - 1, own + 1))).alias("x")
    y = members.withColumn("class", own).alias("y")
    suits = ("x.component != y.component and y.n_shingles <= x.reach + 1e-6 and x.n_shingles <= y.reach + 1e-6 "
             "and (x.id < y.id or y.component = y.main)")
    by_size = x.join(y, ["hub", "class"]).where(suits).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    return by_rare.union(by_size).distinct()


def _joined(member: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Map the linked texts to the smallest id of their component.

    In each of two rounds, the members of a bucket are compared with one centre, unless both already belong to one component,
    and the centre leaves.  So a group of copies takes one star.  The pairs that may be linked in what is left then follow
    from shared rare shingles and from sizes.  No two texts that share a bucket stay apart unless their full sets say so.
    """
    spark = member.sparkSession
    root = spark.createDataFrame([], "node long, component long")
    tried = spark.createDataFrame([], "a long, b long")
    for _ in range(STAR_ROUNDS):
        live = _mixed(member, root)
        if live.isEmpty():
            return root
        centre = _centres(live)
        c, m = centre.alias("c"), live.alias("m")
        pairs = (m.join(c, "key").where("m.component != c.component")
                 .where(f"100 * least(m.n_shingles, c.n_shingles) >= {percent} * greatest(m.n_shingles, c.n_shingles)")
                 .select(F.least("m.id", "c.id").alias("a"), F.greatest("m.id", "c.id").alias("b")).distinct())
        pairs = materialize(spark, pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        tried, root = tried.union(pairs), _linked_pairs(pairs, texts, root, size, percent)
        member = live.join(centre.select("key", "id"), ["key", "id"], "left_anti").drop("component")
    live = _mixed(member, root)
    if live.isEmpty():
        return root
    pairs = _remaining_pairs(live, texts, size, percent).join(tried, ["a", "b"], "left_anti")
    return _linked_pairs(materialize(spark, pairs, "pairs"), texts, root, size, percent)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a similarity of ``percent`` / 100 or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words end at white space, with A-Z
    lower-cased; a text of fewer words is one shingle, and a null or blank text has none and is linked with
    nothing.  Returns one row per input row: ``doc_id, n_shingles, component_id, kept``, where ``component_id``
    is the smallest id that links can reach and ``kept`` marks the document that bears it.  A row without an
    id joins the component of an equal text, if any, and never stands for one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketch = materialize(spark, docs.mapInArrow(_sketches(words), SKETCH), "sketches")
    same = ["n_shingles", "print_1", "print_2"]
    reps = sketch.where("n_shingles > 0 and id is not null").groupBy(*same).agg(
        F.min("id").alias("id"), F.min_by("bands", "id").alias("bands"))
    reps = materialize(spark, reps, "texts")
    member = _shared_buckets(reps)
    texts = docs.join(member.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    root = _joined(member, materialize(spark, texts, "texts"), words, percent)
    of_text = reps.join(root, reps.id == root.node, "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    out = sketch.drop("bands").join(of_text, same, "left")
    out = out.withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")))
    return out.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.expr("id <=> component_id").alias("kept"))
