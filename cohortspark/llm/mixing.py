"""Mixing document sources to target weights, in words, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortspark.llm.schemas import whole_row
from cohortspark.session import materialize

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 64
SHARD_SLOTS = 65_536
DOCS_PER_BUCKET = 2_000
MAX_TASKS = 2_000
#: Primes that multiply a block's place; one that does not divide the number of blocks permutes them.
STRIDES = (33_554_393, 33_554_467)


def word_count() -> Column:
    """The words of ``text``, which end at white space; 0 for a null text."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the words of all sources by weight: ``source, source_size, place, target``, one row per source.

    Sources in code point order, null last, take the weights in turn.  A target stops at ``repeats`` times its
    source's size, and the excess goes to the others by weight until none is above.  In order of size per weight,
    the sources before some point are at their limit and all others share the rest at one level, which
    is the highest that any such point gives.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())).alias("place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") - 1) % len(weights) + 1)
    sources = sources.select("source", "source_size", place).withColumn("weight", weight)
    order = W.orderBy(F.col("source_size") / F.col("weight"), "place")
    full = F.coalesce(F.sum("source_size").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0)) * repeats
    total = F.sum("source_size").over(W.partitionBy())
    level = (total - full) / F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
    target = F.least(F.col("source_size") * repeats, F.col("weight") * F.max("level").over(W.partitionBy()))
    return sources.withColumn("level", level).select("source", "source_size", "place", target.cast("double").alias("target"))


def _packed(sized: DataFrame) -> DataFrame:
    """Lay each source's documents in a line, in hashed order, and cut it into blocks of equal numbers of words.

    Sums run within buckets of limited size, then over the buckets' totals, so a large source spreads over tasks.
    """
    buckets = sized.count() // DOCS_PER_BUCKET + 1
    sized = sized.withColumn("bucket", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(buckets)))
    before = W.partitionBy("place").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    offset = sized.groupBy("place", "bucket").agg(F.sum("size").alias("total")).select(
        "place", "bucket", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    order = W.partitionBy("place", "bucket").orderBy(F.xxhash64("doc_id"), "doc_id", "size")
    start = F.coalesce(F.sum("size").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    rows = sized.select("*", start.alias("start"), F.row_number().over(order).alias("row"))
    return rows.join(offset, ["place", "bucket"]).withColumn("start", F.col("start") + F.col("offset")).drop("offset")


def _drawn_blocks(sources: DataFrame, seed: int) -> DataFrame:
    """The mix as blocks: ``shard, slot, place, block``, with slots from 0 in every output shard.

    Every output shard draws how many of its slots each source fills.  The draws are multinomial given the
    sources' totals, which are fixed in advance so that each source comes to its target.  A shard takes the next
    blocks of a source's permutation, which begins anew (with another shift) after every pass over the blocks,
    and holds the blocks of its sources in hashed order.
    """
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = F.least(MAX_REPEATS * F.col("blocks"), F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).cast("long")
    sources = sources.where("source_size > 0").withColumn("blocks", blocks).withColumn("slots", slots)
    shards = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0] // SHARD_SLOTS + 1
    tasks = min(shards, MAX_TASKS)  # given as a number, since few short rows here become many
    chunk = sources.where("slots > 0").select("place", "blocks", "slots", F.explode(F.expr(f"sequence(0, (slots - 1) div {SHARD_SLOTS})")).alias("chunk"))
    drawn = chunk.repartition(tasks, "place", "chunk").select("place", "blocks", F.explode(F.expr(
        f"sequence(chunk * {SHARD_SLOTS}, least(slots, (chunk + 1) * {SHARD_SLOTS}) - 1)")).alias("n"))
    shard = F.pmod(F.xxhash64("place", "n", F.lit(seed)), F.lit(shards)).alias("shard")
    counts = drawn.groupBy("place", "blocks", shard).agg(F.count("*").alias("count"))
    before = W.partitionBy("place").orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    counts = counts.withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0)))
    taken = counts.repartition(tasks, "shard").select("shard", "place", "blocks", F.explode(F.expr("sequence(first, first + count - 1)")).alias("n"))
    stride = F.when(F.col("blocks") % STRIDES[0] != 0, STRIDES[0]).otherwise(STRIDES[1]) % F.col("blocks")
    shift = F.pmod(F.xxhash64("place", F.expr("n div blocks"), F.lit(seed)), "blocks")
    block = (F.col("n") % F.col("blocks") * stride + shift) % F.col("blocks")
    slot = F.row_number().over(W.partitionBy("shard").orderBy(F.xxhash64("n", "place", F.lit(seed)), "place", "n")) - 1
    return taken.select("shard", slot.alias("slot"), "place", block.alias("block"))


def _parts(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sources' targets, the blocks of the mix, and the part of each block that lies in each document."""
    spark = docs.sparkSession
    sized = materialize(spark, docs.select(F.col("doc_id").cast("long"), "source", word_count().alias("size")), "sizes")
    sources = materialize(spark, source_targets(sized), "targets")
    named = sources.select(F.col("source").alias("name"), "place")
    packed = _packed(sized.join(named, F.col("source").eqNullSafe(F.col("name"))).select("doc_id", "place", "size"))
    part = packed.withColumn("block", F.explode_outer(F.expr(
        f"if(size > 0, sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS}), null)")))
    begin = F.greatest(F.col("start"), F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    return sources, _drawn_blocks(sources, seed), part.withColumn("first_word", begin - F.col("start")).withColumn("n_words", end - begin)


def mix_shards(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix of all sources, dealt over output shards: which words of which documents stand in every slot.

    Returns ``shard, slot, source, block, doc_id, first_word, n_words``.  A slot holds one block of a source, with a
    row for each document that the block touches; ``first_word`` counts from 0 in the document.
    """
    sources, blocks, parts = _parts(docs, seed)
    # Spark takes generated rows for few, and would send them all to the driver to broadcast them.
    rows = blocks.join(parts.hint("merge"), ["place", "block"]).join(sources.select("place", "source"), "place")
    return rows.select("shard", "slot", "source", "block", "doc_id", "first_word", "n_words")


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """How many words of each document a mix of all sources takes, summed over the blocks in its shards.

    ``docs`` has ``doc_id``, ``source`` and ``text``; other columns are ignored.  Returns one row per input row:
    ``doc_id, size, source_size, target, taken, first_shard``.  ``taken`` counts repeats, is at most three times
    ``size``, and is the same in every run.  ``first_shard`` is the lowest shard of `mix_shards` with words of the
    document, null if there is none.  Texts without words have size and ``taken`` 0.
    """
    sources, blocks, parts = _parts(docs, seed)
    uses = blocks.groupBy("place", "block").agg(F.count("*").alias("uses"), F.min("shard").alias("shard"))
    taken = parts.join(uses.hint("merge"), ["place", "block"], "left").groupBy("place", "bucket", "row", "doc_id", "size").agg(
        F.coalesce(F.sum(F.col("n_words") * F.col("uses")), F.lit(0)).alias("taken"), F.min("shard").alias("first_shard"))
    return taken.join(sources, "place").select("doc_id", "size", "source_size", "target", "taken", "first_shard")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as whole documents with the columns of ``docs``, each as often as the mix takes it.

    A fraction of a document becomes one more copy with that probability, decided by a hash of its id, so the
    sources keep their shares.  Documents without words stay once.
    """
    share = F.when(F.col("size") > 0, F.col("taken") / F.col("size")).otherwise(1.0)
    luck = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1_000_003)) / 1_000_003
    copies = mix_sources(docs, seed).withColumnRenamed("doc_id", "id").groupBy("id").agg(F.max(share).alias("share"))
    copies = copies.select("id", (F.floor("share") + (luck < F.col("share") % 1).cast("int")).cast("int").alias("copies"))
    rows = docs.select(whole_row(docs)).join(copies.where("copies > 0").hint("merge"), F.col("row.doc_id").eqNullSafe(F.col("id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
