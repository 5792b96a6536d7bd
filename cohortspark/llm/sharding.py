"""Sharding documents into near equal numbers of bytes by a histogram sort, with DataFrame operations only."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortspark.session import materialize

ROW_BYTES = 16
PIECE_BYTES = 64 << 20
#: A path's first part is the hash of the text, as sixteen hexadecimal digits.
PART = 16


def document_bytes() -> Column:
    """The UTF-8 bytes of ``text`` (none for a null text) and a fixed share for the rest of the row."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")


def _digits(number: Column) -> Column:
    return F.lpad(F.hex(number), PART, "0")


def splitters(rows: DataFrame, shards: int, tolerance: float) -> list[str]:
    """The ``shards - 1`` places in the order of ``path`` that cut the rows into ranges of near equal ``size``.

    Each pass counts the exact sizes below 256 probes inside every range that still holds a wanted place.  A place
    is settled once a probe lies within ``tolerance`` of a shard's size, or when a single row is left around it, and
    otherwise the next probes refine the range that holds it.  The driver sees 256 sums per open range, whatever the table's size.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / shards
    ranges = {"": (0, [total * i / shards for i in range(1, shards)])} if total and shards > 1 else {}
    cuts = [] if total else [""] * (shards - 1)
    while ranges:
        around = F.get(F.filter(F.array(*map(F.lit, ranges)), lambda p: F.startswith(F.col("path"), p)), F.lit(0))
        probes = rows.withColumn("range", around).where("range is not null").groupBy(
            "range", F.expr("substring(path, 1, length(range) + 2)").alias("probe")).agg(
            F.sum("size").alias("size"), F.count("*").alias("rows"), F.min("text_key").alias("low"), F.max("text_key").alias("high"))
        counted: dict[str, list] = {p: [] for p in ranges}
        for row in probes.orderBy("probe").collect():
            counted[row["range"]].append(row)
        finer = {}
        for prefix, (below, wanted) in ranges.items():
            ends = list(accumulate((r["size"] for r in counted[prefix]), initial=below))
            for row, start, end in zip(counted[prefix], ends, ends[1:]):
                for place in (w for w in wanted if start <= w < end):
                    if min(place - start, end - place) <= slack or row["rows"] == 1 or len(row["probe"]) == 3 * PART:
                        # "~" sorts after all digits, so this place lies behind every path of the probe
                        cuts.append(row["probe"] if place - start <= end - place else row["probe"] + "~")
                    else:
                        one_text = row["low"] == row["high"] and len(row["probe"]) < PART
                        inner = f"{row['low'] % 2**64:016X}" if one_text else row["probe"]
                        finer.setdefault(inner, (start, []))[1].append(place)
        ranges = finer
    return sorted(cuts)


def shard_documents(docs: DataFrame, shards: int, tolerance: float = 0.01) -> DataFrame:
    """Add ``size, shard, slot`` to every document, so that all shards hold nearly the same number of bytes.

    ``docs`` has ``doc_id`` and ``text``; all other columns pass through, but for columns of the three new names, which are replaced.
    Documents are ordered by the hash of their text, so a shard is a random draw and equal texts stay in one shard
    unless that would break the balance; a group of copies larger than a shard is spread over several.  Each border
    misses its place by ``tolerance`` of a shard or by half a document.  ``slot`` counts a shard's rows from 0 without
    gaps.  Null texts count as empty, repeated rows are rows of their own, and rows may lack an id.  With few or very
    long documents some shards can stay empty.

    The texts move once.  Shards are numbered in pieces of about 64 MB, so no task handles a whole shard.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    inner = F.struct(F.xxhash64("text").alias("text_key"), F.xxhash64("doc_id").alias("id_key"),
                     F.monotonically_increasing_id().alias("row"), document_bytes().alias("size"))
    rows = materialize(spark, docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("doc"), inner.alias("k")), "rows")
    path = F.concat(*(_digits(F.col(f"k.{c}")) for c in ("text_key", "id_key", "row"))).alias("path")
    cuts = splitters(rows.select(path, "k.size", "k.text_key"), shards, tolerance)
    total = rows.agg(F.sum("k.size")).first()[0] or 0
    pieces = total // shards // PIECE_BYTES + 1
    placed = rows.select("doc", "k", path).select(
        "doc", "k", F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<string>"), lambda c: c <= F.col("path"))).alias("shard"),
        F.pmod(F.xxhash64("k.id_key", "k.row"), F.lit(pieces)).alias("piece"))
    before = W.partitionBy("shard").orderBy("piece").rowsBetween(W.unboundedPreceding, -1)
    first = placed.groupBy("shard", "piece").agg(F.count("*").alias("n")).select(
        "shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    order = W.partitionBy("shard", "piece").orderBy("k.id_key", "k.row")
    numbered = placed.withColumn("n", F.row_number().over(order)).join(first, ["shard", "piece"])
    return numbered.select("doc.*", "k.size", "shard", (F.col("first") + F.col("n") - 1).alias("slot"))
