"""Repair of damaged conversations: the cheapest edits that restore a legal order of roles, and a report of every fault."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortspark.llm import audit_paths as paths
from cohortspark.operators.running import running_totals
from cohortspark.session import materialize

PART_TURNS = 1024
#: A conversation's key, which is never null: whether it has an id, and the id.
KEY = ["known", "id"]
KEY_SCHEMA = "known boolean, id long"
NOT_BLANK = r"[^\x20\x09-\x0D]"


def faulty_turns(turns: DataFrame) -> DataFrame:
    """Number every conversation's turns from 0 and name each one's first fault.

    A turn is ``blank`` without other characters than white space, a ``duplicate`` if its role and text were seen before in the
    conversation, and ``truncated`` if its last such character ends no sentence.
    """
    spark = turns.sparkSession
    rows = turns.select(F.col("conv_id").isNotNull().alias("known"), F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("id"),
                        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"), F.monotonically_increasing_id().alias("row"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("row")]
    rows = materialize(spark, running_totals(rows, KEY, order, {"n": F.lit(1)}).withColumn("n", F.col("n") - 1), "turns")
    seen = rows.groupBy(*KEY, "role", F.md5("text").alias("print")).agg(F.min("n").alias("n")).select(*KEY, "n", F.lit(True).alias("first"))
    end = F.regexp_extract("text", rf"({NOT_BLANK})[\x20\x09-\x0D]*\z", 1)
    fault = (F.when(end == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated").otherwise(""))
    narrow = rows.select(*KEY, "n", "turn", F.substring("role", 1, 1).alias("initial"), "text").join(seen, [*KEY, "n"], "left")
    return rows.select(*KEY, "n", "role", "text").join(
        materialize(spark, narrow.select(*KEY, "n", "turn", "initial", fault.alias("fault")), "faults"), [*KEY, "n"])


def _doubled(parts: DataFrame, value: str, step: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Fold each part's value with those of all parts behind it (step 1) or before it (-1).

    Every round doubles the reach, so a conversation of n parts takes about log2(n) joins, and no task sees all of it.
    """
    reach, most = 1, (parts.agg(F.max("part")).first()[0] or 0) + 1
    while reach < most:
        far = parts.select(*KEY, (F.col("part") - step * reach).alias("part"), F.col(value).alias("far"))
        both = parts.join(far, [*KEY, "part"], "left")
        folded = F.when(F.col("far").isNull(), F.col(value)).otherwise(combine(F.col(value), F.col("far")))
        parts = materialize(parts.sparkSession, both.withColumn(value, folded).drop("far"), "parts")
        reach *= 2
    return parts


def _one_after_other(near: Column, far: Column) -> Column:
    """The least costs of crossing two stretches, from those of either."""
    return F.array(*(F.least(*(near[4 * s + m] + far[4 * m + t] for m in range(4))) for s in range(4) for t in range(4)))


def _crossed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = np.empty((len(batch), 16), np.int64)
        for rows, codes, first in paths.slices([np.array(c) for c in batch.column("codes").to_pylist()]):
            out[rows] = paths.crossing_costs(codes)[np.arange(len(rows)), first].reshape(len(rows), 16)
        yield pa.record_batch([*batch.columns[:3], pa.array(list(out), pa.list_(pa.int64()))], [*KEY, "part", "costs"])


def _audited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least of the cheapest edits from every state in which a part may begin."""
    for batch in batches:
        after = np.array(batch.column("after").to_pylist(), np.int64).reshape(-1, 4)
        ends, audits, costs = np.empty((len(batch), 4), np.int64), [None] * len(batch), np.empty(len(batch), np.int64)
        for rows, codes, first in paths.slices([np.array(c) for c in batch.column("codes").to_pylist()]):
            togo = paths.costs_to_end(codes, after[rows])
            letters, ends[rows] = paths.least_paths(codes, first, togo)
            costs[rows] = togo[np.arange(len(rows)), first, paths.START]
            for r, four in zip(rows, letters):
                audits[r] = [line.tobytes().rstrip(b"\0").decode() for line in four]
        yield pa.record_batch([*batch.columns[:4], pa.array(costs), pa.array(list(ends), pa.list_(pa.int64())),
                               pa.array(audits, pa.list_(pa.string()))], [*KEY, "part", "codes", "cost", "ends", "audits"])


def _written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired conversation: the turn it keeps or stands before, and a new role if it has one."""
    for batch in batches:
        out = []
        for known, conv, start, codes, state, audit in zip(*(c.to_pylist() for c in batch.columns)):
            at = 0
            for place, letter in enumerate(audit):
                role = None
                if letter in "IR":
                    state = int(paths.WRITTEN[state])
                    role = "user" if state == paths.USER else "assistant"
                elif letter == "K":
                    state = codes[at] // 4 + 1
                if letter != "D":
                    out.append((known, conv, start + at, place, letter == "I", role))
                at += letter != "I"
        columns = zip(*out) if out else [()] * 6
        kinds = [pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.string()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], [*KEY, "n", "place", "inserted", "new_role"])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The edits of every part of a conversation: ``known, id, part, codes, illegal, cost, state, audit``.

    ``turns`` comes from ``faulty_turns``.  A conversation is cut into parts of 1,024 turns.  The least costs of crossing each
    part are folded from the end, which gives the cost behind every part; each part then finds its own least paths, and
    their ends, folded from the start, tell in which state every part begins.
    """
    spark = turns.sparkSession
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, paths.INITIALS)), F.col("initial")), F.lit(0))
    initial = F.when(initial == 0, len(paths.INITIALS)).otherwise(initial - 1)
    fault = F.array_position(F.array(*map(F.lit, paths.FAULTS)), F.col("fault")) - 1
    part = F.floor(F.col("n") / PART_TURNS)
    # the last turn of a part also goes to the next one, where its role is the neighbour of the first
    rows = turns.select(*KEY, "n", (initial * 4 + fault).cast("int").alias("code"), F.explode(F.array_distinct(F.array(
        part, F.floor((F.col("n") + 1) / PART_TURNS)))).alias("part"))
    parts = rows.groupBy(*KEY, "part").agg(F.sort_array(F.collect_list(F.struct("n", "code"))).alias("rows"),
                                           F.max(F.col("n") >= F.col("part") * PART_TURNS).alias("real")).where("real")
    initials = F.transform("rows.code", lambda c: F.get(F.array(*map(F.lit, [*paths.INITIALS, " "])), F.floor(c / 4).cast("int")))
    pairs = F.zip_with(F.slice(initials, 1, F.size("rows") - 1), F.slice(initials, 2, F.size("rows")), lambda a, b: F.concat(a, b))
    illegal = F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long")
    own = F.when(F.col("part") > 0, F.slice("rows.code", 2, F.size("rows"))).otherwise(F.col("rows.code"))
    parts = materialize(spark, parts.select(*KEY, "part", own.alias("codes"), illegal.alias("illegal")), "parts")

    end = F.array(*map(F.lit, paths.END)).cast("array<long>")
    long = parts.where("part > 0").select(*KEY).distinct()
    crossed = parts.join(long, KEY).select(*KEY, "part", "codes").mapInArrow(_crossed, f"{KEY_SCHEMA}, part long, costs array<long>")
    crossed = _doubled(materialize(spark, crossed, "parts"), "costs", 1, _one_after_other)
    behind = crossed.where("part > 0").select(*KEY, (F.col("part") - 1).alias("part"), F.array(*(
        F.least(*(F.col("costs")[4 * s + t] + paths.END[t] for t in range(4))) for s in range(4))).alias("after"))
    audits = parts.join(behind, [*KEY, "part"], "left").select(*KEY, "part", "codes", F.coalesce("after", end).alias("after")).mapInArrow(
        _audited, f"{KEY_SCHEMA}, part long, codes array<int>, cost long, ends array<long>, audits array<string>")
    audits = materialize(spark, audits, "audits")
    ends = _doubled(materialize(spark, audits.join(long, KEY).select(*KEY, "part", "ends"), "parts"), "ends", -1,
                    lambda near, far: F.transform(far, lambda s: F.get(near, s.cast("int"))))
    begins = ends.select(*KEY, (F.col("part") + 1).alias("part"), F.col("ends")[0].alias("state"))
    is_last = audits.groupBy(*KEY).agg(F.max("part").alias("part")).withColumn("last", F.lit(True))
    state = F.coalesce("state", F.lit(paths.START)).cast("int")
    tail = F.when(F.col("last"), F.get(F.array(*map(F.lit, paths.TAILS)), F.get("ends", state).cast("int"))).otherwise("")
    return (audits.join(begins, [*KEY, "part"], "left").join(is_last, [*KEY, "part"], "left")
            .join(parts.select(*KEY, "part", "illegal"), [*KEY, "part"])
            .select(*KEY, "part", "codes", "illegal", F.when(F.col("part") == 0, F.col("cost")).alias("cost"), state.alias("state"),
                    F.concat(F.get("audits", state), tail).alias("audit")))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: ``known, id, n, place, role, text``, in order of ``n`` and ``place``."""
    edits = plans.select(*KEY, F.col("part") * PART_TURNS, "codes", "state", "audit").mapInArrow(
        _written, f"{KEY_SCHEMA}, n long, place int, inserted boolean, new_role string")
    text = F.when(F.col("inserted"), "").otherwise(F.col("text"))
    return edits.join(turns.select(*KEY, "n", "role", "text"), [*KEY, "n"], "left").select(
        *KEY, "n", "place", F.coalesce("new_role", "role").alias("role"), text.alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each conversation's ``role:text`` lines, read in order, so that memory doesn't grow with its length."""
    last, digest = None, None
    for batch in batches:
        done = []
        for known, conv, role, text in zip(*(batch.column(c).to_pylist() for c in (*KEY, "role", "text"))):
            line = f"{role}:{text}".encode()
            if (known, conv) == last:
                digest.update(b"\n" + line)
                continue
            if last is not None:
                done.append((*last, digest.hexdigest()))
            last, digest = (known, conv), hashlib.sha256(line)
        yield _digest_rows(done)
    if last is not None:
        yield _digest_rows([(*last, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 3
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, [pa.bool_(), pa.int64(), pa.string()])], [*KEY, "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation, and its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns go by number, null first, and equal ones by role and text;
    a null role or text counts as one space, and rows without ``conv_id`` are one conversation.

    A turn can be kept (cost 0), given the role user or assistant (2) or deleted (3), and an empty turn of user or
    assistant can be inserted anywhere (2).  Blank and duplicate turns must go, and a truncated one that stays adds 1.
    The edits must leave no turns, or an optional system turn and then pairs of user and assistant.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256``: turn numbers missing between
    the first and the last, turns by fault, neighbours whose roles may not follow each other, and the edits' initials in
    order, of equally cheap ones the least in ASCII order.
    """
    spark = turns.sparkSession
    turns = materialize(spark, faulty_turns(turns), "turns")
    counts = turns.groupBy(*KEY).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in paths.FAULTS[1:]))
    plans = materialize(spark, plan_repairs(turns), "plans")
    audits = plans.groupBy(*KEY).agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(
        F.transform(F.sort_array(F.collect_list(F.struct("part", "audit"))), lambda p: p["audit"]), "").alias("audit"))
    lines = repaired_turns(turns, plans).repartition(*KEY).sortWithinPartitions(*KEY, "n", "place")
    digests = lines.select(*KEY, "role", "text").mapInArrow(_digests, f"{KEY_SCHEMA}, repaired_sha256 string")
    report = counts.join(audits, KEY).join(digests, KEY, "left")
    return report.select(F.when(F.col("known"), F.col("id")).alias("conv_id"), "gaps", *paths.FAULTS[1:], "illegal", "cost", "audit",
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
