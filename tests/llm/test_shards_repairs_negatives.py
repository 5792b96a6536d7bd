"""Sharding, conversation repair and hard negatives against plain versions, on rows that are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.llm import conversation_repair, hard_negatives
from cohortspark.llm.conversation_repair import repair_report
from cohortspark.llm.hard_negatives import mine_negatives
from cohortspark.llm.sharding import shard_documents

DOCS = "doc_id long, text string, `size` string, `a.b` int"


def test_shards_are_balanced_and_hold_every_row(spark):
    rng = random.Random(1)
    rows = [(i, "x" * rng.randint(0, 400), "kept out", i) for i in range(2000)]
    rows += [(i, "a text that a third of all rows bear", None, i) for i in range(2000, 5000)]
    rows += [(7, None, None, None)] * 200 + [(None, "é", None, 1)]
    found = shard_documents(spark.createDataFrame(rows, DOCS), 12).collect()
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in found) == sorted((r[0] or -1, r[1] or "") for r in rows)
    assert all(r["size"] == len((r["text"] or "").encode()) + 16 for r in found)
    shards = [[r for r in found if r["shard"] == s] for s in range(12)]
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards)
    sizes = [sum(r["size"] for r in s) for s in shards]
    assert max(sizes) - min(sizes) <= 2 * 416 + 0.04 * sum(sizes) / 12
    seen: dict[str, set] = {}
    for r in found:
        seen.setdefault(r["text"], set()).add(r["shard"])
    assert sum(len(s) > 1 for s in seen.values()) <= 11, "only texts at a border may be split"


def test_shards_repeat_and_bear_few_rows(spark):
    rows = [(i, f"text {i}", None, i) for i in range(3)]
    docs = spark.createDataFrame(rows, DOCS)
    first, second = (sorted(map(tuple, shard_documents(docs.repartition(n), 5).select("doc_id", "shard", "slot").collect())) for n in (1, 3))
    assert first == second and len(first) == 3
    assert shard_documents(docs.limit(0), 5).count() == 0
    assert {r["shard"] for r in shard_documents(docs, 1).collect()} == {0}


def plain_report(rows):
    """Search all edits of one conversation, cheapest and least first."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    turns = [r[0] for r in rows if r[0] is not None]
    initials = [r[1][:1] for r in rows]
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            break
        if (i, last) in done:
            continue
        done.add((i, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(heap, (cost + 2, audit + "I", i, role[0], (*out, f"{role}:")))
        if i < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            if faults[i] in ("", "truncated"):
                more, (_, own, text) = cost + (faults[i] != ""), rows[i]
                heapq.heappush(heap, (more + 2, audit + "R", i + 1, role[0], (*out, f"{role}:{text}")))
                if initials[i] == role[0] or (last, initials[i]) == ("", "s"):
                    heapq.heappush(heap, (more, audit + "K", i + 1, initials[i], (*out, f"{own}:{text}")))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("part_turns", [3, 1024])
def test_repairs_match_a_search_of_all_edits(spark, monkeypatch, part_turns):
    monkeypatch.setattr(conversation_repair, "PART_TURNS", part_turns)
    rng = random.Random(part_turns)
    chats = {c: [(rng.choice([None, *range(length)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                  rng.choice([None, "", " \t", "A full sentence.", "Cut off in the", "Why?\n", f"Answer {rng.random()}."]))
                 for _ in range(length)] for c, length in enumerate([1, 2, 3, 4, 5, 6, 7, 9, 12, 40, 75])}
    chats[None] = [(0, "system", "Be kind."), (1, "user", "Hello."), (1, "user", "Hello."), (3, "assistant", "Hello!")]
    rows = [(c, *t) for c, turns in chats.items() for t in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("n", F.lit("unused"))
    assert {r["conv_id"]: tuple(r)[1:] for r in repair_report(df).collect()} == {c: plain_report(t) for c, t in chats.items()}


def test_repair_of_no_conversations(spark):
    assert repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def labelled(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 6)) * rng.choice([0.1, 1, 5], size=(400, 1)) + 1
    x[40:140] = x[0]  # many equal vectors, so ids decide
    x[150:155] = 0
    rows = [(i, int(rng.integers(3)), [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(400, 1, None), (410, None, [1.0] * 6), (420, 1, [float("inf")] * 6), (430, 1, [None] * 6), (None, 1, [1.0] * 6), (440, 1, [2.0])]
    return spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<float>"), rows


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    df, rows = labelled(spark)
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 10)
    x, labels = np.floor(256 * np.float32([r[2] for r in rows]).astype(float)).astype(int), np.array([r[1] for r in rows])
    expected = []
    for i in range(0, 400, 10):
        scores = x @ x[i]
        order = [j for j in np.lexsort((np.arange(400), -scores)) if j != i]
        for p in [j for j in order if labels[j] == labels[i]][:5]:
            fit = [j for j in order if labels[j] != labels[i] and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            expected += [(i, p, r + 1, j, scores[p], scores[j]) for r, j in enumerate(fit)]
    assert sorted(map(tuple, mine_negatives(df, F.col("vec_id") % 10 == 0).collect())) == sorted(expected)
    assert mine_negatives(df.limit(0), F.lit(True)).count() == 0


def test_coordinate_lists_leave_out_most_vectors():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(4000, 8))
    x *= rng.uniform(1, 1.2, size=(4000, 1)) / np.linalg.norm(x, axis=1, keepdims=True)  # one class of lengths, as in a cell
    known = hard_negatives.SortedCoordinates(x)
    scores = x @ x[0]
    near = known.candidates(x[0], np.sort(scores)[-5])
    assert set(np.argsort(-scores)[:5]) <= set(near) and len(near) < 1000
