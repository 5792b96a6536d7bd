"""Chat formatting: the cheapest repair of a conversation's roles, then one training text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

PART_TURNS = 1000
#: The role that a conversation has reached, and which may follow.
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES = tuple(NEXT)
OTHER_NAMES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "ai": "assistant"}
MERGE, INSERT, RELABEL, NAME = 1, 2, 3, 1


def _moves(state: str, role: str | None) -> list[tuple[int, str, tuple[str, ...]]]:
    """What a turn may become after ``state``: cost, the role then reached, and the turns opened for it.

    No opened turn means that the text joins the turn before; of two, the first is empty.
    """
    out = [(0, role, (role,))] if role in NEXT[state] else []
    if role == state:
        out.append((MERGE, state, ()))
    for between in NEXT[state]:
        out += [(INSERT, role, (between, role))] if role in NEXT[between] else []
        out += [(NAME if role is None else RELABEL, between, (between,))] if between != role else []
    return out


MOVES = {(s, r): _moves(s, r) for s in STATES for r in (*STATES[1:], None)}


def repair(roles: list[str | None], start: str = "") -> dict[str, tuple[int, list[tuple[str, ...]]]]:
    """The cheapest legal repair for each role that the turns can end in, with the turns opened for each.

    Of equally cheap repairs, the one whose first difference is kept, merged, or inserted, in this order, wins.
    """
    costs, steps = {start: 0}, []
    for role in roles:
        new: dict[str, tuple[int, str, tuple[str, ...]]] = {}
        for state, cost in costs.items():
            for more, reached, opened in MOVES[state, role]:
                if reached not in new or cost + more < new[reached][0]:
                    new[reached] = cost + more, state, opened
        steps.append(new)
        costs = {state: found[0] for state, found in new.items()}
    out = {}
    for end, cost in costs.items():
        at, opened = end, []
        for new in reversed(steps):
            _, before, turns = new[at]
            opened.append(turns)
            at = before
        out[end] = cost, opened[::-1]
    return out


def render(texts: list[str], opened: list[tuple[str, ...]], start: str, last: bool) -> str:
    """The turns as ``<|role|>``, text and ``<|end|>`` lines; the sign ``<|`` inside a text is set apart."""
    out, begun = [], bool(start)
    for text, turns in zip(texts, opened):
        for role in turns:
            out.append(("\n<|end|>\n" if begun else "") + f"<|{role}|>\n")
            begun = True
        out.append(("" if turns else "\n\n") + text.replace("<|", "< |"))
    return "".join(out) + ("\n<|end|>\n" if last else "")


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render every conversation.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Legal are an optional system turn and
    then user and assistant in alternation.  Turns are merged with an equal one before (cost 1), given an empty turn
    before them (2) or another role (3; 1 for an unknown or null role), so that the sum is smallest.  Turns go by
    number, null first; equal ones by role and text.  A null text is empty; rows without ``conv_id`` are one conversation.

    Returns ``conv_id, part, n_turns, cost, text``.  A conversation of up to 1,000 turns is one part.  Longer ones are
    cut into parts that tasks share: each first tells what it costs from every role to every other, these small
    tables decide where each part starts and ends, and the parts' texts in order are the conversation.
    """
    role = F.lower(F.trim("role"))
    role = F.coalesce(F.create_map(*(F.lit(x) for pair in OTHER_NAMES.items() for x in pair))[role], role)
    order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    turns = turns.select("conv_id", ((F.row_number().over(order) - 1) / PART_TURNS).cast("int").alias("part"),
                         F.row_number().over(order).alias("n"), F.when(role.isin(*STATES[1:]), role).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    parts = turns.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("n", "role", "text"))).alias("turns"))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tables = []
            for roles in batch.column(2).to_pylist():
                ends = [repair(roles, s) for s in STATES]
                tables.append([e[t][0] if t in e else None for e in ends for t in STATES])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(tables, pa.list_(pa.int64()))], ["conv_id", "part", "costs"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, tables in zip(*(c.to_pylist() for c in batch.columns)):
                best, back = {"": 0}, []
                for table in tables:
                    found: dict[str, tuple[int, str]] = {}
                    for state, cost in best.items():
                        row = table["costs"][STATES.index(state) * len(STATES):][:len(STATES)]
                        for end, more in zip(STATES, row):
                            if more is not None and (end not in found or cost + more < found[end][0]):
                                found[end] = cost + more, state
                    back.append(found)
                    best = {end: cost for end, (cost, _) in found.items()}
                end, rows = min(best, key=lambda s: (best[s], s)), []
                for table, found in zip(reversed(tables), reversed(back)):
                    start = found[end][1]
                    rows.append({"conv_id": conv, "part": table["part"], "start": start, "end": end, "last": not rows})
                    end = start
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("start", pa.string()),
                                                                  ("end", pa.string()), ("last", pa.bool_())]))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                cost, opened = repair([t["role"] for t in r["turns"]], r["start"])[r["end"]]
                text = render([t["text"] for t in r["turns"]], opened, r["start"], r["last"])
                rows.append({"conv_id": r["conv_id"], "part": r["part"], "n_turns": len(opened), "cost": cost, "text": text})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("n_turns", pa.int64()),
                                                              ("cost", pa.int64()), ("text", pa.string())]))

    parts = parts.withColumn("conv_id", F.col("conv_id").cast("long"))
    prices = parts.select("conv_id", "part", "turns.role").mapInArrow(price, "conv_id long, part int, costs array<long>")
    prices = prices.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("part", "costs"))).alias("tables"))
    routes = prices.mapInArrow(route, "id long, of int, start string, end string, last boolean")
    known = parts.join(routes, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("part") == F.col("of")))
    return known.select("conv_id", "part", "turns", "start", "end", "last").mapInArrow(
        write, "conv_id long, part int, n_turns long, cost long, text string")
