"""The cheapest edits that make turns legal, and the least of equally cheap ones, for many stretches of turns at once.

Legal are no turns at all, or user and assistant in alternation, ending with the assistant, with at most one system
turn before them.  A turn's code is ``4 * initial + fault``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

INITIALS, FAULTS = ("s", "u", "a"), ("", "blank", "duplicate", "truncated")
#: What the legal turns so far end in.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
#: Edits in the order of their letters: delete, insert, keep, give another role.
EDITS = DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = np.frombuffer(b"DIKR\0", np.uint8)
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
NEVER = 1 << 40
#: The state that a turn of the repair's own leads to, and what ends a conversation in each state.
WRITTEN = np.array([USER, USER, ASSISTANT, USER])
TAILS = ("", "II", "I", "")
END = [COSTS[INSERT] * len(t) for t in TAILS]
LEGAL = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
SLICE = 1 << 16


def _moves() -> tuple[np.ndarray, np.ndarray]:
    """``[code, edit, state]``: the cost and the next state of every edit."""
    cost, to = np.full((16, 4, 4), NEVER), np.zeros((16, 4, 4), np.int64)
    for code in range(16):
        reached, fault = code // 4 + 1, FAULTS[code % 4]
        for state in STATES:
            cost[code, DELETE, state], to[code, DELETE, state] = COSTS[DELETE], state
            cost[code, INSERT, state], to[code, INSERT, state] = COSTS[INSERT], WRITTEN[state]
            if fault in ("", "truncated"):
                cost[code, REROLE, state], to[code, REROLE, state] = COSTS[REROLE] + (fault != ""), WRITTEN[state]
                if (state, reached) in LEGAL:
                    cost[code, KEEP, state], to[code, KEEP, state] = COSTS[KEEP] + (fault != ""), reached
    return cost, to


COST, TO = _moves()


def costs_to_end(codes: np.ndarray, after: np.ndarray) -> np.ndarray:
    """``[row, place, state]``: the least cost from there, where ``after[row, state]`` is the cost behind the last turn."""
    rows, n = codes.shape
    out = np.empty((rows, n + 1, 4), np.int64)
    out[:, n] = after
    used = [DELETE, KEEP, REROLE]
    for i in range(n - 1, -1, -1):
        further = np.take_along_axis(out[:, i + 1, None, :], TO[codes[:, i]][:, used], axis=2)
        best = (COST[codes[:, i]][:, used] + further).min(axis=1)
        for _ in STATES[1:]:  # more turns in a row are never worth inserting
            best = np.minimum(best, COSTS[INSERT] + best[:, WRITTEN])
        out[:, i] = np.minimum(best, NEVER)
    return out


def crossing_costs(codes: np.ndarray) -> np.ndarray:
    """``[row, 4 * state + end]``: the least cost of all turns of a row from each state to each other."""
    after = np.where(np.eye(4, dtype=bool), 0, NEVER)
    ends = costs_to_end(np.repeat(codes, 4, axis=0), np.tile(after, (len(codes), 1)))
    return ends.reshape(len(codes), 4, -1, 4).transpose(0, 2, 3, 1)


def least_paths(codes: np.ndarray, first: np.ndarray, togo: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and state before place ``first``: the letters of the cheapest edits, and the state behind them.

    Places and states are nodes, and every edit that lies on a cheapest path is an arc.  Nodes are ranked by the
    letters of their least path: by one letter, then by two, four and so on, each time from two ranks that
    a pointer of that length links.  The ranks choose every node's arc, and doubled pointers then write out the paths.
    """
    rows, n = codes.shape
    node = np.arange(rows * (n + 1) * 4).reshape(rows, n + 1, 4)
    place = np.array([1, 0, 1, 1])[:, None]
    cost, to = COST[codes], TO[codes]
    row, at = np.arange(rows)[:, None, None, None], np.arange(n)[None, :, None, None] + place
    optimal = cost + togo[row, at, to] == togo[:, :-1, None, :]
    target = node[row, at, to]

    def arcs(order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each node's least arc by letter, then by the order of its target; last nodes lead to themselves."""
        key = np.where(optimal, np.arange(4)[:, None] * (node.size + 1) + order[target], np.iinfo(np.int64).max)
        edit = key.argmin(axis=2)
        pointer, letter = node.copy(), np.full(node.shape, 4)
        pointer[:, :-1] = np.take_along_axis(target, edit[:, :, None], axis=2)[:, :, 0]
        letter[:, :-1] = edit
        return pointer.ravel(), letter.ravel()

    def ended(nodes: np.ndarray) -> bool:
        return bool((nodes // 4 % (n + 1) == n).all())

    pointer, letter = arcs(np.zeros(node.size, np.int64))
    rank = (letter + 1) % 5
    while True:
        rank = np.unique(rank * (node.size + 5) + rank[pointer], return_inverse=True)[1]
        if ended(pointer):
            break
        pointer = pointer[pointer]
    pointer, letter = arcs(rank)
    path = node[np.arange(rows)[:, None], first[:, None], np.arange(4)].reshape(-1, 1)
    while not ended(path[:, -1]):
        path = np.hstack([path, pointer[path]])
        pointer = pointer[pointer]
    return LETTERS[letter[path]].reshape(rows, 4, -1), (path[:, -1] % 4).reshape(rows, 4)


def slices(codes: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(rows, codes, first places)`` with rows of similar length as one matrix that they fill from the right."""
    lengths = np.array([len(c) for c in codes], np.int64)
    order, start = np.argsort(lengths), 0
    while start < len(order):
        stop = start + 1
        while stop < len(order) and (stop + 1 - start) * (lengths[order[stop]] + 1) <= SLICE:
            stop += 1
        rows = order[start:stop]
        n = int(lengths[rows[-1]])
        out = np.zeros((len(rows), n), np.int64)
        for i, r in enumerate(rows):
            out[i, n - lengths[r]:] = codes[r]
        yield rows, out, n - lengths[rows]
        start = stop
