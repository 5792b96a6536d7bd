"""Hashed words and word shingles of many texts at once, as NumPy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
PLACES = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words that end at white space only, and of words of letters and digits.
SPACED = np.ones(256, bool)
SPACED[[32, *range(9, 14)]] = False
LETTERS = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


TABLES = powers(BASE, SLICE_BYTES + 1), powers(INVERSE, SLICE_BYTES + 1)


def word_hashes(texts: pa.Array, kind: np.ndarray = SPACED, heads: tuple[int, ...] = ()) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, word bounds, hashes)`` for slices of whole texts.

    Row ``first + i`` has the hashes ``hashes[bounds[i]:bounds[i + 1]]``, one per word in order, with A-Z
    lower-cased.  A slice holds about 256 KB, or one longer text, so memory follows the longest text only.
    A null text has no words.  ``heads`` adds to each word a hash of each of its starts of so many bytes.
    """
    texts = pc.fill_null(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        at = offsets[first:last + 1] - offsets[first]
        yield first, *_hash_slice(LOWER[data[offsets[first]:offsets[last]]], at, kind, heads)
        first = last


def _hash_slice(text: np.ndarray, at: np.ndarray, kind: np.ndarray, heads: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    n = len(text)
    if not n:
        return np.zeros(len(at), np.int64), np.empty(0, np.uint64)
    edge = np.zeros(n + 1, bool)
    edge[at] = True  # words end where a text ends
    inside = kind[text]
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    up, down = TABLES if n <= SLICE_BYTES else (powers(BASE, n), powers(INVERSE, n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[text] * up[:n], out=sums[1:])
    hashes = [(sums[ends] - sums[starts]) * down[starts]]
    for k in heads:
        hashes.append((sums[np.minimum(starts + k, ends)] - sums[starts]) * down[starts] + PLACES[k])
    return np.searchsorted(starts, at) * len(hashes), mix(np.stack(hashes, axis=1).ravel())


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``size`` words; fewer words make one run together."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    runs = np.full(n, size, np.uint64)
    for k in range(size):
        runs += words[k:k + n] * PLACES[k]
    runs = np.sort(mix(runs))
    return runs[np.append(True, runs[1:] != runs[:-1])]
