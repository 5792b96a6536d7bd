"""Main text of web pages: a bidirectional LSTM labels every block by its tag path and words, in the page's context."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.html_blocks import Block, blocks
from cohortspark.llm.training_pages import labelled_pages
from cohortspark.llm.words import LETTERS, word_hashes

PATH_SIZE, WORD_SIZE, HIDDEN, ROWS = 96, 48, 24, 8192
TRAINING_PAGES, STEPS, BATCH = 2000, 900, 24
SLICE_CHARS = 2_000_000
#: Pages are read side by side while their blocks, padded to the longest page, stay below this number.
GROUP_BLOCKS = 16_384


@cache
def _signs() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    return rng.choice([-1.0, 1.0], (ROWS, PATH_SIZE)), rng.choice([-1.0, 1.0], (ROWS, WORD_SIZE))


@lru_cache(maxsize=50_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """The tags and names around a block as one vector; the innermost count most."""
    rows = [zlib.crc32(word.encode()) % ROWS for word in path]
    weights = 0.9 ** np.arange(len(rows))[::-1]
    return weights @ _signs()[0][rows] / 4 if rows else np.zeros(PATH_SIZE)


def features(pages: list[list[Block]]) -> list[np.ndarray]:
    """One row per block of each page: tag path, words of the whole block, length and share of links."""
    flat = [block for page in pages for block in page]
    words = np.zeros((len(flat), WORD_SIZE))
    for first, bounds, hashes in word_hashes(pa.array([b.text for b in flat], pa.string()), LETTERS):
        signs = _signs()[1][hashes % np.uint64(ROWS)]
        sums = np.vstack([np.zeros(WORD_SIZE), np.cumsum(signs, axis=0)])
        words[first:first + len(bounds) - 1] = sums[bounds[1:]] - sums[bounds[:-1]]
    words *= 3 / np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1)  # one word said often is no stronger
    paths = np.array([_path_vector(b.path) for b in flat]).reshape(len(flat), PATH_SIZE)
    rest = np.array([[np.log1p(len(b.text)) / 5 - 1, b.link_share, 1.0] for b in flat]).reshape(len(flat), 3)
    return np.split(np.hstack([paths, words, rest]), np.cumsum([len(p) for p in pages])[:-1]) if pages else []


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Layer:
    """An LSTM that reads sequences of equal length in one direction."""

    def __init__(self, rng: np.random.Generator, size: int):
        self.inputs = rng.normal(0, 0.1, (size, 4 * HIDDEN))
        self.inputs[-1, HIDDEN:2 * HIDDEN] = 1  # the last input is always 1: begin by remembering
        self.state = rng.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))

    def forward(self, x: np.ndarray, training: bool) -> tuple[np.ndarray, list]:
        """The outputs, and for training all states too."""
        drive, kept = x @ self.inputs, []
        h = c = np.zeros((x.shape[1], HIDDEN))
        out = np.empty((*x.shape[:2], HIDDEN))
        for t in range(len(x)):
            z = drive[t] + h @ self.state
            gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            take, keep, show = np.split(gates, 3, axis=1)
            before, c = c, keep * c + take * new
            shown = np.tanh(c)
            if training:
                kept.append((h, before, take, keep, show, new, shown))
            out[t] = h = show * shown
        return out, kept

    def backward(self, x: np.ndarray, kept: list, grad: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        d_drive, d_state = np.empty((*x.shape[:2], 4 * HIDDEN)), np.zeros_like(self.state)
        dh = dc = np.zeros((x.shape[1], HIDDEN))
        for t in range(len(x) - 1, -1, -1):
            h, before, take, keep, show, new, shown = kept[t]
            dh = dh + grad[t]
            dc = dc + dh * show * (1 - shown**2)
            d_drive[t] = np.hstack([dc * new * take * (1 - take), dc * before * keep * (1 - keep),
                                    dh * shown * show * (1 - show), dc * take * (1 - new**2)])
            d_state += h.T @ d_drive[t]
            dh, dc = d_drive[t] @ self.state.T, dc * keep
        return np.tensordot(x, d_drive, ([0, 1], [0, 1])), d_state


class Labeller:
    """The chance that each block of a page is main text, given all blocks before and after it."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.layers = [Layer(rng, PATH_SIZE + WORD_SIZE + 3) for _ in range(2)]
        self.out = np.zeros(2 * HIDDEN + 1)

    def _arranged(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages side by side, padded at their ends, and the places that turn each page around."""
        sizes = np.array([len(r) for r in rows])
        x = np.zeros((sizes.max(), len(rows), rows[0].shape[1]))
        for i, r in enumerate(rows):
            x[:len(r), i] = r
        t = np.arange(len(x))[:, None]
        return x, np.where(t < sizes, sizes - 1 - t, t), t < sizes

    def _run(self, x: np.ndarray, turned: np.ndarray, training: bool = False):
        pages = np.arange(x.shape[1])
        ahead, kept_a = self.layers[0].forward(x, training)
        back, kept_b = self.layers[1].forward(x[turned, pages], training)
        both = np.concatenate([ahead, back[turned, pages], np.ones((*x.shape[:2], 1))], axis=2)
        return both, kept_a, kept_b

    def predict(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """The chance of every block.  Pages of like length are read together, a very long one alone."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        groups: list[list[int]] = [[]]
        for i in sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i])):
            if len(groups[-1]) == 128 or (len(groups[-1]) + 1) * len(pages[i]) > GROUP_BLOCKS:
                groups.append([])
            groups[-1].append(i)
        for group in filter(None, groups):
            x, turned, _ = self._arranged(features([pages[i] for i in group]))
            chance = _sigmoid(self._run(x, turned)[0] @ self.out)
            for k, i in enumerate(group):
                out[i] = chance[:len(pages[i]), k]
        return out

    def fit(self, rows: list[np.ndarray], labels: list[list[bool]], steps: int = STEPS, rate: float = 0.01) -> Labeller:
        rng = np.random.default_rng(1)
        params = [self.layers[0].inputs, self.layers[0].state, self.layers[1].inputs, self.layers[1].state, self.out]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(rows), BATCH)
            x, turned, real = self._arranged([rows[i] for i in chosen])
            y = np.zeros(real.shape)
            for k, i in enumerate(chosen):
                y[:len(labels[i]), k] = labels[i]
            both, kept_a, kept_b = self._run(x, turned, training=True)
            error = (_sigmoid(both @ self.out) - y) * real / real.sum()
            grad, pages = error[:, :, None] * self.out, np.arange(BATCH)
            grads = [*self.layers[0].backward(x, kept_a, grad[:, :, :HIDDEN]),
                     *self.layers[1].backward(x[turned, pages], kept_b, grad[turned, pages, HIDDEN:2 * HIDDEN]),
                     np.tensordot(both, error, ([0, 1], [0, 1]))]
            for p, g, m, v in zip(params, grads, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * min(1, 2 - 2 * step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


@cache
def trained_labeller() -> Labeller:
    """The labeller after training on made-up pages; the same in every process."""
    pages, labels = zip(*labelled_pages(TRAINING_PAGES))
    return Labeller().fit(features(list(pages)), list(labels))


def extract_text(pages: DataFrame, labeller: Labeller | None = None) -> DataFrame:
    """The main text of every whole page: ``page_id, url, text, n_chars``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  Blocks of the article are joined in
    page order by line breaks; menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are left
    out.  A null or empty page, or one without an article, gives an empty text.
    """
    labeller = labeller or trained_labeller()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(batch.column(3).to_numpy()) // SLICE_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), batch.num_rows]
            for a, b in zip(cuts[:-1], cuts[1:]):
                found = [blocks(page) for page in batch.column(2).slice(a, b - a).to_pylist()]
                texts = ["\n".join(block.text for block, chance in zip(page, chances) if chance >= 0.5)
                         for page, chances in zip(found, labeller.predict(found))]
                yield pa.record_batch([*(batch.column(i).slice(a, b - a) for i in (0, 1)), pa.array(texts, pa.string())],
                                      ["page_id", "url", "text"])

    html = F.coalesce("html", F.lit(""))
    given = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.length(html).alias("size"))
    return given.mapInArrow(run, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
