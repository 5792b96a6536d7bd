"""Toxicity of texts by a factorization machine over hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.schemas import with_column
from cohortspark.llm.words import LETTERS, word_hashes

HELD_OUT_PARTS = 5
#: Terms are words and their starts of these lengths, so that an insult is known in all its endings.
HEADS = (4, 5, 6)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class ToxicityModel:
    """Weights of single words and, by the products of their factors, of pairs of words."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, present: np.ndarray) -> np.ndarray:
        """Scores before the sigmoid, given which terms each text holds."""
        sums = present @ self.factors
        return self.bias + present @ self.weights + (sums**2 - present @ self.factors**2).sum(axis=1) / 2

    def present(self, bounds: np.ndarray, words: np.ndarray) -> np.ndarray:
        out = np.zeros((len(bounds) - 1, len(self.terms)))
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
            hit = self.terms[at] == words
            out[np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[hit], at[hit]] = 1
        return out


def held_out() -> F.Column:
    """Whether a document's label is kept from training: a fixed fifth of the ids."""
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_PARTS == 0


def fit_machine(present: np.ndarray, labels: np.ndarray, terms: np.ndarray, n_factors: int = 4, steps: int = 600,
                rate: float = 0.1, sparsity: float = 0.00003, decay: float = 0.001) -> ToxicityModel:
    """Fit by proximal Adam steps on the logistic loss; ``sparsity`` sets weights that noise explains to zero and
    ``decay`` shrinks factors that no pair needs.  Toxic and other texts count as much in sum, however rare
    one kind is."""
    rng = np.random.default_rng(0)
    share = (labels.sum() + 0.5) / (len(labels) + 2)
    model = ToxicityModel(terms, float(np.log(share / (1 - share))), np.zeros(len(terms)), rng.normal(0, 0.1, (len(terms), n_factors)))
    if not len(labels) or not len(terms):
        return model
    weight = np.where(labels > 0, 0.5 / max(labels.sum(), 1), 0.5 / max((1 - labels).sum(), 1))
    moments = [[0.0, 0.0] for _ in range(3)]
    for step in range(1, steps + 1):
        error = (_sigmoid(model.logits(present)) - labels) * weight
        crossed = present.T @ (error[:, None] * (present @ model.factors)) - (error @ present)[:, None] * model.factors
        grads = error.sum(), error @ present, crossed + decay * model.factors
        moves = []
        for m, g in zip(moments, grads):
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.999 * m[1] + 0.001 * g**2
            moves.append((m[0] / (1 - 0.9**step), np.sqrt(m[1] / (1 - 0.999**step)) + 1e-4))
        model.bias -= rate * moves[0][0] / moves[0][1]
        weights = model.weights - rate * moves[1][0] / moves[1][1]
        model.weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity / moves[1][1], 0)
        model.factors = model.factors - rate * moves[2][0] / moves[2][1]
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = 10_000, n_terms: int = 256, min_docs: int = 5) -> ToxicityModel:
    """Learn from at most ``sample_docs`` labelled documents, chosen by a hash of their ids, never a held-out one.

    Words and their starts are hashed to 64 bits.  The ``n_terms`` terms of at least ``min_docs`` sampled texts that differ most
    between toxic and other texts keep parameters, so a rare word can't borrow another's weight.  Only they are
    sent to the calling process.  Without labels, every text scores below 0.5.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, bounds, hashes in word_hashes(batch.column(2), LETTERS, HEADS):
                sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch([*(batch.column(i).slice(first, len(sets)) for i in (0, 1)),
                                       pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "toxic", "terms"])

    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).where(~held_out())
              .select("doc_id", F.col("toxic").cast("double")).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_docs))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").mapInArrow(
        words, "doc_id long, toxic double, terms array<long>").persist()
    n, positive = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    share = positive / n if n else 0
    each = sample.select("doc_id", "toxic", F.explode("terms").alias("term"))
    gap = F.abs(F.sum(F.col("toxic") - share)) / F.sqrt(F.count("*"))
    terms = each.groupBy("term").agg(F.count("*").alias("n"), gap.alias("gap")).where(F.col("n") >= min_docs)
    terms = terms.orderBy(F.desc("gap"), "term").limit(n_terms).select("term")
    rows = sample.select("doc_id", "toxic").toPandas()
    hits = each.join(F.broadcast(terms), "term").select("doc_id", "term").toPandas()
    sample.unpersist()
    known = np.unique(hits["term"].to_numpy(np.int64).view(np.uint64))
    order = rows.sort_values(["doc_id", "toxic"]).drop_duplicates("doc_id")
    present = np.zeros((len(order), len(known)))
    present[np.searchsorted(order["doc_id"], hits["doc_id"]), np.searchsorted(known, hits["term"].to_numpy(np.int64).view(np.uint64))] = 1
    return fit_machine(present, order["toxic"].to_numpy(float), known)


def _scores(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with the toxicity of their texts."""
    for batch in batches:
        for first, bounds, words in word_hashes(batch.column("text"), LETTERS, HEADS):
            scores = _sigmoid(model.logits(model.present(bounds, words)))
            yield batch.slice(first, len(scores)), scores


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, of the whole text to every row; a null or empty text gets the base rate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scores(batches, model):
            yield pa.record_batch([*part.columns, pa.array(scores)], [*part.schema.names, "toxicity"])

    docs = docs.drop("toxicity")
    return docs.mapInArrow(run, with_column(docs, "toxicity", "double"))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents and score all: ``doc_id, held_out, score, predicted``."""
    model = fit_toxicity(docs, labels)
    scored = score_toxicity(docs.select(F.col("doc_id").cast("long"), "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity is below 0.5, with all their columns unchanged."""
    model = fit_toxicity(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (part.filter(pa.array(scores < 0.5)) for part, scores in _scores(batches, model))

    plain = docs.toDF(*(c if c == "text" else f"column {i}" for i, c in enumerate(docs.columns)))  # any name may come, also one with a dot
    return plain.mapInArrow(run, plain.schema).toDF(*docs.columns)
