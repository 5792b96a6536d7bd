"""Note jobs: eligible notes, patient documents and tokens, vocabulary, term counts and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions import codes
from ..operators import models as ML
from ..operators import notes as N
from ..operators import topics as TP
from ..session import materialize, new_work_dir
from ..sources.tables import Tables
from .cohort import SEPSIS_COHORT_SQL, cohort_table

VOCABULARY_SIZE = 10000
TOPICS = 20
TOPIC_ITERATIONS = 2
CLUSTERS = 4
SEED = 42


def _eligible(spark: SparkSession, root: str, inclusive: bool = True, cohort: DataFrame | None = None) -> DataFrame:
    cohort = cohort if cohort is not None else cohort_table(spark, root)
    return N.eligible_notes(Tables(spark, root).noteevents, cohort, inclusive)


def _note_tokens(spark: SparkSession, root: str, cohort: DataFrame | None = None) -> DataFrame:
    return N.note_tokens(_eligible(spark, root, cohort=cohort))


def eligible_notes(spark: SparkSession, root: str) -> DataFrame:
    """Notes of cohort patients dated on or before the index date."""
    return _eligible(spark, root, inclusive=True)


def eligible_notes_before_index(spark: SparkSession, root: str) -> DataFrame:
    """Notes of cohort patients dated strictly before the index date."""
    return _eligible(spark, root, inclusive=False)


def patient_note_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per patient from its eligible notes, written as a Parquet table."""
    out = new_work_dir(spark, "patient_documents")
    N.patient_documents(_eligible(spark, root)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def patient_note_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-case word tokens of each patient's document, stop words removed."""
    return N.patient_tokens(_note_tokens(spark, root))


def note_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent note terms over all patient documents."""
    return N.vocabulary(_note_tokens(spark, root), VOCABULARY_SIZE)


def patient_term_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw vocabulary term counts per patient."""
    tokens = _note_tokens(spark, root)
    totals = N.patient_term_totals(tokens)
    vocab = N.vocabulary_from_totals(totals, VOCABULARY_SIZE)
    return N.term_counts_from_totals(totals, vocab, max_terms=VOCABULARY_SIZE)


def note_volume_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Eligible note volume of sepsis cases and other patients."""
    eligible = N.eligible_notes(Tables(spark, root).noteevents, cohort_table(spark, root),
                                cohort_columns=("angus",))
    return N.note_volume(eligible)


def note_term_screening(spark: SparkSession, root: str) -> DataFrame:
    """The words of patients' notes that tell sepsis cases from other patients."""
    cohort = materialize(spark, cohort_table(spark, root), "cohort")
    tokens = materialize(spark, _note_tokens(spark, root, cohort).select("subject_id", "tokens"), "note_tokens")
    totals = materialize(spark, N.patient_term_totals(tokens), "term_totals")
    patients = cohort.select("subject_id", "angus").join(tokens, "subject_id", "left_semi")
    return N.screen_terms(totals, N.vocabulary_from_totals(totals, VOCABULARY_SIZE), patients, VOCABULARY_SIZE)


def _term_vectors(spark: SparkSession, root: str, vocab_size: int = VOCABULARY_SIZE,
                  cohort: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The vocabulary and every patient's term counts over it, both written once for several readers."""
    tokens = materialize(spark, _note_tokens(spark, root, cohort).select("subject_id", "tokens"), "note_tokens")
    totals = materialize(spark, N.patient_term_totals(tokens), "term_totals")
    vocab = materialize(spark, N.vocabulary_from_totals(totals, vocab_size), "vocabulary")
    counts = N.term_counts_from_totals(totals, vocab, vocab_size)
    return vocab, TP.count_vectors_from_counts(counts, vocab, tokens)


class TopicRun:
    """A fitted topic model with the tables it was fitted on, shared by the topic jobs."""

    def __init__(self, spark: SparkSession, root: str, k: int = TOPICS, max_iter: int = TOPIC_ITERATIONS,
                 seed: int = SEED, vocab_size: int = VOCABULARY_SIZE, cohort: DataFrame | None = None):
        """Fit on the notes below ``root``; ``cohort`` may pass a cohort table already built."""
        self.vocab, self.counts = _term_vectors(spark, root, vocab_size, cohort)
        self.model = TP.fit_topics(self.counts, k=k, max_iter=max_iter, seed=seed)
        self.k = k
        self.seed = seed

    def features(self) -> DataFrame:
        return TP.topic_features(self.model, self.counts, self.k)


def note_topic_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the 20-topic online LDA model; returns a one-row summary of the fit."""
    run = TopicRun(spark, root)
    m = run.model
    bound = m.log_perplexity(run.counts)
    return spark.createDataFrame(
        [(run.k, m.terms, TOPIC_ITERATIONS, bound)],
        "topics int, vocabulary_size int, iterations int, log_perplexity double")


def topic_count_selection(spark: SparkSession, root: str, sizes: tuple[int, ...] = (5, 10, 20, 40)) -> DataFrame:
    """How well topic models of several sizes predict the notes of patients they were not fitted on.

    Each model is fitted on about 80% of the patients with notes.  ``log_perplexity`` is the negative
    log-likelihood bound per token of the others' notes; ``best`` marks the size where it is smallest.
    """
    _, counts = _term_vectors(spark, root)
    train, test = ML.split(counts, "subject_id", 0.2, SEED)
    patients = test.count()
    found = {k: TP.fit_topics(train, k, TOPIC_ITERATIONS, SEED).log_perplexity(test) for k in sizes} if patients else {}
    best = min((k for k, p in found.items() if p is not None), key=found.get, default=None)
    return spark.createDataFrame([(k, patients, p, k == best) for k, p in found.items()],
                                 "topics int, held_out_patients long, log_perplexity double, best boolean")


def topic_terms(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 terms and weights of each fitted topic."""
    run = TopicRun(spark, root)
    return TP.topic_terms(run.model, run.vocab, 100)


def patient_topic_features(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's 20-topic mixture as columns topic_1 to topic_20."""
    return TopicRun(spark, root).features().drop("mixture")


def topic_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Four k-means clusters of patients on their unscaled topic mixtures."""
    topics = materialize(spark, TopicRun(spark, root).features(), "topic_features")
    model = TP.fit_clusters(topics, CLUSTERS, SEED)
    return TP.assign_clusters(model, topics)


_STOP_LIST = ", ".join("'" + w.replace("'", "''").replace("\n", "' || chr(10) || '") + "'"
                       for w in codes.distinct(codes.NOTE_STOP_WORDS))

ELIGIBLE_NOTES_SQL = f"""
SELECT n.row_id, n.subject_id, n.chartdate, c.maxDate, n.text
FROM noteevents n JOIN ({SEPSIS_COHORT_SQL}) c ON c.subject_id = n.subject_id AND n.chartdate <= c.maxDate
"""

ELIGIBLE_NOTES_BEFORE_INDEX_SQL = ELIGIBLE_NOTES_SQL.replace("n.chartdate <= c.maxDate", "n.chartdate < c.maxDate")

PATIENT_NOTE_DOCUMENTS_SQL = f"""
SELECT subject_id, string_agg(text, ' ' ORDER BY chartdate, text) AS document
FROM ({ELIGIBLE_NOTES_SQL}) e WHERE text IS NOT NULL GROUP BY subject_id
"""

_TOKENS_SQL = f"""
SELECT subject_id, list_filter(regexp_extract_all(lower(document), '\\p{{L}}+'),
                              lambda t: NOT list_contains([{_STOP_LIST}], t)) AS tokens
FROM ({PATIENT_NOTE_DOCUMENTS_SQL}) d
"""

PATIENT_NOTE_TOKENS_SQL = _TOKENS_SQL

NOTE_VOCABULARY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS index, term, n FROM (
  SELECT term, count(*) AS n FROM (SELECT unnest(tokens) AS term FROM ({_TOKENS_SQL}) t) u
  GROUP BY term ORDER BY n DESC, term LIMIT 10000) v
"""

PATIENT_TERM_COUNTS_SQL = f"""
SELECT subject_id, term, count(*) AS n
FROM (SELECT subject_id, unnest(tokens) AS term FROM ({_TOKENS_SQL}) t) u
WHERE term IN (SELECT term FROM ({NOTE_VOCABULARY_SQL}) v) GROUP BY subject_id, term
"""

NOTE_TERM_SCREENING_SQL = f"""
WITH t AS (SELECT subject_id, c.angus, tokens FROM ({_TOKENS_SQL}) k JOIN ({SEPSIS_COHORT_SQL}) c USING (subject_id)),
s AS (SELECT count(*) FILTER (angus = 1) AS cases, count(*) FILTER (angus = 0) AS others FROM t),
u AS (SELECT DISTINCT * FROM (SELECT subject_id, angus, unnest(tokens) AS term FROM t) x),
n AS (SELECT term, count(*) FILTER (angus = 1) AS a, count(*) FILTER (angus = 0) AS c FROM u
      WHERE term IN (SELECT term FROM ({NOTE_VOCABULARY_SQL}) v) GROUP BY term)
SELECT term, a AS case_patients, c AS other_patients, a / nullif(cases, 0) AS case_share, c / nullif(others, 0) AS other_share,
  ln((a + 0.5) * (others - c + 0.5) / ((cases - a + 0.5) * (c + 0.5))) AS log_odds_ratio
FROM n, s
"""

NOTE_VOLUME_BY_COHORT_SQL = f"""
WITH e AS (SELECT * FROM ({ELIGIBLE_NOTES_SQL}) x WHERE text IS NOT NULL),
c AS ({SEPSIS_COHORT_SQL}),
k AS (SELECT subject_id, len(list_filter(regexp_extract_all(lower(text), '\\p{{L}}+'),
        lambda t: NOT list_contains([{_STOP_LIST}], t))) AS k FROM e)
SELECT c.angus, count(DISTINCT k.subject_id) AS patients, count(*) AS notes, CAST(sum(k.k) AS BIGINT) AS tokens
FROM k JOIN c USING (subject_id) GROUP BY c.angus
"""
