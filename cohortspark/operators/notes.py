"""Clinical notes: eligibility, patient documents, tokens, vocabulary and term counts.

Tokenising is done per note.  Notes are joined with single spaces and a
space never belongs to a token, so a patient's tokens are the tokens of its
notes in document order; vocabulary and term counts are therefore computed
from note-level tokens and never build a patient's whole text.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes

TOKEN_PATTERN = r"\p{L}+"


def eligible_notes(notes: DataFrame, cohort: DataFrame, inclusive: bool = True,
                   cohort_columns: tuple[str, ...] = ()) -> DataFrame:
    """Notes of cohort patients dated on (or, if not ``inclusive``, strictly) before ``maxDate``.

    ``cohort_columns`` names further cohort columns to carry along (such as
    the label), so later steps need no second join with the cohort.
    """
    c = cohort.select(F.col("subject_id").alias("_sid"), "maxDate", *cohort_columns)
    n = notes.select("row_id", "subject_id", "chartdate", "text")
    cond = (n.chartdate <= c.maxDate) if inclusive else (n.chartdate < c.maxDate)
    return (n.join(c, (n.subject_id == c._sid) & cond)
            .select("row_id", "subject_id", "chartdate", "maxDate", "text", *cohort_columns))


def tokenize(text: F.Column) -> F.Column:
    """Maximal runs of Unicode letters in the lower-cased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(df: DataFrame, input_col: str, output_col: str, words=codes.NOTE_STOP_WORDS) -> DataFrame:
    """Drop tokens equal to a stop word, ignoring case; repeats of other tokens are kept."""
    remover = StopWordsRemover(inputCol=input_col, outputCol=output_col,
                               stopWords=codes.distinct(words), caseSensitive=False, locale="en")
    return remover.transform(df)


def note_tokens(eligible: DataFrame, words=codes.NOTE_STOP_WORDS) -> DataFrame:
    """Eligible notes with non-null text and their kept tokens: ``(subject_id, chartdate, text, tokens)``."""
    notes = eligible.where(F.col("text").isNotNull()).select(
        "subject_id", "chartdate", "text", tokenize(F.col("text")).alias("_raw"))
    return remove_stop_words(notes, "_raw", "tokens", words).drop("_raw")


def patient_documents(eligible: DataFrame) -> DataFrame:
    """Each patient's non-null note texts ordered by date then text, joined by single spaces.

    Notes are numbered in that order by a window sort, which spills to disk,
    so the per-patient step only places already-ordered texts.
    """
    order = Window.partitionBy("subject_id").orderBy("chartdate", "text")
    numbered = (eligible.where(F.col("text").isNotNull())
                .select("subject_id", F.row_number().over(order).alias("_pos"), "text"))
    ordered = F.array_sort(F.collect_list(F.struct("_pos", "text")))
    return (numbered.groupBy("subject_id")
            .agg(F.array_join(F.transform(ordered, lambda x: x["text"]), " ").alias("document")))


def patient_tokens(tokens: DataFrame) -> DataFrame:
    """Each patient's kept tokens in document order, from note-level tokens.

    Notes are numbered in document order (date, then text) by a window sort,
    which spills to disk, so only the numbers and tokens are collected per
    patient, never the note texts.
    """
    order = Window.partitionBy("subject_id").orderBy("chartdate", "text")
    numbered = tokens.select("subject_id", F.row_number().over(order).alias("_pos"), "tokens")
    ordered = F.array_sort(F.collect_list(F.struct("_pos", "tokens")))
    return (numbered.groupBy("subject_id")
            .agg(F.flatten(F.transform(ordered, lambda x: x["tokens"])).alias("tokens")))


def vocabulary(tokens: DataFrame, size: int = 10000) -> DataFrame:
    """The ``size`` most frequent terms, by count descending then term; ``index`` is the rank from 0.

    Ranking uses a top-k (``orderBy().limit()``), which keeps at most
    ``size`` rows per task; only the kept terms are numbered.
    """
    counts = (tokens.select(F.explode("tokens").alias("term")).groupBy("term")
              .agg(F.count(F.lit(1)).alias("n")))
    return _top_terms(counts, size)


def patient_term_totals(tokens: DataFrame) -> DataFrame:
    """``(subject_id, term, n)``: how often each patient uses each term, over every term."""
    return (tokens.select("subject_id", F.explode("tokens").alias("term"))
            .groupBy("subject_id", "term").agg(F.count(F.lit(1)).alias("n")))


def vocabulary_from_totals(totals: DataFrame, size: int = 10000) -> DataFrame:
    """The same vocabulary as :func:`vocabulary`, from per-patient term totals.

    Used with :func:`term_counts_from_totals`, both read one aggregate of
    the tokens, so the notes are tokenised and shuffled once.
    """
    return _top_terms(totals.groupBy("term").agg(F.sum("n").cast("bigint").alias("n")), size)


def _top_terms(counts: DataFrame, size: int) -> DataFrame:
    top = counts.orderBy(F.desc("n"), F.asc("term")).limit(size)
    rank = Window.orderBy(F.desc("n"), F.asc("term"))
    return top.select((F.row_number().over(rank) - 1).cast("int").alias("index"), "term", "n")


MAX_BROADCAST_TERMS = 200_000


def small_side(df: DataFrame, rows: int | None = None, limit: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows, else unchanged (a shuffle join).

    ``rows`` may be given when it is already known; otherwise the rows are
    counted (vocabulary-sized tables are small and usually read from files).
    """
    n = df.count() if rows is None else rows
    return F.broadcast(df) if n <= limit else df


def term_counts(tokens: DataFrame, vocab: DataFrame, max_terms: int | None = None) -> DataFrame:
    """Raw count per patient and vocabulary term.

    A vocabulary of model size is broadcast, so out-of-vocabulary tokens
    are dropped before the shuffle; a larger one is joined by shuffle.
    ``max_terms`` is a known bound on the vocabulary's rows (the size given to
    :func:`vocabulary`); without it the rows are counted.
    """
    terms = tokens.select("subject_id", F.explode("tokens").alias("term"))
    kept = terms.join(small_side(vocab.select("term"), max_terms), "term")
    return kept.groupBy("subject_id", "term").agg(F.count(F.lit(1)).alias("n"))


def term_counts_from_totals(totals: DataFrame, vocab: DataFrame, max_terms: int | None = None) -> DataFrame:
    """Per-patient totals of the vocabulary's terms only (see :func:`term_counts`)."""
    return totals.join(small_side(vocab.select("term"), max_terms), "term").select("subject_id", "term", "n")


def screen_terms(totals: DataFrame, vocab: DataFrame, patients: DataFrame, max_terms: int | None = None) -> DataFrame:
    """How many cases and other patients use each vocabulary term at least once, and how far the two differ.

    ``totals`` comes from :func:`patient_term_totals`; ``patients`` has one row ``(subject_id, angus)`` per patient with
    notes.  The log odds ratio adds one half to each count, so it is finite for terms that one side never uses.
    """
    case = F.col("angus") == 1
    cases, others = patients.agg(F.count_if(case), F.count_if(~case)).first()
    found = (term_counts_from_totals(totals, vocab, max_terms).join(patients, "subject_id").groupBy("term")
             .agg(F.count_if(case).alias("case_patients"), F.count_if(~case).alias("other_patients")))
    a, c = F.col("case_patients"), F.col("other_patients")
    odds = (a + 0.5) * (others - c + 0.5) / ((cases - a + 0.5) * (c + 0.5))
    return found.select("*", F.try_divide(a, F.lit(cases)).alias("case_share"), F.try_divide(c, F.lit(others)).alias("other_share"),
                        F.log(odds).alias("log_odds_ratio"))


def note_volume(eligible: DataFrame, cohort: DataFrame | None = None, words=codes.NOTE_STOP_WORDS) -> DataFrame:
    """Per label: patients, notes and kept tokens of eligible notes with text.

    ``eligible`` may already carry ``angus`` (see ``cohort_columns`` of
    :func:`eligible_notes`); otherwise it is joined from ``cohort``.
    """
    if "angus" not in eligible.columns:
        eligible = eligible.join(cohort.select("subject_id", "angus"), "subject_id")
    notes = eligible.where(F.col("text").isNotNull()).select(
        "subject_id", "angus", tokenize(F.col("text")).alias("_raw"))
    per_note = remove_stop_words(notes, "_raw", "tokens", words).select(
        "subject_id", "angus", F.size("tokens").alias("k"))
    return (per_note.groupBy("angus")
            .agg(F.count_distinct("subject_id").alias("patients"), F.count(F.lit(1)).alias("notes"),
                 F.sum("k").cast("bigint").alias("tokens")))
