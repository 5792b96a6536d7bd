"""Sepsis cohort: Angus-rule admissions, onset day, last activity and the cohort table.

Design for scale: coded facts are reduced to one row of flags per admission
(``bool_or`` with map-side partial aggregation) before they meet the ICU
stays, and stays are reduced to one first-ICU-day per admission, so the only
join is admission-to-admission.  Dates are calendar days throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import codes

ROUTES = ("explicit", "organ", "ventilation")


def event_day(col) -> F.Column:
    """Calendar day of a timestamp (null stays null)."""
    return F.to_date(col)


def first_icu_day(stays: DataFrame) -> DataFrame:
    """One row per admission with a non-null ICU ``intime``: its subject and earliest ICU day."""
    return (stays.where(F.col("intime").isNotNull())
            .groupBy("hadm_id")
            .agg(F.min_by("subject_id", "intime").alias("subject_id"),
                 F.to_date(F.min("intime")).alias("first_icu_day")))


CRITERIA = ("explicit", "infection", "organ", "ventilation")


def flag_code_rows(diagnoses: DataFrame, procedures: DataFrame,
                   infection=codes.INFECTION_PREFIXES,
                   explicit=codes.EXPLICIT_SEPSIS_PREFIXES,
                   organ=codes.ORGAN_DYSFUNCTION_PREFIXES,
                   ventilation=codes.VENTILATION_PREFIXES) -> DataFrame:
    """Diagnosis and procedure rows narrowed to ``hadm_id`` and four criterion flags.

    Only rows that meet some criterion are kept, so the rows that reach a
    shuffle are few; works on batch and streaming inputs alike.
    """
    code = F.col("icd9_code")
    dx = diagnoses.select(
        "hadm_id",
        codes.prefix_match(code, explicit).alias("explicit"),
        codes.prefix_match(code, infection).alias("infection"),
        codes.prefix_match(code, organ).alias("organ"),
        F.lit(False).alias("ventilation"),
    ).where("explicit OR infection OR organ")
    px = procedures.select(
        "hadm_id",
        F.lit(False).alias("explicit"), F.lit(False).alias("infection"), F.lit(False).alias("organ"),
        codes.prefix_match(code, ventilation).alias("ventilation"),
    ).where("ventilation")
    return dx.unionByName(px)


def admission_code_flags(diagnoses: DataFrame, procedures: DataFrame, **code_sets) -> DataFrame:
    """One row per admission with any criterion code: four boolean flags.

    Flagged rows are aggregated once, so repeated rows and codes change nothing.
    """
    return (flag_code_rows(diagnoses, procedures, **code_sets).groupBy("hadm_id")
            .agg(*[F.bool_or(c).alias(c) for c in CRITERIA]))


def icu_admission_flags(diagnoses: DataFrame, procedures: DataFrame, stays: DataFrame, **code_sets) -> DataFrame:
    """Flags of admissions that have an ICU stay, with subject and first ICU day."""
    flags = admission_code_flags(diagnoses, procedures, **code_sets)
    return flags.join(first_icu_day(stays), "hadm_id")


def qualifies(explicit="explicit", infection="infection", organ="organ", ventilation="ventilation") -> F.Column:
    """Angus rule: explicit, or infection with organ dysfunction or ventilation."""
    return F.col(explicit) | (F.col(infection) & (F.col(organ) | F.col(ventilation)))


def criterion_admissions(diagnoses: DataFrame, procedures: DataFrame, stays: DataFrame, criterion: str,
                         **code_sets) -> DataFrame:
    """ICU admissions carrying one criterion (``infection``, ``explicit``, ``organ``, ``ventilation``)."""
    if criterion not in ("infection", "explicit", "organ", "ventilation"):
        raise ValueError(f"unknown criterion {criterion!r}")
    flags = icu_admission_flags(diagnoses, procedures, stays, **code_sets)
    return flags.where(F.col(criterion)).select("subject_id", "hadm_id", "first_icu_day")


def sepsis_onset(diagnoses: DataFrame, procedures: DataFrame, stays: DataFrame, **code_sets) -> DataFrame:
    """Patients meeting the Angus rule in an ICU admission, with the earliest such ICU day."""
    flags = icu_admission_flags(diagnoses, procedures, stays, **code_sets)
    return (flags.where(qualifies()).groupBy("subject_id")
            .agg(F.min("first_icu_day").alias("onset_date")))


def route_counts(diagnoses: DataFrame, procedures: DataFrame, stays: DataFrame, **code_sets) -> DataFrame:
    """Qualifying ICU admissions and their patients per route; routes overlap and all three appear."""
    flags = icu_admission_flags(diagnoses, procedures, stays, **code_sets)
    on_route = {
        "explicit": F.col("explicit"),
        "organ": F.col("infection") & F.col("organ"),
        "ventilation": F.col("infection") & F.col("ventilation"),
    }
    aggs = []
    for r in ROUTES:
        aggs += [F.count_if(on_route[r]).alias(f"{r}_a"),
                 F.count_distinct(F.when(on_route[r], F.col("subject_id"))).alias(f"{r}_p")]
    stacked = F.array(*[F.struct(F.lit(r).alias("route"), F.col(f"{r}_a").cast("bigint").alias("admissions"),
                                 F.col(f"{r}_p").cast("bigint").alias("patients")) for r in ROUTES])
    return flags.agg(*aggs).select(F.inline(stacked))


def last_activity(chartevents: DataFrame, labevents: DataFrame, noteevents: DataFrame) -> DataFrame:
    """Latest calendar day of ``charttime`` per patient over charted, lab and note rows.

    The three narrow projections are stacked and aggregated once; partial
    aggregation before the shuffle means a patient with a huge share of rows
    sends one row per map task.  Patients with only null times get null.
    """
    cols = [F.col("subject_id"), F.col("charttime")]
    stacked = chartevents.select(*cols).unionByName(labevents.select(*cols)).unionByName(noteevents.select(*cols))
    return (stacked.where(F.col("subject_id").isNotNull()).groupBy("subject_id")
            .agg(F.to_date(F.max("charttime")).alias("last_date")))


def build_cohort(onset: DataFrame, last: DataFrame, patients: DataFrame | None = None) -> DataFrame:
    """One row per patient with an onset or any activity: label ``angus`` and index date ``maxDate``."""
    both = onset.join(last, "subject_id", "full_outer")
    cohort = both.select(
        "subject_id",
        F.when(F.col("onset_date").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("angus"),
        F.coalesce(F.col("onset_date"), F.col("last_date")).alias("maxDate"),
    )
    if patients is None:
        return cohort
    demo = patients.select("subject_id", "gender", "dob", "age_group")
    return cohort.join(demo, "subject_id", "left").select(
        "subject_id", "angus", "maxDate", "gender", "dob", "age_group")


def anchor_day(lead_days: int = 1) -> F.Column:
    """The day vital windows count back from: ``maxDate`` minus ``lead_days`` for cases, else ``maxDate``."""
    return F.when(F.col("angus") == 1, F.date_sub("maxDate", lead_days)).otherwise(F.col("maxDate"))


def anchor_days(cohort: DataFrame, lead_days: int = 1) -> DataFrame:
    """``(subject_id, angus, maxDate, lastDay)`` per cohort patient."""
    return cohort.select("subject_id", "angus", "maxDate", anchor_day(lead_days).alias("lastDay"))


def onset_follow_up(onset: DataFrame, last: DataFrame) -> DataFrame:
    """Days from each case's onset to its last activity (negative when activity ends earlier)."""
    return (onset.join(last, "subject_id", "left")
            .select("subject_id", "onset_date", "last_date",
                    F.datediff("last_date", "onset_date").alias("gap_days")))


def survival_curve(observed: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier estimate per value of ``group``: ``(group, days, at_risk, deaths, survival)``.

    ``observed`` has ``group``, ``days`` (time to death or to the last observation) and ``died``.  Rows with null or
    negative ``days`` are left out; those last observed on a day count as at risk on it.  Patients become one row per
    group and day first, so the running figures range over days only.
    """
    daily = observed.where("days >= 0").groupBy(group, "days").agg(F.count("*").alias("n"), F.count_if("died").alias("deaths"))
    by_day = Window.partitionBy(group).orderBy("days")
    left = daily.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return left.where("deaths > 0").select(
        group, "days", "at_risk", "deaths", F.product(1 - F.col("deaths") / F.col("at_risk")).over(by_day).alias("survival"))


def distinct_patients(df: DataFrame, step: str, key: str = "subject_id") -> DataFrame:
    """``(step, n)`` with the number of distinct non-null patients in ``df``."""
    return df.where(F.col(key).isNotNull()).agg(F.count_distinct(key).alias("n")).select(
        F.lit(step).alias("step"), F.col("n").cast("bigint"))


def cohort_counts(steps: list[tuple[str, DataFrame]], key: str = "subject_id") -> DataFrame:
    """Stack the distinct patient counts of several steps, in the given order."""
    out = None
    for step, df in steps:
        part = distinct_patients(df, step, key)
        out = part if out is None else out.unionByName(part)
    return out
