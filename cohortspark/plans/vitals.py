"""Vital-sign jobs: labelled rows, per-patient statistics, anchored windows and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort as C
from ..operators import vitals as V
from ..session import new_work_dir
from ..sources.tables import Tables
from .cohort import ANCHOR_DAYS_SQL, SEPSIS_COHORT_SQL, cohort_table


def _anchors(spark: SparkSession, root: str) -> DataFrame:
    return C.anchor_days(cohort_table(spark, root))


def labelled_vitals(spark: SparkSession, root: str) -> DataFrame:
    """Each charted vital row named by its vital, with time and value."""
    return V.label_items(Tables(spark, root).chartevents)


def vital_measurement_stats(spark: SparkSession, root: str) -> DataFrame:
    """Max, exact median, mean, sample std and row count per patient and vital over all rows."""
    return V.measurement_stats(Tables(spark, root).chartevents)


def _window_job(window: str, doc: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return V.single_window(Tables(spark, root).chartevents, _anchors(spark, root), window)
    job.__doc__ = doc
    return job


last_day_vitals = _window_job("lastDay", "Vital statistics of each cohort patient on the anchor day.")
week_vitals = _window_job("week", "Vital statistics 1 to 8 days before the anchor day.")
month_vitals = _window_job("month", "Vital statistics 9 to 31 days before the anchor day.")
history_vitals = _window_job("history", "Vital statistics over the whole record, after the anchor included.")
history_vitals_cutoff = _window_job("history_cutoff", "Vital statistics over the record up to the anchor day.")


def cohort_vital_profile(spark: SparkSession, root: str) -> DataFrame:
    """Cases versus other patients: vital levels in the month up to the anchor day."""
    return V.vital_profile(Tables(spark, root).chartevents, _anchors(spark, root))


def daily_vital_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Vital signs of each cohort patient day by day over the month up to the anchor day, as input for sequence models."""
    return V.daily_sequences(Tables(spark, root).chartevents, _anchors(spark, root))


def approx_vital_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median per patient and vital, with memory bounded per group."""
    return V.approx_medians(Tables(spark, root).chartevents)


def vital_feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Cohort columns plus the 80 zero-filled window features, one row per cohort patient."""
    t = Tables(spark, root)
    return V.feature_matrix(t.chartevents, cohort_table(spark, root))


def chartevents_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split charted rows into clean and quarantined tables; returns the quarantined rows.

    Both tables are written by one scan as partitions of one dataset
    (``table=clean`` and ``table=quarantine``), and the job checks that the
    two together hold every input row.
    """
    t = Tables(spark, root)
    labelled = V.split_quarantine(t.chartevents, t.d_items)
    out = new_work_dir(spark, "chartevents_quarantine")
    (labelled.withColumn("table", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
     .write.mode("overwrite").partitionBy("table").parquet(out))
    written = {r["table"]: r["count"] for r in spark.read.parquet(out).groupBy("table").count().collect()}
    expected = t.chartevents.count()
    if sum(written.values()) != expected:
        raise RuntimeError(f"quarantine split wrote {written} rows for {expected} input rows")
    quarantined = spark.read.parquet(f"{out}/table=quarantine") if written.get("quarantine") else None
    if quarantined is None:
        return labelled.where("false").select(*t.chartevents.columns, "reason")
    return quarantined.select(*t.chartevents.columns, "reason")


_VITALS_SQL = """
SELECT subject_id,
  CASE WHEN itemid IN (211, 220045) THEN 'heartRate' WHEN itemid IN (442, 224167) THEN 'manualBP'
       WHEN itemid = 228234 THEN 'respiration' WHEN itemid = 228232 THEN 'oxygenSaturation'
       WHEN itemid = 226329 THEN 'bloodTemperature' END AS vital,
  CAST(charttime AS DATE) AS day, CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END AS x,
  row_id, charttime, valuenum
FROM chartevents WHERE itemid IN (211, 220045, 442, 224167, 228234, 228232, 226329)
"""

LABELLED_VITALS_SQL = f"SELECT row_id, subject_id, vital, charttime, valuenum FROM ({_VITALS_SQL}) v"

VITAL_MEASUREMENT_STATS_SQL = f"""
SELECT subject_id, vital, count(*) AS len, max(x) AS max, avg(x) AS mean, median(x) AS median,
  stddev_samp(x) AS std
FROM ({_VITALS_SQL}) v GROUP BY subject_id, vital
"""

_WINDOW_CONDITIONS = {
    "lastDay": "a.lastDay - v.day = 0",
    "week": "a.lastDay - v.day BETWEEN 1 AND 8",
    "month": "a.lastDay - v.day BETWEEN 9 AND 31",
    "history": "TRUE",
    "history_cutoff": "a.lastDay - v.day >= 0",
}

WINDOW_VITALS_SQL = {
    w: f"""
SELECT v.subject_id, v.vital, count(*) AS len, avg(x) AS mean, median(x) AS median, stddev_samp(x) AS std
FROM ({_VITALS_SQL}) v JOIN ({ANCHOR_DAYS_SQL}) a ON a.subject_id = v.subject_id
WHERE {cond} GROUP BY v.subject_id, v.vital
""" for w, cond in _WINDOW_CONDITIONS.items()
}

COHORT_VITAL_PROFILE_SQL = f"""
SELECT a.angus, v.vital, count(DISTINCT v.subject_id) AS patients, count(*) AS rows, avg(x) AS mean_value
FROM ({_VITALS_SQL}) v JOIN ({ANCHOR_DAYS_SQL}) a ON a.subject_id = v.subject_id
WHERE a.lastDay - v.day BETWEEN 0 AND 31 AND x IS NOT NULL GROUP BY a.angus, v.vital
"""

_DAILY = {v: f"max(CASE WHEN vital = '{v}' THEN mean END) AS {v}, coalesce(max(CASE WHEN vital = '{v}' THEN n END), 0) AS {v}_n"
          for v in sorted(V.codes.VITAL_NAMES)}

DAILY_VITAL_SEQUENCES_SQL = f"""
WITH a AS (SELECT * FROM ({ANCHOR_DAYS_SQL}) x WHERE lastDay IS NOT NULL),
r AS (SELECT a.subject_id, a.lastDay - v.day AS day, vital, avg(x) AS mean, count(*) AS n
      FROM ({_VITALS_SQL}) v JOIN a ON a.subject_id = v.subject_id WHERE x IS NOT NULL GROUP BY ALL),
g AS (SELECT a.subject_id, CAST(d.day AS INTEGER) AS day, a.angus, {", ".join(_DAILY.values())}
      FROM a CROSS JOIN range(32) d(day) LEFT JOIN r ON r.subject_id = a.subject_id AND r.day = d.day GROUP BY ALL)
SELECT subject_id, day, angus,
  {", ".join(f"coalesce(last_value({v} IGNORE NULLS) OVER w, 0.0) AS {v}, {v}_n" for v in _DAILY)}
FROM g WINDOW w AS (PARTITION BY subject_id ORDER BY day DESC ROWS UNBOUNDED PRECEDING)
"""

CHARTEVENTS_QUARANTINE_SQL = """
SELECT c.*, CASE WHEN c.charttime IS NULL THEN 'no_charttime' WHEN c.error = 1 THEN 'error_flag'
  ELSE 'unknown_item' END AS reason
FROM chartevents c
WHERE c.charttime IS NULL OR c.error = 1 OR c.itemid NOT IN (SELECT itemid FROM d_items)
"""


def _feature_cell(name: str) -> str:
    window, _, stat, vital = name.split("_", 3)
    return (f"coalesce(max(CASE WHEN w.window = '{window}' AND w.vital = '{vital}' "
            f"THEN CAST(w.{stat} AS DOUBLE) END), 0.0) AS \"{name}\"")


VITAL_FEATURE_MATRIX_SQL = f"""
WITH a AS (
  SELECT c.*, CASE WHEN angus = 1 THEN CAST(maxDate - INTERVAL 1 DAY AS DATE) ELSE maxDate END AS lastDay
  FROM ({SEPSIS_COHORT_SQL}) c),
w AS ({" UNION ALL ".join(f"SELECT '{win}' AS window, * FROM ({WINDOW_VITALS_SQL[win]}) s{i}"
                          for i, win in enumerate(V.FEATURE_WINDOWS))})
SELECT a.subject_id, a.angus, a.maxDate, a.gender, a.dob, a.age_group, a.lastDay,
  {", ".join(_feature_cell(n) for n in V.feature_names())}
FROM a LEFT JOIN w ON w.subject_id = a.subject_id
GROUP BY a.subject_id, a.angus, a.maxDate, a.gender, a.dob, a.age_group, a.lastDay
"""
