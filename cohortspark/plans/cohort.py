"""Cohort jobs over a folder of clinical tables.

Each job takes ``(spark, root)`` where ``root`` holds one Parquet dataset per
table, and returns a DataFrame.  Jobs that deliver files write them below the
session's work folder and return what was written, read back.
The ``*_SQL`` constants state the same results in plain SQL over the tables
as views; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import cohort as C
from ..operators import vitals as V
from ..session import materialize, new_work_dir
from ..sources.large_csv import read_large_csv
from ..sources.tables import SCHEMAS, Tables, register_tables
from ..sources.text_files import has_line_breaks, read_csv, write_csv

ONSET_SCHEMA = T.StructType([T.StructField("subject_id", T.LongType()), T.StructField("onset_date", T.DateType())])
LAST_SCHEMA = T.StructType([T.StructField("subject_id", T.LongType()), T.StructField("last_date", T.DateType())])


def onset_table(spark: SparkSession, root: str) -> DataFrame:
    """``(subject_id, onset_date)`` of the Angus cases, as a lazy table (nothing written)."""
    t = Tables(spark, root)
    return C.sepsis_onset(t.diagnoses_icd, t.procedures_icd, t.icustays)


def last_activity_table(spark: SparkSession, root: str) -> DataFrame:
    """``(subject_id, last_date)`` of every active patient, as a lazy table (nothing written)."""
    t = Tables(spark, root)
    return C.last_activity(t.chartevents, t.labevents, t.noteevents)


def cohort_table(spark: SparkSession, root: str) -> DataFrame:
    """The study cohort (label, index date, demographics), as a lazy table (nothing written)."""
    t = Tables(spark, root)
    return C.build_cohort(onset_table(spark, root), last_activity_table(spark, root), t.patients)


def sepsis_onset(spark: SparkSession, root: str) -> DataFrame:
    """Angus severe-sepsis onset per patient, delivered as one headerless CSV file.

    The inputs are registered as views named after their files and the
    onset is computed from those views, as a SQL user would query them.
    """
    views = register_tables(spark, root, ["diagnoses_icd", "procedures_icd", "icustays"])
    onset = C.sepsis_onset(views["diagnoses_icd"], views["procedures_icd"], views["icustays"])
    out = new_work_dir(spark, "sepsis_onset")
    write_csv(onset, out, header=False, single_file=True)
    return read_csv(spark, out, ONSET_SCHEMA, header=False)


def last_activity(spark: SparkSession, root: str) -> DataFrame:
    """Last calendar day of charted, lab or timed note activity, as one headerless CSV file."""
    out = new_work_dir(spark, "last_activity")
    write_csv(last_activity_table(spark, root), out, header=False, single_file=True)
    return read_csv(spark, out, LAST_SCHEMA, header=False)


def vital_events_extract(spark: SparkSession, root: str) -> DataFrame:
    """Charted rows of the seven vital items, unchanged, written as one headerless CSV file.

    The write also notes whether any field holds a line break; if none does, the file is read back in one pass.
    """
    events = V.filter_items(Tables(spark, root).chartevents)
    out = new_work_dir(spark, "vital_events")
    written = Observation()
    write_csv(events.observe(written, has_line_breaks(events).alias("line_breaks")), out, header=False, single_file=True)
    return read_large_csv(spark, out, SCHEMAS["chartevents"], header=False, line_breaks=bool(written.get["line_breaks"]))


def sepsis_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Study cohort (label, index date, demographics), written as a Parquet table."""
    out = new_work_dir(spark, "sepsis_cohort")
    cohort_table(spark, root).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


_CRITERION_WORDS = {"infection": "infection", "explicit": "explicit severe-sepsis",
                    "organ": "acute organ dysfunction", "ventilation": "mechanical ventilation"}


def _criterion(criterion: str, name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        t = Tables(spark, root)
        return C.criterion_admissions(t.diagnoses_icd, t.procedures_icd, t.icustays, criterion)
    job.__name__ = name
    job.__doc__ = f"ICU admissions carrying {_CRITERION_WORDS[criterion]} codes, dated by their first ICU day."
    return job


infection_admissions = _criterion("infection", "infection_admissions")
explicit_sepsis_admissions = _criterion("explicit", "explicit_sepsis_admissions")
organ_dysfunction_admissions = _criterion("organ", "organ_dysfunction_admissions")
ventilation_admissions = _criterion("ventilation", "ventilation_admissions")


def sepsis_route_counts(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying ICU admissions and patients per route (explicit, organ, ventilation)."""
    t = Tables(spark, root)
    return C.route_counts(t.diagnoses_icd, t.procedures_icd, t.icustays)


def cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Distinct patients left at each step from raw tables to the modelling population."""
    t = Tables(spark, root)
    cohort = materialize(spark, cohort_table(spark, root), "cohort")
    indexed = cohort.where(F.col("maxDate").isNotNull())
    vital_patients = V.filter_items(t.chartevents).select("subject_id").distinct()
    with_vitals = cohort.join(vital_patients, "subject_id", "left_semi")
    notes = t.noteevents.where(F.col("text").isNotNull()).groupBy("subject_id").agg(
        F.min("chartdate").alias("first_note"))
    eligible = cohort.join(notes, "subject_id").where("first_note <= maxDate")
    return C.cohort_counts([
        ("patients", t.patients),
        ("with_icu_stay", t.icustays.where(F.col("intime").isNotNull())),
        ("onset", onset_table(spark, root)),
        ("cohort", cohort),
        ("cohort_with_index_date", indexed),
        ("with_vitals", with_vitals),
        ("with_eligible_notes", eligible),
    ])


def cohort_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Hospital deaths and ICU days of sepsis cases and other patients by age group.

    Admissions and stays become one row per patient before they meet the cohort.
    """
    t = Tables(spark, root)
    died = t.admissions.groupBy("subject_id").agg(F.max((F.col("hospital_expire_flag") == 1).cast("int")).alias("died"))
    days = t.icustays.where(~F.isnan("los")).groupBy("subject_id").agg(F.sum("los").alias("days"))
    known = cohort_table(spark, root).select("subject_id", "angus", "age_group").join(died, "subject_id", "left").join(
        days, "subject_id", "left").fillna(0, ["died"]).fillna(0.0, ["days"])
    return known.groupBy("angus", "age_group").agg(
        F.count("*").alias("patients"), F.sum("died").cast("long").alias("deaths"), F.avg("died").alias("death_share"),
        F.avg("days").alias("mean_icu_days"), F.percentile("days", F.lit(0.5)).alias("median_icu_days"))


def onset_to_last_activity_gap(spark: SparkSession, root: str) -> DataFrame:
    """Days from each case's onset to its last recorded activity."""
    return C.onset_follow_up(onset_table(spark, root), last_activity_table(spark, root))


def onset_survival(spark: SparkSession, root: str) -> DataFrame:
    """How long sepsis cases survive after onset, by age group; those not known to have died count while observed."""
    cases = onset_table(spark, root).join(Tables(spark, root).patients.select("subject_id", "age_group", "dod"), "subject_id", "left")
    end = F.coalesce(F.to_date("dod"), F.col("last_date"))
    observed = cases.join(last_activity_table(spark, root), "subject_id", "left").select(
        "age_group", F.datediff(end, "onset_date").alias("days"), F.col("dod").isNotNull().alias("died"))
    return C.survival_curve(observed, "age_group")


def anchor_days(spark: SparkSession, root: str) -> DataFrame:
    """Anchor day of each cohort patient for the vital windows."""
    return C.anchor_days(cohort_table(spark, root))


_FLAGS_SQL = """
WITH stay AS (
  SELECT hadm_id, arg_min(subject_id, intime) AS subject_id, CAST(min(intime) AS DATE) AS first_icu_day
  FROM icustays WHERE intime IS NOT NULL GROUP BY hadm_id),
dx AS (
  SELECT hadm_id,
    bool_or(substr(icd9_code, 1, 5) IN ('99592', '78552')) AS explicit,
    bool_or(substr(icd9_code, 1, 3) IN ('001','002','003','004','005','008','009','010','011','012','013',
      '014','015','016','017','018','020','021','022','023','024','025','026','027','030','031','032','033',
      '034','035','036','037','038','039','040','041','090','091','092','093','094','095','096','097','098',
      '100','101','102','103','104','110','111','112','114','115','116','117','118','320','322','324','325',
      '420','421','451','461','462','463','464','465','481','482','485','486','494','510','513','540','541',
      '542','566','567','590','597','601','614','615','616','681','682','683','686','730')
      OR substr(icd9_code, 1, 4) IN ('5695','5720','5721','5750','5990','7110','7907','9966','9985','9993')
      OR substr(icd9_code, 1, 5) IN ('49121','56201','56203','56211','56213','56983')) AS infection,
    bool_or(substr(icd9_code, 1, 3) IN ('293','458','570','584')
      OR substr(icd9_code, 1, 4) IN ('2866','2869','2874','2875','3481','3483','5734','7855')) AS organ
  FROM diagnoses_icd WHERE icd9_code IS NOT NULL GROUP BY hadm_id),
px AS (
  SELECT hadm_id, bool_or(substr(icd9_code, 1, 4) IN ('9670','9671','9672')) AS ventilation
  FROM procedures_icd WHERE icd9_code IS NOT NULL GROUP BY hadm_id),
adm AS (
  SELECT s.hadm_id, s.subject_id, s.first_icu_day,
    coalesce(dx.explicit, false) AS explicit, coalesce(dx.infection, false) AS infection,
    coalesce(dx.organ, false) AS organ, coalesce(px.ventilation, false) AS ventilation
  FROM stay s LEFT JOIN dx USING (hadm_id) LEFT JOIN px USING (hadm_id))
"""

SEPSIS_ONSET_SQL = _FLAGS_SQL + """
SELECT subject_id, min(first_icu_day) AS onset_date FROM adm
WHERE explicit OR (infection AND (organ OR ventilation)) GROUP BY subject_id
"""

CRITERION_ADMISSIONS_SQL = {
    c: _FLAGS_SQL + f"SELECT subject_id, hadm_id, first_icu_day FROM adm WHERE {c}"
    for c in ("infection", "explicit", "organ", "ventilation")
}

SEPSIS_ROUTE_COUNTS_SQL = _FLAGS_SQL + """
, r AS (
  SELECT 'explicit' AS route, hadm_id, subject_id FROM adm WHERE explicit
  UNION ALL SELECT 'organ', hadm_id, subject_id FROM adm WHERE infection AND organ
  UNION ALL SELECT 'ventilation', hadm_id, subject_id FROM adm WHERE infection AND ventilation)
SELECT k.route, CAST(count(r.hadm_id) AS BIGINT) AS admissions, CAST(count(DISTINCT r.subject_id) AS BIGINT) AS patients
FROM (VALUES ('explicit'), ('organ'), ('ventilation')) k(route) LEFT JOIN r USING (route)
GROUP BY k.route
"""

LAST_ACTIVITY_SQL = """
SELECT subject_id, CAST(max(charttime) AS DATE) AS last_date FROM (
  SELECT subject_id, charttime FROM chartevents
  UNION ALL SELECT subject_id, charttime FROM labevents
  UNION ALL SELECT subject_id, charttime FROM noteevents) a
WHERE subject_id IS NOT NULL GROUP BY subject_id
"""

VITAL_EVENTS_EXTRACT_SQL = """
SELECT * FROM chartevents WHERE itemid IN (211, 220045, 442, 224167, 228234, 228232, 226329)
"""

SEPSIS_COHORT_SQL = f"""
WITH onset AS ({SEPSIS_ONSET_SQL}), last AS ({LAST_ACTIVITY_SQL}),
ids AS (SELECT subject_id FROM onset UNION SELECT subject_id FROM last)
SELECT ids.subject_id, CASE WHEN onset.subject_id IS NULL THEN 0 ELSE 1 END AS angus,
  CASE WHEN onset.subject_id IS NULL THEN last.last_date ELSE onset.onset_date END AS maxDate,
  p.gender, p.dob, p.age_group
FROM ids LEFT JOIN onset USING (subject_id) LEFT JOIN last USING (subject_id)
LEFT JOIN patients p USING (subject_id)
"""

ANCHOR_DAYS_SQL = f"""
SELECT subject_id, angus, maxDate,
  CASE WHEN angus = 1 THEN CAST(maxDate - INTERVAL 1 DAY AS DATE) ELSE maxDate END AS lastDay
FROM ({SEPSIS_COHORT_SQL}) c
"""

ONSET_TO_LAST_ACTIVITY_GAP_SQL = f"""
SELECT o.subject_id, o.onset_date, l.last_date, CAST(l.last_date - o.onset_date AS INTEGER) AS gap_days
FROM ({SEPSIS_ONSET_SQL}) o LEFT JOIN ({LAST_ACTIVITY_SQL}) l USING (subject_id)
"""

ONSET_SURVIVAL_SQL = f"""
WITH f AS (
  SELECT p.age_group, p.dod IS NOT NULL AS died,
    CAST(coalesce(CAST(p.dod AS DATE), l.last_date) - o.onset_date AS INTEGER) AS days
  FROM ({SEPSIS_ONSET_SQL}) o LEFT JOIN patients p USING (subject_id) LEFT JOIN ({LAST_ACTIVITY_SQL}) l USING (subject_id)),
d AS (SELECT age_group, days, count(*) AS n, count(*) FILTER (died) AS deaths FROM f WHERE days >= 0 GROUP BY ALL),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY age_group ORDER BY days DESC) AS BIGINT) AS at_risk FROM d)
SELECT age_group, days, at_risk, deaths,
  product(1 - deaths / at_risk) OVER (PARTITION BY age_group ORDER BY days) AS survival
FROM r WHERE deaths > 0
"""

COHORT_ATTRITION_SQL = f"""
WITH cohort AS ({SEPSIS_COHORT_SQL})
SELECT 'patients' AS step, CAST(count(DISTINCT subject_id) AS BIGINT) AS n FROM patients
UNION ALL SELECT 'with_icu_stay', count(DISTINCT subject_id) FROM icustays WHERE intime IS NOT NULL
UNION ALL SELECT 'onset', count(DISTINCT subject_id) FROM ({SEPSIS_ONSET_SQL}) o
UNION ALL SELECT 'cohort', count(DISTINCT subject_id) FROM cohort
UNION ALL SELECT 'cohort_with_index_date', count(DISTINCT subject_id) FROM cohort WHERE maxDate IS NOT NULL
UNION ALL SELECT 'with_vitals', count(DISTINCT c.subject_id) FROM cohort c
  WHERE EXISTS (SELECT 1 FROM chartevents e WHERE e.subject_id = c.subject_id
                AND e.itemid IN (211, 220045, 442, 224167, 228234, 228232, 226329))
UNION ALL SELECT 'with_eligible_notes', count(DISTINCT c.subject_id) FROM cohort c
  WHERE EXISTS (SELECT 1 FROM noteevents n WHERE n.subject_id = c.subject_id AND n.text IS NOT NULL
                AND n.chartdate <= c.maxDate)
"""
