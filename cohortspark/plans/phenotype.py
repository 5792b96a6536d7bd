"""Diabetes phenotype jobs over the medication, lab result and diagnostic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import phenotype as PH
from ..session import new_work_dir
from ..sources.tables import read_table


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "medication"), read_table(spark, root, "lab_result"),
            read_table(spark, root, "diagnostic"))


def diabetes_phenotype(spark: SparkSession, root: str) -> DataFrame:
    """Case (1), control (0) or other (3) per known patient, written as a label table."""
    med, lab, dx = _tables(spark, root)
    out = new_work_dir(spark, "diabetes_phenotype")
    PH.phenotype(med, lab, dx).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def diabetes_phenotype_strict(spark: SparkSession, root: str) -> DataFrame:
    """Exactly one label per known patient."""
    return PH.phenotype_strict(*_tables(spark, root))


def diabetes_cases(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 diabetes cases and the path by which each qualifies."""
    med, _, dx = _tables(spark, root)
    return PH.diabetes_cases(med, dx)


def diabetes_controls(spark: SparkSession, root: str) -> DataFrame:
    """Control patients: a normal glucose test and a diagnosis unrelated to diabetes."""
    _, lab, dx = _tables(spark, root)
    return PH.diabetes_controls(lab, dx)


def first_drug_class_dates(spark: SparkSession, root: str) -> DataFrame:
    """First date of a type-1 and of a type-2 drug per patient."""
    med, _, _ = _tables(spark, root)
    return PH.first_drug_dates(med).select("patient_id", "first_type1_date", "first_type2_date")


def normal_glucose_labs(spark: SparkSession, root: str) -> DataFrame:
    """Glucose results that break no abnormal-glucose threshold."""
    _, lab, _ = _tables(spark, root)
    return PH.normal_glucose(lab)


def phenotype_patients(spark: SparkSession, root: str) -> DataFrame:
    """Every patient of the phenotype tables and where it appears."""
    return PH.known_patients(*_tables(spark, root))


def diabetes_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Patients per label in the default and strict modes."""
    flags = PH.patient_flags(*_tables(spark, root))
    return PH.label_counts({"default": PH.default_labels(flags), "strict": PH.strict_labels(flags)})


_T1_CODES = "'250.01','250.03','250.11','250.13','250.21','250.23','250.31','250.33','250.41','250.43'," \
            "'250.51','250.53','250.61','250.63','250.71','250.73','250.81','250.83','250.91','250.93'"
_T2_CODES = "'250.3','250.32','250.2','250.22','250.9','250.92','250.8','250.82','250.7','250.72','250.6'," \
            "'250.62','250.5','250.52','250.4','250.42','250.00','250.02'"
_RELATED = _T1_CODES + "," + _T2_CODES + ",'790.21','790.22','790.2','790.29','648.81','648.82','648.83'," \
    "'648.84','648','648.01','648.02','648.03','648.04','791.5','277.7','V77.1','256.4'"
_T1_DRUGS = "'lantus','insulin glargine','insulin aspart','insulin detemir','insulin lente','insulin nph'," \
            "'insulin reg','insulin,ultralente'"
_T2_DRUGS = "'chlorpropamide','diabinese','diabanase','diabinase','glipizide','glucotrol','glucotrol xl'," \
    "'glucatrol ','glyburide','micronase','glynase','diabetamide','diabeta','glimepiride','amaryl','repaglinide'," \
    "'prandin','nateglinide','metformin','rosiglitazone','pioglitazone','acarbose','miglitol','sitagliptin'," \
    "'exenatide','tolazamide','acetohexamide','troglitazone','tolbutamide','avandia','actos'"

FIRST_DRUG_CLASS_DATES_SQL = f"""
SELECT patient_id, min(CASE WHEN lower(medicine) IN ({_T1_DRUGS}) THEN date END) AS first_type1_date,
  min(CASE WHEN lower(medicine) IN ({_T2_DRUGS}) THEN date END) AS first_type2_date
FROM medication WHERE lower(medicine) IN ({_T1_DRUGS}) OR lower(medicine) IN ({_T2_DRUGS})
GROUP BY patient_id
"""

DIABETES_CASES_SQL = f"""
WITH t2dx AS (SELECT DISTINCT patient_id FROM diagnostic WHERE code IN ({_T2_CODES})),
m1 AS (SELECT patient_id, min(date) AS d FROM medication WHERE lower(medicine) IN ({_T1_DRUGS}) GROUP BY patient_id),
m2 AS (SELECT patient_id, min(date) AS d FROM medication WHERE lower(medicine) IN ({_T2_DRUGS}) GROUP BY patient_id)
SELECT patient_id, 'A' AS path FROM t2dx WHERE patient_id NOT IN (SELECT patient_id FROM m1)
UNION ALL
SELECT patient_id, 'B' FROM t2dx WHERE patient_id IN (SELECT patient_id FROM m1)
  AND patient_id NOT IN (SELECT patient_id FROM m2)
UNION ALL
SELECT t.patient_id, 'C' FROM t2dx t JOIN m1 ON m1.patient_id = t.patient_id JOIN m2 ON m2.patient_id = t.patient_id
  WHERE m2.d < m1.d
"""

NORMAL_GLUCOSE_LABS_SQL = """
SELECT * FROM lab_result
WHERE (test_name LIKE '%glucose%' OR test_name LIKE '%Glucose%')
  AND NOT coalesce((test_name IN ('Fasting Glucose', 'Fasting blood glucose', 'fasting plasma glucose') AND value >= 110)
              OR (test_name IN ('Glucose', 'glucose', 'Glucose, Serum') AND value > 110), false)
"""

DIABETES_CONTROLS_SQL = f"""
SELECT DISTINCT d.patient_id FROM diagnostic d
WHERE (d.code IS NULL OR d.code NOT IN ({_RELATED}))
  AND d.patient_id IN (SELECT patient_id FROM ({NORMAL_GLUCOSE_LABS_SQL}) g)
"""

PHENOTYPE_PATIENTS_SQL = """
WITH ids AS (SELECT patient_id FROM medication UNION SELECT patient_id FROM lab_result
             UNION SELECT patient_id FROM diagnostic)
SELECT i.patient_id,
  EXISTS (SELECT 1 FROM medication m WHERE m.patient_id = i.patient_id) AS in_medication,
  EXISTS (SELECT 1 FROM lab_result l WHERE l.patient_id = i.patient_id) AS in_lab_result,
  EXISTS (SELECT 1 FROM diagnostic d WHERE d.patient_id = i.patient_id) AS in_diagnostic
FROM ids i WHERE i.patient_id IS NOT NULL
"""

DIABETES_PHENOTYPE_SQL = f"""
WITH cases AS (SELECT patient_id FROM ({DIABETES_CASES_SQL}) c),
controls AS ({DIABETES_CONTROLS_SQL}),
ids AS (SELECT patient_id FROM ({PHENOTYPE_PATIENTS_SQL}) p)
SELECT patient_id, 1 AS label FROM cases
UNION ALL SELECT patient_id, 0 FROM controls
UNION ALL SELECT patient_id, 3 FROM ids
  WHERE patient_id NOT IN (SELECT patient_id FROM cases) AND patient_id NOT IN (SELECT patient_id FROM controls)
"""

DIABETES_PHENOTYPE_STRICT_SQL = f"""
WITH ids AS (SELECT patient_id FROM ({PHENOTYPE_PATIENTS_SQL}) p),
cases AS (SELECT patient_id FROM ({DIABETES_CASES_SQL}) c
          WHERE patient_id NOT IN (SELECT patient_id FROM diagnostic WHERE code IN ({_T1_CODES}))),
controls AS (SELECT patient_id FROM ({DIABETES_CONTROLS_SQL}) k
  WHERE patient_id NOT IN (SELECT patient_id FROM diagnostic WHERE code IN ({_RELATED}))
    AND patient_id NOT IN (SELECT patient_id FROM lab_result
      WHERE (test_name IN ('Fasting Glucose', 'Fasting blood glucose', 'fasting plasma glucose') AND value >= 110)
         OR (test_name IN ('Glucose', 'glucose', 'Glucose, Serum') AND value > 110)))
SELECT patient_id, CASE WHEN patient_id IN (SELECT patient_id FROM cases) THEN 1
  WHEN patient_id IN (SELECT patient_id FROM controls) THEN 0 ELSE 3 END AS label
FROM ids
"""

DIABETES_LABEL_COUNTS_SQL = f"""
WITH d AS ({DIABETES_PHENOTYPE_SQL}), s AS ({DIABETES_PHENOTYPE_STRICT_SQL})
SELECT m.mode, l.label, CAST((SELECT count(*) FROM d WHERE d.label = l.label) AS BIGINT) AS n
FROM (VALUES ('default')) m(mode), (VALUES (0), (1), (3)) l(label)
UNION ALL
SELECT 'strict', l.label, CAST((SELECT count(*) FROM s WHERE s.label = l.label) AS BIGINT)
FROM (VALUES (0), (1), (3)) l(label)
"""
