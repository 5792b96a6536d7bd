"""Type-2 diabetes phenotype from medication orders, lab results and diagnosis codes.

Every rule is a per-patient flag.  The three record tables are each
reduced once, with map-side partial aggregation, to per-patient flags that
are stacked and combined by one aggregation (:func:`patient_flags`); cases,
controls, labels and counts are all column expressions over that one table,
so no record table is scanned twice and no join is needed.  Patients are
never collected to the driver or searched in a list.  ``patient_id`` is
compared exactly, so an id with a trailing space is a different patient.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import codes

def drug_class_flags(medication: DataFrame, type1=codes.T1DM_DRUGS, type2=codes.T2DM_DRUGS) -> DataFrame:
    """Medication rows with ``t1``/``t2``: the lower-cased, untrimmed name is in the drug class."""
    return medication.select("patient_id", "date",
                             codes.in_code_set(F.col("medicine"), type1, fold_case=True).alias("t1"),
                             codes.in_code_set(F.col("medicine"), type2, fold_case=True).alias("t2"))


def is_glucose_test(test_name: F.Column) -> F.Column:
    return test_name.contains("glucose") | test_name.contains("Glucose")


def is_abnormal_glucose(test_name: F.Column, value: F.Column) -> F.Column:
    """Fasting tests at or above the threshold, random tests above it; null values are never abnormal."""
    fasting = test_name.isin(list(codes.FASTING_GLUCOSE_TESTS)) & (value >= codes.GLUCOSE_THRESHOLD)
    random = test_name.isin(list(codes.RANDOM_GLUCOSE_TESTS)) & (value > codes.GLUCOSE_THRESHOLD)
    return F.coalesce(fasting | random, F.lit(False))


def is_normal_glucose(test_name: F.Column, value: F.Column) -> F.Column:
    return F.coalesce(is_glucose_test(test_name), F.lit(False)) & ~is_abnormal_glucose(test_name, value)


def normal_glucose(lab_result: DataFrame) -> DataFrame:
    """Glucose test rows that break no abnormal-glucose threshold, unchanged."""
    return lab_result.where(is_normal_glucose(F.col("test_name"), F.col("value")))


_FLAG_COLUMNS = ("in_medication", "in_lab_result", "in_diagnostic", "has_type1", "has_type2",
                 "t1_code", "t2_code", "related_code", "unrelated_code", "normal_glucose", "abnormal_glucose")
_DATE_COLUMNS = ("first_type1_date", "first_type2_date")


def _rows(df: DataFrame, **cols: F.Column) -> DataFrame:
    """``patient_id`` and every flag column; those not given are null."""
    out = [F.col("patient_id")]
    for c in _FLAG_COLUMNS:
        out.append(cols.get(c, F.lit(None).cast("boolean")).alias(c))
    for c in _DATE_COLUMNS:
        out.append(cols.get(c, F.lit(None).cast("date")).alias(c))
    return df.where(F.col("patient_id").isNotNull()).select(*out)


def patient_flags(medication: DataFrame | None = None, lab_result: DataFrame | None = None,
                  diagnostic: DataFrame | None = None, type1_codes=codes.T1DM_CODES, type2_codes=codes.T2DM_CODES,
                  related=codes.DM_RELATED_CODES, type1_drugs=codes.T1DM_DRUGS,
                  type2_drugs=codes.T2DM_DRUGS) -> DataFrame:
    """One row per patient id in the given tables with every phenotype flag and first drug dates.

    Flags: where the id appears; whether it has a type-1 / type-2 drug row;
    a type-1, type-2, diabetes-related or unrelated code (a null code is
    unrelated); a normal or an abnormal glucose row.  Flags of absent
    tables are false.
    """
    parts = []
    if medication is not None:
        m = drug_class_flags(medication, type1_drugs, type2_drugs)
        parts.append(_rows(m, in_medication=F.lit(True), has_type1=F.col("t1"), has_type2=F.col("t2"),
                           first_type1_date=F.when(F.col("t1"), F.col("date")),
                           first_type2_date=F.when(F.col("t2"), F.col("date"))))
    if lab_result is not None:
        name, value = F.col("test_name"), F.col("value")
        parts.append(_rows(lab_result, in_lab_result=F.lit(True),
                           normal_glucose=is_normal_glucose(name, value),
                           abnormal_glucose=is_abnormal_glucose(name, value)))
    if diagnostic is not None:
        code = F.col("code")
        rel = codes.in_code_set(code, related)
        parts.append(_rows(diagnostic, in_diagnostic=F.lit(True), t1_code=codes.in_code_set(code, type1_codes),
                           t2_code=codes.in_code_set(code, type2_codes), related_code=rel, unrelated_code=~rel))
    if not parts:
        raise ValueError("patient_flags needs at least one table")
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("patient_id").agg(
        *[F.coalesce(F.bool_or(c), F.lit(False)).alias(c) for c in _FLAG_COLUMNS],
        *[F.min(c).alias(c) for c in _DATE_COLUMNS])


def case_path() -> F.Column:
    """``'A'``, ``'B'`` or ``'C'`` for a type-2 code with a qualifying drug history, else null.

    A: no type-1 drug; B: a type-1 drug and no type-2 drug; C: both, with the
    first type-2 drug strictly before the first type-1 drug.
    """
    path = (F.when(~F.col("has_type1"), F.lit("A"))
            .when(~F.col("has_type2"), F.lit("B"))
            .when(F.col("first_type2_date") < F.col("first_type1_date"), F.lit("C")))
    return F.when(F.col("t2_code"), path)


def is_control() -> F.Column:
    """A normal glucose row and a diagnosis row outside the diabetes-related codes."""
    return F.col("normal_glucose") & F.col("unrelated_code")


def first_drug_dates(medication: DataFrame, type1=codes.T1DM_DRUGS, type2=codes.T2DM_DRUGS) -> DataFrame:
    """Per patient with a drug of either class: whether it has each class and its first non-null date."""
    flags = patient_flags(medication=medication, type1_drugs=type1, type2_drugs=type2)
    return (flags.where(F.col("has_type1") | F.col("has_type2"))
            .select("patient_id", "has_type1", "has_type2", "first_type1_date", "first_type2_date"))


def diabetes_cases(medication: DataFrame, diagnostic: DataFrame, type2_codes=codes.T2DM_CODES,
                   type1_drugs=codes.T1DM_DRUGS, type2_drugs=codes.T2DM_DRUGS) -> DataFrame:
    """``(patient_id, path)`` for patients with a type-2 code who qualify by path A, B or C."""
    flags = patient_flags(medication=medication, diagnostic=diagnostic, type2_codes=type2_codes,
                          type1_drugs=type1_drugs, type2_drugs=type2_drugs)
    return flags.select("patient_id", case_path().alias("path")).where(F.col("path").isNotNull())


def diabetes_controls(lab_result: DataFrame, diagnostic: DataFrame, related=codes.DM_RELATED_CODES) -> DataFrame:
    """Patients with a normal glucose row and a diagnosis row outside the diabetes-related codes."""
    flags = patient_flags(lab_result=lab_result, diagnostic=diagnostic, related=related)
    return flags.where(is_control()).select("patient_id")


def known_patients(medication: DataFrame, lab_result: DataFrame, diagnostic: DataFrame) -> DataFrame:
    """Every patient id in the three tables with where it appears."""
    return patient_flags(medication, lab_result, diagnostic).select(
        "patient_id", "in_medication", "in_lab_result", "in_diagnostic")


def default_labels(flags: DataFrame) -> DataFrame:
    """``(patient_id, label)``: 1 per case, 0 per control (a patient may have both), else 3."""
    both = F.array_compact(F.array(F.when(case_path().isNotNull(), F.lit(1)), F.when(is_control(), F.lit(0))))
    labels = F.when(F.size(both) == 0, F.array(F.lit(3))).otherwise(both)
    return flags.select("patient_id", F.explode(labels).alias("label"))


def strict_labels(flags: DataFrame) -> DataFrame:
    """One label per patient: type-1 codes bar a case; abnormal glucose or related codes bar a control."""
    label = (F.when(case_path().isNotNull() & ~F.col("t1_code"), F.lit(1))
             .when(is_control() & ~F.col("abnormal_glucose") & ~F.col("related_code"), F.lit(0))
             .otherwise(F.lit(3)))
    return flags.select("patient_id", label.alias("label"))


def phenotype(medication: DataFrame, lab_result: DataFrame, diagnostic: DataFrame) -> DataFrame:
    """Default labels: 1 per case, 0 per control (a patient may have both), 3 for every other patient."""
    return default_labels(patient_flags(medication, lab_result, diagnostic))


def phenotype_strict(medication: DataFrame, lab_result: DataFrame, diagnostic: DataFrame) -> DataFrame:
    """Exactly one label per known patient."""
    return strict_labels(patient_flags(medication, lab_result, diagnostic))


def label_counts(labels_by_mode: dict[str, DataFrame], labels=(0, 1, 3)) -> DataFrame:
    """``(mode, label, n)`` for every mode and label, zero when a label is absent."""
    out = None
    for mode, df in labels_by_mode.items():
        wide = df.agg(*[F.count_if(F.col("label") == lab).alias(f"n{lab}") for lab in labels])
        rows = F.array(*[F.struct(F.lit(mode).alias("mode"), F.lit(lab).alias("label"),
                                  F.col(f"n{lab}").cast("bigint").alias("n")) for lab in labels])
        part = wide.select(F.inline(rows))
        out = part if out is None else out.unionByName(part)
    return out
