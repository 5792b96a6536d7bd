"""Each job with a SQL statement of its result equals that statement, run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from cohortspark.plans import cohort, exchange, models, notes, phenotype, vitals
from tests.frames import compare_with_sql

CASES = [
    (cohort.sepsis_onset, cohort.SEPSIS_ONSET_SQL),
    (cohort.last_activity, cohort.LAST_ACTIVITY_SQL),
    (cohort.vital_events_extract, cohort.VITAL_EVENTS_EXTRACT_SQL),
    (cohort.sepsis_cohort, cohort.SEPSIS_COHORT_SQL),
    (cohort.infection_admissions, cohort.CRITERION_ADMISSIONS_SQL["infection"]),
    (cohort.explicit_sepsis_admissions, cohort.CRITERION_ADMISSIONS_SQL["explicit"]),
    (cohort.organ_dysfunction_admissions, cohort.CRITERION_ADMISSIONS_SQL["organ"]),
    (cohort.ventilation_admissions, cohort.CRITERION_ADMISSIONS_SQL["ventilation"]),
    (cohort.sepsis_route_counts, cohort.SEPSIS_ROUTE_COUNTS_SQL),
    (cohort.cohort_attrition, cohort.COHORT_ATTRITION_SQL),
    (cohort.onset_to_last_activity_gap, cohort.ONSET_TO_LAST_ACTIVITY_GAP_SQL),
    (cohort.anchor_days, cohort.ANCHOR_DAYS_SQL),
    (cohort.onset_survival, cohort.ONSET_SURVIVAL_SQL),
    (exchange.notes_csv_roundtrip, exchange.NOTES_CSV_ROUNDTRIP_SQL),
    (exchange.admission_date_parse, exchange.ADMISSION_DATE_PARSE_SQL),
    (vitals.chartevents_quarantine, vitals.CHARTEVENTS_QUARANTINE_SQL),
    (vitals.labelled_vitals, vitals.LABELLED_VITALS_SQL),
    (vitals.vital_measurement_stats, vitals.VITAL_MEASUREMENT_STATS_SQL),
    (vitals.last_day_vitals, vitals.WINDOW_VITALS_SQL["lastDay"]),
    (vitals.week_vitals, vitals.WINDOW_VITALS_SQL["week"]),
    (vitals.month_vitals, vitals.WINDOW_VITALS_SQL["month"]),
    (vitals.history_vitals, vitals.WINDOW_VITALS_SQL["history"]),
    (vitals.history_vitals_cutoff, vitals.WINDOW_VITALS_SQL["history_cutoff"]),
    (vitals.cohort_vital_profile, vitals.COHORT_VITAL_PROFILE_SQL),
    (vitals.daily_vital_sequences, vitals.DAILY_VITAL_SEQUENCES_SQL),
    (vitals.vital_feature_matrix, vitals.VITAL_FEATURE_MATRIX_SQL),
    (models.feature_screening, models.FEATURE_SCREENING_SQL),
    (notes.eligible_notes, notes.ELIGIBLE_NOTES_SQL),
    (notes.eligible_notes_before_index, notes.ELIGIBLE_NOTES_BEFORE_INDEX_SQL),
    (notes.patient_note_documents, notes.PATIENT_NOTE_DOCUMENTS_SQL),
    (notes.patient_note_tokens, notes.PATIENT_NOTE_TOKENS_SQL),
    (notes.note_vocabulary, notes.NOTE_VOCABULARY_SQL),
    (notes.patient_term_counts, notes.PATIENT_TERM_COUNTS_SQL),
    (notes.note_term_screening, notes.NOTE_TERM_SCREENING_SQL),
    (notes.note_volume_by_cohort, notes.NOTE_VOLUME_BY_COHORT_SQL),
    (phenotype.diabetes_phenotype, phenotype.DIABETES_PHENOTYPE_SQL),
    (phenotype.diabetes_phenotype_strict, phenotype.DIABETES_PHENOTYPE_STRICT_SQL),
    (phenotype.diabetes_cases, phenotype.DIABETES_CASES_SQL),
    (phenotype.diabetes_controls, phenotype.DIABETES_CONTROLS_SQL),
    (phenotype.first_drug_class_dates, phenotype.FIRST_DRUG_CLASS_DATES_SQL),
    (phenotype.normal_glucose_labs, phenotype.NORMAL_GLUCOSE_LABS_SQL),
    (phenotype.phenotype_patients, phenotype.PHENOTYPE_PATIENTS_SQL),
    (phenotype.diabetes_label_counts, phenotype.DIABETES_LABEL_COUNTS_SQL),
]


# sf0.001 is the smallest scale; odd is a small copy with nulls, repeated rows and repeated keys.
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_its_statement(spark, data_dir, duck, job, sql, folder):
    df = job(spark, f"{data_dir}/{folder}")
    problem = compare_with_sql(df, duck(folder), sql)
    assert problem is None, problem
