"""Physical plans: filters and column pruning reach the scans, no pair-producing joins, no Python rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cohortspark.plans import cohort, notes, phenotype, vitals


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [cohort.infection_admissions, cohort.sepsis_route_counts, cohort.cohort_attrition,
        cohort.onset_to_last_activity_gap, cohort.anchor_days, vitals.vital_measurement_stats,
        vitals.history_vitals, vitals.cohort_vital_profile, vitals.vital_feature_matrix,
        notes.eligible_notes, notes.patient_note_tokens, notes.note_vocabulary, notes.patient_term_counts,
        phenotype.diabetes_phenotype, phenotype.diabetes_phenotype_strict, phenotype.diabetes_label_counts]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pair_joins_or_python(spark, data_dir, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def _scans(plan: str, table: str) -> list[str]:
    """The detail blocks of the Parquet scans of ``table``."""
    blocks = re.split(r"\n(?=\(\d+\) )", plan)
    return [b for b in blocks if b.startswith("(") and "Scan parquet" in b.splitlines()[0]
            and f"/{table}.parquet" in b]


def test_vital_item_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(vitals.vital_measurement_stats(spark, f"{data_dir}/sf0.001"))
    scans = _scans(plan, "chartevents")
    assert len(scans) == 1
    assert "In(itemid, [211,220045,224167,226329,228232,228234,442])" in scans[0]
    read = re.search(r"ReadSchema: struct<(.*)>", scans[0]).group(1)
    assert sorted(f.split(":")[0] for f in read.split(",")) == ["charttime", "itemid", "subject_id", "valuenum"]


def test_last_activity_reads_two_columns(spark, data_dir):
    plan = plan_of(cohort.last_activity_table(spark, f"{data_dir}/sf0.001"))
    for table in ("chartevents", "labevents", "noteevents"):
        (scan,) = _scans(plan, table)
        assert re.search(r"ReadSchema: struct<subject_id:bigint,charttime:timestamp_ntz>", scan), table


def test_feature_matrix_scans_vital_rows_once(spark, data_dir):
    plan = plan_of(vitals.vital_feature_matrix(spark, f"{data_dir}/sf0.001"))
    vital_scans = [s for s in _scans(plan, "chartevents") if "In(itemid" in s]
    assert len(vital_scans) == 1


def test_window_statistics_share_one_shuffle(spark, data_dir):
    plan = plan_of(vitals.history_vitals(spark, f"{data_dir}/sf0.001"))
    tree = plan.split("\n\n")[0]
    # Between the window and the final aggregate there is no further exchange.
    lines = tree.splitlines()
    agg = next(i for i, line in enumerate(lines) if "HashAggregate" in line)
    window = next(i for i, line in enumerate(lines) if "Window" in line)
    assert not any("Exchange" in line for line in lines[agg:window])
