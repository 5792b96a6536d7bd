"""Angus onset, last activity, cohort and anchor day on hand-made admissions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortspark.functions import codes
from cohortspark.operators import cohort as C
from cohortspark.plans import cohort as P
from tests.frames import diff_rows
from tests.tables import d, table, ts, write_tables


def _stay(sid, hadm, day):
    return {"icustay_id": hadm * 10 + int(day[-2:]), "subject_id": sid, "hadm_id": hadm, "first_careunit": "MICU",
            "intime": ts(day + " 08:00:00") if day else None}


def _dx(sid, hadm, code):
    return {"row_id": hash((sid, hadm, code)) % 100000, "subject_id": sid, "hadm_id": hadm, "icd9_code": code}


@pytest.fixture(scope="module")
def onset_inputs(spark):
    # Made-up admissions, stays and codes; no real patient is described.
    stays = [_stay(1, 10, "2101-01-05"), _stay(1, 10, "2101-01-09"), _stay(2, 20, "2101-02-01"),
             _stay(3, 30, "2101-03-01"), _stay(4, 40, "2101-04-01"), _stay(4, 41, "2101-05-01"),
             _stay(6, 60, "2101-06-01"), _stay(7, 70, "2101-08-01"), _stay(7, 71, "2101-07-01"),
             {**_stay(8, 80, "2101-09-01"), "intime": None}, _stay(9, 90, "2101-10-01")]
    dx = [_dx(1, 10, "99592"), _dx(2, 20, "0389"), _dx(2, 20, "5849"), _dx(3, 30, "5990"),
          _dx(4, 40, "0389"), _dx(4, 41, "5849"), _dx(5, 50, "99592"),
          _dx(6, 60, "389"), _dx(6, 60, "49122"), _dx(6, 60, "99591"), _dx(6, 60, "5849"),
          _dx(6, 60, None), _dx(9, 90, " 99592"), _dx(9, 90, "038.9"),
          _dx(7, 70, "78552"), _dx(7, 71, "49121"), _dx(7, 71, "2875"), _dx(7, 71, "2875"),
          _dx(8, 80, "99592")]
    px = [{**_dx(3, 30, "9671"), "seq_num": 1}]
    return table(spark, "diagnoses_icd", dx), table(spark, "procedures_icd", px), table(spark, "icustays", stays)


def test_onset_rules_and_dates(onset_inputs):
    out = C.sepsis_onset(*onset_inputs).collect()
    expected = [(1, d("2101-01-05")), (2, d("2101-02-01")), (3, d("2101-03-01")), (7, d("2101-07-01"))]
    assert diff_rows([(r.subject_id, r.onset_date) for r in out], expected) is None


def test_criterion_admissions(onset_inputs):
    rows = C.criterion_admissions(*onset_inputs, "infection").collect()
    # A dotted code still starts with its three-character prefix; a leading space never matches.
    assert sorted(r.hadm_id for r in rows) == [20, 30, 40, 71, 90]
    explicit = C.criterion_admissions(*onset_inputs, "explicit").collect()
    assert sorted(r.hadm_id for r in explicit) == [10, 70]
    vent = C.criterion_admissions(*onset_inputs, "ventilation").collect()
    assert [(r.subject_id, r.hadm_id, r.first_icu_day) for r in vent] == [(3, 30, d("2101-03-01"))]


def test_route_counts_include_empty_routes(spark, onset_inputs):
    rows = {r.route: (r.admissions, r.patients) for r in C.route_counts(*onset_inputs).collect()}
    assert rows == {"explicit": (2, 2), "organ": (2, 2), "ventilation": (1, 1)}
    dx, px, stays = onset_inputs
    empty = C.route_counts(dx.limit(0), px.limit(0), stays).collect()
    assert sorted((r.route, r.admissions, r.patients) for r in empty) == [
        ("explicit", 0, 0), ("organ", 0, 0), ("ventilation", 0, 0)]


def test_duplicate_codes_do_not_move_onset(onset_inputs):
    dx, px, stays = onset_inputs
    once = C.sepsis_onset(dx, px, stays).collect()
    twice = C.sepsis_onset(dx.unionByName(dx), px.unionByName(px), stays.unionByName(stays)).collect()
    assert diff_rows(once, twice) is None


def test_last_activity_cohort_and_anchor(spark, onset_inputs):
    chart = table(spark, "chartevents", [
        {"row_id": 1, "subject_id": 1, "hadm_id": 10, "itemid": 211, "charttime": ts("2101-01-20 23:59:00"),
         "storetime": ts("2101-01-21 00:00:00"), "value": "80", "valuenum": 80.0},
        {"row_id": 2, "subject_id": 4, "hadm_id": 41, "itemid": 211, "charttime": ts("2101-05-02 00:00:00"),
         "storetime": ts("2101-05-02 00:00:00"), "value": "80", "valuenum": 80.0}])
    labs = table(spark, "labevents", [{"row_id": 1, "subject_id": 4, "itemid": 1, "charttime": ts("2101-05-03 10:00:00"),
                                       "value": "1", "valuenum": 1.0, "valueuom": "x"}])
    notes = table(spark, "noteevents", [{"row_id": 1, "subject_id": 6, "chartdate": d("2101-06-02"),
                                         "category": "Echo", "text": "x"}])
    last = C.last_activity(chart, labs, notes)
    assert diff_rows(last.collect(), [(1, d("2101-01-20")), (4, d("2101-05-03")), (6, None)]) is None
    patients = table(spark, "patients", [{"subject_id": 1, "gender": "F", "expire_flag": 0, "age_group": "18-39"}])
    cohort = C.build_cohort(C.sepsis_onset(*onset_inputs), last, patients)
    got = {r.subject_id: (r.angus, r.maxDate, r.gender) for r in cohort.collect()}
    assert got == {1: (1, d("2101-01-05"), "F"), 2: (1, d("2101-02-01"), None), 3: (1, d("2101-03-01"), None),
                   4: (0, d("2101-05-03"), None), 6: (0, None, None), 7: (1, d("2101-07-01"), None)}
    anchors = {r.subject_id: r.lastDay for r in C.anchor_days(cohort).collect()}
    assert anchors[1] == d("2101-01-04") and anchors[2] == d("2101-01-31")
    assert anchors[4] == d("2101-05-03") and anchors[6] is None


def test_onset_job_writes_headerless_csv(spark, tmp_path, onset_inputs):
    dx, px, stays = onset_inputs
    root = write_tables(spark, str(tmp_path / "tables"), {
        "diagnoses_icd": [r.asDict() for r in dx.collect()],
        "procedures_icd": [r.asDict() for r in px.collect()],
        "icustays": [r.asDict() for r in stays.collect()]})
    out = P.sepsis_onset(spark, root)
    assert diff_rows(out.collect(), C.sepsis_onset(dx, px, stays).collect()) is None
    files = out.inputFiles()
    assert len(files) == 1 and files[0].endswith(".csv")
    first = open(files[0].replace("file://", "")).readline()
    assert not first.startswith("subject_id")


def test_follow_up_gap_sign(spark):
    onset = spark.createDataFrame([(1, d("2101-01-05")), (2, d("2101-01-05")), (3, d("2101-01-05"))],
                                  "subject_id bigint, onset_date date")
    last = spark.createDataFrame([(1, d("2101-01-07")), (2, d("2101-01-01")), (3, None)],
                                 "subject_id bigint, last_date date")
    got = {r.subject_id: r.gap_days for r in C.onset_follow_up(onset, last).collect()}
    assert got == {1: 2, 2: -4, 3: None}


def test_flag_helpers(spark):
    df = spark.createDataFrame([("0389",), ("99592",), ("5849",), ("9671",), (None,), (" 0389",)], "c string")
    rows = df.select(codes.infection_flag(F.col("c")).alias("i"), codes.explicit_sepsis_flag(F.col("c")).alias("e"),
                     codes.organ_dysfunction_flag(F.col("c")).alias("o"),
                     codes.ventilation_flag(F.col("c")).alias("v")).collect()
    assert [tuple(r) for r in rows] == [(1, 0, 0, 0), (0, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0, 0, 0, 0),
                                        (0, 0, 0, 0)]
    names = spark.createDataFrame([("Lantus",), ("glucatrol",), (None,)], "m string")
    got = [r.k for r in names.select(codes.in_code_set(F.col("m"), codes.T1DM_DRUGS, fold_case=True).alias("k"))
           .collect()]
    assert got == [True, False, False]
