"""Type-2 diabetes phenotype rules on hand-made medication, lab and diagnosis records."""

from __future__ import annotations

import pytest

from cohortspark.operators import phenotype as PH
from tests.tables import d, table


def _med(pid, day, name):
    return {"patient_id": pid, "date": d(day) if day else None, "medicine": name}


def _lab(pid, name, value):
    return {"patient_id": pid, "date": d("2101-01-01"), "test_name": name, "value": value}


def _dx(pid, code):
    return {"patient_id": pid, "date": d("2101-01-01"), "code": code}


@pytest.fixture(scope="module")
def records(spark):
    # Made-up medication, lab and diagnosis records for invented patients.
    meds = [
        _med("p1", "2101-01-10", "metformin"),
        _med("p2", "2101-01-05", "lantus"),
        _med("p3", "2101-01-01", "METFORMIN"), _med("p3", "2101-02-01", "Lantus"),
        _med("p4", "2101-03-01", "metformin"), _med("p4", "2101-02-01", "lantus"),
        _med("p5", "2101-01-01", "glucatrol"), _med("p5", "2101-02-01", "lantus"),
        _med("p6", "2101-01-01", "glucatrol "), _med("p6", "2101-02-01", "lantus"),
        _med("p6", "2101-01-01", "glucatrol "),
        _med("p8", None, "metformin"), _med("p8", "2101-01-01", "lantus"),
        _med("x1", "2101-01-01", "aspirin"),
    ]
    labs = [
        _lab("p1", "Glucose", 100.0),
        _lab("c1", "Glucose", 100.0),
        _lab("c2", "Glucose", 120.0), _lab("c2", "glucose", 90.0),
        _lab("c3", "Fasting Glucose", 110.0),
        _lab("c4", "Glucose", None),
        _lab("c5", "GLUCOSE", 80.0),
        _lab("c6", "Glucose", 100.0),
        _lab("c7", "Glucose, Serum", 110.0),
        _lab("p7", "HbA1c", 5.0),
    ]
    dx = [
        _dx("p1", "250.00"), _dx("p1", "401.9"),
        _dx("p2", "250.02"), _dx("p3", "250.00"), _dx("p4", "250.00"), _dx("p5", "250.00"),
        _dx("p6", "250.00"), _dx("p7 ", "250.00"), _dx("p8", "250.00"),
        _dx("p9", "250.01"), _dx("p9", "250.00"), _dx("p9", "25000"),
        _dx("c1", "401.9"), _dx("c2", "401.9"), _dx("c3", "401.9"), _dx("c4", None), _dx("c5", "401.9"),
        _dx("c6", "250.00"), _dx("c7", "401.9"), _dx("c7", "790.2"),
    ]
    return table(spark, "medication", meds), table(spark, "lab_result", labs), table(spark, "diagnostic", dx)


def test_case_paths(records):
    meds, _, dx = records
    got = {r.patient_id: r.path for r in PH.diabetes_cases(meds, dx).collect()}
    assert got == {"p1": "A", "p2": "B", "p3": "C", "p5": "B", "p6": "C", "p7 ": "A", "p9": "A", "c6": "A"}


def test_first_drug_dates(records):
    meds, _, _ = records
    got = {r.patient_id: (r.first_type1_date, r.first_type2_date)
           for r in PH.first_drug_dates(meds).collect()}
    assert got["p3"] == (d("2101-02-01"), d("2101-01-01"))
    assert got["p5"] == (d("2101-02-01"), None)
    assert got["p8"] == (d("2101-01-01"), None)
    assert "x1" not in got


def test_controls_and_normal_glucose(records):
    _, labs, dx = records
    controls = sorted(r.patient_id for r in PH.diabetes_controls(labs, dx).collect())
    assert controls == ["c1", "c2", "c4", "c7", "p1"]
    normal = sorted((r.patient_id, r.value) for r in PH.normal_glucose(labs).collect())
    assert ("c3", 110.0) not in normal and ("c2", 120.0) not in normal
    assert ("c7", 110.0) in normal and ("c4", None) in normal
    assert all(pid != "c5" for pid, _ in normal)


def test_default_labels_allow_case_and_control(records):
    got = sorted((r.patient_id, r.label) for r in PH.phenotype(*records).collect())
    want = sorted([("p1", 1), ("p1", 0), ("p2", 1), ("p3", 1), ("p5", 1), ("p6", 1), ("p7 ", 1), ("p9", 1),
                   ("c1", 0), ("c2", 0), ("c4", 0), ("c7", 0),
                   ("c6", 1), ("p4", 3), ("p8", 3), ("c3", 3), ("c5", 3), ("x1", 3), ("p7", 3)])
    assert got == want


def test_strict_labels_one_per_patient(records):
    got = dict((r.patient_id, r.label) for r in PH.phenotype_strict(*records).collect())
    assert got["p1"] == 1 and got["p9"] == 3 and got["c2"] == 3 and got["c7"] == 3
    assert got["c1"] == 0 and got["c4"] == 0 and got["p7"] == 3 and got["p7 "] == 1 and got["c6"] == 1
    rows = PH.phenotype_strict(*records).count()
    assert rows == len(got) == 18


def test_known_patients_and_counts(spark, records):
    known = {r.patient_id: (r.in_medication, r.in_lab_result, r.in_diagnostic)
             for r in PH.known_patients(*records).collect()}
    assert known["p1"] == (True, True, True) and known["x1"] == (True, False, False)
    assert known["p7"] == (False, True, False) and known["p7 "] == (False, False, True)
    counts = {(r.mode, r.label): r.n for r in PH.label_counts(
        {"default": PH.phenotype(*records), "strict": PH.phenotype_strict(*records)}).collect()}
    assert counts[("default", 1)] == 8 and counts[("default", 0)] == 5 and counts[("default", 3)] == 6
    assert counts[("strict", 1)] == 7 and counts[("strict", 0)] == 2 and counts[("strict", 3)] == 9
