"""Incremental jobs fed in two arrivals, stopped in between and resumed from their checkpoints."""

from __future__ import annotations

import datetime as dt

from cohortspark.operators import cohort as C
from cohortspark.streaming import incremental as S
from tests.frames import diff_rows
from tests.tables import table, ts


def _chart(row_id, sid, itemid, when, value):
    return {"row_id": row_id, "subject_id": sid, "hadm_id": 10 * sid, "icustay_id": None, "itemid": itemid,
            "charttime": ts(when) if when else None, "storetime": ts("2101-06-01 00:00:00"),
            "value": "" if value is None else str(value), "valuenum": value, "valueuom": None, "error": None}


# Made-up charted rows for invented patients, in two arrivals.
FIRST = [_chart(1, 1, 211, "2101-01-01 10:00:00", 80.0), _chart(2, 1, 211, "2101-01-01 11:00:00", 90.0),
         _chart(3, 2, 442, "2101-01-02 09:00:00", 120.0), _chart(4, 2, 999, "2101-03-01 09:00:00", 1.0)]
# The second arrival resends row 2, brings a late row for day 2101-01-01 and a NaN reading.
SECOND = [_chart(2, 1, 211, "2101-01-01 11:00:00", 90.0), _chart(5, 1, 220045, "2101-01-01 23:59:00", 70.0),
          _chart(6, 3, 226329, None, 37.0), _chart(7, 2, 442, "2101-01-02 10:00:00", float("nan")),
          _chart(8, 1, 211, "2101-02-01 00:00:00", None)]


def _feed(spark, tmp_path, name, batches, start):
    incoming = str(tmp_path / f"{name}_in")
    for rows in batches:
        table(spark, "chartevents", rows).write.mode("append").parquet(incoming)
        q = start(S.file_stream(spark, incoming, "chartevents"))
        q.awaitTermination()
        assert q.exception() is None


def test_last_activity_resumes(spark, tmp_path):
    sink, ckpt = str(tmp_path / "la_sink"), str(tmp_path / "la_ckpt")
    empty_labs = table(spark, "labevents", [])
    empty_notes = table(spark, "noteevents", [])
    lab_dir, note_dir = str(tmp_path / "labs"), str(tmp_path / "notes")
    empty_labs.write.parquet(lab_dir)
    empty_notes.write.parquet(note_dir)

    def start(chart):
        return S.start_last_activity(chart, S.file_stream(spark, lab_dir, "labevents"),
                                     S.file_stream(spark, note_dir, "noteevents"), sink, ckpt)
    _feed(spark, tmp_path, "la", [FIRST, SECOND], start)
    got = S.read_last_activity(spark, sink).collect()
    batch = C.last_activity(table(spark, "chartevents", FIRST + SECOND), empty_labs, empty_notes).collect()
    assert diff_rows(got, batch) is None
    assert {r.subject_id: r.last_date for r in got}[3] is None


def test_daily_vital_stats_resume(spark, tmp_path):
    sink, ckpt = str(tmp_path / "vs_sink"), str(tmp_path / "vs_ckpt")
    _feed(spark, tmp_path, "vs", [FIRST, SECOND], lambda chart: S.start_daily_vital_stats(chart, sink, ckpt))
    got = {(r.subject_id, r.vital, r.day): (r.rows, r.mean_value, r.min_value, r.max_value)
           for r in S.read_daily_vital_stats(spark, sink).collect()}
    assert got == {
        (1, "heartRate", dt.date(2101, 1, 1)): (4, 82.5, 70.0, 90.0),
        (2, "manualBP", dt.date(2101, 1, 2)): (2, 120.0, 120.0, 120.0),
        (1, "heartRate", dt.date(2101, 2, 1)): (1, None, None, None),
    }


def test_dedup_landing_keeps_each_row_once(spark, tmp_path):
    sink, ckpt = str(tmp_path / "dd_sink"), str(tmp_path / "dd_ckpt")
    _feed(spark, tmp_path, "dd", [FIRST, SECOND], lambda chart: S.start_dedup_landing(chart, sink, ckpt))
    ids = sorted(r.row_id for r in S.read_landed(spark, sink).collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8]


def test_onset_moves_earlier_when_codes_arrive(spark, tmp_path):
    stays = table(spark, "icustays", [
        {"icustay_id": 1, "subject_id": 1, "hadm_id": 10, "first_careunit": "MICU", "intime": ts("2101-05-01 08:00:00")},
        {"icustay_id": 2, "subject_id": 1, "hadm_id": 11, "first_careunit": "MICU", "intime": ts("2101-02-01 08:00:00")},
    ])
    first = [{"row_id": 1, "subject_id": 1, "hadm_id": 10, "icd9_code": "99592"}]
    second = [{"row_id": 2, "subject_id": 1, "hadm_id": 11, "icd9_code": "0389"},
              {"row_id": 3, "subject_id": 1, "hadm_id": 11, "icd9_code": "5849"}]
    dx_dir, px_dir = str(tmp_path / "dx"), str(tmp_path / "px")
    table(spark, "procedures_icd", []).write.parquet(px_dir)
    sink, ckpt = str(tmp_path / "on_sink"), str(tmp_path / "on_ckpt")
    dates = []
    for rows in (first, second):
        table(spark, "diagnoses_icd", rows).write.mode("append").parquet(dx_dir)
        q = S.start_onset_updates(S.file_stream(spark, dx_dir, "diagnoses_icd"),
                                  S.file_stream(spark, px_dir, "procedures_icd"), stays, sink, ckpt)
        q.awaitTermination()
        dates.append([(r.subject_id, r.onset_date) for r in S.read_onset(spark, sink).collect()])
    assert dates == [[(1, dt.date(2101, 5, 1))], [(1, dt.date(2101, 2, 1))]]


def test_batches_follow_the_volume_and_not_the_number_of_files(spark, tmp_path):
    incoming = str(tmp_path / "in")
    table(spark, "chartevents", FIRST + SECOND).repartition(6).write.parquet(incoming)

    def batches(name, **limit):
        query = S.start_daily_vital_stats(S.file_stream(spark, incoming, "chartevents", **limit), str(tmp_path / name), str(tmp_path / f"{name}_ckpt"))
        query.awaitTermination()
        return sum(p["numInputRows"] > 0 for p in query.recentProgress)

    assert batches("all") == 1
    assert batches("single", max_bytes=1) > 1
