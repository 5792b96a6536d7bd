"""Vital windows, statistics, feature matrix, approximate medians and quarantine."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from cohortspark.operators import vitals as V
from tests.tables import d, table, ts

# One patient's heart rate as (days before the anchor day, value), alternating item ids.
READINGS = [(-1, 200.0), (0, 80.0), (0, 100.0), (0, None), (1, 70.0), (8, 90.0), (9, 60.0), (31, 64.0), (32, 50.0)]
ANCHOR = d("2101-02-01")


@pytest.fixture(scope="module")
def events(spark):
    # Made-up vital-sign readings for invented patients.
    rows = []
    for i, (off, v) in enumerate(READINGS):
        day = ANCHOR.toordinal() - off
        rows.append({"row_id": i, "subject_id": 1, "hadm_id": 1, "itemid": 211 if i % 2 else 220045,
                     "charttime": ts(f"{dt.date.fromordinal(day)} 10:00:00"),
                     "storetime": ts("2101-03-01 00:00:00"), "value": "x", "valuenum": v})
    rows.append({"row_id": 99, "subject_id": 1, "hadm_id": 1, "itemid": 999, "charttime": ts("2101-02-01 10:00:00"),
                 "storetime": ts("2101-03-01 00:00:00"), "value": "x", "valuenum": 5.0})
    # A second patient with a single reading and one NaN reading.
    rows.append({"row_id": 100, "subject_id": 2, "hadm_id": 2, "itemid": 442, "charttime": ts("2101-02-01 10:00:00"),
                 "storetime": ts("2101-03-01 00:00:00"), "value": "x", "valuenum": 120.0})
    rows.append({"row_id": 101, "subject_id": 2, "hadm_id": 2, "itemid": 442, "charttime": ts("2101-02-01 11:00:00"),
                 "storetime": ts("2101-03-01 00:00:00"), "value": "x", "valuenum": float("nan")})
    return table(spark, "chartevents", rows)


@pytest.fixture(scope="module")
def cohort(spark):
    return spark.createDataFrame([(1, 0, ANCHOR), (2, 0, ANCHOR), (3, 0, ANCHOR)],
                                 "subject_id bigint, angus int, maxDate date")


@pytest.fixture(scope="module")
def anchors(cohort):
    from cohortspark.operators.cohort import anchor_days
    return anchor_days(cohort)


EXPECTED = {
    "lastDay": (3, 90.0, 90.0, 14.142136),
    "week": (2, 80.0, 80.0, 14.142136),
    "month": (2, 62.0, 62.0, 2.828427),
    "history": (9, 89.25, 75.0, 47.616774),
    "history_cutoff": (8, 73.428571, 70.0, 17.577041),
}


@pytest.mark.parametrize("window", list(EXPECTED))
def test_window_edges(events, anchors, window):
    rows = V.single_window(events, anchors, window).where("subject_id = 1").collect()
    assert len(rows) == 1 and rows[0].vital == "heartRate"
    got = (rows[0].len, rows[0].mean, rows[0].median, rows[0].std)
    for g, e in zip(got, EXPECTED[window]):
        assert math.isclose(g, e, rel_tol=1e-6), (window, got)


def test_single_value_and_nan(events, anchors):
    row = V.single_window(events, anchors, "lastDay").where("subject_id = 2").first()
    assert row.vital == "manualBP" and row.len == 2 and row.mean == 120.0 and row.median == 120.0
    assert row.std is None


def test_feature_matrix_shape_and_fill(events, cohort):
    fm = V.feature_matrix(events, cohort)
    names = V.feature_names()
    assert len(names) == 80 and fm.columns[-80:] == names
    assert names[0] == "lastDay_valuenum_len_bloodTemperature"
    assert names[-1] == "history_valuenum_std_respiration"
    rows = {r.subject_id: r for r in fm.collect()}
    assert set(rows) == {1, 2, 3}
    assert all(rows[3][n] == 0.0 for n in names)
    assert rows[2]["lastDay_valuenum_std_manualBP"] == 0.0
    assert math.isclose(rows[1]["history_valuenum_mean_heartRate"], 89.25)
    assert rows[1]["week_valuenum_len_heartRate"] == 2.0


def test_measurement_stats_include_max(events):
    row = V.measurement_stats(events).where("subject_id = 1").first()
    assert row.len == 9 and row.max == 200.0 and math.isclose(row.mean, 89.25)


def test_labelled_rows_keep_nan(events):
    rows = V.label_items(events).where("subject_id = 2").orderBy("row_id").collect()
    assert [r.vital for r in rows] == ["manualBP", "manualBP"] and math.isnan(rows[1].valuenum)


def test_approx_median_rank_bound(spark):
    import random
    rnd = random.Random(7)
    values = [rnd.gauss(80, 15) for _ in range(5000)] + [rnd.uniform(0, 300) for _ in range(500)]
    rows = [{"row_id": i, "subject_id": 1, "hadm_id": 1, "itemid": 211, "charttime": ts("2101-01-01 00:00:00"),
             "storetime": ts("2101-01-01 00:00:00"), "value": "x", "valuenum": v} for i, v in enumerate(values)]
    got = V.approx_medians(table(spark, "chartevents", rows)).first()
    ordered = sorted(values)
    n = len(values)
    assert got.n == n and got.median_approx in values
    rank = ordered.index(got.median_approx) + 1
    assert abs(rank - n / 2) <= max(1, 0.01 * n)


def test_quarantine_partitions_every_row(spark, events):
    items = table(spark, "d_items", [{"itemid": 211, "label": "HR", "abbreviation": "HR", "dbsource": "c",
                                      "category": "v"}, {"itemid": 220045, "label": "HR", "abbreviation": "HR",
                                                         "dbsource": "m", "category": "v"}])
    extra = table(spark, "chartevents", [
        {"row_id": 500, "subject_id": 1, "itemid": 211, "charttime": None, "storetime": ts("2101-01-01 00:00:00"),
         "value": "x", "error": 1},
        {"row_id": 501, "subject_id": 1, "itemid": 211, "charttime": ts("2101-01-01 00:00:00"),
         "storetime": ts("2101-01-01 00:00:00"), "value": "x", "error": 1}])
    rows = events.unionByName(extra)
    out = V.split_quarantine(rows, items)
    assert out.count() == rows.count()
    reasons = {r.row_id: r.reason for r in out.collect()}
    assert reasons[500] == "no_charttime" and reasons[501] == "error_flag"
    assert reasons[99] == "unknown_item" and reasons[100] == "unknown_item" and reasons[0] is None


def test_history_cutoff_ignores_later_rows(spark, events, anchors):
    later = table(spark, "chartevents", [{"row_id": 900, "subject_id": 1, "itemid": 211,
                                          "charttime": ts("2101-03-15 00:00:00"),
                                          "storetime": ts("2101-03-15 00:00:00"), "value": "x", "valuenum": 1.0}])
    before = V.single_window(events, anchors, "history_cutoff").collect()
    after = V.single_window(events.unionByName(later), anchors, "history_cutoff").collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_relative_window_and_fill(spark, events, anchors):
    week = V.relative_window(V.filter_items(events), anchors, 1, 8)
    assert sorted(r.valuenum for r in week.collect()) == [70.0, 90.0]
    assert week.columns == events.columns
    later = V.relative_window(V.filter_items(events), anchors, 32, None)
    assert [r.valuenum for r in later.collect()] == [50.0]
    df = spark.createDataFrame([(1, None, 2.0)], "k int, a double, b double")
    assert tuple(V.fill_missing(df, ["a", "b"]).first()) == (1, 0.0, 2.0)


def test_approx_medians_rank_bound_on_real_rows(spark, data_dir, duck):
    from cohortspark.plans import vitals as VP
    got = {(r.subject_id, r.vital): (r.n, r.median_approx)
           for r in VP.approx_vital_medians(spark, f"{data_dir}/sf0.01").collect()}
    con = duck("sf0.01")
    rows = con.execute("""
        SELECT subject_id, CASE WHEN itemid IN (211, 220045) THEN 'heartRate' WHEN itemid IN (442, 224167)
          THEN 'manualBP' WHEN itemid = 228234 THEN 'respiration' WHEN itemid = 228232 THEN 'oxygenSaturation'
          ELSE 'bloodTemperature' END AS vital, valuenum AS v
        FROM chartevents WHERE itemid IN (211, 220045, 442, 224167, 228234, 228232, 226329)
          AND valuenum IS NOT NULL AND NOT isnan(valuenum)""").fetchall()
    values: dict[tuple, list] = {}
    for sid, vital, v in rows:
        values.setdefault((sid, vital), []).append(v)
    assert got.keys() == values.keys()
    for key, vals in values.items():
        n, m = got[key]
        assert n == len(vals)
        below = sum(1 for v in vals if v < m)
        upto = sum(1 for v in vals if v <= m)
        slack = max(1.0, 0.01 * n)
        assert upto > below and upto >= n / 2 - slack and below + 1 <= n / 2 + slack
