"""Random inputs checked against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cohortspark.functions import codes
from cohortspark.operators import cohort as C
from cohortspark.operators import notes as N
from cohortspark.operators import vitals as V
from tests.tables import table

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Codes near the prefix boundaries, plus dirty forms that must not match.
DX_CODES = ["0389", "038", "99592", "78552", "9959", "5849", "584", "2875", "287", "49121", "4912", "5990",
            "4019", " 0389", "038.9", "V4581", None]
PX_CODES = ["9670", "9672", "967", "9673", "3893", "9672 ", None]


def _starts(code, prefixes):
    return code is not None and any(code.startswith(p) for p in prefixes)


def brute_onset(dx, px, stays):
    first = {}
    for s in stays:
        if s["intime"] is not None:
            day = s["intime"].date()
            h = s["hadm_id"]
            if h not in first or day < first[h][1]:
                first[h] = (s["subject_id"], day)
    flags = {}
    for r in dx:
        f = flags.setdefault(r["hadm_id"], set())
        if _starts(r["icd9_code"], codes.EXPLICIT_SEPSIS_PREFIXES):
            f.add("e")
        if _starts(r["icd9_code"], codes.INFECTION_PREFIXES):
            f.add("i")
        if _starts(r["icd9_code"], codes.ORGAN_DYSFUNCTION_PREFIXES):
            f.add("o")
    for r in px:
        if _starts(r["icd9_code"], codes.VENTILATION_PREFIXES):
            flags.setdefault(r["hadm_id"], set()).add("v")
    out = {}
    for h, f in flags.items():
        if h in first and ("e" in f or ("i" in f and ("o" in f or "v" in f))):
            sid, day = first[h]
            out[sid] = min(out.get(sid, day), day)
    return out


admission = st.tuples(st.integers(1, 4), st.integers(0, 40), st.booleans())


@SETTINGS
@given(adms=st.lists(admission, min_size=1, max_size=6),
       dx=st.lists(st.tuples(st.integers(0, 5), st.sampled_from(DX_CODES)), max_size=14),
       px=st.lists(st.tuples(st.integers(0, 5), st.sampled_from(PX_CODES)), max_size=6),
       copies=st.integers(1, 3))
def test_onset_matches_brute_force(spark, adms, dx, px, copies):
    stays, dx_rows, px_rows = [], [], []
    for h, (sid, day, has_time) in enumerate(adms):
        for k in range(2):
            when = dt.datetime(2101, 1, 1) + dt.timedelta(days=day + 3 * k, hours=k)
            stays.append({"icustay_id": 10 * h + k, "subject_id": sid, "hadm_id": h, "first_careunit": "MICU",
                          "intime": when if has_time or k else None})
    for i, (h, code) in enumerate(dx):
        dx_rows.append({"row_id": i, "subject_id": 1, "hadm_id": h, "icd9_code": code})
    for i, (h, code) in enumerate(px):
        px_rows.append({"row_id": i, "subject_id": 1, "hadm_id": h, "seq_num": 1, "icd9_code": code})
    want = brute_onset(dx_rows, px_rows, stays)
    # Repeated rows and any partitioning leave the onset unchanged.
    dxd = table(spark, "diagnoses_icd", dx_rows * copies).repartition(3)
    pxd = table(spark, "procedures_icd", px_rows * copies).repartition(2)
    got = {r.subject_id: r.onset_date for r in C.sepsis_onset(dxd, pxd, table(spark, "icustays", stays)).collect()}
    assert got == want


value = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([36.6, 80.0, 80.0, 97.5, 120.25]),
                  st.floats(-50, 300, allow_nan=False))


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 3), st.sampled_from([211, 220045, 442, 226329, 999]), value),
                     min_size=1, max_size=30))
def test_measurement_stats_match_python(spark, rows):
    data = [{"row_id": i, "subject_id": s, "hadm_id": 1, "itemid": item, "charttime": dt.datetime(2101, 1, 1),
             "storetime": dt.datetime(2101, 1, 2), "value": "x", "valuenum": v}
            for i, (s, item, v) in enumerate(rows)]
    names = {i: name for name, ids in codes.VITAL_ITEMS.items() for i in ids}
    groups: dict[tuple, list] = {}
    for s, item, v in rows:
        if item in names:
            groups.setdefault((s, names[item]), []).append(v)
    got = {(r.subject_id, r.vital): r for r in V.measurement_stats(table(spark, "chartevents", data)).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        clean = [v for v in vals if v is not None and not math.isnan(v)]
        r = got[key]
        assert r.len == len(vals)
        if not clean:
            assert r.mean is None and r.median is None and r.std is None and r.max is None
            continue
        mean, median, top = statistics.fmean(clean), statistics.median(clean), max(clean)
        assert abs(mean - r.mean) <= 1e-9 * max(1.0, abs(mean))
        assert abs(median - r.median) <= 1e-9 * max(1.0, abs(median)) and r.max == top
        if len(clean) < 2:
            assert r.std is None
        else:
            assert abs(statistics.stdev(clean) - r.std) <= 1e-9 * max(1.0, statistics.stdev(clean))


word = st.sampled_from(["fever", "Fever", "cough", "the", "pt", "rash", "café", "naïve", "x", "sepsis"])


@SETTINGS
@given(docs=st.lists(st.lists(word, max_size=8), min_size=1, max_size=6), size=st.integers(1, 6))
def test_vocabulary_matches_counter(spark, docs, size):
    rows = [(i % 3, " ".join(d) + " 12mg, ok.") for i, d in enumerate(docs)]
    notes = spark.createDataFrame([(i, sid, dt.date(2101, 1, 1), text) for i, (sid, text) in enumerate(rows)],
                                  "row_id long, subject_id long, chartdate date, text string")
    tokens = N.note_tokens(notes)
    stop = {w.lower() for w in codes.NOTE_STOP_WORDS}
    counts = Counter(t for _, text in rows for t in text.lower().replace(",", " ").replace(".", " ")
                     .replace("12mg", " mg ").split() if t not in stop)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:size]
    got = [(r.term, r.n) for r in N.vocabulary(tokens, size).orderBy("index").collect()]
    assert got == want
