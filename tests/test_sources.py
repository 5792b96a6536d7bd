"""CSV exchange, date parsing, table registration and the partitioned result store."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.functions.dates import parse_date
from cohortspark.sources.tables import SCHEMAS, conform, register_tables, table_name_from_path
from cohortspark.sources.text_files import read_csv, write_csv
from tests.frames import diff_rows
from tests.tables import table, write_tables

# Made-up note texts that exercise quoting, separators, line breaks and spaces.
TEXTS = [
    'He said "stop", then left.',
    '""',
    "",
    None,
    "   surrounded by spaces   ",
    "line one\r\nline two\nline three",
    "tab\there, comma, and ;semicolon",
    "café naïve résumé",
    "\\backslash\\ and \\\"escaped\\\" quote",
    " ",
]


def _notes():
    out = []
    for i, text in enumerate(TEXTS):
        out.append({"row_id": i, "subject_id": 100 + i % 3, "hadm_id": None if i % 4 == 0 else 500 + i,
                    "chartdate": dt.date(2101, 1, 1 + i),
                    "charttime": dt.datetime(2101, 1, 1 + i, 12, 30, 15, 123456) if i % 2 else None,
                    "storetime": None, "category": "Nursing " if i % 2 else "Discharge summary",
                    "iserror": 1 if i == 3 else None, "text": text})
    return out


def test_csv_roundtrip_is_lossless(spark, tmp_path):
    notes = table(spark, "noteevents", _notes())
    path = str(tmp_path / "notes_csv")
    write_csv(notes, path, header=True)
    back = read_csv(spark, path, SCHEMAS["noteevents"], header=True)
    assert back.columns == notes.columns
    assert diff_rows(back.collect(), notes.collect()) is None
    texts = {r.row_id: r.text for r in back.collect()}
    assert texts[2] == "" and texts[3] is None and texts[1] == '""'


def test_headerless_single_file(spark, tmp_path):
    notes = table(spark, "noteevents", _notes()).repartition(4)
    path = str(tmp_path / "single")
    write_csv(notes, path, header=False, single_file=True)
    parts = [p for p in (tmp_path / "single").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1
    back = read_csv(spark, path, SCHEMAS["noteevents"], header=False)
    assert back.count() == len(TEXTS)


def test_malformed_lines_are_dropped(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("patient_id,date,medicine\np1,2101-01-01,lantus\np2,not-a-date,metformin\np3,2101-01-02,actos\n")
    back = read_csv(spark, str(path), SCHEMAS["medication"], header=True, multi_line=False,
                    drop_malformed=True)
    assert sorted(r.patient_id for r in back.collect()) == ["p1", "p3"]
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(path), SCHEMAS["medication"], header=True, multi_line=False).collect()


@pytest.mark.parametrize("text,want", [
    ("1/5/2101", dt.date(2101, 1, 5)),
    ("01/05/2101", dt.date(2101, 1, 5)),
    ("  12/31/2103 ", dt.date(2103, 12, 31)),
    ("2104-07-09 13:45:00", dt.date(2104, 7, 9)),
    ("2104-07-09", dt.date(2104, 7, 9)),
    ("\t1/5/2101\r\n", dt.date(2101, 1, 5)),
    ("2101-01-05 garbage", None),
    ("2101-01-05 99:99", None),
    ("2/30/2103", None),
    ("13/01/2101", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("yesterday", None),
    ("1/5/01", None),
])
def test_parse_date(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_date(F.col("t")).alias("d")).first().d == want


def test_table_names_from_paths(spark, tmp_path):
    assert table_name_from_path("s3://bucket/data/ICUSTAYS.csv") == "ICUSTAYS"
    assert table_name_from_path("/x/y/noteevents.parquet/") == "noteevents"
    root = write_tables(spark, str(tmp_path / "tables"), {"d_items": [{"itemid": 211, "label": "Heart Rate"}]})
    views = register_tables(spark, root, ["d_items"])
    assert spark.sql("SELECT label FROM d_items WHERE itemid = 211").first().label == "Heart Rate"
    assert views["d_items"].count() == 1


def test_conform_picks_renames_and_types(spark):
    raw = spark.createDataFrame([("7", "2101-01-02", "x"), ("bad", "nope", "y")],
                                "SUBJECT_ID string, d string, z string")
    wanted = T.StructType([T.StructField("subject_id", T.LongType()), T.StructField("date", T.DateType())])
    out = conform(raw, wanted, {"SUBJECT_ID": "subject_id", "d": "date"})
    assert out.columns == ["subject_id", "date"]
    assert [tuple(r) for r in out.collect()] == [(7, dt.date(2101, 1, 2)), (None, None)]
