"""One CSV file, cut anywhere by the tasks that read it, gives the rows that were written."""

from __future__ import annotations

import random

import pytest

from cohortspark.plans.cohort import vital_events_extract
from cohortspark.session import materialize
from cohortspark.sources import large_csv
from cohortspark.sources.large_csv import csv_records, read_large_csv
from cohortspark.sources.tables import SCHEMAS, read_table
from cohortspark.sources.text_files import write_csv
from tests.frames import diff_rows


@pytest.fixture
def small_pieces(spark):
    """Let every task read 300 bytes at most."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    for k in old:
        spark.conf.set(k, "300")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_awkward_fields_in_many_pieces(spark, tmp_path, small_pieces):
    rng = random.Random(2)
    # made-up texts, some of them longer than several pieces
    parts = ["plain", '"', '""', "\n", "\r\n", ",", " ", "é", "x" * 40, "\n\n", '",\n"']
    rows = [(i, rng.choice([None, "", "".join(rng.choices(parts, k=rng.choice([1, 3, 8, 80])))]), rng.choice([None, i / 7])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, text string, x double")
    path = str(tmp_path / "one.csv")
    write_csv(df, path, header=True, single_file=True)
    assert spark.read.text(path).rdd.getNumPartitions() > 20
    assert diff_rows(read_large_csv(spark, path, df.schema).collect(), rows) is None
    swapped = df.schema.__class__([df.schema["x"], df.schema["id"]])
    assert diff_rows(read_large_csv(spark, path, swapped).collect(), [(x, i) for i, _, x in rows]) is None


def test_line_ends_and_missing_last_break(spark, tmp_path, small_pieces):
    path = tmp_path / "dos.csv"
    path.write_bytes(b'a,b\r\n1,"one\r\ntwo"\r\n\r\n2,\r\n3,"last ""word"""')
    schema = spark.createDataFrame([], "a int, b string").schema
    assert sorted(map(tuple, read_large_csv(spark, str(path), schema).collect())) == [(1, "one\r\ntwo"), (2, None), (3, 'last "word"')]
    path.write_text("a,b\n")
    assert read_large_csv(spark, str(path), schema).count() == 0
    path.write_text("a,b\nnot a number,x\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_large_csv(spark, str(path), schema).collect()


def test_only_pieces_with_breaks_inside_fields_are_put_together(spark, tmp_path, small_pieces, monkeypatch):
    written = {}

    def noted(spark, df, label):
        written[label] = materialize(spark, df, label)
        return written[label]

    monkeypatch.setattr(large_csv, "materialize", noted)
    path = tmp_path / "mostly_plain.csv"
    rows = [(i, 'two\nlines, "quoted"' if i == 250 else f"{i}, plain") for i in range(500)]
    path.write_text("a,b\n" + "".join('%d,"%s"\n' % (i, t.replace('"', '""')) for i, t in rows))
    schema = spark.createDataFrame([], "a int, b string").schema
    assert sorted(map(tuple, read_large_csv(spark, str(path), schema).collect())) == rows
    assert 0 < written["records"].count() < 60


def test_notes_in_one_file_equal_the_table(spark, tmp_path, data_dir):
    notes = read_table(spark, f"{data_dir}/sf0.001", "noteevents")
    path = str(tmp_path / "notes.csv")
    write_csv(notes, path, header=True, single_file=True)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert csv_records(spark, path).count() == notes.count() + 1
        assert diff_rows(read_large_csv(spark, path, SCHEMAS["noteevents"]).collect(), notes.collect()) is None
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_many_tasks_write_and_read_one_headerless_file(spark, tmp_path, small_pieces):
    # made-up texts with line breaks and quotes
    rows = [(i, [None, "", 'a "b"\nc', f"text {i}"][i % 4]) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, text string").repartition(5)
    path = tmp_path / "one file, 100%20"
    spark.range(3).write.csv(str(path))  # replaced
    write_csv(df, str(path), single_file=True)
    assert len(list(path.glob("*.csv"))) == 1
    back = read_large_csv(spark, str(path), df.schema, header=False)
    assert back.rdd.getNumPartitions() > 5
    assert diff_rows(back.collect(), rows) is None


def test_extract_without_line_breaks_is_read_back_in_one_pass(spark, tmp_path, small_pieces, monkeypatch):
    passes = []
    monkeypatch.setattr(large_csv, "csv_records", lambda spark, path: passes.append(path) or csv_records(spark, path))
    # made-up readings with nulls, empty texts, quotes, commas and, in one folder only, line breaks
    values = [None, "", " ", '"', 'a "b", c', "\\", "12.5"]
    for name, more in (("plain", []), ("feed", ["a\nb"]), ("return", ["a\rb"]), ("none", None)):
        rows = [(i, i % 3, None, None, 211, None, None, v, None if i % 2 else float("nan"), None, 0) for i, v in enumerate((values + more) * 9)] if more is not None else []
        df = spark.createDataFrame(rows, SCHEMAS["chartevents"])
        df.write.parquet(f"{tmp_path}/{name}/chartevents.parquet")
        found = vital_events_extract(spark, f"{tmp_path}/{name}")
        assert diff_rows(found.collect(), df.collect()) is None
        assert len(passes) == (1 if more else 0)
        passes.clear()


def test_lines_are_records_where_no_field_holds_a_break(spark, tmp_path, small_pieces):
    df = spark.createDataFrame([(i, [None, "", "  ", 'a "b", c'][i % 4]) for i in range(200)], "id long, text string")
    for columns in (["text", "id"], ["text"]):
        path = str(tmp_path / "-".join(columns))
        write_csv(df.where("text is not null").select(columns), path, header=True)
        expected = df.where("text is not null").select("text").collect()
        assert diff_rows(read_large_csv(spark, path, df.select("text").schema, line_breaks=False).collect(), expected) is None
