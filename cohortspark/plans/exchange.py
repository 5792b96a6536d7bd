"""Exchange jobs: delimited text round trips and raw date normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import parse_date
from ..session import new_work_dir
from ..sources.tables import SCHEMAS, Tables
from ..sources.text_files import read_csv, write_csv


def notes_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write notes as CSV with a header and read them back by header name with declared types."""
    out = new_work_dir(spark, "notes_csv")
    write_csv(Tables(spark, root).noteevents, out, header=True)
    return read_csv(spark, out, SCHEMAS["noteevents"], header=True, multi_line=True, drop_malformed=True)


def admission_date_parse(spark: SparkSession, root: str) -> DataFrame:
    """Raw admission date text normalised to a date; bad text becomes null."""
    adm = Tables(spark, root).admissions
    return adm.select("hadm_id", "admit_text", parse_date(adm.admit_text).alias("admit_date"))


NOTES_CSV_ROUNDTRIP_SQL = """
SELECT row_id, subject_id, hadm_id, chartdate, charttime, storetime, category, iserror, text FROM noteevents
"""

ADMISSION_DATE_PARSE_SQL = """
WITH t AS (SELECT hadm_id, admit_text, trim(admit_text) AS s FROM admissions)
SELECT hadm_id, admit_text,
  CASE WHEN regexp_matches(s, '^\\d{1,2}/\\d{1,2}/\\d{4}$') THEN try_strptime(s, '%m/%d/%Y')::DATE
       WHEN regexp_matches(s, '^\\d{4}-\\d{1,2}-\\d{1,2}( .*)?$')
         THEN try_strptime(regexp_extract(s, '^(\\d{4}-\\d{1,2}-\\d{1,2})', 1), '%Y-%m-%d')::DATE
  END AS admit_date
FROM t
"""
