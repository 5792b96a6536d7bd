"""Declared schemas and readers for the clinical tables.

Each table is one Parquet dataset ``{root}/{name}.parquet``.  Reading with a
declared schema keeps types stable, lets filters on typed columns reach the
Parquet scan, and makes a missing or retyped column fail at read time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_B, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_DT, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _schema(("subject_id", _B), ("gender", _S), ("dob", _DT), ("dod", _DT),
                        ("expire_flag", _I), ("age_group", _S)),
    "admissions": _schema(("hadm_id", _B), ("subject_id", _B), ("admittime", _TS), ("dischtime", _TS),
                          ("admission_type", _S), ("admit_text", _S), ("diagnosis", _S),
                          ("hospital_expire_flag", _I)),
    "icustays": _schema(("icustay_id", _B), ("subject_id", _B), ("hadm_id", _B), ("first_careunit", _S),
                        ("intime", _TS), ("outtime", _TS), ("los", _D)),
    "diagnoses_icd": _schema(("row_id", _B), ("subject_id", _B), ("hadm_id", _B), ("seq_num", _I),
                             ("icd9_code", _S)),
    "procedures_icd": _schema(("row_id", _B), ("subject_id", _B), ("hadm_id", _B), ("seq_num", _I),
                              ("icd9_code", _S)),
    "chartevents": _schema(("row_id", _B), ("subject_id", _B), ("hadm_id", _B), ("icustay_id", _B),
                           ("itemid", _I), ("charttime", _TS), ("storetime", _TS), ("value", _S),
                           ("valuenum", _D), ("valueuom", _S), ("error", _I)),
    "labevents": _schema(("row_id", _B), ("subject_id", _B), ("hadm_id", _B), ("itemid", _I),
                         ("charttime", _TS), ("value", _S), ("valuenum", _D), ("valueuom", _S), ("flag", _S)),
    "noteevents": _schema(("row_id", _B), ("subject_id", _B), ("hadm_id", _B), ("chartdate", _DT),
                          ("charttime", _TS), ("storetime", _TS), ("category", _S), ("iserror", _I),
                          ("text", _S)),
    "d_items": _schema(("itemid", _I), ("label", _S), ("abbreviation", _S), ("dbsource", _S),
                       ("category", _S), ("unitname", _S)),
    "medication": _schema(("patient_id", _S), ("date", _DT), ("medicine", _S)),
    "lab_result": _schema(("patient_id", _S), ("date", _DT), ("test_name", _S), ("value", _D)),
    "diagnostic": _schema(("patient_id", _S), ("date", _DT), ("code", _S)),
}


def conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Pick, rename and type the columns a stage needs.

    ``renames`` maps a source column to its name in ``schema``.  Values that
    do not convert become null (``try_cast``) rather than failing the job.
    """
    source = {v: k for k, v in (renames or {}).items()}
    return df.select(*[F.col(f"`{source.get(f.name, f.name)}`").try_cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema.

    Selecting ``columns`` here is only a convenience: Catalyst prunes unused
    columns from the scan either way.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).chartevents``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


_NAME = re.compile(r"(\w+)(?:\.(?:csv|parquet))?/*$", re.IGNORECASE)


def table_name_from_path(path: str) -> str:
    """The last run of word characters before an optional ``.csv``/``.parquet`` suffix."""
    m = _NAME.search(path)
    if not m:
        raise ValueError(f"cannot derive a table name from {path!r}")
    return m.group(1)


def register_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read tables with declared schemas and expose each as a temp view named after its file."""
    out = {}
    for name in names:
        path = table_path(root, name)
        view = table_name_from_path(path)
        df = read_table(spark, root, name)
        df.createOrReplaceTempView(view)
        out[view] = df
    return out
