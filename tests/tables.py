"""Building small typed tables for tests from rows written by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cohortspark.sources.tables import SCHEMAS


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame with the declared schema of ``name``; missing fields are null."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def write_tables(spark: SparkSession, root: str, tables: dict[str, list[dict]]) -> str:
    """Write hand-made rows as ``{root}/{name}.parquet`` for every declared table (empty when not given)."""
    for name in SCHEMAS:
        table(spark, name, tables.get(name, [])).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
