"""Loading a hospital's text export into typed tables, and a profile of what arrived."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .large_csv import read_large_csv
from .tables import SCHEMAS, conform, register_tables, table_name_from_path, table_path
from .text_files import read_csv


def load_export(spark: SparkSession, paths: Iterable[str], target: str) -> dict[str, DataFrame]:
    """Load CSV tables into typed Parquet below ``target`` and register each under its file's name in lower case.

    The header names the columns, in any order and case.  A value that does not fit its column's declared
    type stops the load, so nothing turns into null unseen.  Large files are shared among many tasks.
    """
    names = []
    for path in paths:
        name = table_name_from_path(path).lower()
        types = {f.name: f.dataType for f in SCHEMAS[name]}
        header = read_csv(spark, path).columns
        given = T.StructType([T.StructField(c, types.get(c.lower(), T.StringType())) for c in header])
        conform(read_large_csv(spark, path, given), SCHEMAS[name]).write.parquet(table_path(target, name))
        names.append(name)
    return register_tables(spark, target, names)


def _cell(number: int, field: T.StructField) -> Column:
    """A value as ``column, whole, time, text, bit``, which are equal exactly when the values are; long texts give a digest.

    A whole number is its block of 64 and a bit for its place in there, so neighbours such as serial ids are counted in one row.
    Only a null has no bit.
    """
    col, kind = F.col(f"`{field.name}`"), field.dataType
    whole, time, text, bit = F.lit(None).cast("long"), F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("string"), F.lit(1).cast("long")
    if isinstance(kind, T.IntegralType):
        whole = F.shiftright(col.cast("long"), 6)
        bit = F.call_function("shiftleft", bit, col.bitwiseAND(63).cast("int"))
    elif isinstance(kind, T.DateType | T.TimestampNTZType):
        time = col.cast("timestamp_ntz")
    elif isinstance(kind, T.StringType):
        text = F.when(F.length(col) > 64, F.sha2(col, 256)).otherwise(col)
    else:
        text = (col + F.lit(0.0) if isinstance(kind, T.DoubleType) else col).cast("string")  # -0.0 equals 0.0
    return F.struct(F.lit(number).alias("column"), whole.alias("whole"), time.alias("time"), text.alias("text"),
                    F.when(col.isNotNull(), bit).alias("bit"))


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``column, whole, time, text, n, bits``: how often each value of each column occurs, columns being numbered in order.

    Equal values are counted before they are shuffled, so a frequent one costs each task a single row.
    """
    parts, number = [], 0
    for df in tables.values():
        parts.append(df.select(F.inline(F.array(*[_cell(i, f) for i, f in enumerate(df.schema, number)]))))
        number += len(df.columns)
    return reduce(DataFrame.unionAll, parts).groupBy("column", "whole", "time", "text").agg(
        F.count("*").alias("n"), F.bit_or("bit").alias("bits"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, rows, nulls, distinct_values`` of every column; NaN is one value, not a null."""
    found = value_counts(tables).groupBy("column").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("bits").isNull(), F.col("n"))).alias("nulls"),
        F.sum(F.bit_count("bits")).alias("distinct_values"))
    names = [(name, c) for name, df in tables.items() for c in df.columns]
    listed = next(iter(tables.values())).sparkSession.createDataFrame(
        [(*name, i) for i, name in enumerate(names)], "table_name string, column_name string, column int")
    return listed.join(found, "column", "left").drop("column").fillna(0)
