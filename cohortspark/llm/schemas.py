"""Operators that add columns to tables whose own column names they can't know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_column(df: DataFrame, name: str, kind: str) -> T.StructType:
    """The schema of ``df`` followed by one more column."""
    return T.StructType([*df.schema.fields, *T.StructType.fromDDL(f"{name} {kind}").fields])


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one, so that none can clash with another table's; ``select("row.*")`` unpacks them."""
    return F.struct(*(F.col(f"`{c}`") for c in df.columns)).alias("row")
