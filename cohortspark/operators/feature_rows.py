"""Feature tables in the form that repeated passes over them read fastest."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_array(features: Sequence[str]) -> Column:
    """The features of a row as one array; a missing one is NaN."""
    return F.array(*[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float("nan"))) for c in features])


@contextmanager
def kept_rows(df: DataFrame, features: Sequence[str], label: str, *others: str) -> Iterator[DataFrame]:
    """``x, y`` and the columns ``others`` of every row, kept by the executors until the block ends.

    A fit reads its rows once per step.  Kept as one array each, they are neither read from files nor put together again.
    """
    rows = df.select(feature_array(features).alias("x"), F.col(label).cast("double").alias("y"), *others).persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def matrix(column: pa.ListArray) -> np.ndarray:
    """The arrays of a column as the rows of a matrix, without a copy."""
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.empty((0, 0))
