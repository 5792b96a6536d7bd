"""Running totals over groups of any size, one of which may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortspark.session import materialize


def running_totals(df: DataFrame, group: list[str], order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """Add each of ``totals``, summed over the row and all rows of its group before it in ``order``.

    The rows are dealt into ranges of group and order, summed within each range, and raised by the totals of the
    group's ranges before.  So a large group is shared by many tasks.  Rows that are equal in ``order`` stay in one
    range; add a column that tells them apart where they can be many.  The columns of ``group`` must not be null.
    """
    ranged = df.repartitionByRange(*group, *order).withColumn("range", F.spark_partition_id())
    ranged = materialize(df.sparkSession, ranged, "ranges")
    part = [*group, "range"]
    inside = W.partitionBy(*part).orderBy(*order).rowsBetween(W.unboundedPreceding, 0)
    before = W.partitionBy(*group).orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    sums = ranged.groupBy(*part).agg(*(F.sum(v).alias(name) for name, v in totals.items()))
    offsets = sums.select(*part, *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name} before") for name in totals))
    rows = ranged.select("*", *(F.sum(v).over(inside).alias(name) for name, v in totals.items())).join(offsets, part)
    return rows.select(*df.columns, *((F.col(name) + F.col(f"{name} before")).alias(name) for name in totals))
