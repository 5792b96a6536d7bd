"""A store of result tables that keeps every saved version readable.

``{root}/rows`` holds the rows of each save in a folder of its own and ``{root}/versions`` lists, for every version, which save
each group comes from.  A save first writes its rows and then adds one file to the list, which appears at once or not at all.
So a reader sees a version as a whole, and rows of a save that broke off belong to none.  Nothing is ever replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .result_store import FOLDER, _mark


def versions(spark: SparkSession, root: str) -> DataFrame | None:
    """The store's list, ``version, save`` and the marked group columns, one row per version and group; None if it is empty."""
    try:
        return spark.read.parquet(f"{root}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest(spark: SparkSession, root: str) -> int:
    """The newest version's number, from 1; 0 if there is none."""
    known = versions(spark, root)
    return known.agg(F.max("version")).first()[0] if known is not None else 0


def save(df: DataFrame, root: str, group_by: Sequence[str]) -> int:
    """Add a version in which the groups of ``df`` are replaced by its rows, and all others stay; return its number.

    Group values are compared exactly.  One job may save at a time; readers need not wait.
    """
    spark, marks, name = df.sparkSession, [FOLDER + c for c in group_by], "s" + uuid.uuid4().hex
    marked = df.withColumns({FOLDER + c: _mark(F.col(c)) for c in group_by})
    marked.write.partitionBy(*marks).parquet(f"{root}/rows/save={name}")
    last, known = latest(spark, root), versions(spark, root)
    listed = spark.read.parquet(f"{root}/rows/save={name}").select(F.lit(name).alias("save"), *marks).distinct()
    if known is not None:
        kept = known.where(F.col("version") == last).select("save", *marks)
        listed = listed.union(kept.join(listed, marks, "left_anti").select("save", *marks))
    listed.select(F.lit(last + 1).alias("version"), "save", *marks).coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return last + 1


def load_versions(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all versions, with their ``version``."""
    known = versions(spark, root)
    if known is None:
        raise ValueError(f"{root} holds no version")
    marks = [c for c in known.columns if c.startswith(FOLDER)]
    return spark.read.parquet(f"{root}/rows").join(known, ["save", *marks]).drop("save", *marks)


def load(spark: SparkSession, root: str, version: int | None = None) -> DataFrame:
    """The rows of one version, by default the newest."""
    wanted = latest(spark, root) if version is None else version
    return load_versions(spark, root).where(F.col("version") == wanted).drop("version")
