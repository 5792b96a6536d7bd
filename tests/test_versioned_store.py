"""Versions of a result store, also after a save that breaks off."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortspark.sources import versioned_store as store


def test_versions_outlive_later_and_broken_saves(spark, tmp_path):
    root = str(tmp_path / "store")
    rows = [(1, "A"), (2, "a"), (3, None), (4, ""), (5, "007")]
    first = spark.createDataFrame(rows, "id long, grp string")
    assert store.latest(spark, root) == 0
    with pytest.raises(ValueError):
        store.load(spark, root)
    assert store.save(first, root, ["grp"]) == 1
    reader = store.load(spark, root)
    assert store.save(spark.createDataFrame([(6, "A"), (7, "A"), (8, None)], first.schema), root, ["grp"]) == 2

    broken = spark.range(0, 1000, 1, 8).select("id", F.lit("007").alias("grp"))
    broken = broken.withColumn("id", F.when(F.col("id") == 999, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        store.save(broken, root, ["grp"])

    def rows_of(df):
        return sorted((r["id"], r["grp"]) for r in df.collect())
    second = [(2, "a"), (4, ""), (5, "007"), (6, "A"), (7, "A"), (8, None)]
    assert rows_of(reader) == rows_of(store.load(spark, root, 1)) == rows
    assert rows_of(store.load(spark, root)) == second and store.latest(spark, root) == 2
    assert store.load_versions(spark, root).groupBy("version").count().where("version = 1").first()["count"] == 5
    assert store.save(first.where("id = 5"), root, ["grp"]) == 3 and rows_of(store.load(spark, root)) == second
