"""Connected components of an undirected graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest id around it."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest id that it can reach.

    ``edges`` has two id columns in any order.  The result has one row ``node, component`` for every node
    other than a component's smallest; isolated nodes are absent.  Each round writes its edges to the shared
    work folder, so that a lost executor costs no recomputation.  Chains of n nodes take about log n rounds.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    now = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    now, seen = materialize(spark, now, "edges"), None
    while True:
        mark = now.agg(F.count("*"), F.expr("sum(cast(xxhash64(high, low) as decimal(38, 0)))")).first()
        if mark == seen or not mark[0]:
            return now.toDF("node", "component")
        now, seen = materialize(spark, _small_star(_large_star(now)), "edges"), mark
