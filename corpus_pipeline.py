"""A training corpus from raw documents: without toxic texts and near copies, mixed to target weights, and encoded.

Each stage takes the session, what the stage before kept, and the folder of the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm.mixing import mixed_documents
from cohortspark.llm.near_duplicates import near_duplicates
from cohortspark.llm.pieces import encode_and_check
from cohortspark.llm.queries import tokenizer
from cohortspark.llm.schemas import whole_row
from cohortspark.llm.toxicity import without_toxic
from cohortspark.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model of the labelled ones does not call toxic."""
    return without_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group whose five-word shingles agree to 80% or more: the one with the smallest id, null last.

    Rows are told apart by a number of their own, since ids may repeat or be missing.
    """
    rows = materialize(spark, docs.select(whole_row(docs), F.monotonically_increasing_id().alias("number")), "numbered")
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("number"), "component_id")
    first = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", F.xxhash64("row.text"), "number")
    kept = rows.join(groups, "number").groupBy("component_id").agg(F.min_by("number", first).alias("number"))
    return rows.join(kept, "number", "left_semi").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes to its target share of all words."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_and_check(docs, tokenizer("piece_bpe_32k.model"))


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_copies), ("source mix", mix), ("encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
