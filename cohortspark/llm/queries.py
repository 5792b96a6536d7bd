"""The operators applied to whole tables: each query takes the session and a folder of Parquet datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.llm import chat, licenses, main_text, mixing, neighbours, pieces, products, sharding, token_counts, toxicity
from cohortspark.llm import near_duplicates as copies


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 80% of their four-word shingles."""
    return copies.near_duplicates(_table(spark, root, "documents"), words=4)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from the labelled ones."""
    return toxicity.toxicity_report(_table(spark, root, "documents"), _table(spark, root, "labels"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens, and how much of it fits into 1,024."""
    return token_counts.count_tokens(_table(spark, root, "documents"), tokenizer("byte_bpe_50k.json"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they give back its text."""
    return pieces.encode_and_check(_table(spark, root, "documents"), tokenizer("piece_bpe_32k.model"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def vector_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector."""
    return products.largest_products(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text."""
    return main_text.extract_text(_table(spark, root, "pages"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mixing.mix_sources(_table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The license notices in every document."""
    return licenses.scan_licenses(_table(spark, root, "documents"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation, repaired and rendered as a training text."""
    return chat.format_chats(_table(spark, root, "conversations"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Where every document lies when all are dealt over 40 shards of nearly equal size."""
    placed = sharding.shard_documents(_table(spark, root, "documents"), 40)
    checksum = F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    return placed.select("doc_id", "size", checksum, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
