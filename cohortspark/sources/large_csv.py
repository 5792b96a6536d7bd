"""Reading one large CSV file with many tasks, though its quoted fields hold line breaks.

A line break ends a record only outside quotes, which no reader can tell from a piece of the file alone.  So the quotes
of every piece are counted first.  The parity of all quotes before a piece says whether it begins inside a field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .text_files import READ_OPTIONS, read_csv

PIECE = ["file", "start"]


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as ``record, first``: their whole text, and whether they are a file's first.

    A file's pieces are what one task scans of it (``spark.sql.files.maxPartitionBytes``).  Only pieces with line breaks
    inside fields are shuffled, put together and written again.  At most two parts of such a piece belong to records
    that cross its borders, and only these are joined with parts of other pieces.  Quotes must be doubled inside fields
    and enclose any field that holds one.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), "value",
        (F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    earlier = W.partitionBy("file").orderBy("start").rowsBetween(W.unboundedPreceding, -1)
    before = F.coalesce(F.sum("total").over(earlier), F.lit(0))
    inside = materialize(spark, lines.groupBy(*PIECE).agg(
        F.sum("quotes").alias("total"), F.max(F.col("quotes") % 2).alias("odd_lines"), F.min("line").alias("top")).select(
        *PIECE, "top", before.alias("before"), ((before % 2 == 0) & (F.col("odd_lines") == 0)).alias("plain")), "pieces")
    # no field of a plain piece holds a line break, so its lines are its records and need no sorting
    plain = lines.join(F.broadcast(inside.where("plain")), PIECE).select(
        F.col("value").alias("record"), ((F.col("start") == 0) & (F.col("line") == F.col("top"))).alias("first"))

    order = W.partitionBy(*PIECE).orderBy("line")
    own = F.sum("quotes").over(order.rowsBetween(W.unboundedPreceding, -1))
    begins = (F.col("before") + F.coalesce(own, F.lit(0))) % 2 == 0
    placed = lines.join(F.broadcast(inside.where("not plain")), PIECE).select(
        *PIECE, "line", "value", "quotes", F.when(begins, F.col("line")).alias("begin"),
        (own.isNull() & (F.col("start") == 0)).alias("first"))
    placed = placed.withColumn("begin", F.max("begin").over(order.rowsBetween(W.unboundedPreceding, 0)))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line", "value"))), lambda r: r["value"]), "\n")
    parts = materialize(spark, placed.groupBy(*PIECE, "begin").agg(
        text.alias("record"), (F.sum("quotes") % 2 == 1).alias("odd"), F.max("first").alias("first")), "records")

    whole = F.col("begin").isNotNull() & ~F.col("odd")
    # a part without a beginning continues the last record that began in an earlier piece
    along = W.partitionBy("file").orderBy("start", F.col("begin").asc_nulls_first()).rowsBetween(W.unboundedPreceding, 0)
    crossing = parts.where(~whole).withColumn("number", F.count("begin").over(along))
    joined = crossing.groupBy("file", "number").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", F.coalesce("begin", F.lit(-1)).alias("begin"), "record"))),
                                 lambda r: r["record"]), "\n").alias("record"), F.max("first").alias("first"))
    return plain.union(parts.where(whole).select("record", "first")).union(joined.select("record", "first"))


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                   line_breaks: bool = True) -> DataFrame:
    """Read CSV files as :func:`read_csv` does, but share each file among many tasks.

    The header names the columns, in any order; columns that ``schema`` doesn't name are left out, and one that the header
    lacks is an error.  Without ``header`` the schema applies by position.  Empty lines between records are skipped.  A record
    that doesn't fit the schema stops the job.

    Where no field holds a line feed or carriage return, ``line_breaks=False`` saves the pass that looks for them.
    """
    types = {f.name: f.dataType for f in schema}
    names = read_csv(spark, path).columns if header else schema.names
    given = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in names])
    if not line_breaks and len(names) > 1:  # of a single column, Spark's reader would skip values of spaces only
        return read_csv(spark, path, given, header, multi_line=False).select(*(F.col(f"`{f.name}`") for f in schema))
    records = csv_records(spark, path)
    record = F.regexp_replace("record", r"\r\z", "")
    rows = (records.where(~F.col("first")) if header else records).select(record.alias("record")).where("record != ''")
    parsed = F.from_csv("record", given.toDDL(), READ_OPTIONS | {"multiLine": "true", "mode": "FAILFAST"})
    return rows.select(parsed.alias("r")).select(*(F.col(f"r.`{f.name}`") for f in schema))
