"""Incremental versions of the cohort jobs with Structured Streaming.

Sources are append streams (any streaming DataFrame; :func:`file_stream`
reads a folder of Parquet files with the declared schema).  No watermark is
set because no row may be dropped for lateness: state is kept per patient,
per patient-vital-day or per admission, which grows with the number of
keys, not rows.  For very large state use the RocksDB state store
provider (``spark.sql.streaming.stateStore.providerClass``).

Sinks are idempotent: aggregate updates are written by ``foreachBatch``
into the partition ``batch_id=N`` with dynamic partition overwrite, so a
micro-batch re-run after a failure replaces its own output and nothing
else; the deduplicated landing table uses the file sink, whose commit log
makes it exactly-once.  Progress and state live in the checkpoint folder,
so a stopped query resumes where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import codes
from ..operators import cohort as C
from ..operators.vitals import clean_value
from ..sources.tables import SCHEMAS

BATCH = "batch_id"
BATCH_BYTES = 1 << 30


def file_stream(spark: SparkSession, path: str, table: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """An append stream of the Parquet files arriving in ``path``, typed as ``table``.

    A micro-batch takes files of up to ``max_bytes`` together, one at least.  Every batch saves the state of all partitions, so
    their number should follow from the volume that arrives and not from how many files hold it.
    """
    return spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", str(max_bytes)).parquet(path)


def batch_partition_writer(sink: str):
    """``foreachBatch`` function writing each micro-batch into its own ``batch_id`` partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(sink))
    return write


def _start(df: DataFrame, sink: str, checkpoint: str, trigger: dict | None, name: str) -> StreamingQuery:
    w = (df.writeStream.queryName(name).outputMode("update").foreachBatch(batch_partition_writer(sink))
         .option("checkpointLocation", checkpoint))
    return w.trigger(**(trigger or {"availableNow": True})).start()


def start_last_activity(chartevents: DataFrame, labevents: DataFrame, noteevents: DataFrame, sink: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each patient's latest ``charttime`` current as rows of the three tables arrive."""
    cols = ["subject_id", "charttime"]
    rows = chartevents.select(*cols).unionByName(labevents.select(*cols)).unionByName(noteevents.select(*cols))
    latest = (rows.where(F.col("subject_id").isNotNull()).groupBy("subject_id")
              .agg(F.max("charttime").alias("last_time")))
    return _start(latest, sink, checkpoint, trigger, "last_activity")


def read_last_activity(spark: SparkSession, sink: str) -> DataFrame:
    """Current ``(subject_id, last_date)``: the running maximum is monotone, so the largest update wins."""
    return (spark.read.parquet(sink).groupBy("subject_id")
            .agg(F.to_date(F.max("last_time")).alias("last_date")))


def start_daily_vital_stats(chartevents: DataFrame, sink: str, checkpoint: str,
                            trigger: dict | None = None, items=None) -> StreamingQuery:
    """Per patient, vital and calendar day: row count and sum, count, min and max of the values."""
    items = items or codes.VITAL_ITEMS
    rows = (chartevents.where(F.col("itemid").isin(codes.vital_item_ids(items)) & F.col("charttime").isNotNull())
            .select("subject_id", codes.vital_name(F.col("itemid"), items).alias("vital"),
                    F.to_date("charttime").alias("day"), clean_value().alias("v")))
    stats = rows.groupBy("subject_id", "vital", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("v").alias("sum_value"), F.count("v").alias("n_values"),
        F.min("v").alias("min_value"), F.max("v").alias("max_value"))
    return _start(stats, sink, checkpoint, trigger, "daily_vital_stats")


def read_daily_vital_stats(spark: SparkSession, sink: str) -> DataFrame:
    """Current statistics: the newest update of each key carries its running totals."""
    latest = (spark.read.parquet(sink).groupBy("subject_id", "vital", "day")
              .agg(F.max_by(F.struct("rows", "sum_value", "n_values", "min_value", "max_value"), BATCH).alias("s")))
    return latest.select("subject_id", "vital", "day", F.col("s.rows").alias("rows"),
                         F.try_divide(F.col("s.sum_value"), F.col("s.n_values")).alias("mean_value"),
                         F.col("s.min_value").alias("min_value"), F.col("s.max_value").alias("max_value"))


def start_onset_updates(diagnoses: DataFrame, procedures: DataFrame, stays: DataFrame, sink: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep per-admission criterion flags current as codes arrive; ``stays`` is a fixed table.

    Each code row is flagged, joined to its admission's first ICU day (a
    stream-static join) and folded into the admission's flags.
    """
    dated = C.flag_code_rows(diagnoses, procedures).join(C.first_icu_day(stays), "hadm_id")
    per_admission = dated.groupBy("hadm_id", "subject_id", "first_icu_day").agg(
        *[F.max(F.col(c).cast("int")).alias(c) for c in C.CRITERIA])
    return _start(per_admission, sink, checkpoint, trigger, "onset_updates")


def read_onset(spark: SparkSession, sink: str) -> DataFrame:
    """Current onset per patient from the admission flags (flags only ever turn on)."""
    adm = (spark.read.parquet(sink).groupBy("hadm_id", "subject_id", "first_icu_day")
           .agg(*[(F.max(c) == 1).alias(c) for c in C.CRITERIA]))
    return adm.where(C.qualifies()).groupBy("subject_id").agg(F.min("first_icu_day").alias("onset_date"))


def start_dedup_landing(chartevents: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None, key: str = "row_id") -> StreamingQuery:
    """Land each row once per ``key`` however often it is resent, into an exactly-once Parquet sink."""
    w = (chartevents.dropDuplicates([key]).writeStream.queryName("dedup_landing").format("parquet")
         .outputMode("append").option("checkpointLocation", checkpoint))
    return w.trigger(**(trigger or {"availableNow": True})).start(sink)


def read_landed(spark: SparkSession, sink: str) -> DataFrame:
    """The landed table; the sink's commit log hides files of uncommitted batches."""
    return spark.read.parquet(sink)
