"""Risk scores that follow the charted stream, from a model fitted and saved beforehand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions import codes
from ..operators.vitals import FEATURE_STATS, FEATURE_WINDOWS, WINDOWS, clean_value, feature_names, filter_items, offset_days
from .incremental import BATCH, batch_partition_writer

CELL = ["vital", "offset", "value"]
VITALS = sorted(codes.VITAL_NAMES)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Count equal readings before they are shuffled."""
    for batch in batches:
        yield batch.groupby(["subject_id", *CELL], dropna=False, as_index=False)["rows"].sum()


def _merged(cells: np.ndarray) -> np.ndarray:
    """Rows of ``vital, offset, value, rows`` with the rows of equal cells added up, sorted by vital and value."""
    cells = cells[np.lexsort((cells[:, 1], cells[:, 2], cells[:, 0]))]
    last, this = cells[:-1, :3], cells[1:, :3]
    differs = (last != this) & ~(np.isnan(last) & np.isnan(this))
    starts = np.flatnonzero(np.append(True, differs.any(axis=1)))
    merged = cells[starts]
    merged[:, 3] = np.add.reduceat(cells[:, 3], starts)
    return merged


def window_features(cells: np.ndarray) -> list[float]:
    """The vital features of one patient, in the order of ``feature_names``, from rows as ``_merged`` returns them.

    All windows and vitals are computed together, since most patients have few readings.
    """
    vital, offset, value, rows = cells.T
    ranges = [WINDOWS[w] for w in FEATURE_WINDOWS]
    inside = np.array([np.full(len(cells), True) if r is None else (offset >= r[0]) & (offset <= r[1]) for r in ranges])
    shape = len(ranges), len(VITALS)
    groups = shape[0] * shape[1]
    group = (vital.astype(int) + shape[1] * np.arange(shape[0])[:, None]).ravel()
    known = ~np.isnan(value)
    here, n = (inside * rows).ravel(), (inside * (rows * known)).ravel()
    x = np.tile(np.where(known, value, 0.0), shape[0])

    total = np.bincount(group, n, groups)
    mean = np.bincount(group, n * x, groups) / np.maximum(total, 1)
    spread = np.bincount(group, n * (x - mean[group])**2, groups) / np.maximum(total - 1, 1)
    before = np.cumsum(total) - total
    middle = np.searchsorted(np.cumsum(n), [before + (total - 1) // 2, before + total // 2], side="right")
    median = np.where(total > 0, x[np.minimum(middle, len(x) - 1)].mean(axis=0), 0.0)
    stats = {"len": np.bincount(group, here, groups), "mean": mean, "median": median, "std": np.sqrt(spread)}
    return np.stack([stats[s].reshape(shape) for s in sorted(FEATURE_STATS)], axis=1).ravel().tolist()


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a patient's new readings to its histogram, and return its features."""
    cells = np.frombuffer(state.get[0]).reshape(-1, 4) if state.exists else np.empty((0, 4))
    for batch in batches:
        new = np.column_stack([batch[c].to_numpy(float) for c in (*CELL, "rows")])
        cells = _merged(np.concatenate([cells, new]))
    state.update((cells.tobytes(),))
    yield pd.DataFrame({"subject_id": [key[0]], "features": [window_features(cells)]})


def start_risk_scores(chartevents: DataFrame, anchors: DataFrame, model, sink: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Rescore every patient of ``anchors`` whose vital signs arrive in the stream ``chartevents``.

    ``anchors`` holds ``subject_id, lastDay``, one row per patient, and is a fixed table; ``model`` is a fitted risk model
    over the vital features, as ``model_store.load`` returns it.  The state of a patient is a histogram: how often each
    value of each vital occurred on each day.  So it grows with different readings, not with rows, and late and repeated rows
    count as in the batch features.  Patients without vital signs are scored at the start, with features of 0.
    """
    names, spark = feature_names(), anchors.sparkSession
    write = batch_partition_writer(sink)

    def score(batch: DataFrame, batch_id: int) -> None:
        table = batch.select("subject_id", *(F.col("features")[i].alias(n) for i, n in enumerate(names)))
        write(model.transform(table).select("subject_id", F.col("prediction").cast("int").alias("y_pred"),
                                            vector_to_array("probability")[1].alias("y_prob")), batch_id)

    score(anchors.select("subject_id", F.array_repeat(F.lit(0.0), len(names)).alias("features")), -1)
    vital = F.array_position(F.array(*map(F.lit, VITALS)), codes.vital_name(F.col("itemid"))) - 1
    rows = filter_items(chartevents).withColumn("day", F.to_date("charttime")).join(anchors.select("subject_id", "lastDay"), "subject_id")
    rows = rows.select("subject_id", vital.cast("double").alias("vital"), offset_days().cast("double").alias("offset"),
                       clean_value().alias("value"), F.lit(1.0).alias("rows"))
    counted = rows.mapInPandas(_counted, rows.schema)
    features = counted.groupBy("subject_id").applyInPandasWithState(
        _update, f"subject_id {anchors.schema['subject_id'].dataType.simpleString()}, features array<double>", "cells binary", "update",
        GroupStateTimeout.NoTimeout)
    stream = features.writeStream.outputMode("update").foreachBatch(score).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"availableNow": True})).start()


def read_risk_scores(spark: SparkSession, sink: str) -> DataFrame:
    """The latest ``subject_id, y_pred, y_prob`` of every patient."""
    newest = spark.read.parquet(sink).groupBy("subject_id").agg(F.max_by(F.struct("y_pred", "y_prob"), BATCH).alias("s"))
    return newest.select("subject_id", "s.y_pred", "s.y_prob")
