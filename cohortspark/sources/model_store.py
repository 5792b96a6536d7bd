"""Saving fitted models for later scoring, and loading them back."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from ..operators.network import NeuralModel
from ..operators.newton import LogisticNewtonModel

KINDS = {"logistic": LogisticNewtonModel, "neural": NeuralModel}


def save(spark: SparkSession, model, path: str) -> None:
    """Save an MLlib pipeline model, a logistic model or a neural model below ``path``, with a note of its kind."""
    kind = next((name for name, cls in KINDS.items() if isinstance(model, cls)), None)
    if kind:
        model.save(spark, f"{path}/{kind}")
    elif isinstance(model, PipelineModel):
        kind = "pipeline"
        model.write().overwrite().save(f"{path}/{kind}")
    else:
        raise TypeError(f"cannot save a {type(model).__name__}")
    spark.createDataFrame([(kind,)], "kind string").coalesce(1).write.mode("overwrite").text(f"{path}/kind")


def load(spark: SparkSession, path: str):
    """Load what :func:`save` wrote."""
    kind = spark.read.text(f"{path}/kind").first()[0]
    if kind in KINDS:
        return KINDS[kind].load(spark, f"{path}/{kind}")
    if kind == "pipeline":
        return PipelineModel.load(f"{path}/{kind}")
    raise ValueError(f"unknown model kind {kind!r} in {path}")
