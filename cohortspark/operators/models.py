"""Risk models on the patient feature table, as ``pyspark.ml`` pipelines.

Every estimator is wrapped in a pipeline that starts from the raw feature
columns, so a saved model scores a feature table directly.  Predictions
share one layout: key, ``y_test``, ``y_pred``, ``y_prob`` (probability of
class 1), plus ``model`` / ``experiment`` / ``cluster`` columns where
relevant, which the metric operators group by.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_work_dir
from .metrics import accuracy, log_loss, score_auc
from .network import NeuralClassifier, probabilities
from .newton import LogisticNewton, fit_without_folds

NON_FEATURES = ("angus", "subject_id", "cluster", "dob", "gender", "age_group", "maxDate", "lastDay",
                "first_admittime", "split")
HASH_SPACE = 1 << 30
ROWS_PER_TASK = 50_000


def select_features(df: DataFrame, exclude: Sequence[str] = NON_FEATURES) -> list[str]:
    """Every column but the label, key, cluster and demographic or date columns."""
    return [c for c in df.columns if c not in set(exclude)]


def split_column(key: str = "subject_id", test_fraction: float = 0.2, seed: int = 42) -> F.Column:
    """``'test'`` or ``'train'`` from a hash of the seed and the key only.

    A row's split never depends on other rows, their order or partitioning,
    so reruns and growing data keep earlier assignments.
    """
    u = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), F.col(key)), F.lit(HASH_SPACE)) / float(HASH_SPACE)
    return F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train"))


def split(df: DataFrame, key: str = "subject_id", test_fraction: float = 0.2,
          seed: int = 42) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("split", split_column(key, test_fraction, seed))
    return (tagged.where(F.col("split") == "train").drop("split"),
            tagged.where(F.col("split") == "test").drop("split"))


def with_label(df: DataFrame, label: str = "angus") -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def logistic_newton(features: Sequence[str], c: float = 1.0, max_iter: int = 100) -> LogisticNewton:
    """L2 logistic regression minimising ``sum(log loss) + ||w||^2 / (2c)``, solved exactly by Newton steps."""
    return LogisticNewton(features, "label", c=c, max_iter=max_iter)


def boosted_trees_pipeline(features: Sequence[str], max_iter: int = 30, max_depth: int = 4,
                           seed: int = 42) -> Pipeline:
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth,
                        seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features",
                                            handleInvalid="keep"), gbt])


def predict(model: PipelineModel, df: DataFrame, key: str = "subject_id", label: str = "angus") -> DataFrame:
    """``(key, y_test, y_pred, y_prob)`` for every row."""
    scored = model.transform(df)
    return scored.select(key, F.col(label).cast("int").alias("y_test"),
                         F.col("prediction").cast("int").alias("y_pred"),
                         vector_to_array(F.col("probability"))[1].alias("y_prob"))


def coefficients(model, features: Sequence[str]) -> list[tuple[str, float]]:
    """``(feature, coefficient)`` pairs of a fitted logistic model, then the intercept."""
    if isinstance(model, PipelineModel):
        model = model.stages[-1]
        w = model.coefficients.toArray().tolist()
    else:
        w = model.coefficients.tolist()
    return [*zip(features, (float(x) for x in w)), ("intercept", float(model.intercept))]


def importances(model: PipelineModel, features: Sequence[str], n: int = 15) -> list[tuple[int, str, float]]:
    """``(rank, feature, importance)`` of the ``n`` most important features of a tree pipeline."""
    imp = model.stages[-1].featureImportances.toArray()
    order = sorted(range(len(features)), key=lambda i: (-imp[i], features[i]))[:n]
    return [(r + 1, features[i], float(imp[i])) for r, i in enumerate(order)]


def split_counts(model: PipelineModel, df: DataFrame, features: Sequence[str], n: int = 15) -> DataFrame:
    """``(position, feature, splits, share)`` of the ``n`` features that most inner nodes of a tree ensemble test.

    The nodes are read from the table that a saved model holds.  ``df`` names the session.
    """
    path = new_work_dir(df.sparkSession, "trees")
    model.stages[-1].save(path)
    inner = df.sparkSession.read.parquet(f"{path}/data").where("nodeData.leftChild >= 0")
    found = inner.groupBy(F.get(F.array(*map(F.lit, features)), F.col("nodeData.split.featureIndex")).alias("feature")).agg(
        F.count("*").alias("splits"))
    # one row per feature at most
    ranked = found.withColumn("share", F.col("splits") / F.sum("splits").over(Window.partitionBy())).withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("splits"), "feature")))
    return ranked.where(F.col("position") <= n).select("position", "feature", "splits", "share")


def boosting_curve(model: PipelineModel, df: DataFrame, by: str = "split", label: str = "angus") -> DataFrame:
    """``(step, by, rows, log_loss, accuracy)`` of boosted trees after every tree, from one pass over ``df``."""
    trees, weights = model.stages[-1].trees, model.stages[-1].treeWeights
    scored = model.stages[0].transform(df)
    margin, steps = F.lit(0.0), []
    for i, (tree, weight) in enumerate(zip(trees, weights), 1):
        scored = tree.setPredictionCol(f"tree {i}").transform(scored)
        margin = margin + F.lit(float(weight)) * F.col(f"tree {i}")
        steps.append(F.struct(F.lit(i).alias("step"), (1 / (1 + F.exp(-2 * margin))).alias("y_prob"), (margin > 0).cast("int").alias("y_pred")))
    pred = scored.select(by, F.col(label).cast("int").alias("y_test"), F.inline(F.array(*steps)))
    keys = ["step", by]
    return accuracy(pred, keys).join(log_loss(pred, keys), keys).select(*keys, "rows", "log_loss", "accuracy")


def neural_curve(df: DataFrame, features: Sequence[str], seed: int = 42, by: str = "split", label: str = "angus") -> DataFrame:
    """``(step, by, rows, log_loss, accuracy)`` of a network fitted on the ``train`` rows of ``df``, after every step.

    One pass over ``df`` scores the network as it stood after each step.
    """
    models: list = []
    NeuralClassifier(features, seed=seed).fit(with_label(df.where(F.col(by) == "train"), label), on_step=models.append)
    scored = df.select(by, F.col(label).cast("int").alias("y_test"), F.posexplode(probabilities(models)).alias("at", "y_prob"))
    pred = scored.withColumn("step", F.col("at") + 1).withColumn("y_pred", (F.col("y_prob") > 0.5).cast("int"))
    keys = ["step", by]
    return accuracy(pred, keys).join(log_loss(pred, keys), keys).select(*keys, "rows", "log_loss", "accuracy")


def constant_model_predictions(df: DataFrame, rate: float, key: str = "subject_id",
                               label: str = "angus") -> DataFrame:
    """Predictions of a model that always answers ``rate`` (for a group with one class or no rows)."""
    return df.select(key, F.col(label).cast("int").alias("y_test"),
                     F.lit(1 if rate > 0.5 else 0).alias("y_pred"), F.lit(float(rate)).alias("y_prob"))


def fit_and_predict(make: Callable[[int], object], train: DataFrame, test: DataFrame,
                    key: str = "subject_id", label: str = "angus", fallback_rate: float | None = None) -> DataFrame:
    """Fit ``make(n_train)`` on ``train`` and score ``test``.

    A training set with one class gets a constant model at that class's
    rate; an empty one gets ``fallback_rate``.  A fit takes hundreds of short passes, in which starting a
    task costs more than reading some thousand rows, so the tasks get up to ``ROWS_PER_TASK`` rows each.
    """
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col(label).cast("double")).alias("rate")).first()
    n, rate = stats["n"], stats["rate"]
    if n == 0:
        return constant_model_predictions(test, fallback_rate if fallback_rate is not None else 0.0, key, label)
    if rate in (0.0, 1.0):
        return constant_model_predictions(test, rate, key, label)
    model = make(n).fit(with_label(train, label).coalesce(n // ROWS_PER_TASK + 1))
    return predict(model, test, key, label)


def in_parallel(tasks: Sequence[Callable[[], DataFrame]], max_workers: int = 4) -> list[DataFrame]:
    """Run independent fits from several driver threads; Spark schedules their jobs side by side.

    Small fits are bound by job latency rather than by data, so running
    them together keeps the executors busy.  Results keep the task order.
    """
    if len(tasks) <= 1 or max_workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_models(train: DataFrame, test: DataFrame, makers: dict[str, Callable[[int], Pipeline]],
                   key: str = "subject_id", label: str = "angus", max_workers: int = 4) -> DataFrame:
    """Test predictions of several named models fitted on one split, with a ``model`` column."""
    def task(name, make):
        return lambda: fit_and_predict(make, train, test, key, label).withColumn("model", F.lit(name))
    return _union(in_parallel([task(n, m) for n, m in makers.items()], max_workers))


def fit_per_cluster(df: DataFrame, make: Callable[[int], Pipeline], clusters: Sequence[int],
                    key: str = "subject_id", label: str = "angus", test_fraction: float = 0.2,
                    seed: int = 42, max_workers: int = 4) -> DataFrame:
    """Split, fit and score inside each cluster, then pool the predictions (with ``cluster``).

    There is one fit per cluster; the cluster ids are model-sized (``k``).
    Clusters without training rows fall back to the overall training rate.
    """
    train, test = split(df, key, test_fraction, seed)
    overall = train.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.0

    def task(c):
        tr = train.where(F.col("cluster") == c)
        te = test.where(F.col("cluster") == c)
        return lambda: fit_and_predict(make, tr, te, key, label, fallback_rate=overall).withColumn(
            "cluster", F.lit(c))
    return _union(in_parallel([task(c) for c in clusters], max_workers))


def cross_validate(df: DataFrame, features: Sequence[str], strengths: Sequence[float], folds: int = 5,
                   key: str = "subject_id", label: str = "angus") -> DataFrame:
    """Held-out quality of the penalised logistic model for every strength ``c`` and fold.

    A row's fold is its key modulo ``folds``; each model is fitted on the other folds.  Returns ``c, fold,
    rows, log_loss, auc_score`` for every fold that has rows.  The AUC ranks by the linear score, which
    keeps apart what rounds to the same probability.  Both figures are null when the training rows lack a class.
    """
    spark = df.sparkSession
    df = df.withColumn("fold", F.pmod(F.col(key), F.lit(folds)).cast("int"))
    stats = {r["fold"]: r for r in df.groupBy("fold").agg(
        F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("pos")).collect()}
    rows, pos = sum(r["rows"] for r in stats.values()), sum(r["pos"] for r in stats.values())
    cells = spark.createDataFrame([(float(c), f, r["rows"]) for f, r in stats.items() for c in strengths],
                                  "c double, fold int, rows long")
    usable = [f for f, r in stats.items() if 0 < pos - r["pos"] < rows - r["rows"]]
    if not usable:
        none = F.lit(None).cast("double")
        return cells.select("*", none.alias("log_loss"), none.alias("auc_score"))

    models = fit_without_folds(with_label(df, label), features, strengths, usable)
    pred = _union([df.where(F.col("fold") == f).select(
        "fold", F.col(label).cast("int").alias("y_test"),
        F.inline(F.array(*[F.struct(F.lit(float(c)).alias("c"), models[c, f].probability().alias("y_prob"),
                                    models[c, f].margin().alias("margin")) for c in strengths]))) for f in usable])
    keys = ["c", "fold"]
    return cells.join(log_loss(pred, keys), keys, "left").join(score_auc(pred, keys, "margin"), keys, "left")


def screen_features(df: DataFrame, label: str = "angus", digits: int = 6) -> DataFrame:
    """How every feature column differs between the rows of class 1 and the others, in column order.

    ``auc`` is the chance that a row of class 1 has the higher value, rounded to ``digits`` decimals, ties
    counting one half.  Means and ``auc`` are null for a missing class; every feature has a row even if ``df`` has none.
    """
    names = select_features(df)
    cells = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.col(f"`{n}`").cast("double").alias("value"))
                      for i, n in enumerate(names)])
    long = df.select(F.col(label).cast("int").alias("y_test"), F.inline(cells))
    means = long.groupBy("position").agg(F.avg(F.when(F.col("y_test") == 1, F.col("value"))).alias("case_mean"),
                                         F.avg(F.when(F.col("y_test") == 0, F.col("value"))).alias("other_mean"))
    ranked = score_auc(long.withColumn("value", F.round("value", digits)), "position", "value")
    listed = df.sparkSession.createDataFrame(list(enumerate(names, 1)), "position int, feature string")
    return (listed.join(means, "position", "left").join(ranked, "position", "left")
            .select("position", "feature", "case_mean", "other_mean", F.col("auc_score").alias("auc")))


def linear_network(weights: np.ndarray, bias: np.ndarray) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A one-layer network ``x @ weights + bias`` as a ``make_predict_fn`` for :func:`score_network`."""
    w = np.asarray(weights, dtype=np.float64)
    b = np.asarray(bias, dtype=np.float64)

    def make_predict_fn():
        def predict_fn(x: np.ndarray) -> np.ndarray:
            flat = x.reshape(x.shape[0], -1).astype(np.float64)
            return (flat @ w + b).astype(np.float32)
        return predict_fn
    return make_predict_fn


def score_network(df: DataFrame, features: Sequence[str], make_predict_fn, shape: Sequence[int] | None = None,
                  n_classes: int = 2, batch_size: int = 1024, key: str = "subject_id") -> DataFrame:
    """Batch-score rows with a user-supplied network through Arrow batches.

    ``make_predict_fn`` returns a function from a ``(batch, *shape)`` array
    to ``(batch, n_classes)`` logits; ``shape`` is ``(1, F)`` for a
    convolutional or ``(F, 1)`` for a recurrent network (default ``(F,)``).
    Returns the argmax class and the softmax score of class 1.
    """
    shape = list(shape) if shape else [len(features)]
    udf = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                            input_tensor_shapes=[shape])
    x = F.array(*[F.col(f"`{c}`").cast("float") for c in features])
    logits = df.select(key, *([c for c in ("angus",) if c in df.columns]), udf(x).alias("logits"))
    mx = F.array_max("logits")
    denom = F.aggregate(F.col("logits"), F.lit(0.0).cast("double"), lambda acc, z: acc + F.exp(z - mx))
    out = logits.select(
        key, *([F.col("angus").cast("int").alias("y_test")] if "angus" in df.columns else []),
        (F.array_position("logits", mx) - 1).cast("int").alias("y_pred"),
        (F.exp(F.col("logits")[1] - mx) / denom).alias("y_prob"),
        "logits")
    return out
