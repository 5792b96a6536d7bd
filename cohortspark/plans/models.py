"""Risk-model jobs: splits, fitted models, predictions, designs with topics and the batch run."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort as C
from ..operators import metrics as M
from ..operators import models as ML
from ..operators import topics as TP
from ..operators import vitals as V
from ..operators.network import NeuralClassifier
from ..session import materialize, new_work_dir
from ..sources import model_store, result_store
from ..sources.tables import SCHEMAS, Tables
from ..sources.text_files import read_csv, write_csv
from . import cohort as CP
from .notes import CLUSTERS, SEED, TopicRun
from .vitals import VITAL_FEATURE_MATRIX_SQL

TEST_FRACTION = 0.2
FEATURES = V.feature_names()


def _features(spark: SparkSession, root: str, cohort: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, root)
    cohort = cohort if cohort is not None else CP.cohort_table(spark, root)
    return materialize(spark, V.feature_matrix(t.chartevents, cohort), "features")


def _makers(features):
    return {
        "logistic": lambda n: ML.logistic_newton(features),
        "boosted_trees": lambda n: ML.boosted_trees_pipeline(features, seed=SEED),
        "neural": lambda n: NeuralClassifier(features, seed=SEED),
    }


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Train or test per feature-matrix patient, about 20% test, from the seed and the key only.

    The feature matrix has exactly one row per cohort patient, so the split
    is taken over the cohort without computing any feature.
    """
    cohort = CP.cohort_table(spark, root)
    return cohort.select("subject_id", ML.split_column("subject_id", TEST_FRACTION, SEED).alias("split"))


def _fit_logistic_all(spark: SparkSession, root: str):
    fm = _features(spark, root)
    return fm, ML.logistic_newton(FEATURES).fit(ML.with_label(fm))


def fitted_risk_model(spark: SparkSession, root: str):
    """The logistic risk model of all cohort patients, to be saved and scored with later."""
    return _fit_logistic_all(spark, root)[1]


def logistic_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the L2 logistic risk model fitted on every feature-matrix row."""
    _, model = _fit_logistic_all(spark, root)
    return spark.createDataFrame(ML.coefficients(model, FEATURES), "feature string, coefficient double")


def logistic_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Class and probability of sepsis for every cohort patient from the fitted logistic model."""
    fm, model = _fit_logistic_all(spark, root)
    return ML.predict(model, fm)


def model_store_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities of the fitted logistic model before and after saving and loading it."""
    fm, model = _fit_logistic_all(spark, root)
    path = new_work_dir(spark, "logistic_model")
    model_store.save(spark, model, path)
    loaded = model_store.load(spark, path)
    before = ML.predict(model, fm).select("subject_id", F.col("y_prob").alias("y_prob_fitted"))
    after = ML.predict(loaded, fm).select("subject_id", F.col("y_prob").alias("y_prob_loaded"))
    return before.join(after, "subject_id")


def _split(spark: SparkSession, root: str):
    return ML.split(_features(spark, root), "subject_id", TEST_FRACTION, SEED)


def logistic_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold cross-validation of the logistic risk model for four penalty strengths."""
    return ML.cross_validate(_features(spark, root), FEATURES, (0.01, 0.1, 1.0, 10.0))


def feature_screening(spark: SparkSession, root: str) -> DataFrame:
    """How each of the 80 vital-sign features differs between sepsis cases and other patients."""
    return ML.screen_features(_features(spark, root))


def boosted_tree_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees trained on the training split, scoring the test patients."""
    train, test = _split(spark, root)
    return ML.fit_and_predict(_makers(FEATURES)["boosted_trees"], train, test)


def feature_importance_top15(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen most important features of boosted trees fitted on the training split."""
    train, _ = _split(spark, root)
    model = ML.boosted_trees_pipeline(FEATURES, seed=SEED).fit(ML.with_label(train))
    return spark.createDataFrame(ML.importances(model, FEATURES, 15), "rank int, feature string, importance double")


def tree_split_counts(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen features on which the boosted trees of the training split are split most often."""
    train, _ = _split(spark, root)
    model = ML.boosted_trees_pipeline(FEATURES, seed=SEED).fit(ML.with_label(train))
    return ML.split_counts(model, train, FEATURES, 15)


def boosted_tree_curve(spark: SparkSession, root: str) -> DataFrame:
    """Log loss and accuracy of the boosted trees after every tree, on training and test patients."""
    data = _features(spark, root).withColumn("split", ML.split_column("subject_id", TEST_FRACTION, SEED))
    model = ML.boosted_trees_pipeline(FEATURES, seed=SEED).fit(ML.with_label(data.where("split = 'train'")))
    return ML.boosting_curve(model, data)


def model_training_curves(spark: SparkSession, root: str) -> DataFrame:
    """Log loss and accuracy of the boosted trees after every tree and of the neural network after every step.

    Both are fitted on the training patients and judged on those and on the test patients.
    """
    data = _features(spark, root).withColumn("split", ML.split_column("subject_id", TEST_FRACTION, SEED))
    trees = ML.boosted_trees_pipeline(FEATURES, seed=SEED).fit(ML.with_label(data.where("split = 'train'")))
    curves = {"boosted_trees": ML.boosting_curve(trees, data), "neural": ML.neural_curve(data, FEATURES, SEED)}
    both = [curve.select(F.lit(name).alias("model"), "*") for name, curve in curves.items()]
    return both[0].unionByName(both[1])


def neural_risk_predictions(spark: SparkSession, root: str) -> DataFrame:
    """A penalised neural network on standardised features, scoring the test patients."""
    train, test = _split(spark, root)
    return ML.fit_and_predict(_makers(FEATURES)["neural"], train, test)


def network_batch_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Batch-score every feature row with a network given as NumPy weights.

    The network here is the fitted logistic model written as a linear
    layer with logits ``(0, w.x + b)``, so its class-1 score equals the
    model's probability; any function of a ``(batch, 1, F)`` array fits.
    """
    fm, model = _fit_logistic_all(spark, root)
    weights = [[0.0, float(x)] for x in model.coefficients]
    bias = [0.0, model.intercept]
    net = ML.linear_network(np.array(weights), np.array(bias))
    return ML.score_network(fm, FEATURES, net, shape=(1, len(FEATURES))).drop("logits")


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Test predictions of the logistic, boosted-tree and neural models on one shared split."""
    train, test = _split(spark, root)
    return ML.compare_models(train, test, _makers(FEATURES))


def _with_topics(spark: SparkSession, root: str, cohort: DataFrame | None = None):
    run = TopicRun(spark, root, cohort=cohort)
    topics = materialize(spark, run.features(), "topic_features")
    return topics, [f"topic_{i + 1}" for i in range(run.k)]


def design_with_topics(spark: SparkSession, root: str) -> DataFrame:
    """Vital features joined with each patient's 20 topic weights (patients with notes only)."""
    cohort = materialize(spark, CP.cohort_table(spark, root), "cohort")
    topics, cols = _with_topics(spark, root, cohort)
    return _features(spark, root, cohort).join(topics.drop("mixture"), "subject_id")


def _clustered(spark: SparkSession, root: str, cohort: DataFrame | None = None):
    topics, _ = _with_topics(spark, root, cohort)
    km = TP.fit_clusters(topics, CLUSTERS, SEED)
    return TP.assign_clusters(km, topics), km.summary.k


def per_cluster_risk_models(spark: SparkSession, root: str) -> DataFrame:
    """Logistic risk models split, fitted and scored inside each topic cluster, pooled."""
    cohort = materialize(spark, CP.cohort_table(spark, root), "cohort")
    clusters, k = _clustered(spark, root, cohort)
    data = materialize(spark, _features(spark, root, cohort).join(clusters, "subject_id"), "clustered_features")
    return ML.fit_per_cluster(data, _makers(FEATURES)["logistic"], range(k), test_fraction=TEST_FRACTION,
                              seed=SEED)


def run_experiments(spark: SparkSession, root: str) -> DataFrame:
    """All designs crossed with all models; predictions saved in a store partitioned by both.

    The cohort is built once and shared by the topic model and the features.
    """
    cohort = materialize(spark, CP.cohort_table(spark, root), "cohort")
    topics, topic_cols = _with_topics(spark, root, cohort)
    km = TP.fit_clusters(topics, CLUSTERS, SEED)
    clusters = TP.assign_clusters(km, topics)
    data = materialize(spark, _features(spark, root, cohort).join(topics.drop("mixture"), "subject_id")
                       .join(clusters, "subject_id"), "design_table")
    train, test = ML.split(data, "subject_id", TEST_FRACTION, SEED)
    store = new_work_dir(spark, "experiments")

    def per_cluster(name, make):
        return lambda: (ML.fit_per_cluster(data, make, range(km.summary.k), test_fraction=TEST_FRACTION, seed=SEED)
                        .drop("cluster").withColumn("model", F.lit(name)))
    designs = [("vitals", lambda: ML.compare_models(train, test, _makers(FEATURES))),
               ("vitals_topics", lambda: ML.compare_models(train, test, _makers(FEATURES + topic_cols)))]
    designs += [("vitals_per_cluster", per_cluster(n, m)) for n, m in _makers(FEATURES).items()]
    # The designs are fitted side by side; each one fans out over its models or clusters.
    results = ML.in_parallel([fit for _, fit in designs], max_workers=len(designs))
    for (experiment, _), pred in zip(designs, results):
        result_store.save(pred.withColumn("experiment", F.lit(experiment)), store, ["experiment", "model"])
    return result_store.load(spark, store)


def risk_experiments(spark: SparkSession, root: str) -> DataFrame:
    """Three designs (vitals, vitals plus topics, vitals per cluster) by three models: all predictions."""
    return run_experiments(spark, root).select("experiment", "model", "subject_id", "y_test", "y_pred", "y_prob")


def risk_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """One accuracy row (with AUC and log loss) per experiment and model, from raw tables."""
    pred = run_experiments(spark, root)
    keys = ["experiment", "model"]
    return (M.accuracy(pred, keys).join(M.auc(pred, keys), keys).join(M.log_loss(pred, keys), keys)
            .orderBy(F.desc("accuracy"), *keys))


def experiment_confusion_matrices(spark: SparkSession, root: str) -> DataFrame:
    """The confusion matrix of every fitted risk model on its test patients."""
    return M.confusion_matrix(run_experiments(spark, root), ["experiment", "model"])


def experiment_roc_curves(spark: SparkSession, root: str) -> DataFrame:
    """The ROC points of every fitted risk model on its test patients."""
    return M.roc_curve(run_experiments(spark, root), ["experiment", "model"])


def learning_curve(spark: SparkSession, root: str, iterations=(1, 2, 3, 4, 6, 8, 12, 16)) -> DataFrame:
    """Log loss and accuracy of the logistic model by Newton iteration on the train and test splits.

    One fit records the model after every iteration; every recorded model
    then scores both splits in a single pass and one aggregation.
    """
    data = materialize(spark, V.feature_matrix(Tables(spark, root).chartevents, CP.cohort_table(spark, root))
                       .withColumn("split", ML.split_column("subject_id", TEST_FRACTION, SEED)), "curve_input")
    train = data.where(F.col("split") == "train")
    path = []
    ML.logistic_newton(FEATURES).fit(ML.with_label(train), iterations=max(iterations), on_iteration=path.append)
    # A fit that converged early is also the fit for every larger iteration cap.
    models = {it: path[min(it, len(path)) - 1] for it in sorted(set(iterations))}
    scores = F.array(*[F.struct(F.lit(it).alias("iteration"), m.probability().alias("y_prob"))
                       for it, m in models.items()])
    pred = data.select(F.when(F.col("split") == "train", "train").otherwise("validation").alias("split"),
                       F.col("angus").cast("int").alias("y_test"), F.inline(scores))
    pred = pred.withColumn("y_pred", (F.col("y_prob") > 0.5).cast("int"))
    keys = ["iteration", "split"]
    wide = M.accuracy(pred, keys).join(M.log_loss(pred, keys), keys)
    metrics = F.array(F.struct(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
                      F.struct(F.lit("log_loss").alias("metric"), F.col("log_loss").alias("value")))
    return wide.select("iteration", "split", F.inline(metrics))


def clinical_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """The main batch job: onset, last activity, vital extract and note topics, each written as files.

    The topic step builds its cohort from the onset and last-activity files
    just written, so those tables are computed once.  Returns one row per
    output with its path and the number of rows read back from it.
    """
    t = Tables(spark, root)
    out = new_work_dir(spark, "batch_run")
    steps = {
        "onset": (CP.onset_table(spark, root), CP.ONSET_SCHEMA),
        "last_activity": (CP.last_activity_table(spark, root), CP.LAST_SCHEMA),
        "vital_events": (V.filter_items(t.chartevents), SCHEMAS["chartevents"]),
    }
    back = {}
    for name, (df, schema) in steps.items():
        write_csv(df, f"{out}/{name}", header=False)
        back[name] = read_csv(spark, f"{out}/{name}", schema, header=False)
    cohort = C.build_cohort(back["onset"], back["last_activity"], t.patients)
    topics = TopicRun(spark, root, cohort=cohort).features().drop("mixture")
    write_csv(topics, f"{out}/topics", header=True)
    back["topics"] = read_csv(spark, f"{out}/topics", header=True)
    rows = [(name, f"{out}/{name}", df.count()) for name, df in back.items()]
    return spark.createDataFrame(rows, "step string, path string, rows bigint")


FEATURE_SCREENING_SQL = f"""
WITH m AS ({VITAL_FEATURE_MATRIX_SQL}),
u AS (UNPIVOT (SELECT angus, COLUMNS('.*_valuenum_.*') FROM m) ON COLUMNS('.*_valuenum_.*') INTO NAME feature VALUE x),
c AS (SELECT feature, round(x, 6) AS v, sum(angus) AS p, sum(1 - angus) AS n FROM u GROUP BY ALL),
w AS (SELECT *, sum(p) OVER (PARTITION BY feature ORDER BY v DESC) - p / 2.0 AS wins FROM c),
a AS (SELECT feature, sum(n * wins) / nullif(sum(p) * sum(n), 0) AS auc FROM w GROUP BY feature)
SELECT CAST(20 * list_position(['lastDay', 'week', 'month', 'history'], split_part(feature, '_', 1))
  + 5 * list_position(['len', 'mean', 'median', 'std'], split_part(feature, '_', 3))
  + list_position(['bloodTemperature', 'heartRate', 'manualBP', 'oxygenSaturation', 'respiration'],
                  split_part(feature, '_', 4)) - 25 AS INT) AS position,
  feature, avg(x) FILTER (angus = 1) AS case_mean, avg(x) FILTER (angus = 0) AS other_mean, any_value(auc) AS auc
FROM u JOIN a USING (feature) GROUP BY feature
"""
