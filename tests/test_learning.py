"""Held-out accuracy of the tree and network models on planted data, and round trips of the batch jobs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from cohortspark.operators import models as ML
from cohortspark.plans import cohort as CP
from cohortspark.plans import models as MP
from cohortspark.sources.text_files import read_csv
from tests.frames import compare_with_sql

FEATURES = ["signal", "noise_1", "noise_2", "constant"]


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows: the label is decided by one feature; the others carry no information.
    rng = np.random.default_rng(5)
    n = 1200
    signal = rng.normal(size=n)
    rows = [(i, int(signal[i] > 0.3), float(signal[i]), float(rng.normal()), float(rng.uniform(0, 100)), 1.0)
            for i in range(n)]
    df = spark.createDataFrame(rows, "subject_id long, angus int, signal double, noise_1 double, "
                                     "noise_2 double, constant double")
    return ML.split(df, "subject_id", 0.25, 3)


def test_importance_ranks_the_signal_first(planted):
    train, _ = planted
    model = ML.boosted_trees_pipeline(FEATURES, max_iter=10).fit(ML.with_label(train))
    ranked = ML.importances(model, FEATURES, 3)
    assert ranked[0][:2] == (1, "signal")
    assert [r for r, _, _ in ranked] == [1, 2, 3]


def test_model_comparison_scores_each_test_row_once_per_model(planted):
    train, test = planted
    makers = {"logistic": lambda n: ML.logistic_newton(FEATURES),
              "trees": lambda n: ML.boosted_trees_pipeline(FEATURES, max_iter=5)}
    pred = ML.compare_models(train, test, makers)
    per_model = {r.model: r["count"] for r in pred.groupBy("model").count().collect()}
    assert per_model == {"logistic": test.count(), "trees": test.count()}
    assert pred.groupBy("model", "subject_id").count().where("count > 1").count() == 0


def test_batch_run_files_hold_the_tables(spark, data_dir, duck):
    root = f"{data_dir}/sf0.001"
    steps = {r.step: (r.path, r.rows) for r in MP.clinical_batch_run(spark, root).collect()}
    assert set(steps) == {"onset", "last_activity", "vital_events", "topics"}
    onset = read_csv(spark, steps["onset"][0], CP.ONSET_SCHEMA, header=False)
    assert compare_with_sql(onset, duck("sf0.001"), CP.SEPSIS_ONSET_SQL) is None
    last = read_csv(spark, steps["last_activity"][0], CP.LAST_SCHEMA, header=False)
    assert compare_with_sql(last, duck("sf0.001"), CP.LAST_ACTIVITY_SQL) is None
    assert steps["vital_events"][1] == duck("sf0.001").execute(
        "SELECT count(*) FROM chartevents WHERE itemid IN (211, 220045, 442, 224167, 228234, 228232, 226329)"
    ).fetchone()[0]
    topics = spark.read.option("header", "true").option("inferSchema", "true").csv(steps["topics"][0])
    assert topics.columns == ["subject_id"] + [f"topic_{i}" for i in range(1, 21)]
    sums = topics.select(sum(F.col(f"topic_{i}") for i in range(1, 21)).alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-6 for r in sums)


def test_logistic_coefficients_solve_the_stated_objective(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    coef = {r.feature: r.coefficient for r in MP.logistic_coefficients(spark, root).collect()}
    fm = [r.asDict() for r in MP._features(spark, root).collect()]
    names = MP.FEATURES
    assert list(coef) == names + ["intercept"]
    x = np.array([[row[n] for n in names] + [1.0] for row in fm])
    y = np.array([row["angus"] for row in fm], dtype=float)
    w = np.array([coef[n] for n in names] + [coef["intercept"]])
    p = 1.0 / (1.0 + np.exp(-(x @ w)))
    reg = np.append(w[:-1], 0.0)
    gradient = x.T @ (p - y) + reg
    # At the unique minimiser the gradient of the penalised loss vanishes.
    assert np.max(np.abs(gradient)) < 1e-6 * max(1.0, len(fm))


def test_topic_jobs_invariants(spark, data_dir):
    from cohortspark.plans import notes as NP
    root = f"{data_dir}/sf0.01"
    run = NP.TopicRun(spark, root)
    mixtures = run.features().drop("mixture")
    sums = mixtures.select("subject_id", sum(F.col(f"topic_{i}") for i in range(1, 21)).alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-6 for r in sums)
    assert len({r.subject_id for r in sums}) == len(sums) == run.counts.count()
    terms = NP.TP.topic_terms(run.model, run.vocab, 100)
    per_topic = {r.topic: r["count"] for r in terms.groupBy("topic").count().collect()}
    vocab_size = run.vocab.count()
    assert per_topic == {t: min(100, vocab_size) for t in range(20)}
    assert terms.join(run.vocab, "term", "left_anti").count() == 0
    clusters = NP.topic_clusters(spark, root).collect()
    assert {r.cluster for r in clusters} <= {0, 1, 2, 3}
    assert len({r.subject_id for r in clusters}) == len(clusters) == len(sums)


def test_holdout_covers_feature_matrix_patients(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    split = {r.subject_id: r.split for r in MP.holdout_split(spark, root).collect()}
    features = [r.subject_id for r in MP._features(spark, root).select("subject_id").collect()]
    assert sorted(split) == sorted(features)
    assert set(split.values()) <= {"train", "test"}


def test_experiments_score_each_test_patient_once(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    pred = MP.run_experiments(spark, root)
    pairs = {(r.experiment, r.model): r["count"] for r in pred.groupBy("experiment", "model").count().collect()}
    designs = {"vitals", "vitals_topics", "vitals_per_cluster"}
    assert set(pairs) == {(e, m) for e in designs for m in ("logistic", "boosted_trees", "neural")}
    assert len(set(pairs.values())) == 1
    assert pred.groupBy("experiment", "model", "subject_id").count().where("count > 1").count() == 0
    board = MP.risk_leaderboard(spark, root).collect()
    assert len(board) == 9 and all(0.0 <= r.accuracy <= 1.0 for r in board)


def test_model_store_roundtrip_law(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = MP.model_store_roundtrip(spark, root).collect()
    assert rows and all(r.y_prob_fitted == r.y_prob_loaded for r in rows)
    direct = {r.subject_id: r.y_prob for r in MP.logistic_predictions(spark, root).collect()}
    assert {r.subject_id: r.y_prob_fitted for r in rows} == direct
