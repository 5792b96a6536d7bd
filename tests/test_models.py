"""Risk models: exact logistic fit, model store, hash split, network scoring and per-cluster fits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortspark.operators import models as ML
from cohortspark.sources import model_store

FEATURES = ["a", "b", "c"]


def _data(n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3)) * np.array([1.0, 5.0, 0.1]) + np.array([0.0, 50.0, 1.0])
    logit = 0.8 * x[:, 0] - 0.05 * (x[:, 1] - 50.0) + 2.0 * x[:, 2] - 2.0
    y = (rng.random(n) < 1.0 / (1.0 + np.exp(-logit))).astype(int)
    rows = [(i, int(y[i]), *map(float, x[i])) for i in range(n)]
    rows += rows[:5]  # repeated rows count again
    return rows


def _numpy_solution(rows, c=1.0):
    x = np.array([[r[2], r[3], r[4], 1.0] for r in rows])
    y = np.array([r[1] for r in rows], dtype=float)
    w = np.zeros(4)
    reg = np.eye(4) / c
    reg[3, 3] = 0.0
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(x @ w)))
        g = x.T @ (p - y) + reg @ w
        h = (x * (p * (1 - p))[:, None]).T @ x + reg
        step = np.linalg.solve(h, g)
        w = w - step
        if np.max(np.abs(step)) < 1e-13:
            break
    return w


@pytest.fixture(scope="module")
def frame(spark):
    rows = _data()
    return rows, spark.createDataFrame(rows, "subject_id long, angus int, a double, b double, c double").repartition(3)


def test_newton_matches_numpy(frame):
    rows, df = frame
    model = ML.logistic_newton(FEATURES).fit(ML.with_label(df))
    want = _numpy_solution(rows)
    got = np.array([*model.coefficients, model.intercept])
    assert np.allclose(got, want, rtol=1e-7, atol=1e-9)
    names = [f for f, _ in ML.coefficients(model, FEATURES)]
    assert names == FEATURES + ["intercept"]


def test_predictions_and_store_roundtrip(spark, frame, tmp_path):
    _, df = frame
    model = ML.logistic_newton(FEATURES).fit(ML.with_label(df))
    pred = ML.predict(model, df)
    assert pred.columns == ["subject_id", "y_test", "y_pred", "y_prob"]
    bad = pred.where(((F.col("y_prob") > 0.5) & (F.col("y_pred") != 1)) |
                     ((F.col("y_prob") <= 0.5) & (F.col("y_pred") != 0))).count()
    assert bad == 0
    path = str(tmp_path / "model")
    model_store.save(spark, model, path)
    loaded = model_store.load(spark, path)
    a = {r.subject_id: r.y_prob for r in pred.collect()}
    b = {r.subject_id: r.y_prob for r in ML.predict(loaded, df).collect()}
    assert a == b


def test_split_depends_only_on_seed_and_key(spark):
    ids = spark.range(0, 5000).withColumnRenamed("id", "subject_id")
    one = {r.subject_id: r.s for r in ids.select("subject_id", ML.split_column().alias("s")).collect()}
    shuffled = ids.repartition(7).orderBy(F.rand(1))
    two = {r.subject_id: r.s for r in shuffled.select("subject_id", ML.split_column().alias("s")).collect()}
    assert one == two
    share = sum(1 for v in one.values() if v == "test") / len(one)
    assert 0.18 <= share <= 0.22
    other_seed = {r.subject_id: r.s for r in ids.select("subject_id", ML.split_column(seed=7).alias("s")).collect()}
    assert other_seed != one


def test_network_scoring_equals_logistic(frame):
    _, df = frame
    model = ML.logistic_newton(FEATURES).fit(ML.with_label(df))
    net = ML.linear_network(np.array([[0.0, float(w)] for w in model.coefficients]), np.array([0.0, model.intercept]))
    scored = {r.subject_id: (r.y_pred, r.y_prob) for r in ML.score_network(df, FEATURES, net, shape=(1, 3)).collect()}
    direct = {r.subject_id: (r.y_pred, r.y_prob) for r in ML.predict(model, df).collect()}
    for k, (cls, p) in direct.items():
        # The network computes in float32, so probabilities agree to single precision.
        assert scored[k][1] == pytest.approx(p, abs=1e-5)
        if abs(p - 0.5) > 1e-4:
            assert scored[k][0] == cls


def test_per_cluster_falls_back_for_one_class(spark, frame):
    _, df = frame
    clustered = df.withColumn("cluster", F.when(F.col("subject_id") < 200, 0).otherwise(1))
    # Cluster 1 is made all-negative so its model must be constant.
    clustered = clustered.withColumn("angus", F.when(F.col("cluster") == 1, 0).otherwise(F.col("angus")))
    pred = ML.fit_per_cluster(clustered, lambda n: ML.logistic_newton(FEATURES), [0, 1, 2])
    rows = pred.collect()
    assert {r.cluster for r in rows} <= {0, 1}
    assert all(r.y_prob == 0.0 and r.y_pred == 0 for r in rows if r.cluster == 1)
    test_ids = {r.subject_id for r in ML.split(clustered)[1].collect()}
    assert {r.subject_id for r in rows} == test_ids


def test_pipeline_model_store_roundtrip(spark, frame, tmp_path):
    _, df = frame
    model = ML.boosted_trees_pipeline(FEATURES, max_iter=5).fit(ML.with_label(df))
    path = str(tmp_path / "trees")
    model_store.save(spark, model, path)
    loaded = model_store.load(spark, path)
    a = {r.subject_id: (r.y_pred, r.y_prob) for r in ML.predict(model, df).collect()}
    b = {r.subject_id: (r.y_pred, r.y_prob) for r in ML.predict(loaded, df).collect()}
    assert a == b


def test_network_scoring_with_sequence_shape(spark):
    # A made-up network that reads its input as a (features, 1) sequence and sums it.
    def make_predict_fn():
        def predict(x):
            assert x.shape[1:] == (3, 1)
            total = x.reshape(x.shape[0], -1).sum(axis=1)
            return np.stack([np.zeros_like(total), total], axis=1).astype(np.float32)
        return predict
    df = spark.createDataFrame([(1, 0, 1.0, 2.0, 3.0), (2, 1, -1.0, -2.0, -3.0)],
                               "subject_id long, angus int, a double, b double, c double")
    rows = {r.subject_id: r for r in ML.score_network(df, FEATURES, make_predict_fn, shape=(3, 1)).collect()}
    assert rows[1].y_pred == 1 and rows[2].y_pred == 0
    assert rows[1].y_prob == pytest.approx(1 / (1 + np.exp(-6.0)), abs=1e-6)
    assert rows[2].y_test == 1


def test_cross_validation_equals_separate_fits(spark, frame):
    rows, df = frame
    got = {(r.c, r.fold): r for r in ML.cross_validate(df, FEATURES, (0.1, 1.0), folds=3).collect()}
    assert set(got) == {(c, f) for c in (0.1, 1.0) for f in range(3)}
    for (c, f), r in got.items():
        w = _numpy_solution([x for x in rows if x[0] % 3 != f], c)
        held = [x for x in rows if x[0] % 3 == f]
        m, y = np.array([[*x[2:], 1.0] for x in held]) @ w, np.array([x[1] for x in held])
        above = m[y == 1][:, None] - m[y == 0][None, :]
        assert r.rows == len(held)
        assert r.log_loss == pytest.approx(np.mean(np.logaddexp(0, m) - y * m), rel=1e-6)
        assert r.auc_score == pytest.approx(np.mean((above > 0) + 0.5 * (above == 0)), rel=1e-9)


def test_cross_validation_without_a_second_class_has_no_figures(frame):
    _, df = frame
    got = ML.cross_validate(df.withColumn("angus", F.lit(0)), FEATURES, (1.0,), folds=2).collect()
    assert [(r.log_loss, r.auc_score) for r in got] == [(None, None)] * 2


def test_screening_lists_every_feature(spark):
    df = spark.createDataFrame([(1, 1, 2.0, 0.0), (2, 0, 1.0, 0.0), (3, 0, 2.0, 0.0)], "subject_id long, angus int, a double, b double")
    assert [tuple(r) for r in ML.screen_features(df).orderBy("position").collect()] == [
        (1, "a", 2.0, 1.5, 0.75), (2, "b", 0.0, 0.0, 0.5)]
    assert [tuple(r)[1:] for r in ML.screen_features(df.limit(0)).orderBy("position").collect()] == [
        ("a", None, None, None), ("b", None, None, None)]
