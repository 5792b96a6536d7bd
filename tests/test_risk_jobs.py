"""The model and topic jobs from raw tables to their results."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from cohortspark.plans import models, notes
from cohortspark.sources.exports import load_export, profile_tables, value_counts


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def test_ids(spark, root):
    return sorted(r.subject_id for r in models.holdout_split(spark, root).where("split = 'test'").collect())


@pytest.mark.parametrize("job", [models.boosted_tree_predictions, models.neural_risk_predictions])
def test_one_prediction_per_test_patient(spark, root, test_ids, job):
    rows = job(spark, root).collect()
    assert sorted(r.subject_id for r in rows) == test_ids
    assert all(0 <= r.y_prob <= 1 and r.y_pred in (0, 1) for r in rows)


def test_comparison_has_one_row_per_model_and_test_patient(spark, root, test_ids):
    rows = models.model_comparison(spark, root).collect()
    names = {r.model for r in rows}
    assert len(names) == 3
    assert all(sorted(r.subject_id for r in rows if r.model == n) == test_ids for n in names)


def test_fifteen_features_are_ranked(spark, root):
    rows = models.feature_importance_top15(spark, root).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 16))
    assert all(a.importance >= b.importance for a, b in zip(rows, rows[1:]))
    assert {r.feature for r in rows} <= set(models.FEATURES)


def test_network_scores_equal_the_logistic_ones(spark, root):
    network = {r.subject_id: r.y_prob for r in models.network_batch_scoring(spark, root).collect()}
    logistic = {r.subject_id: r.y_prob for r in models.logistic_predictions(spark, root).collect()}
    assert network == pytest.approx(logistic, abs=1e-4)


def test_topic_weights_join_the_features(spark, root):
    df = models.design_with_topics(spark, root)
    weights = [f"topic_{i}" for i in range(1, 21)]
    assert set(weights) | set(models.FEATURES) <= set(df.columns)
    total = df.select("subject_id", sum(F.col(c) for c in weights).alias("total")).collect()
    assert len({r.subject_id for r in total}) == len(total) > 0
    assert all(r.total == pytest.approx(1) for r in total)


def test_models_of_clusters_score_each_patient_once(spark, root):
    rows = models.per_cluster_risk_models(spark, root).collect()
    assert len({r.subject_id for r in rows}) == len(rows) > 0
    assert {r.cluster for r in rows} <= set(range(4))


def test_topic_model_summary(spark, root):
    row = notes.note_topic_model(spark, root).first()
    assert (row.topics, row.iterations) == (20, 2) and row.log_perplexity > 0


def test_one_topic_count_is_best(spark, root):
    rows = notes.topic_count_selection(spark, root, (2, 4)).collect()
    assert [r.topics for r in rows if r.best] == [min(rows, key=lambda r: r.log_perplexity).topics]


def test_export_is_loaded_by_header(spark, tmp_path):
    # A made-up export: columns in another order and case, a quoted comma and line end, null and empty text.
    folder = tmp_path / "NOTEEVENTS.csv"
    folder.mkdir()
    (folder / "part.csv").write_text('TEXT,Row_Id,SUBJECT_ID,HADM_ID,CHARTDATE,CHARTTIME,STORETIME,CATEGORY,ISERROR\n'
                                     '" a,\nb ",1,7,,2101-01-05,2101-01-05T10:00:00.000000,,ECG,\n"",2,7,,2101-01-06,,,ECG,1\n')
    loaded = load_export(spark, [str(folder)], str(tmp_path / "loaded"))
    rows = loaded["noteevents"].orderBy("row_id").collect()
    assert [(r.row_id, r.text, r.iserror) for r in rows] == [(1, " a,\nb ", None), (2, "", 1)]
    assert spark.table("noteevents").count() == 2
    found = {r.column_name: (r.rows, r.nulls, r.distinct_values) for r in profile_tables(loaded).collect()}
    assert (found["text"], found["hadm_id"], found["category"]) == ((2, 0, 2), (2, 2, 0), (2, 0, 1))


def test_profile_counts_every_kind_of_value(spark):
    nan, day, noon = float("nan"), date(2101, 3, 28), datetime(2101, 3, 28, 12)
    rows = [(1, -1, 0.0, "", day, noon), (1, -64, -0.0, " ", day, noon), (2, -65, nan, "x" * 70, None, noon.replace(microsecond=1)),
            (2**62, 63, nan, "x" * 71, date(1, 1, 1), None), (-2**63, 64, None, None, day, noon), (None, None, 1.5, "X", day, noon)]
    df = spark.createDataFrame(rows, "id long, n int, x double, text string, day date, time timestamp_ntz")
    found = {(r.table_name, r.column_name): r[2:] for r in profile_tables({"a": df, "b": df.union(df).drop("x"), "none": df.where("false")}).collect()}
    expected = {"id": (6, 1, 4), "n": (6, 1, 5), "x": (6, 1, 3), "text": (6, 1, 5), "day": (6, 1, 2), "time": (6, 1, 2)}
    assert found == {("a", c): v for c, v in expected.items()} | {("none", c): (0, 0, 0) for c in expected} | {
        ("b", c): (12, 2, v[2]) for c, v in expected.items() if c != "x"}


def test_serial_ids_are_counted_in_blocks(spark):
    ids = {"a": spark.range(64_000)}
    assert value_counts(ids).count() == 1_000
    assert [tuple(r) for r in profile_tables(ids).collect()] == [("a", "id", 64_000, 0, 64_000)]
