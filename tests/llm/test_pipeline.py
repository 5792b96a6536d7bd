"""The corpus pipeline as a whole, and a large group of texts around the limit of similarity, all made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from cohortspark.llm import near_duplicates

EXTRA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, component_id int, copies int, `row number` int, `a.b` int"


def edited_group(rng, size):
    """Copies of one text of 150 words, each with a few words changed, left out or added, so that many lie just below the limit."""
    words, out = [f"w{i}" for i in range(150)], []
    for _ in range(size):
        copy = list(words)
        for _ in range(rng.randrange(1, 16)):
            at = rng.randrange(len(copy))
            copy[at:at + 1] = rng.choice([[], [f"v{rng.randrange(10**6)}"], [copy[at], "very"]])
        out.append(" ".join(copy))
    return out


def test_texts_just_below_the_limit_are_not_all_compared(spark, monkeypatch):
    texts = edited_group(random.Random(5), 700)
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    compared, write = [], near_duplicates.materialize

    def counting(session, df, label):
        out = write(session, df, label)
        if label == "pairs":
            compared.append(out.count())
        return out
    monkeypatch.setattr(near_duplicates, "materialize", counting)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: find(i) for i in range(len(texts))}
    assert len(set(found.values())) > 100 and sum(compared) < len(texts)**2 / 2 / 10


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(6)
    texts = [" ".join(f"u{rng.randrange(10**6)}" for _ in range(rng.randrange(3, 90))) for _ in range(60)]
    texts += [texts[0]] * 3 + [None, ""]
    rows = [(i, t, "en", "ab"[i % 2], 0, f"mild {i}", i, i * 2, i * 3, i * 4) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, EXTRA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_leave_extra_columns_alone(spark, folder):
    docs = given = spark.read.parquet(f"{folder}/documents.parquet")
    rows = {tuple(r) for r in given.collect()}
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == given.columns
        kept = [tuple(r) for r in docs.collect()]
        assert kept and set(kept) <= rows


def test_the_whole_pipeline(spark, folder):
    encoded = corpus_pipeline.run(spark, folder).collect()
    times = Counter(r["doc_id"] for r in encoded)
    assert all(r["restored"] and (r["n_pieces"] > 0 or r["doc_id"] >= 63) for r in encoded)
    assert not {60, 61, 62} & set(times), "copies of the first text stay out"
    assert len(times) > 40 and max(times.values()) <= 3
