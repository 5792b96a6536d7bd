"""What boosted trees split on, and how they improve tree by tree, on made-up rows."""

from __future__ import annotations

import random
import re

import pytest
from cohortspark.operators import models as ML

NAMES = ["noise", "signal", "constant", "other"]


@pytest.fixture(scope="module")
def fitted(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        x = rng.random()
        rows.append((i, int(x + rng.gauss(0, 0.2) > 0.5), "train" if i % 3 else "test", rng.random(), x, 1.0, x * rng.random()))
    df = spark.createDataFrame(rows, "subject_id long, angus int, split string, noise double, signal double, constant double, other double")
    return df, ML.boosted_trees_pipeline(NAMES, max_iter=6, max_depth=3).fit(ML.with_label(df.where("split = 'train'")))


def test_split_counts_equal_a_walk_over_the_trees(fitted):
    df, model = fitted
    tests = [NAMES[int(i)] for i in re.findall(r"If \(feature (\d+)", model.stages[-1].toDebugString)]
    got = [tuple(r) for r in ML.split_counts(model, df, NAMES, 2).orderBy("position").collect()]
    ranked = sorted(set(tests), key=lambda n: (-tests.count(n), n))[:2]
    assert got == [(i, n, tests.count(n), tests.count(n) / len(tests)) for i, n in enumerate(ranked, 1)]
    assert "constant" not in {r.feature for r in ML.split_counts(model, df, NAMES).collect()}
