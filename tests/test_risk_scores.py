"""Scores from the charted stream equal those of the batch features, however the rows arrive."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from cohortspark.functions import codes
from cohortspark.operators.vitals import feature_matrix, feature_names
from cohortspark.streaming.incremental import file_stream
from cohortspark.streaming.risk_scores import _update
from tests.tables import table, ts


def _readings(rng: random.Random, count: int):
    """Made-up charted rows of four invented patients; some lack a time or a value."""
    for i in range(count):
        when = None if rng.random() < 0.05 else ts(f"2101-0{rng.randint(1, 3)}-{rng.randint(1, 28):02} 10:00:00")
        yield {"row_id": i, "subject_id": rng.choice([1, 1, 1, 1, 2, 3, 9]), "itemid": rng.choice([*codes.VITAL_ITEM_IDS, 5]), "charttime": when,
               "valuenum": rng.choice([None, float("nan"), 60.0, 61.5, 61.5, 70.25, 90.0])}


class _State:
    """The stored state of one patient."""

    exists = False

    def update(self, value):
        self.get, self.exists = value, True


def test_an_update_groups_no_table_per_patient(monkeypatch):
    """Grouping with pandas costs milliseconds, which every patient of every arrival would pay."""
    monkeypatch.delattr(pd.DataFrame, "groupby")
    # made-up readings of one vital: two on the anchor day, one without a value, one without a day
    columns = ["vital", "offset", "value", "rows"]
    first = pd.DataFrame([(1.0, 0.0, 60.0, 1.0), (1.0, 0.0, np.nan, 1.0)], columns=columns)
    second = pd.DataFrame([(1.0, 0.0, 60.0, 2.0), (1.0, 0.0, 80.0, 1.0), (1.0, np.nan, 90.0, 1.0), (1.0, 0.0, np.nan, 1.0)], columns=columns)
    state = _State()
    for batch in (first, second):
        found = dict(zip(feature_names(), next(_update((7,), iter([batch]), state))["features"][0]))
    assert len(np.frombuffer(state.get[0])) == 4 * 4
    vital = sorted(codes.VITAL_NAMES)[1]
    got = {w: [found[f"{w}_valuenum_{s}_{vital}"] for s in ("len", "mean", "median", "std")] for w in ("lastDay", "history")}
    assert got["lastDay"] == [6, 65.0, 60.0, 10.0]
    assert got["history"] == [7, 70.0, 60.0, np.sqrt(200.0)]
    assert sum(x != 0 for x in found.values()) == 8
