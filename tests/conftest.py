"""Shared Spark session, test data folder and SQL connection."""

from __future__ import annotations

import os

import duckdb
import pytest

from cohortspark.session import build_session

CLINICAL_TABLES = ["patients", "admissions", "icustays", "diagnoses_icd", "procedures_icd", "chartevents",
                   "labevents", "noteevents", "d_items", "medication", "lab_result", "diagnostic"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[*]", "cohortspark-tests", {"spark.sql.shuffle.partitions": "8"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(root: str):
    con = duckdb.connect()
    for t in CLINICAL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


@pytest.fixture(scope="session")
def duck(data_dir):
    cache = {}

    def get(name: str):
        if name not in cache:
            cache[name] = duck_for(f"{data_dir}/{name}")
        return cache[name]
    return get
