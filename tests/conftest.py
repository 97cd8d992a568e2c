"""Shared fixtures: one local Spark session and the folder of test tables.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1; it must be
set for every test run.
"""

from __future__ import annotations

import os
import tempfile
import time

import duckdb
import pytest

from shoplens.session import build_session

# Python workers import the package from the repository root.
_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in [_ROOT, os.environ.get("PYTHONPATH", "")] if p)

# Python-side datetimes are compared as UTC wall-clock values.
os.environ["TZ"] = "UTC"
time.tzset()

FEEDS = ["behavior_log", "access_log", "marketing_events", "ad_clicks", "login_events",
         "order_events", "receipt_events"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shoplens-tests-")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_dir() -> str:
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")


def sf_dir(root: str, name: str) -> str:
    """A scale folder such as 'sf0.01', or the 'odd' copy beside them."""
    return f"{root}/{name}"


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for feed in FEEDS:
        con.execute(f"CREATE VIEW {feed} AS SELECT * FROM '{data_dir}/{feed}.parquet'")
    return con
