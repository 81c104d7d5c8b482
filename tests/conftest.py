"""Shared fixtures: one local Spark session and the table folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from pedalytics.session import local_session

TABLES = ["retail_customer", "customer_account", "product_category", "product", "retail_order",
          "order_line", "invoice", "payment", "report_request", "chat_message", "mail_request",
          "marketing_event"]


@pytest.fixture(scope="session")
def data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.fail("set TEST_DATA_DIR to the folder holding the sf0.001, sf0.01 and odd tables")
    return d


@pytest.fixture(scope="session")
def spark():
    s = local_session("*", 8)
    if not s.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="pedalytics-test-")
        s.conf.set("spark.checkpoint.dir", path)
        s.sparkContext.setCheckpointDir(path)
    yield s


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="pedalytics-run-")


def duck_over(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        p = f"{folder}/{t}.parquet"
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    return {}


@pytest.fixture
def duck(duck_cache):
    def get(folder: str):
        if folder not in duck_cache:
            duck_cache[folder] = duck_over(folder)
        return duck_cache[folder]
    return get
