"""Shared fixtures: one local Spark session, scratch folders and DuckDB views.

The test tables live under the folder named by the TEST_DATA_DIR environment
variable, which holds sf0.001, sf0.01, sf0.1 and odd.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from feedpulse.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = build_session(
        "feedpulse-tests", master="local[*]", shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false", "spark.driver.memory": "8g",
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("feedpulse.output.dir", os.path.join(scratch, "out"))
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def out_dir(scratch) -> str:
    return tempfile.mkdtemp(prefix="out-", dir=scratch)


def duck(dir_name: str):
    con = duckdb.connect()
    for t in ("feed_actions", "message_actions", "experiments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir(dir_name)}/{t}.parquet')")
    return con


def norm_rows(rows) -> list[tuple]:
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    got = norm_rows(df.collect())
    want = norm_rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


def approx(a, b, tol=1e-6) -> bool:
    return a is not None and b is not None and abs(a - b) <= tol
