"""Shared fixtures: one local Spark session, the test-data folders and a
comparison of a query's rows with a plain SQL statement run in DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from hearth.session import build_session

TABLES = ("appraisal_stats", "tract_crosswalk", "tract_zip", "listing_metrics",
          "sale_metrics", "value_index", "postal_codes")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8",
            "spark.driver.memory": "4g"}
    session = build_session("hearth-tests", master="local[8]", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hearth-test-"))
    yield session


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_rows_equal(got_cols, got, want_cols, want, rel=1e-9):
    assert list(got_cols) == list(want_cols), (got_cols, want_cols)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    for x, y in zip(g, w):
        assert all(same_value(a, b, rel) for a, b in zip(x, y)), f"{x} != {y}"


def assert_matches_sql(df, sql: str, folder: str, rel=1e-9):
    want_cols, want = duck_rows(sql, folder)
    got = [tuple(r) for r in df.collect()]
    assert_rows_equal(df.columns, got, want_cols, want, rel)
