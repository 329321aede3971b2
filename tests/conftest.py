"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import datetime as _dt
import math
import os
import tempfile

import duckdb
import pytest

from citypulse.session import build_session

PROJECT_TABLES = ("store_panel", "forecast_feed", "holiday_ranges", "scenarios", "news_events",
                  "outcomes", "evidence_items", "analyst_memos", "run_log", "completions",
                  "lessons", "reviews")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("citypulse-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="citypulse-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``base`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(base: str, sql: str) -> list[dict]:
    con = duck(base)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def spark_rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def _norm(v):
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def values_equal(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(values_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(values_equal(a[k], b[k], rel, abs_tol) for k in a)
    return a == b


def assert_rows_match(got: list[dict], want: list[dict], keys: list[str], columns=None,
                      rel=1e-9, abs_tol=1e-9):
    """Rows match one to one by key, column by column, with a float tolerance."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cols = columns or (list(want[0].keys()) if want else [])

    def key_of(r):
        return tuple(str(_norm(r[k])) for k in keys)

    gmap = {key_of(r): r for r in got}
    wmap = {key_of(r): r for r in want}
    assert len(gmap) == len(got), "duplicate keys in result"
    assert gmap.keys() == wmap.keys(), "key sets differ"
    bad = []
    for k, w in wmap.items():
        g = gmap[k]
        for c in cols:
            if not values_equal(g[c], w[c], rel, abs_tol):
                bad.append((k, c, g[c], w[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
