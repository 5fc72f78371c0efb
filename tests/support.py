"""Shared test support: one local Spark session, paths to the test tables, row comparison.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


ROOT = str(Path(__file__).resolve().parents[1])


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / name)


@pytest.fixture(scope="session")
def spark():
    # Python workers import the library too.
    os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("shopsnap-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopsnap-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for written output, new for every test."""
    return tempfile.mkdtemp(prefix="shopsnap-test-")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the folder's shop tables as views."""
    import duckdb

    con = duckdb.connect()
    # A non-UTC session: the statements must not depend on DuckDB's time zone.
    con.execute("SET TimeZone = 'America/New_York'")
    for name in ("shop_customers", "shop_sessions", "shop_events", "shop_orders"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _close(a, b, rel=1e-6, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(actual: tuple, expected: tuple, key: list[int] | None = None) -> None:
    """Compare two row sets as multisets, floats within tolerance."""
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert list(a_cols) == list(e_cols), f"columns differ: {a_cols} != {e_cols}"
    assert len(a_rows) == len(e_rows), f"row counts differ: {len(a_rows)} != {len(e_rows)}"
    a_norm = [tuple(_norm(v) for v in r) for r in a_rows]
    e_norm = [tuple(_norm(v) for v in r) for r in e_rows]

    def sort_key(r):
        idx = key if key is not None else range(len(r))
        return tuple((r[i] is None, str(type(r[i])), r[i] if r[i] is not None else 0) for i in idx)

    a_sorted = sorted(a_norm, key=sort_key)
    e_sorted = sorted(e_norm, key=sort_key)
    bad = []
    for ra, re_ in zip(a_sorted, e_sorted):
        if not all(_close(x, y) for x, y in zip(ra, re_)):
            bad.append((ra, re_))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
