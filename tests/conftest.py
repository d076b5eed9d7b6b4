"""Shared fixtures: one local Spark session, table folders, DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest

REPO = Path(__file__).resolve().parents[1]
TABLES = ("films", "text_lines", "sensor_messages", "reading_store")


def data_dir(sf: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    os.environ["PYTHONPATH"] = os.pathsep.join(
        p for p in (str(REPO), os.environ.get("PYTHONPATH", "")) if p)
    if str(REPO) not in sys.path:
        sys.path.insert(0, str(REPO))
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="larkspur-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("larkspur-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", scratch)
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the tables of ``tables_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return ("f", float(v))
    return v


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == b[:1] == ("f",):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple(("~",) if v is None else
                 (v[0], round(v[1], 6)) if isinstance(v, tuple) and v[:1] == ("f",) else
                 (str(type(v)), str(v)) for v in row)


def assert_same_rows(actual: list, expected: list) -> None:
    """Rows equal as multisets; doubles within 1e-9 relative, NaN equal to NaN."""
    got = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"
