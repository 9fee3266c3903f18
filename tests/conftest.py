"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("barlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barlake-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables_dir():
    return data_root()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(actual, expected, columns=None):
    """Multiset equality of two row lists (NaN equals NaN, floats to 1e-9)."""
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference: {x} != {y} (columns {columns})"
