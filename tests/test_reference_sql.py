"""Every query with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from barlake import schemas
from barlake.queries import bars, jobs, silver, star
from barlake.queries.reference import query_reference_sql
from tests.conftest import assert_same_rows, data_root

MODULES = (bars, silver, star, jobs)
SCALES = ["sf0.001", "sf0.01", "odd"]


def _query(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def _folder(scale: str):
    root = data_root()
    path = root / scale
    if not path.exists():
        path = root.parent / scale
    if not path.exists():
        pytest.skip(f"no {scale} tables")
    return path


def _duck_rows(folder, sql):
    con = duckdb.connect()
    for name in schemas.TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return [tuple(row) for row in con.execute(sql).fetchall()]


def _spark_rows(df):
    return [tuple(_plain_spark(v) for v in r) for r in df.collect()]


def _plain_spark(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(query_reference_sql()))
def test_query_matches_reference_sql(spark, name, scale):
    folder = _folder(scale)
    result = _query(name)(spark, str(folder))
    expected = _duck_rows(folder, query_reference_sql()[name])
    actual = _spark_rows(result)
    assert_same_rows(actual, expected, result.columns)
