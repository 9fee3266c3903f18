"""Plan shape: no Python UDFs, filters reach the scan, only needed columns are read."""

from __future__ import annotations

import pytest

from barlake.queries import bars, silver, star
from tests.conftest import data_root
from tests.helpers import plan_text

QUERIES = {
    name: getattr(module, name)
    for module in (bars, silver, star)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_udfs(spark, name):
    plan = plan_text(QUERIES[name](spark, str(data_root() / "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in plan


def test_trailing_window_pushes_date_range_into_scan(spark):
    plan = plan_text(bars.trailing_bars(spark, str(data_root() / "sf0.001")))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(bar_ts," in p and "LessThan(bar_ts," in p
               and "LessThan(fetched_at," in p for p in pushed)


def test_gold_reads_only_needed_columns(spark):
    plan = plan_text(silver.star_ticker_averages(spark, str(data_root() / "sf0.001")))
    assert "ReadSchema: struct<ticker:string,close_price:double,volume:bigint>" in plan
