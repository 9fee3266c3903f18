"""The bar store, checked deliveries and the repair of the price star."""

from __future__ import annotations

import datetime as dt

from barlake import schemas
from barlake.operators.history import trailing_bars
from barlake.plans.deliveries import load_checked_deliveries
from barlake.plans.lake import Lake
from barlake.plans.repair import SET_ASIDE, repair_star
from barlake.sinks.bars import BARS, BarStore
from pyspark.sql import functions as F
from tests.helpers import bar, bars_df, instruments_df, silver_df

DAYS = [dt.date(2024, 1, d) for d in (2, 3, 4, 5, 8, 9)]


def test_deliveries_in_any_order_fill_their_days(spark, tmp_path):
    rows = [bar(i, t, d, float("nan") if i == 3 else float(i), 1.0) for i, (d, t) in enumerate((d, t) for d in DAYS for t in ("A", None))]
    late = bar(99, "A", DAYS[1], 5.0, 1.0, dt.datetime(2024, 1, 9))
    store = BarStore(str(tmp_path))
    store.add(bars_df(spark, rows[6:]))
    store.add(bars_df(spark, rows[:8] + rows[:2]))
    before = store.tables.state(spark)
    store.add(bars_df(spark, rows))
    assert store.tables.state(spark) == before
    store.add(bars_df(spark, [late]))
    days = [f.rpartition("=")[2] for f in store.tables.state(spark).tables[BARS] if f not in before.tables[BARS]]
    assert days == [DAYS[1].isoformat()]
    assert sorted(r["seq"] for r in store.read(spark).collect()) == [*range(12), 99]
    assert {r["bar_date"] for r in store.read(spark, DAYS[1], DAYS[2]).collect()} == set(DAYS[1:3])
    every = bars_df(spark, [*rows, late])
    for day, n in ((DAYS[5], 5), (DAYS[2], 2), (dt.date(2024, 1, 7), 3), (dt.date(2023, 1, 1), 5)):
        found = store.trailing_bars(spark, day, n).collect()
        assert sorted(map(str, found)) == sorted(map(str, trailing_bars(every, day, n).collect()))


def test_delivery_that_breaks_a_key_changes_nothing(spark, tmp_path):
    rows = [
        ("d1", bar(5, "A", DAYS[0], 1.0, 1.0)),
        ("d2", bar(1, "A", DAYS[0], 2.0, 1.0)), ("d2", bar(2, "B", DAYS[0], 2.0, 1.0)), ("d2", bar(2, "B", DAYS[0], 2.0, 1.0)),
        ("d3", bar(3, "C", DAYS[0], 3.0, 1.0)), ("d3", bar(4, None, DAYS[0], 3.0, 1.0)),
        ("d4", bar(6, None, DAYS[0], None, 1.0)),
        ("d5", bar(7, "C", DAYS[1], 4.0, 1.0)),
    ]
    bars = spark.createDataFrame([(d, *r) for d, r in rows], "d string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schemas.PRICE_BARS))
    lake = Lake(str(tmp_path))
    lake.star.ensure(spark)

    def load():
        found = load_checked_deliveries(spark, bars, "d", instruments_df(spark, []), lake).collect()
        return {r["delivery"]: (r["rows_kept"], r["null_keys"], r["loaded"], r["new_facts"]) for r in found}

    report = {"d1": (1, 0, True, 1), "d2": (3, 0, True, 1), "d3": (2, 1, False, 0), "d4": (0, 0, True, 0), "d5": (1, 0, True, 1)}
    assert load() == report
    facts = [(1, "A", DAYS[0], 1.0, 1), (2, "B", DAYS[0], 2.0, 1), (3, "C", DAYS[1], 4.0, 1)]
    assert sorted(tuple(r) for r in lake.star.facts(spark).collect()) == facts
    assert load() == {d: (*r[:3], 0) for d, r in report.items()}
    assert sorted(tuple(r) for r in lake.star.facts(spark).collect()) == facts


def test_star_gets_the_bars_that_only_silver_holds(spark, tmp_path):
    lake = Lake(str(tmp_path))
    lake.star.ensure(
        spark,
        spark.createDataFrame([("A", "a", "x")], schemas.STOCK_DIM),
        spark.createDataFrame([(7, "A", DAYS[0], 1.0, 1)], schemas.PRICE_FACTS),
    )
    silver = silver_df(spark, [
        (DAYS[1], "A", "new", "new", "2024-01-02", 9.0, 9),
        (DAYS[2], "A", None, None, "2024-01-03", 3.0, 3), (DAYS[1], "A", "z", "z", "2024-01-03", 2.0, 2),
        (DAYS[1], "A", "z", "z", "2024-01-03", 2.0, 1),
        (DAYS[2], "B", "b", None, "2024-01-04", 5.0, 5), (DAYS[2], "B", None, "s", "2024-01-04", 5.0, 5),
        (DAYS[2], None, None, None, "2024-01-04", 5.0, 5), (DAYS[2], "B", None, None, "2024-02-30", 5.0, 5),
    ])
    found = sorted(tuple(r) for r in repair_star(spark, silver, lake.star).collect())
    assert found == [(8, "A", DAYS[1], 2.0, 1, "a", "x", DAYS[1]), (9, "B", DAYS[2], 5.0, 5, None, "s", DAYS[2])]
    assert lake.star.facts(spark).count() == 3 and lake.star.id_mark(spark) == 9
    aside = lake.star.tables.read(spark, "set_aside", SET_ASIDE)
    assert {r["reason"] for r in aside.select(F.col("reason")).collect()} == {"null_ticker", "invalid_date"}
    assert repair_star(spark, silver, lake.star).count() == 0
