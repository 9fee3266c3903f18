"""Loads that stop, tables that exist already, and gold that grows by snapshots."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators.analytics import ticker_averages
from barlake.plans.ingest import backfill_runs, restate_facts
from barlake.plans.lake import Lake
from barlake.plans.spending import load_user_spending
from barlake.sinks.gold import refresh_gold
from barlake.sinks.recorded import Change, ChangedMeanwhile, UnrecordedRows
from barlake.sinks.star import PriceStar, UserStar
from barlake.sinks.zone import SEEDED, seed_zone, write_zone_snapshot
from barlake.sources.zone import read_zone
from tests.helpers import bar, bars_df, events_df, instruments_df, plan_text, silver_df, watchlists_df

DAYS = [dt.date(2024, 1, d) for d in (29, 30, 31)] + [dt.date(2024, 2, d) for d in (1, 2)]


def stop_before_record(monkeypatch, times=1):
    """Let the next changes stop after all their files are written but before they are recorded."""
    record, left = Change.record, [times]

    def stop(self):
        if left[0]:
            left[0] -= 1
            raise RuntimeError("stopped")
        return record(self)

    monkeypatch.setattr(Change, "record", stop)


def test_stopped_spending_load_leaves_no_trace(spark, tmp_path, monkeypatch):
    # Addresses and amounts are made up for the test.
    at = dt.datetime(2024, 1, 1)
    events = events_df(spark, [(i, 1 + i % 2, i, f"{i}@example.com", "1.00", at) for i in range(1, 5)])
    unbroken, stopped = UserStar(str(tmp_path / "a")), UserStar(str(tmp_path / "b"))
    for star in (unbroken, stopped):
        star.ensure(spark)
    expected = sorted(load_user_spending(spark, events, unbroken).collect())
    with monkeypatch.context() as patch:
        stop_before_record(patch)
        with pytest.raises(RuntimeError, match="stopped"):
            load_user_spending(spark, events, stopped)
    assert stopped.facts(spark).count() == stopped.dim(spark).count() == stopped.loaded(spark).count() == 0
    assert sorted(load_user_spending(spark, events, stopped).collect()) == expected and len(expected) == 4
    assert sorted(load_user_spending(spark, events, stopped).collect()) == expected


def test_stopped_backfill_ends_with_the_same_ids(spark, monkeypatch):
    bars = bars_df(spark, [bar(i, t, d, 10.0 + i, 1.0) for i, (d, t) in enumerate((d, t) for d in DAYS for t in "AB")])
    inputs = bars, instruments_df(spark, [("A", "A Co", "Tech")]), watchlists_df(spark, [("L", "A"), ("L", "B")])
    from barlake.session import scratch_path

    lakes = [Lake(scratch_path(spark, "lake")) for _ in range(2)]
    for lake in lakes:
        lake.star.ensure(spark)
    expected = sorted(backfill_runs(spark, *inputs, lakes[0], DAYS[1], DAYS[3], "L").collect())
    with monkeypatch.context() as patch:
        stop_before_record(patch)
        with pytest.raises(RuntimeError, match="stopped"):
            backfill_runs(spark, *inputs, lakes[1], DAYS[1], DAYS[3], "L")
    assert sorted(backfill_runs(spark, *inputs, lakes[1], DAYS[1], DAYS[3], "L").collect()) == expected
    assert [r["fact_id"] for r in expected] == list(range(1, 9))


def test_second_writer_fails(spark, tmp_path):
    star = PriceStar(str(tmp_path))
    star.ensure(spark)
    late = star.tables.change(spark)
    star.load(spark.createDataFrame([("A", "a", "x")], schemas.STOCK_DIM), None, 0)
    with pytest.raises(ChangedMeanwhile):
        late.record()
    assert star.dim(spark).count() == 1


def test_table_without_markers_is_never_overwritten(spark, tmp_path):
    path = tmp_path / "stock_dim"
    rows = spark.createDataFrame([("A", "a", "x"), ("B", "b", "y")], schemas.STOCK_DIM)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(str(path))
    with pytest.raises(UnrecordedRows):
        PriceStar(str(tmp_path)).ensure(spark)
    assert spark.read.parquet(str(path)).count() == 2


def test_aborted_zone_seed_is_completed(spark, tmp_path):
    rows = silver_df(spark, [(d, "X", None, None, d.isoformat(), 1.0, 1) for d in DAYS])
    zone = tmp_path / "silver"
    # One attempt left an empty zone, the next one snapshot; a daily run has replaced another.
    (zone / "_temporary").mkdir(parents=True)
    write_zone_snapshot(rows.where(F.col("run_date") == DAYS[0]), str(tmp_path), DAYS[0])
    write_zone_snapshot(rows.withColumn("close", F.lit(9.0)).limit(1), str(tmp_path), DAYS[1])
    seed_zone(rows, str(tmp_path))
    found = {r["run_date"]: r["close"] for r in read_zone(spark, str(zone)).collect()}
    assert found == {d: 9.0 if d == DAYS[1] else 1.0 for d in DAYS} and (zone / SEEDED).exists()
    seed_zone(rows.limit(0), str(tmp_path))
    assert read_zone(spark, str(zone)).count() == 5


def test_gold_reads_only_new_snapshots(spark, tmp_path, monkeypatch):
    root, gold = str(tmp_path), str(tmp_path / "gold")

    def snapshot(day, closes):
        rows = [(day, t, None, None, day.isoformat(), c, i - 1) for i, (t, c) in enumerate(closes)]
        write_zone_snapshot(silver_df(spark, rows), root, day)

    read, scanned = read_zone, []

    def watched(session, path):
        zone = read(session, path)
        return zone.where(F.lit(True)).transform(lambda df: scanned.append(df) or df)

    monkeypatch.setattr("barlake.sinks.gold.read_zone", watched)

    def check():
        found = sorted(map(str, refresh_gold(spark, f"{root}/silver", gold).collect()))
        assert found == sorted(map(str, ticker_averages(read(spark, f"{root}/silver")).collect()))
        return len(found)

    snapshot(DAYS[0], [("A", 1.0), ("A", 1.25), (None, 3.0)])
    snapshot(DAYS[1], [("A", 2.0), ("B", 5.05)])
    assert check() == 3
    snapshot(DAYS[2], [("A", 4.0)])
    assert check() == 3
    # A rerun replaces a snapshot, and B is gone with it.
    snapshot(DAYS[1], [("A", 2.5)])
    assert check() == 2
    before = len(scanned)
    assert check() == 2 and len(scanned) == before == 3


def test_only_touched_months_are_read_and_restated(spark, tmp_path):
    star = PriceStar(str(tmp_path))
    facts = [(i, "A", d, float(i), i) for i, d in enumerate(DAYS, 1)]
    star.ensure(spark, None, spark.createDataFrame(facts, schemas.PRICE_FACTS))
    before = star.tables.state(spark).tables["price_facts"]
    assert len(before) == 2 and "month=2024-01-01" not in plan_text(star.facts(spark, DAYS[3:]))
    assert star.facts(spark, DAYS[3:]).count() == 2
    restate_facts(spark, bars_df(spark, [bar(9, "A", DAYS[4], 7.0, 7.0)]), star)
    after = star.tables.state(spark).tables["price_facts"]
    assert len(set(before) & set(after)) == 1 and len(after) == 2
    assert sorted(r["close_price"] for r in star.facts(spark).collect()) == [1.0, 2.0, 3.0, 4.0, 7.0]
