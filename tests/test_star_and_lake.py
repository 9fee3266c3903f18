"""Keyed merges, the daily ingest over overlapping snapshots, gold and the warehouse."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import analytics, merges, spending
from barlake.operators.keys import assign_surrogate_keys
from barlake.plans import ingest, refresh
from barlake.plans.lake import Lake
from barlake.session import scratch_path
from barlake.sinks import warehouse, zone
from tests.helpers import plan_text
from tests.helpers import bar, bars_df, events_df, instruments_df, silver_df, watchlists_df

DAYS = [dt.date(2024, 1, d) for d in (22, 23, 24, 25, 26, 29, 30)]
CLOSES = [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 100.0]


def _aaa(spark):
    rows = [bar(i + 1, "AAA", d, c, c * 10) for i, (d, c) in enumerate(zip(DAYS, CLOSES))]
    return (
        bars_df(spark, rows),
        instruments_df(spark, [("AAA", "A Co", "Tech")]),
        watchlists_df(spark, [("L", "AAA"), ("L", "AAA")]),
    )


def test_overlapping_snapshots_and_gold(spark):
    bars, instruments, watchlists = _aaa(spark)
    lake = Lake(scratch_path(spark, "test-lake"))
    lake.star.ensure(spark)
    for day in (dt.date(2024, 1, 26), dt.date(2024, 1, 29), dt.date(2024, 1, 30)):
        ingest.ingest_quotes(spark, bars, instruments, watchlists, lake, day, "L")
    assert lake.silver(spark).count() == 15
    assert lake.star.facts(spark).count() == 7
    assert lake.star.id_mark(spark) == 7
    gold = refresh.build_gold(spark, lake.silver(spark), lake.gold_path).collect()
    assert [(r["ticker"], r["avg_close"], r["avg_volume"]) for r in gold] == [("AAA", 42.0, 420.0)]
    dedup = analytics.gold_dedup_averages(lake.silver(spark)).first()
    assert dedup["avg_close"] == 44.29

    facts_before = sorted(lake.star.facts(spark).collect())
    ingest.ingest_quotes(spark, bars, instruments, watchlists, lake, dt.date(2024, 1, 30), "L")
    assert lake.silver(spark).count() == 15
    assert sorted(lake.star.facts(spark).collect()) == facts_before

    empty_list = watchlists_df(spark, [("L", "ZZZ")])
    ingest.ingest_quotes(spark, bars, instruments, empty_list, lake, dt.date(2024, 1, 30), "L")
    assert lake.silver(spark).count() == 10
    assert sorted(lake.star.facts(spark).collect()) == facts_before


def test_gold_rounds_exact_means_half_away_from_zero(spark):
    silver = silver_df(spark, [
        (dt.date(2024, 1, 2), "X", None, None, "2024-01-02", 1.00, 2),
        (dt.date(2024, 1, 2), "X", None, None, "2024-01-02", 1.25, 3),
        (dt.date(2024, 1, 2), None, None, None, "2024-01-02", 3.0, -3),
        (dt.date(2024, 1, 2), None, None, None, "2024-01-03", 3.0, -4),
    ])
    got = {r["ticker"]: (r["avg_close"], r["avg_volume"])
           for r in analytics.ticker_averages(silver).collect()}
    assert got == {"X": (1.13, 3.0), None: (3.0, -4.0)}


def test_first_row_wins_and_null_key_blocks_batch(spark):
    bars = bars_df(spark, [
        bar(1, "AAA", dt.date(2024, 1, 22), 10.0, 1.0),
        bar(2, "AAA", dt.date(2024, 1, 22), 11.0, 1.0),
        bar(3, "AAA", dt.date(2024, 1, 22), 12.0, 1.0),
        bar(4, "AAA", dt.date(2024, 1, 23), 13.0, 1.0),
    ])
    dim = spark.createDataFrame([], schemas.STOCK_DIM)
    facts = spark.createDataFrame([(5, "OLD", dt.date(2024, 1, 1), 1.0, 1)], schemas.PRICE_FACTS)
    incoming = merges.bars_as_fact_input(bars)
    merged = merges.insert_new_facts(incoming, facts)
    got = sorted((r["fact_id"], r["price_date"].day, r["close_price"]) for r in merged.collect())
    assert got == [(5, 1, 1.0), (6, 22, 10.0), (7, 23, 13.0)]
    again = merges.insert_new_facts(incoming, merged)
    assert again.count() == 3

    quotes = spark.createDataFrame(
        [(1, "AAA", "A", "Unknown"), (2, "AAA", "A", "Tech")],
        "seq long, ticker string, company_name string, sector string",
    )
    dims = merges.insert_new_dimensions(quotes, dim).collect()
    assert [(r["ticker"], r["sector"]) for r in dims] == [("AAA", "Unknown")]

    lake = Lake(scratch_path(spark, "test-lake"))
    lake.star.ensure(spark)
    batch = spark.createDataFrame(
        [(dt.date(2024, 1, 23), "BBB", None, "Energy", "2024-01-23", 5.0, 1, 5),
         (dt.date(2024, 1, 23), None, None, "Energy", "2024-01-23", 6.0, 1, 6)],
        "run_date date, ticker string, company_name string, sector string, date string, "
        "close double, volume bigint, seq long",
    )
    with pytest.raises(ValueError):
        ingest.merge_price_star(spark, lake, batch)
    assert lake.star.dim(spark).count() == 0 and lake.star.facts(spark).count() == 0


def test_last_row_wins_upsert_and_replayed_facts(spark):
    # Addresses and amounts are made up for the test.
    t1, t2 = dt.datetime(2024, 1, 1, 9), dt.datetime(2024, 1, 2, 9)
    rows = [
        (1, 1, 1, "a@example.com", "19.90", t1),
        (2, 1, 2, "b@example.com", None, t1),
        (3, 2, 1, "old@example.com", "5.00", t2),
        (4, 2, 1, "NEW@EXAMPLE.COM", "5.00", t2),
        (5, 2, 2, None, "7.25", t2),
        (6, 2, 3, "c@example.com", "1.00", t2),
    ]
    empty = spark.createDataFrame([], schemas.USER_DIM)
    dim = spending.upsert_user_dim(empty, events_df(spark, rows))
    got = sorted((r["user_id"], r["email"], r["updated_at"]) for r in dim.collect())
    assert got == [(1, "NEW@EXAMPLE.COM", t1), (2, None, t1), (3, "c@example.com", t2)]

    replay = rows + [(7 + i, 3, u, e, s, t2) for i, (_, b, u, e, s, _) in enumerate(rows) if b == 2]
    facts = spending.spending_fact_rows(spending.applied_events(events_df(spark, replay)))
    assert facts.count() == 10
    assert [r["fact_id"] for r in facts.orderBy("seq").collect()] == list(range(1, 11))
    dups = spending.duplicate_batches(events_df(spark, replay)).collect()
    assert [(r["batch_id"], r["original_batch_id"], r["n_rows"]) for r in dups] == [(3, 2, 4)]


def test_copies_of_an_event_give_one_fact(spark):
    at = dt.datetime(2024, 1, 1)
    events = [(seq, 1, 7, None, f"{seq}.50", at) for seq in (1, 2, 2, 3, 3, 3)]
    facts, n = spending.numbered_spending_facts(events_df(spark, events), start=10)
    assert n == 3
    assert sorted((r["fact_id"], r["seq"], r["amount_spent"]) for r in facts.collect()) == [
        (11, 1, 1.5), (12, 2, 2.5), (13, 3, 3.5)]


def test_failed_batch_changes_nothing(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, 1, 1, "a", "1.00", t), (2, 2, 1, "b", "N/A", t), (3, 3, None, "c", "1", t)]
    failures = {r["batch_id"]: r["reason"] for r in
                spending.batch_failures(events_df(spark, rows)).collect()}
    assert failures == {2: "invalid_spent", 3: "null_user_id"}
    dim = spending.upsert_user_dim(spark.createDataFrame([], schemas.USER_DIM), events_df(spark, rows))
    assert [(r["user_id"], r["email"]) for r in dim.collect()] == [(1, "a")]


def test_surrogate_keys_across_ranges(spark):
    df = spark.range(0, 50_000, 7).withColumnRenamed("id", "seq")
    numbered = assign_surrogate_keys(df, "seq", 100, rows_per_range=1_000)
    rows = numbered.orderBy("seq").collect()
    assert [r["fact_id"] for r in rows] == list(range(101, 101 + len(rows)))


def test_warehouse_refresh_rejects_long_ticker_and_keeps_rows(spark):
    table = f"wh_{uuid.uuid4().hex[:8]}"
    good = spark.createDataFrame([("AAA", 1.0, 2.0)], schemas.GOLD)
    bad = spark.createDataFrame([("ABCDE-WT.TO", 1.0, 2.0)], schemas.GOLD)
    where = scratch_path(spark, "wh")
    assert warehouse.refresh_warehouse(spark, good, table, where).count() == 1
    assert warehouse.refresh_warehouse(spark, good, table, where).count() == 1
    with pytest.raises(warehouse.TickerTooLong, match="ABCDE-WT.TO"):
        warehouse.refresh_warehouse(spark, bad, table, where)
    assert [r["ticker"] for r in warehouse.read_warehouse(spark, table).collect()] == ["AAA"]


def test_export_with_bad_date_writes_nothing(spark):
    path = scratch_path(spark, "export")
    good = silver_df(spark, [(dt.date(2024, 1, 2), "X", "n", "s", "2024-01-02", 1.0, 2)]).drop("run_date")
    out = zone.export_typed_parquet(good, path).first()
    assert out["date"] == dt.datetime(2024, 1, 2)
    bad = silver_df(spark, [(dt.date(2024, 1, 2), "X", "n", "s", "2024-13-02", 1.0, 2)]).drop("run_date")
    with pytest.raises(ValueError):
        zone.export_typed_parquet(bad, path)
    assert spark.read.parquet(path).count() == 1


def test_zone_scan_prunes_partitions(spark):
    lake = Lake(scratch_path(spark, "test-lake"))
    rows = silver_df(spark, [(dt.date(2024, 1, d), "X", None, None, "2024-01-02", 1.0, 1)
                             for d in (2, 3, 4)])
    zone.seed_zone(rows, lake.root)
    scan = lake.silver(spark).where(F.col("run_date") == F.lit(dt.date(2024, 1, 3)))
    plan = plan_text(scan)
    assert "PartitionFilters: [isnotnull(run_date" in plan and "2024-01-03" in plan
    assert scan.count() == 1


def test_user_load_resumes_without_repeating_facts(spark):
    from barlake.plans.spending import load_user_spending
    from barlake.sinks.star import UserStar

    t = dt.datetime(2024, 1, 1)
    first = [(1, 1, 1, "a", "1.00", t), (2, 1, 2, "b", "2.00", t)]
    later = [(3, 2, 1, "c", "3.00", t), (4, 3, None, "d", "4.00", t)]
    star = UserStar(scratch_path(spark, "users"))
    star.ensure(spark)
    load_user_spending(spark, events_df(spark, first), star)
    # A stop while the facts of a load are published leaves some of them, without a record.
    spending_rows = spending.spending_fact_rows(
        spending.applied_events(events_df(spark, later[:1])), start=2)
    spending_rows.write.parquet(f"{star.root}/fact_spending/change=3-stopped")
    facts = load_user_spending(spark, events_df(spark, first + later), star)
    assert sorted(r["fact_id"] for r in facts.collect()) == [1, 2, 3]
    assert [r["batch_id"] for r in star.failed(spark).collect()] == [3]
    again = load_user_spending(spark, events_df(spark, first + later), star)
    assert again.count() == 3


def test_duplicate_batches_exact_multisets(spark):
    t = dt.datetime(2024, 1, 1)
    base = [(1, "a", "1.00"), (2, None, "2.00"), (2, None, "2.00")]
    batches = {
        10: base,
        11: list(reversed(base)),                         # same multiset, other order
        12: base[:2] + [(2, None, "2.01")],               # one value differs
        13: base[:2],                                     # one copy fewer
        14: [(1, "a", "1.00"), (2, "2.00", None), (2, None, "2.00")],  # NULL moved
        15: base,                                         # third delivery
    }
    rows, seq = [], 0
    for batch_id, content in batches.items():
        for user, email, spent in content:
            seq += 1
            rows.append((seq, batch_id, user, email, spent, t))
    rows.append(rows[0])  # an exactly repeated event counts once
    got = sorted(
        (r["batch_id"], r["original_batch_id"], r["n_rows"])
        for r in spending.duplicate_batches(events_df(spark, rows)).collect()
    )
    assert got == [(11, 10, 3), (15, 10, 3)]


def test_duplicate_search_reads_rows_of_alike_batches_only(spark):
    # Made-up addresses and amounts.
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, 1, 7, "a@example.com", "1"), (2, 1, 8, None, None), (3, 1, None, "b@example.com", "2"),
        # The same rows in another order, with a copied event.
        (4, 2, None, "b@example.com", "2"), (5, 2, 7, "a@example.com", "1"), (6, 2, 8, None, None), (6, 2, 8, None, None),
        # The same kinds of rows, one of them twice: alike, but no repeat.
        (7, 3, 7, "a@example.com", "1"), (8, 3, 8, None, None), (9, 3, None, "b@example.com", "2"), (10, 3, 8, None, None),
        # A NULL in the place of a text, and batches of one row.
        (11, 4, 7, None, "1"), (12, 5, 7, "1", None), (13, 6, 7, "", None), (14, 7, None, None, None), (15, 8, None, None, None),
    ]
    events = events_df(spark, [(*r, t) for r in rows])
    assert {r["batch_id"] for r in spending.alike_batches(events).collect()} == {1, 2, 3, 7, 8}
    found = spending.duplicate_batches(events)
    assert {tuple(r) for r in found.collect()} == {(2, 1, 3), (8, 7, 1)}
    # All events are read before; what is left to do works on rows of alike batches.
    assert "received_at" not in plan_text(found) and "seq" not in plan_text(found)
    assert spending.duplicate_batches(events.limit(0)).collect() == []


def test_backfill_resumes_after_a_stop(spark):
    bars, instruments, watchlists = _aaa(spark)
    # A correction of the 24th arrives after the 26th run: it must never win.
    corrected = bars.unionByName(bars_df(spark, [
        bar(99, "AAA", dt.date(2024, 1, 24), 33.0, 330.0, dt.datetime(2024, 1, 29, 8))]))
    first, last = dt.date(2024, 1, 24), dt.date(2024, 1, 30)

    whole = Lake(scratch_path(spark, "test-lake"))
    whole.star.ensure(spark)
    expected = sorted(ingest.backfill_runs(
        spark, corrected, instruments, watchlists, whole, first, last, "L").collect())

    stopped = Lake(scratch_path(spark, "test-lake"))
    stopped.star.ensure(spark)
    ingest.backfill_runs(spark, corrected, instruments, watchlists, stopped, first,
                         dt.date(2024, 1, 26), "L")
    resumed = sorted(ingest.backfill_runs(
        spark, corrected, instruments, watchlists, stopped, first, last, "L").collect())
    assert resumed == expected
    assert [(r["fact_id"], r["close_price"]) for r in expected] == [
        (1, 10.0), (2, 20.0), (3, 30.0), (4, 40.0), (5, 50.0), (6, 60.0), (7, 100.0)]
    runs = stopped.run_log(spark).select("run_date").distinct().count()
    assert runs == 5
    rerun = sorted(ingest.backfill_runs(
        spark, corrected, instruments, watchlists, stopped, first, last, "L").collect())
    assert rerun == expected


def test_surrogate_keys_with_clustered_order_values(spark):
    from pyspark.sql import functions as F

    # Most values sit in a narrow band far above a few small ones.
    dense = spark.range(0, 9_500).select((F.col("id") + 10**12).alias("seq"))
    sparse = spark.range(0, 500).select((F.col("id") * 1_000).alias("seq"))
    df = dense.unionByName(sparse)
    rows = assign_surrogate_keys(df, "seq", 0, rows_per_range=1_000).orderBy("seq").collect()
    assert [r["fact_id"] for r in rows] == list(range(1, 10_001))


def test_rows_are_computed_once_for_their_surrogate_keys(spark):
    from pyspark.sql import functions as F

    computed = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(value):
        computed.add(1)
        return value

    df = spark.range(0, 100, 1, 4).select(counted("id").alias("seq"))
    rows = assign_surrogate_keys(df, "seq", 0).collect()
    assert sorted(r["fact_id"] for r in rows) == list(range(1, 101))
    assert computed.value == 100


def test_version_write_recovers_from_an_aborted_attempt(spark):
    from barlake.sinks.versioned import read_current, write_version

    path = scratch_path(spark, "versions")
    first = spark.createDataFrame([("A", 1.0, 1.0)], schemas.GOLD)
    assert write_version(first, path) == 1
    # An attempt at version 2 that failed before committing any file.
    failing = spark.createDataFrame([("B", 2.0, 2.0)], schemas.GOLD).select(
        "ticker", F.expr("raise_error('stop')").cast("double").alias("avg_close"), "avg_volume")
    with pytest.raises(Exception):
        write_version(failing, path)
    assert [r["ticker"] for r in read_current(spark, path, schemas.GOLD).collect()] == ["A"]
    assert write_version(spark.createDataFrame([("C", 3.0, 3.0)], schemas.GOLD), path) == 2
    assert [r["ticker"] for r in read_current(spark, path, schemas.GOLD).collect()] == ["C"]


def test_daily_refresh_stops_at_a_long_ticker_and_keeps_the_warehouse(spark):
    long_ticker = "ABCDE-WT.TO"
    rows = [bar(i + 1, t, d, 10.0, 100.0)
            for i, (t, d) in enumerate((t, d) for t in ("AAA", long_ticker) for d in DAYS)]
    bars = bars_df(spark, rows)
    instruments = instruments_df(spark, [("AAA", "A Co", "Tech")])
    short_list = watchlists_df(spark, [("L", "AAA")])
    both_lists = watchlists_df(spark, [("L", "AAA"), ("L", long_ticker)])
    table = f"wh_{uuid.uuid4().hex[:8]}"
    lake = Lake(scratch_path(spark, "test-lake"))
    ingest.seed_lake(spark, lake)
    where = scratch_path(spark, "wh")
    good = refresh.daily_refresh(spark, bars, instruments, short_list, lake,
                                 dt.date(2024, 1, 29), "L", table, where).collect()
    assert [r["ticker"] for r in good] == ["AAA"]
    with pytest.raises(warehouse.TickerTooLong, match="ABCDE-WT.TO"):
        refresh.daily_refresh(spark, bars, instruments, both_lists, lake,
                              dt.date(2024, 1, 30), "L", table, where)
    after = warehouse.read_warehouse(spark, table).collect()
    assert sorted(after) == sorted(good)


def test_gold_as_of_and_missing_runs_edges(spark):
    rows = [(dt.date(2024, 12, d), "X", None, None, f"2024-12-{d:02d}", 1.0 * d, d)
            for d in (20, 23, 27, 30)]  # Fri, Mon, Fri, Mon; the 24th-26th are missing
    silver = silver_df(spark, rows)
    assert analytics.gold_as_of(silver, dt.date(2024, 12, 19)).count() == 0
    got = analytics.gold_as_of(silver, dt.date(2024, 12, 23)).first()
    assert (got["avg_close"], got["avg_volume"]) == (21.5, 22.0)
    missing = sorted(r["run_date"].day for r in analytics.missing_runs(silver).collect())
    assert missing == [24, 25, 26]


def test_snapshot_diff_cases(spark):
    d1, d2 = dt.date(2024, 12, 30), dt.date(2024, 12, 31)
    rows = [
        (d1, "A", None, None, "2024-12-27", 1.0, 10),   # unchanged
        (d2, "A", None, None, "2024-12-27", 1.0, 10),
        (d1, "B", None, None, "2024-12-27", 2.0, 20),   # dropped
        (d2, "C", None, None, "2024-12-27", 3.0, 30),   # added
        (d1, "D", None, None, "2024-12-27", 4.0, 40),   # changed
        (d2, "D", None, None, "2024-12-27", 4.5, 40),
        (d2, "D", None, None, "2024-12-27", 4.4, 41),   # doubled: the smaller close stands
        (d2, None, None, None, "2024-12-27", 9.0, 90),  # NULL ticker: left out
    ]
    got = sorted(tuple(r) for r in analytics.snapshot_diff(silver_df(spark, rows), d1, d2).collect())
    assert got == [
        ("B", "2024-12-27", "dropped", 2.0, None, 20, None),
        ("C", "2024-12-27", "added", None, 3.0, None, 30),
        ("D", "2024-12-27", "changed", 4.0, 4.4, 40, 41),
    ]


def test_late_bars_window(spark):
    from barlake.operators import history

    days = [dt.date(2024, 1, d) for d in (22, 23, 24, 25, 26, 29, 30, 31)]
    def at(day, hour=18):
        return dt.datetime.combine(day, dt.time(hour))

    rows = [bar(i + 1, "ZZZ", d, 5.0, 1.0) for i, d in enumerate(days)]  # trading days
    rows += [
        bar(20, "ONT", days[0], 1.0, 1.0, at(days[4])),       # window end (26th): on time
        bar(21, "LAT", days[0], 1.0, 1.0, at(days[5], 8)),    # the 29th: late by 7 days
        bar(22, "REJ", days[0], None, 1.0, at(days[0])),      # rejected first delivery...
        bar(23, "REJ", days[0], 2.0, 1.0, at(days[6])),       # ...so the valid one is late
        bar(24, "END", days[5], 1.0, 1.0, at(days[7])),       # window end beyond the data
    ]
    got = sorted((r["ticker"], r["days_late"]) for r in history.late_bars(bars_df(spark, rows)).collect())
    assert got == [("LAT", 7), ("REJ", 8)]


def test_trailing_bars_as_known_on_the_run_date(spark):
    from barlake.operators import history

    days = [dt.date(2024, 1, d) for d in (19, 22, 23, 24, 25, 26)]
    rows = [bar(i + 1, "AAA", d, 10.0 + i, 1.0) for i, d in enumerate(days)]
    rows += [
        bar(50, "AAA", days[2], None, 1.0),                                   # latest, invalid: wins
        bar(60, "AAA", days[3], 99.0, 1.0, dt.datetime(2024, 1, 27, 9)),      # fetched after the run
        bar(70, None, days[4], 5.0, 1.0),                                     # no ticker
    ]
    got = history.trailing_bars(bars_df(spark, rows), dt.date(2024, 1, 26), 5).collect()
    picked = sorted((r["bar_ts"].day, r["seq"], r["close"]) for r in got)
    assert picked == [(22, 2, 11.0), (23, 50, None), (24, 4, 13.0), (25, 5, 14.0), (26, 6, 15.0)]


def test_latest_bars_and_corrections(spark):
    d1, d2 = dt.date(2024, 12, 30), dt.date(2024, 12, 31)
    rows = [
        (d1, "A", "old", "s", "2024-12-27", 1.10, 10),
        (d2, "A", "n2", "s", "2024-12-27", 1.25, 12),
        (d2, "A", None, "s", "2024-12-27", 1.20, 12),   # same run, smaller close wins
        (d2, None, None, None, "2024-12-27", 9.0, 9),   # NULL ticker: left out
    ]
    silver = silver_df(spark, rows)
    latest = [tuple(r) for r in analytics.latest_bars(silver).collect()]
    assert latest == [("A", "2024-12-27", None, "s", 1.20, 12, d2)]
    fix = analytics.price_corrections(silver).first()
    assert (fix["n_runs"], fix["min_close"], fix["max_close"], fix["first_run"], fix["last_run"]) == (
        2, 1.10, 1.25, d1, d2)


def test_unrecorded_version_is_not_read(spark, tmp_path):
    from barlake.sinks.versioned import read_current, write_version

    path = str(tmp_path / "gold")
    write_version(spark.createDataFrame([("A", 1.0, 1.0), ("B", 2.0, 2.0)], schemas.GOLD), path)
    # A stop while files are published leaves some of the next version's rows.
    spark.createDataFrame([("A", 9.0, 9.0)], schemas.GOLD).write.parquet(f"{path}/rows/change=2-stopped")
    assert sorted(r["ticker"] for r in read_current(spark, path, schemas.GOLD).collect()) == ["A", "B"]


def test_aborted_seed_is_repaired(spark, tmp_path):
    from barlake.sinks.star import PriceStar

    star = PriceStar(str(tmp_path / "star"))
    (tmp_path / "star" / "stock_dim" / "_temporary").mkdir(parents=True)
    star.ensure(spark, spark.createDataFrame([("A", "a", "x")], schemas.STOCK_DIM))
    assert star.dim(spark).count() == 1
    star.ensure(spark, spark.createDataFrame([("B", "b", "y")], schemas.STOCK_DIM))
    assert [r["ticker"] for r in star.dim(spark).collect()] == ["A"]


def test_stop_between_facts_and_log_loads_no_event_twice(spark, tmp_path, monkeypatch):
    from barlake.plans.spending import load_user_spending
    from barlake.sinks.recorded import Change
    from barlake.sinks.star import UserStar
    from tests.helpers import events_df

    star, at = UserStar(str(tmp_path / "users")), dt.datetime(2024, 1, 1)
    events = [(i, i, 7, "a@example.com", "1.00", at) for i in (1, 2, 3)]
    star.ensure(spark)
    load_user_spending(spark, events_df(spark, events[:1]), star)
    with monkeypatch.context() as patch:
        patch.setattr(Change, "record", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load_user_spending(spark, events_df(spark, events[:2]), star)
    load_user_spending(spark, events_df(spark, events), star)
    assert load_user_spending(spark, events_df(spark, events), star).count() == 3
