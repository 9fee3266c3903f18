"""Scans, checks and per-ticker reports on hand-made rows."""

from __future__ import annotations

import datetime as dt

from barlake import schemas
from barlake.operators import analytics, checks, cleaning, enrich, history
from barlake.sinks.zone import publish_snapshot
from barlake.sources.zone import scan_zone
from tests.helpers import bar, bars_df, events_df, instruments_df, silver_df, watchlists_df

NAN = float("nan")


def day(n):
    return dt.date(2024, 1, n)


def midnight(n):
    return dt.datetime(2024, 1, n)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def quote(run, ticker, on, close=1.0, volume=10, name="n", sector="s"):
    return (day(run), ticker, name, sector, f"2024-01-{on:02d}", close, volume)


def test_reject_summary_counts_a_repeated_row_once(spark):
    bars = bars_df(spark, [
        bar(1, "A", day(2), None, 1.0), bar(1, "A", day(2), None, 1.0), bar(2, "A", day(4), None, 1.0),
        bar(3, "A", day(3), NAN, 1.0), bar(4, None, day(3), -1.0, 1.0), bar(5, "A", day(5), 1.0, 1.0),
        bar(6, "A", day(5), 1.0, None),
    ])
    assert rows_of(cleaning.reject_summary(bars)) == sorted([
        ("A", "null_close", 2, midnight(2), midnight(4)), ("A", "nan_close", 1, midnight(3), midnight(3)),
        (None, "nonpositive_close", 1, midnight(3), midnight(3)), ("A", "null_volume", 1, midnight(5), midnight(5)),
    ], key=repr)


def test_metadata_joins_by_exact_ticker(spark):
    bars = bars_df(spark, [bar(1, "A", day(2), 1.0, 1.0), bar(2, "a", day(2), 1.0, 1.0), bar(3, "A ", day(3), 1.0, 1.0),
                           bar(3, "A ", day(3), 1.0, 1.0), bar(4, None, day(2), 1.0, 1.0), bar(5, "B", day(2), 1.0, 1.0)])
    instruments = instruments_df(spark, [("A", "Alpha", None), ("B", None, "Tech"), ("Z", "Zeta", "Tech")])
    named = enrich.enriched_bars(bars, instruments).select("seq", "company_name", "sector")
    unknown = ("Unknown", "Unknown")
    assert rows_of(named) == [
        (1, "Alpha", None), (2, *unknown), (3, *unknown), (3, *unknown), (4, *unknown), (5, None, "Tech"),
    ]
    assert rows_of(enrich.missing_metadata(bars, instruments)) == [("A ", 1, day(3), day(3)), ("a", 1, day(2), day(2))]


def test_watchlist_scan_and_gaps(spark):
    bars = bars_df(spark, [bar(1, "A", day(2), 1.0, 1.0), bar(1, "A", day(2), 1.0, 1.0), bar(2, "B", day(2), 1.0, 1.0),
                           bar(3, None, day(2), 1.0, 1.0)])
    lists = watchlists_df(spark, [("l", "A"), ("l", "A"), ("l", "b"), ("l", "b"), ("m", "B"), ("m", "X")])
    assert [r.seq for r in history.scan_watchlist_bars(bars, lists, "l").collect()] == [1, 1]
    assert history.scan_watchlist_bars(bars, lists, "none").count() == 0
    assert rows_of(history.watchlist_gaps(lists, bars)) == [("l", "b"), ("m", "X")]


def test_quotes_of_a_trailing_window(spark):
    late = dt.datetime(2024, 1, 9)
    bars = bars_df(spark, [
        bar(1, "A", day(2), 1.0, 1.0), bar(2, "A", day(3), 2.0, 1.0), bar(3, "A", day(3), 2.5, 1.0),
        bar(4, "A", day(4), 3.0, 1.0), bar(5, "A", day(4), 9.0, 1.0, fetched=late), bar(6, "B", day(4), 7.0, 1.0),
    ])
    tickers = spark.createDataFrame([("A",)], "ticker string")
    window = history.trailing_bars(bars, day(4), 2, tickers)
    quotes = enrich.project_quotes(enrich.enrich_instruments(window, instruments_df(spark, [("A", "Alpha", "Tech")])))
    assert rows_of(quotes) == [
        (3, "A", "Alpha", "Tech", "2024-01-03", 2.5, 1.0), (4, "A", "Alpha", "Tech", "2024-01-04", 3.0, 1.0),
    ]


def test_reports_over_overlapping_snapshots(spark):
    silver = silver_df(spark, [
        quote(3, "A", 2, 1.0, 10), quote(3, "A", 3, 2.0, 20), quote(4, "A", 3, 4.0, 30), quote(4, "A", 4, 4.01, 5),
        quote(4, None, 4), quote(4, None, 4), quote(5, "B", 4, 8.0, 1),
    ])
    assert rows_of(analytics.moving_average_close(silver, 2)) == [
        ("A", "2024-01-02", 1.0, 1.0, 1), ("A", "2024-01-03", 4.0, 2.5, 2), ("A", "2024-01-04", 4.01, 4.01, 2),
        ("B", "2024-01-04", 8.0, 8.0, 1),
    ]
    assert rows_of(analytics.total_volume(silver)) == [
        ("A", 45, 3, "2024-01-02", "2024-01-04"), ("B", 1, 1, "2024-01-04", "2024-01-04"),
    ]
    assert rows_of(analytics.row_counts(silver)) == [(day(3), 2), (day(4), 4), (day(5), 1)]
    assert scan_zone(silver, day(4), day(5)).count() == 5
    assert [(r.ticker, r.date) for r in analytics.preview(silver, day(4), 3).collect()] == [
        (None, "2024-01-04"), (None, "2024-01-04"), ("A", "2024-01-03"),
    ]


def test_published_snapshot_equals_its_source(spark, tmp_path):
    silver = silver_df(spark, [quote(3, "A", 2), quote(4, "A", 3), quote(4, "A", 3), quote(4, None, 3, name=None)])
    copy = publish_snapshot(silver, day(4), str(tmp_path))
    assert rows_of(copy.select(*silver.columns)) == rows_of(silver.where("run_date = '2024-01-04'"))


def test_key_and_reference_violations(spark):
    # Made-up users and amounts.
    at = dt.datetime(2024, 1, 5)
    clean = bars_df(spark, [bar(1, None, day(2), 1.0, 1.0), bar(1, None, day(2), 1.0, 1.0), bar(2, "A", day(2), 1.0, 1.0)])
    events = events_df(spark, [(1, 1, None, None, "1", at), (2, 1, 7, None, "1", at), (2, 1, 7, None, "1", at), (3, 1, 8, None, "1", at)])
    dim = spark.createDataFrame([("A", "a", "s"), ("a", "a", "s")], schemas.STOCK_DIM)
    facts = spark.createDataFrame(
        [(1, "A", day(2), 1.0, 1), (2, "A", day(2), 1.0, 1), (3, "A ", day(2), 1.0, 1)], schemas.PRICE_FACTS
    )
    users = spark.createDataFrame([(8, None, at), (8, "x", at), (8, "y", at)], schemas.USER_DIM)
    assert rows_of(checks.check_keys(clean, events, dim, facts, users)) == [
        ("price_facts", "duplicate_key", 2), ("stock_dim", "null_key", 1), ("user_dim", "duplicate_key", 3),
        ("user_dim", "null_key", 1),
    ]
    assert rows_of(checks.check_references(facts, dim, events, users)) == [("price_facts", "A ", 1), ("user_events", "7", 1)]
