"""Reports and restatement of the stars, on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import reports, returns
from barlake.operators.spending import batch_failures
from barlake.plans.ingest import restate_facts
from barlake.sinks.star import PriceStar
from barlake.sinks.zone import write_zone_snapshot
from barlake.sources.zone import read_zone, scan_snapshot, zone_path
from tests.helpers import bar, bars_df, events_df, plan_text, silver_df, watchlists_df

JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def day(n):
    return dt.date(2024, 1, n)


def facts_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_FACTS)


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_sector_activity_keeps_null_and_unknown_sectors_apart(spark):
    facts = facts_df(spark, [
        (1, "A", day(2), 2.0, 10), (2, "A", day(3), 3.0, 10), (3, "B", day(2), 1.0, 5),
        (4, "N", day(2), 4.0, 1), (5, "X", day(2), 5.0, 2), (6, "A", FEB, 1.0, 7),
    ])
    dim = spark.createDataFrame(
        [("A", "a", "Tech"), ("B", "b", "Tech"), ("N", "n", None)], schemas.STOCK_DIM
    )
    assert rows_of(reports.sector_activity(facts, dim)) == {
        ("Tech", JAN, 2, 25, 55.0), (None, JAN, 1, 1, 4.0), ("Unknown", JAN, 1, 2, 10.0), ("Tech", FEB, 1, 7, 7.0),
    }
    assert rows_of(reports.sector_activity(facts.limit(0), dim)) == set()


def test_spending_report_counts_a_redelivered_batch_once(spark):
    # Made-up users and amounts.
    jan, feb = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)
    events = events_df(spark, [
        (1, 1, 7, "a@x", "10.5", jan), (1, 1, 7, "a@x", "10.5", jan), (2, 1, 7, "a@x", "-0.5", jan),
        (3, 1, 8, None, "NaN", jan),
        (4, 2, 7, "a@x", "10.5", feb), (5, 2, 7, "a@x", "-0.5", feb), (6, 2, 8, None, "NaN", feb),
        (7, 3, 7, "a@x", "1,000", feb), (8, 4, 7, "b@x", "Infinity", feb), (9, 4, 7, "b@x", "3", feb),
    ])
    users = spark.createDataFrame([(7, "b@x", jan), (8, None, jan)], schemas.USER_DIM)
    assert rows_of(reports.spending_report(events, users)) == {
        (7, JAN, "b@x", 2, 10.0), (8, JAN, None, 1, None), (7, FEB, "b@x", 2, 3.0),
    }


def test_spending_report_sums_short_rows_of_single_events(spark):
    # Made-up users and amounts.
    jan, late = dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 31, 23, 59)
    events = events_df(spark, [
        (1, 1, 7, "a@x", " 2.5 ", jan), (1, 1, 7, "a@x", " 2.5 ", jan), (1, 1, 7, "a@x", " 2.5 ", jan),
        (2, 1, 7, None, None, late), (2, 1, 7, None, None, late), (3, 1, 9, "", "-inf", jan), (3, 1, 9, "", "-inf", jan),
        (4, 2, None, "a@x", "1", jan), (5, 2, 7, "a@x", "1", jan),
    ])
    users = spark.createDataFrame([(7, None, jan)], schemas.USER_DIM)
    failures = batch_failures(events).drop("n_rows")
    report = reports.spending_report(events, users, failures)
    assert rows_of(report) == {(7, JAN, None, 2, 2.5), (9, JAN, None, 1, None)}
    # Events were cut to short rows, one each, before they are summed.
    assert "received_at" not in plan_text(report)
    assert rows_of(reports.spending_report(events.limit(0), users)) == set()


def test_return_correlations_of_listed_pairs(spark):
    prices = {"A": [1.0, 2.0, 2.0, 4.0], "B": [4.0, 8.0, 8.0, 16.0], "C": [4.0, 2.0, 2.0, 1.0], "F": [1.0, 2.0, 4.0, 8.0]}
    rows = [(i, t, day(2 + n), p, 1) for i, (t, ps) in enumerate(prices.items()) for n, p in enumerate(ps)]
    # An unusable price is skipped, and a ticker with one return has no pair.
    rows += [(90, "A", day(9), 0.0, 1), (91, "S", day(2), 1.0, 1), (92, "S", day(3), 2.0, 1)]
    lists = watchlists_df(spark, [("l", t) for t in "AABCFS"] + [("m", "B"), ("m", "A"), ("m", None)])
    found = {r[:3]: r[3:] for r in rows_of(reports.return_correlations(lists, facts_df(spark, rows)))}
    assert set(found) == {("l", *p) for p in ("AB", "AC", "AF", "BC", "BF", "CF")} | {("m", "A", "B")}
    assert found["l", "A", "B"] == found["m", "A", "B"] == (3, pytest.approx(1.0))
    assert found["l", "A", "C"] == (3, pytest.approx(-1.0))
    assert found["l", "A", "F"] == (3, None)


def test_restated_facts_keep_their_history(spark, tmp_path):
    star = PriceStar(str(tmp_path))
    star.ensure(spark, None, facts_df(spark, [(1, "A", day(2), 1.0, 10), (2, "A", day(3), 2.0, 10), (3, "Z", day(2), 9.0, 9)]))
    star.append_facts(facts_df(spark, [(4, "B", day(2), 5.0, 50)]))
    bars = bars_df(spark, [
        bar(1, "A", day(2), 1.0, 10.0), bar(5, "A", day(2), 1.5, 10.0), bar(6, "A", day(2), None, 10.0),
        bar(2, "A", day(3), 2.0, 10.0), bar(7, "B", day(2), 5.0, 60.0), bar(8, "B", day(4), 5.0, 60.0),
        bar(9, None, day(2), 5.0, 60.0),
    ])
    changes = {(1, "A", day(2), 1.0, 1.5, 10, 10), (4, "B", day(2), 5.0, 5.0, 50, 60)}
    assert rows_of(restate_facts(spark, bars, star)) == changes
    assert rows_of(star.facts(spark)) == {
        (1, "A", day(2), 1.5, 10), (2, "A", day(3), 2.0, 10), (3, "Z", day(2), 9.0, 9), (4, "B", day(2), 5.0, 60),
    }
    assert rows_of(restate_facts(spark, bars, star)) == set()
    assert rows_of(star.replaced_facts(spark).drop("version")) == changes


def test_failed_snapshot_rerun_keeps_the_old_one(spark, tmp_path):
    root = str(tmp_path)
    batch = silver_df(spark, [(day(2), "A", "a", "Tech", "2024-01-02", 1.0, 10)])
    for run in (day(2), day(3)):
        write_zone_snapshot(batch, root, run)
    failing = batch.withColumn("close", F.raise_error(F.lit("lost")).cast("double"))
    with pytest.raises(PySparkException):
        write_zone_snapshot(failing, root, day(2))
    zone = read_zone(spark, zone_path(root))
    assert scan_snapshot(zone, day(2)).count() == 1
    write_zone_snapshot(batch.limit(0), root, day(2))
    zone = read_zone(spark, zone_path(root))
    assert (scan_snapshot(zone, day(2)).count(), scan_snapshot(zone, day(3)).count()) == (0, 1)


def priced_bar(seq, ticker, on, splits=0.0, dividend=0.0):
    return (*bar(seq, ticker, on, 1.0, 1.0)[:8], dividend, splits, dt.datetime(2024, 1, 31))


def test_prices_are_adjusted_for_later_splits_and_dividends(spark):
    facts = facts_df(spark, [
        (1, "A", day(2), 100.0, 10), (2, "A", day(3), 110.0, 10), (3, "A", day(8), 50.0, 20), (4, "A", day(9), 45.0, 20),
        (5, "B", day(2), 7.0, 1), (6, "C", day(2), float("nan"), 1), (7, "C", day(5), 4.0, 1),
        (8, "A", day(3), 999.0, 1),
    ])
    bars = bars_df(spark, [
        # The last delivery of a day counts: no split on the 3rd, 2 for 1 on the 5th.
        priced_bar(1, "A", day(3), splits=9.0), priced_bar(2, "A", day(3)), priced_bar(3, "A", day(5), splits=2.0),
        # A day without a price: the dividend is compared with 110 / 2.
        priced_bar(4, "A", day(6), dividend=5.5), priced_bar(5, "A", day(9), dividend=50.0),
        # After the last stored day, on the first one, without a usable price before, not usable.
        priced_bar(6, "A", day(10), splits=3.0), priced_bar(7, "B", day(2), splits=4.0),
        priced_bar(8, "C", day(4), dividend=1.0), priced_bar(9, "C", day(5), splits=float("nan"), dividend=-1.0),
        priced_bar(10, None, day(5), splits=2.0), priced_bar(11, "X", day(5), splits=2.0),
    ])
    found = {r.fact_id: (r.adj_close, r.adj_volume) for r in returns.adjusted_prices(facts, bars).collect()}
    assert found.pop(6)[1] == 1.0
    assert found == {
        1: (pytest.approx(45.0), 20.0), 2: (pytest.approx(49.5), 20.0), 3: (50.0, 20.0), 4: (45.0, 20.0),
        5: (7.0, 1.0), 7: (4.0, 1.0), 8: (pytest.approx(999 / 2 * 0.9), 2.0),
    }
    assert returns.adjusted_prices(facts.limit(0), bars).count() == 0
    assert returns.adjusted_prices(facts, bars.limit(0)).where("adj_close = 100").count() == 1


def test_watchlist_performance_from_the_day_after_listing(spark):
    prices = [(1, "A", 2, 10.0), (2, "A", 3, 20.0), (3, "A", 5, 10.0), (4, "B", 2, 10.0), (5, "B", 3, 10.0), (6, "B", 5, 15.0),
              (7, "B", 4, 0.0), (8, "B", 5, 99.0), (9, "C", 3, 1.0)]
    adjusted = spark.createDataFrame(
        [(i, t, day(d), p, 1.0) for i, t, d, p in prices],
        "fact_id bigint, ticker string, price_date date, adj_close double, adj_volume double",
    )
    lists = spark.createDataFrame(
        [("l", "A", dt.datetime(2024, 1, 1)), ("l", "A", dt.datetime(2024, 1, 9)), ("l", "B", dt.datetime(2024, 1, 3, 12)),
         ("m", "C", dt.datetime(2024, 1, 1)), ("m", "a", dt.datetime(2024, 1, 1))],
        schemas.WATCHLISTS,
    )
    assert rows_of(returns.watchlist_performance(lists, adjusted)) == {
        ("l", day(3), 1, 200.0, 1.0), ("l", day(5), 2, 200.0, 1.0),
    }
    only_a = lists.where("ticker = 'A'").limit(1)
    values = {r.price_date: (r.index_value, r.share_of_peak) for r in returns.watchlist_performance(only_a, adjusted).collect()}
    assert values == {day(3): (200.0, 1.0), day(5): (100.0, 0.5)}
    assert returns.watchlist_performance(lists.limit(0), adjusted).count() == 0
