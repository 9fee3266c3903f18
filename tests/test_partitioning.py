"""Results do not depend on how the input is partitioned or ordered."""

from __future__ import annotations

import datetime as dt

import pytest

from barlake.operators import analytics, cleaning, history, merges, spending
from barlake.sources.tables import read_table, scan_bar_batches, union_batches
from barlake.operators.merges import split_star
from tests.conftest import data_root, normalise


def _variants(df):
    yield df
    yield df.repartition(1)
    yield df.repartition(13, "seq" if "seq" in df.columns else df.columns[0])
    yield df.orderBy(df.columns[-1])


@pytest.mark.parametrize("scale", ["odd"])
def test_queries_ignore_partitioning(spark, scale):
    folder = data_root() / scale
    if not folder.exists():
        folder = data_root().parent / scale
    bars = read_table(spark, str(folder), "price_bars")
    silver = read_table(spark, str(folder), "silver_quotes")
    events = read_table(spark, str(folder), "user_events")
    user_dim = read_table(spark, str(folder), "user_dim")
    facts = read_table(spark, str(folder), "price_facts")
    jobs = [
        (bars, lambda b: cleaning.rejected_rows(b)),
        (bars, lambda b: history.bar_corrections(b)),
        (bars, lambda b: history.trailing_bars(b, dt.date(2024, 12, 31), 5)),
        (bars, lambda b: merges.insert_new_facts(
            merges.bars_as_fact_input(cleaning.clean_quotes_strict(b)), facts)),
        (silver, lambda s: analytics.ticker_averages(s)),
        (silver, lambda s: analytics.latest_bars(s)),
        (events, lambda e: spending.upsert_user_dim(user_dim, e)),
        (events, lambda e: spending.duplicate_batches(e)),
    ]
    for source, job in jobs:
        results = [normalise(job(v).collect()) for v in _variants(source)]
        assert all(r == results[0] for r in results[1:])


def test_union_and_split_keep_every_row(spark):
    folder = data_root() / "sf0.001"
    path = str(folder / "price_bars.parquet")
    bars = read_table(spark, str(folder), "price_bars")
    assert scan_bar_batches(spark, [path, path]).count() == 2 * bars.count()
    assert union_batches([bars, bars]).count() == 2 * bars.count()
    quotes = spark.createDataFrame(
        [(1, "AAA", "A", "Tech", "2024-01-22", 1.5, 10)],
        "seq long, ticker string, company_name string, sector string, date string, "
        "close double, volume long",
    )
    dims, facts = split_star(quotes)
    assert dims.columns == ["seq", "ticker", "company_name", "sector"]
    row = facts.first()
    assert (row["price_date"], row["close_price"]) == (dt.date(2024, 1, 22), 1.5)


def test_replayed_merges_change_nothing(spark):
    folder = data_root() / "odd"
    if not folder.exists():
        folder = data_root().parent / "odd"
    bars = read_table(spark, str(folder), "price_bars")
    instruments = read_table(spark, str(folder), "instruments")
    from barlake.operators import enrich

    quotes = cleaning.clean_quotes_lenient(
        enrich.project_quotes(enrich.enriched_bars(bars, instruments)))
    dim = read_table(spark, str(folder), "stock_dim")
    once = merges.insert_new_dimensions(quotes, dim)
    twice = merges.insert_new_dimensions(quotes, once)
    assert normalise(twice.collect()) == normalise(once.collect())

    events = read_table(spark, str(folder), "user_events")
    users = read_table(spark, str(folder), "user_dim")
    upserted = spending.upsert_user_dim(users, events)
    again = spending.upsert_user_dim(upserted, events)
    assert normalise(again.collect()) == normalise(upserted.collect())
