"""What a backfill and a gold build report, from a small folder of tables."""

from __future__ import annotations

import datetime as dt

from barlake import schemas
from barlake.queries import jobs
from tests.helpers import bar, bars_df, instruments_df, silver_df, watchlists_df


def day(n):
    return dt.date(2024, 1, n)


def save(folder, **tables):
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_run_history_tells_which_runs_loaded_nothing(spark, tmp_path):
    trading_days = [2, 3, 4, 5, 8, 9]
    # The listed ticker has no usable price on the last day; another one is not listed.
    bars = [bar(i, "A", day(n), None if n == 9 else 1.5, 10.0) for i, n in enumerate(trading_days)]
    bars += [bar(10 + i, "B", day(n), 2.5, 10.0) for i, n in enumerate(trading_days)]
    folder = save(
        tmp_path,
        price_bars=bars_df(spark, bars),
        instruments=instruments_df(spark, [("A", "Alpha", "Tech")]),
        watchlists=watchlists_df(spark, [("l", "A"), ("m", "B")]),
        stock_dim=spark.createDataFrame([("Z", "Zeta", "Tech")], schemas.STOCK_DIM),
        price_facts=spark.createDataFrame([(10, "Z", day(2), 1.0, 1)], schemas.PRICE_FACTS),
    )
    found = sorted(tuple(r) for r in jobs.run_history(spark, folder).collect())
    # Each run looks at the last five trading days; the first five facts get the ids after 10.
    assert found == [
        (day(3), "l", 2, 12), (day(4), "l", 3, 13), (day(5), "l", 4, 14), (day(8), "l", 5, 15), (day(9), "l", 4, 15),
    ]


def test_preview_of_gold_starts_with_the_first_tickers(spark, tmp_path):
    tickers = [None, *(f"T{i:02d}" for i in range(25))]
    rows = [(day(run), t, "n", "s", "2024-01-02", close, 10) for t in tickers for run, close in ((2, 1.0), (3, 2.0))]
    folder = save(tmp_path, silver_quotes=silver_df(spark, rows[::-1]))
    assert [tuple(r) for r in jobs.preview_gold(spark, folder).collect()] == [(t, 1.5, 10.0) for t in tickers[:20]]
