"""Streams over hand-made landing files end in the same state as the batch jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from barlake import schemas
from barlake.operators import cleaning, merges
from barlake.plans.lake import Lake
from barlake.session import scratch_path
from barlake.streaming import gold, quotes
from barlake.streaming.common import run_to_end
from barlake.operators.analytics import ticker_averages
from tests.helpers import bar, bars_df, instruments_df, silver_df

DAY = dt.date(2024, 1, 22)


def _bars(spark):
    rows = [
        bar(1, "AAA", DAY, 10.0, 1.0),
        bar(2, "AAA", DAY, 11.0, 1.0),          # correction: must not win
        bar(3, "BBB", DAY, None, 1.0),          # rejected
        bar(4, "BBB", DAY, 5.0, 2.0),           # later valid delivery wins
        bar(5, "AAA", DAY + dt.timedelta(days=1), 12.0, 3.0),
        bar(6, None, DAY, 7.0, 1.0),
    ]
    return rows


def _land(spark, rows, landing):
    bars_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def test_clean_stream_restarts_without_loss_or_repeats(spark):
    rows = _bars(spark)
    landing, out, ckpt = (scratch_path(spark, p) for p in ("landing", "out", "ckpt"))
    _land(spark, rows[:2], landing)
    _land(spark, rows[2:4] + [rows[3]], landing)  # a repeated row
    run_to_end(quotes.start_clean_quotes(spark, landing, out, ckpt))
    _land(spark, rows[4:], landing)
    run_to_end(quotes.start_clean_quotes(spark, landing, out, ckpt))
    run_to_end(quotes.start_clean_quotes(spark, landing, out, ckpt))
    expected = cleaning.clean_quotes_strict(bars_df(spark, rows + [rows[3]])).collect()
    assert sorted(quotes.read_clean_quotes(spark, out).collect()) == sorted(expected)
    assert sorted(r["seq"] for r in quotes.read_stream_rejects(spark, out).collect()) == [3]


def test_fact_stream_matches_batch_merge_and_replay_is_idempotent(spark):
    rows = _bars(spark)
    lake = Lake(scratch_path(spark, "lake"))
    lake.star.ensure(spark)
    instruments = instruments_df(spark, [("AAA", "A Co", "Tech")])
    landing, ckpt = scratch_path(spark, "landing"), scratch_path(spark, "ckpt")
    for chunk in (rows[:2], rows[2:4], rows[4:]):
        _land(spark, chunk, landing)
    run_to_end(quotes.start_insert_new_facts(spark, landing, instruments, lake, ckpt))
    streamed = sorted(lake.star.facts(spark).collect())
    # Replaying a micro-batch after a failure adds nothing.
    quotes.merge_bars_into_star(spark, lake, bars_df(spark, rows[:2]), instruments)
    assert sorted(lake.star.facts(spark).collect()) == streamed
    batch = merges.insert_new_facts(
        merges.bars_as_fact_input(cleaning.clean_quotes_strict(bars_df(spark, rows))),
        spark.createDataFrame([], lake.star.facts(spark).schema),
    )
    assert streamed == sorted(batch.collect())
    assert [(r["ticker"], r["close_price"]) for r in streamed] == [
        ("AAA", 10.0), ("BBB", 5.0), ("AAA", 12.0)]
    dims = {r["ticker"]: r["sector"] for r in lake.star.dim(spark).collect()}
    assert dims == {"AAA": "Tech", "BBB": "Unknown"}


def test_merge_compares_stored_facts_of_arriving_tickers_only(spark, monkeypatch):
    lake = Lake(scratch_path(spark, "lake"))
    stored = [(1, "AAA", DAY, 1.0, 1), (2, "CCC", DAY, 2.0, 1), (3, "AAA", DAY + dt.timedelta(days=1), 3.0, 1)]
    lake.star.ensure(spark, None, spark.createDataFrame(stored, schemas.PRICE_FACTS))
    compared, number = [], merges.numbered_new_facts
    monkeypatch.setattr(merges, "numbered_new_facts", lambda bars, facts, **given: (
        compared.extend(r["ticker"] for r in facts.collect()) or number(bars, facts, **given)))
    bars = [bar(1, "AAA", DAY, 9.0, 1.0), bar(2, "BBB", DAY, 5.0, 1.0), bar(2, "BBB", DAY, 5.0, 1.0), bar(3, None, DAY, 7.0, 1.0)]
    quotes.merge_bars_into_star(spark, lake, bars_df(spark, bars), instruments_df(spark, []))
    assert set(compared) == {"AAA"}
    assert sorted(tuple(r) for r in lake.star.facts(spark).collect()) == [*stored, (4, "BBB", DAY, 5.0, 1)]
    assert sorted(r["ticker"] for r in lake.star.dim(spark).collect()) == ["AAA", "BBB"]
    # Nothing is left to merge where every bar is rejected.
    assert quotes.merge_bars_into_star(spark, lake, bars_df(spark, bars[3:]), instruments_df(spark, [])) is None


def test_fact_stream_refuses_older_deliveries(spark):
    rows = _bars(spark)
    lake = Lake(scratch_path(spark, "lake"))
    lake.star.ensure(spark)
    landing, ckpt = scratch_path(spark, "landing"), scratch_path(spark, "ckpt")
    for chunk in (rows[3:], rows[:2]):
        _land(spark, chunk, landing)
    with pytest.raises(StreamingQueryException, match="starts at seq 1, but 6 was already loaded"):
        run_to_end(quotes.start_insert_new_facts(spark, landing, instruments_df(spark, []), lake, ckpt))
    assert {r["close_price"] for r in lake.star.facts(spark).collect()} == {5.0, 12.0}


def test_gold_stream_equals_batch_gold(spark):
    rows = [(dt.date(2024, 1, d), t, None, None, f"2024-01-0{d}", c, v)
            for d in (2, 3, 4) for t, c, v in (("X", 1.0 + d / 4, d), ("Y", 2.5, -d))]
    landing, ckpt, out = (scratch_path(spark, p) for p in ("landing", "ckpt", "gold"))
    for d in (2, 3, 4):
        silver_df(spark, [r for r in rows if r[0].day == d]).coalesce(1).write.mode(
            "append").parquet(landing)
        run_to_end(gold.start_ticker_averages(spark, landing, out, ckpt))
    expected = ticker_averages(silver_df(spark, rows)).collect()
    assert sorted(gold.read_stream_gold(spark, out).collect()) == sorted(expected)


def test_user_streams_match_batch_load(spark):
    from barlake import schemas
    from barlake.operators import spending
    from barlake.plans.spending import load_user_spending
    from barlake.sinks.star import UserStar
    from barlake.streaming import users
    from tests.helpers import events_df

    # Addresses and amounts are made up for the test.
    t1, t2, t3 = (dt.datetime(2024, 1, d, 9) for d in (1, 2, 3))
    batches = [
        [(1, 1, 1, "a@example.com", "1.00", t1), (2, 1, 2, "b@example.com", None, t1)],
        [(3, 2, 1, "A@EXAMPLE.COM", "2.00", t2), (4, 2, None, "x", "1.00", t2)],  # fails
        [(5, 3, 1, "a@example.com", "1.00", t3), (6, 3, 2, "b@example.com", None, t3),
         (6, 3, 2, "b@example.com", None, t3)],  # a replay of batch 1, with a copied row
    ]
    seeded = spark.createDataFrame([(2, "old@example.com", dt.datetime(2023, 5, 1))],
                                   schemas.USER_DIM)
    star = UserStar(scratch_path(spark, "users"))
    star.ensure(spark, seeded)
    upsert_star = UserStar(scratch_path(spark, "users"))
    upsert_star.ensure(spark, seeded)
    landing = scratch_path(spark, "landing")
    ckpt_load, ckpt_upsert = scratch_path(spark, "ckpt"), scratch_path(spark, "ckpt")
    for i, rows in enumerate(batches):
        events_df(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        if i != 1:  # the second batch is picked up together with the third, after a restart
            run_to_end(users.start_load_user_spending(spark, landing, star, ckpt_load))
            run_to_end(users.start_user_upsert(spark, landing, upsert_star, ckpt_upsert))

    every = events_df(spark, [r for rows in batches for r in rows])
    batch_star = UserStar(scratch_path(spark, "users"))
    batch_star.ensure(spark, seeded)
    expected_facts = sorted(load_user_spending(spark, every, batch_star).collect())
    assert sorted(star.facts(spark).collect()) == expected_facts
    assert [r["fact_id"] for r in expected_facts] == [1, 2, 3, 4]
    expected_dim = sorted(spending.upsert_user_dim(seeded, every).collect())
    assert sorted(star.dim(spark).collect()) == expected_dim
    assert sorted(upsert_star.dim(spark).collect()) == expected_dim
    assert {r["user_id"]: r["updated_at"] for r in expected_dim} == {
        1: t1, 2: dt.datetime(2023, 5, 1)}
