"""Loading delivery folders, and what loads and compaction leave of the users."""

from __future__ import annotations

import datetime as dt

from barlake import schemas
from barlake.plans.deliveries import load_deliveries
from barlake.plans.lake import Lake
from barlake.session import scratch_path
from barlake.sinks.star import UserStar
from barlake.sinks.versioned import read_current
from tests.helpers import bar, bars_df, events_df, instruments_df

DAY = dt.date(2024, 1, 22)


def test_first_valid_delivery_wins_over_all_folders(spark):
    folders = {
        "late": [bar(5, "AAA", DAY, 11.0, 1.0), bar(6, "BBB", DAY, 4.0, 2.0), bar(6, "BBB", DAY, 4.0, 2.0)],
        "early": [bar(1, "AAA", DAY, 10.0, 1.0), bar(2, "BBB", DAY, None, 2.0), bar(3, None, DAY, 1.0, 1.0)],
        "known": [bar(4, "CCC", DAY, 9.0, 1.0)],
    }
    root = scratch_path(spark, "folders")
    for name, rows in folders.items():
        bars_df(spark, rows).write.parquet(f"{root}/{name}")
    lake = Lake(scratch_path(spark, "lake"))
    lake.star.ensure(
        spark,
        spark.createDataFrame([("CCC", "C Co", "Energy")], schemas.STOCK_DIM),
        spark.createDataFrame([(7, "CCC", DAY, 8.0, 1)], schemas.PRICE_FACTS),
    )
    instruments = instruments_df(spark, [("AAA", "A Co", "Tech")])

    def load():
        report = load_deliveries(spark, [f"{root}/{n}" for n in folders], instruments, lake).collect()
        return {r["delivery"].rsplit("/", 1)[1]: tuple(r)[1:] for r in report}

    assert load() == {"late": (3, 3, 1), "early": (3, 2, 1), "known": (1, 1, 0)}
    facts = [(7, "CCC", DAY, 8.0, 1), (8, "AAA", DAY, 10.0, 1), (9, "BBB", DAY, 4.0, 2)]
    assert sorted(tuple(r) for r in lake.star.facts(spark).collect()) == facts
    assert sorted(tuple(r) for r in lake.star.dim(spark).collect()) == [
        ("AAA", "A Co", "Tech"), ("BBB", "Unknown", "Unknown"), ("CCC", "C Co", "Energy")]
    rejects = read_current(spark, lake.delivery_rejects_path, schemas.REJECTED_BARS).collect()
    assert [r["seq"] for r in rejects] == [2]
    # Loading the same folders again adds nothing.
    assert load() == {"late": (3, 3, 0), "early": (3, 2, 0), "known": (1, 1, 0)}
    assert sorted(tuple(r) for r in lake.star.facts(spark).collect()) == facts


def test_user_changes_merge_on_read_and_survive_compaction(spark):
    # Addresses and amounts are made up for the test.
    t0, t1, t2 = dt.datetime(2023, 5, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    star = UserStar(scratch_path(spark, "users"))
    star.ensure(spark, spark.createDataFrame([(1, "old@example.com", t0), (9, None, t0)], schemas.USER_DIM))
    first = events_df(spark, [(1, 1, 1, "new@example.com", "1", t1), (2, 1, 2, "b@example.com", "1", t1)])
    second = events_df(spark, [(3, 2, 2, "c@example.com", "1", t2), (4, 2, 2, None, "1", t2), (5, 2, 3, "d@example.com", "1", t2)])

    def users():
        return sorted(tuple(r) for r in star.dim(spark).collect())

    expected = [(1, "new@example.com", t0), (2, None, t1), (3, "d@example.com", t2), (9, None, t0)]
    star.upsert_users(first)
    star.upsert_users(second)
    assert users() == expected
    star.upsert_users(second)  # a replay
    assert users() == expected
    star.compact_users(spark)
    assert users() == expected
    star.upsert_users(events_df(spark, [(6, 3, 9, "z@example.com", "1", t2)]))
    assert users() == [*expected[:3], (9, "z@example.com", t0)]
