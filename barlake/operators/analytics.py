"""Aggregates over the silver zone and the price star.

Gold is the per-ticker mean close (2 places) and mean volume (whole number) over
*every* silver row: a bar present in five overlapping snapshots counts five
times.  The ``latest_bars`` view instead collapses the snapshots to one bar per
(ticker, date) for the deduplicated reports.  All means are exact: prices are
summed as whole cents in DECIMAL(38, 0) and rounded half away from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import half_away_mean, mean_cents_to_price, price_cents

SNAPSHOT_COLUMNS = ["ticker", "company_name", "sector", "date", "close", "volume"]


def _rounded_means(price: str, volume: str) -> list[Column]:
    """Partial-aggregatable pieces of the exact means."""
    return [
        F.sum(price_cents(F.col(price))).alias("_cents"),
        F.sum(F.col(volume).cast("decimal(38,0)")).alias("_shares"),
        F.count(F.lit(1)).alias("_n"),
    ]


def _finish_means(agg: DataFrame) -> DataFrame:
    return agg.withColumns(
        {
            "avg_close": mean_cents_to_price(half_away_mean(F.col("_cents"), F.col("_n"))),
            "avg_volume": half_away_mean(F.col("_shares"), F.col("_n")).cast("double"),
        }
    )


def ticker_sums(silver: DataFrame, *more: str) -> DataFrame:
    """Exact sums behind gold per ticker (and ``more`` columns): ``cents``, ``shares`` and rows ``n``."""
    sums = silver.groupBy(*more, "ticker").agg(*_rounded_means("close", "volume"))
    return sums.select(*more, "ticker", F.col("_cents").alias("cents"), F.col("_shares").alias("shares"), F.col("_n").alias("n"))


def averages_of_sums(sums: DataFrame) -> DataFrame:
    """``sums`` (one row per ticker) with the means that gold shows."""
    named = sums.withColumns({"_cents": F.col("cents"), "_shares": F.col("shares"), "_n": F.col("n")})
    return _finish_means(named).drop("_cents", "_shares", "_n")


def ticker_averages(silver: DataFrame) -> DataFrame:
    """Gold: ticker, avg_close, avg_volume over every row, duplicates included.

    A NULL ticker forms its own group.  One partial aggregate before the shuffle
    and one final aggregate after it.
    """
    return averages_of_sums(ticker_sums(silver)).select("ticker", "avg_close", "avg_volume")


def gold_as_of(silver: DataFrame, run_date: dt.date) -> DataFrame:
    """The gold a run on ``run_date`` produced: snapshots up to that date only."""
    return ticker_averages(silver.where(F.col("run_date") <= F.lit(run_date)))


def latest_bars(silver: DataFrame) -> DataFrame:
    """One bar per (ticker, date), from the latest run holding it.

    Within that run, several different rows for the pair resolve to the smallest
    close, then volume, company_name and sector (NULLs first).  Rows with a NULL
    ticker are left out.  A single ``min`` over a struct whose first field is
    the negated run date does this in one partial-aggregating pass.
    """
    pick = F.struct(
        (-F.unix_date(F.col("run_date"))).alias("neg_run"),
        F.col("close"),
        F.col("volume"),
        F.col("company_name"),
        F.col("sector"),
        F.col("run_date"),
    )
    return (
        silver.where(F.col("ticker").isNotNull())
        .groupBy("ticker", "date")
        .agg(F.min(pick).alias("_p"))
        .select(
            "ticker",
            "date",
            F.col("_p.company_name").alias("company_name"),
            F.col("_p.sector").alias("sector"),
            F.col("_p.close").alias("close"),
            F.col("_p.volume").alias("volume"),
            F.col("_p.run_date").alias("run_date"),
        )
    )


def gold_dedup_averages(silver: DataFrame) -> DataFrame:
    """Per-ticker exact means with each bar counted once, plus n_bars."""
    agg = latest_bars(silver).groupBy("ticker").agg(*_rounded_means("close", "volume"))
    return _finish_means(agg).select(
        "ticker", "avg_close", "avg_volume", F.col("_n").alias("n_bars")
    )


def moving_average_close(silver: DataFrame, n: int = 5) -> DataFrame:
    """Mean close over each bar and up to n - 1 bars just before it, per ticker.

    The window partitions by ticker over deduplicated bars, so a partition holds
    at most one row per trading day of the data's calendar span.
    """
    bars = latest_bars(silver)
    frame = Window.partitionBy("ticker").orderBy("date").rowsBetween(-(n - 1), 0)
    cents = F.sum(price_cents(F.col("close"))).over(frame)
    count = F.count(F.lit(1)).over(frame)
    return bars.select(
        "ticker",
        "date",
        "close",
        mean_cents_to_price(half_away_mean(cents, count)).alias("ma_close"),
        count.cast("int").alias("n_bars"),
    )


def total_volume(silver: DataFrame) -> DataFrame:
    """Total shares per ticker over deduplicated bars, with the dates covered."""
    return (
        latest_bars(silver)
        .groupBy("ticker")
        .agg(
            F.sum("volume").cast("bigint").alias("total_volume"),
            F.count(F.lit(1)).alias("n_bars"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def price_corrections(silver: DataFrame) -> DataFrame:
    """(ticker, date) pairs whose snapshots disagree on the close."""
    return (
        silver.where(F.col("ticker").isNotNull())
        .groupBy("ticker", "date")
        .agg(
            F.count_distinct("run_date").alias("n_runs"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
        )
        .where(F.col("min_close") != F.col("max_close"))
        .select("ticker", "date", "n_runs", "min_close", "max_close", "first_run", "last_run")
    )


def _snapshot_pairs(silver: DataFrame, run_date: dt.date, prefix: str) -> DataFrame:
    pick = F.min(F.struct("close", "volume"))
    return (
        silver.where((F.col("run_date") == F.lit(run_date)) & F.col("ticker").isNotNull())
        .groupBy("ticker", "date")
        .agg(pick.alias("_v"))
        .select(
            "ticker",
            "date",
            F.col("_v.close").alias(f"{prefix}_close"),
            F.col("_v.volume").alias(f"{prefix}_volume"),
            F.lit(True).alias(f"_{prefix}"),
        )
    )


def snapshot_diff(silver: DataFrame, first: dt.date, second: dt.date) -> DataFrame:
    """Bars added, dropped or changed between the snapshots of two run dates."""
    old = _snapshot_pairs(silver, first, "old")
    new = _snapshot_pairs(silver, second, "new")
    both = old.join(new, on=["ticker", "date"], how="full_outer")
    in_old = F.col("_old").isNotNull()
    in_new = F.col("_new").isNotNull()
    same = F.col("old_close").eqNullSafe(F.col("new_close")) & F.col("old_volume").eqNullSafe(
        F.col("new_volume")
    )
    change = (
        F.when(in_old & ~in_new, F.lit("dropped"))
        .when(~in_old & in_new, F.lit("added"))
        .when(~same, F.lit("changed"))
    )
    return (
        both.withColumn("change", change)
        .where(F.col("change").isNotNull())
        .select(
            "ticker", "date", "change", "old_close", "new_close", "old_volume", "new_volume"
        )
    )


def run_dates(silver: DataFrame) -> DataFrame:
    """Distinct run dates present in the zone."""
    return silver.select("run_date").distinct()


def missing_runs(silver: DataFrame) -> DataFrame:
    """Monday-to-Friday dates between the first and last run with no snapshot rows."""
    present = run_dates(silver)
    span = present.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("run_date")).where(
        F.dayofweek("run_date").between(2, 6)
    )
    return calendar.join(present, on="run_date", how="left_anti")


def row_counts(silver: DataFrame) -> DataFrame:
    """Rows per run date present, doubled and NULL-ticker rows included."""
    return silver.groupBy("run_date").agg(F.count(F.lit(1)).alias("n_rows"))


def preview(silver: DataFrame, run_date: dt.date, n: int = 5) -> DataFrame:
    """The first ``n`` rows of one snapshot in a repeatable order (top-k, no global sort)."""
    order = [F.col(c).asc_nulls_first() for c in ["ticker", "date", "close", "volume",
                                                   "company_name", "sector"]]
    return (
        silver.where(F.col("run_date") == F.lit(run_date))
        .select(*SNAPSHOT_COLUMNS)
        .orderBy(*order)
        .limit(n)
    )


def star_ticker_averages(facts: DataFrame) -> DataFrame:
    """Per-ticker exact means over the deduplicated price facts, plus n_facts."""
    agg = facts.groupBy("ticker").agg(*_rounded_means("close_price", "volume"))
    return _finish_means(agg).select(
        "ticker", "avg_close", "avg_volume", F.col("_n").alias("n_facts")
    )
