"""Bar history: watchlist scans, the provider's trailing window, late and corrected bars.

Trading days are the distinct bar dates present in the bar table.  The set of
trading days is bounded by the calendar span of the data (about 250 per year),
not by the number of bars or tickers, so it is the one table here that may be
broadcast or ordered in a single partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.cleaning import clean_quotes_strict


def day_start(day: dt.date) -> Column:
    """Midnight of ``day`` as a TIMESTAMP_NTZ literal (no zone), foldable for pushdown."""
    return F.lit(day).cast("timestamp_ntz")


def listed_tickers(watchlists: DataFrame, list_name: str) -> DataFrame:
    """Distinct tickers listed under ``list_name`` (exact text; repeats count once)."""
    return (
        watchlists.where(F.col("list_name") == F.lit(list_name))
        .select("ticker")
        .where(F.col("ticker").isNotNull())
        .distinct()
    )


def keep_tickers(rows: DataFrame, tickers: DataFrame) -> DataFrame:
    """Rows whose ticker is among the distinct ``tickers``, whatever their number."""
    return rows.join(tickers, on="ticker", how="left_semi")


def restrict_to_list(bars: DataFrame, watchlists: DataFrame, list_name: str) -> DataFrame:
    """Bars whose ticker is listed under ``list_name``; each bar at most once."""
    return keep_tickers(bars, listed_tickers(watchlists, list_name))


def scan_watchlist_bars(bars: DataFrame, watchlists: DataFrame, list_name: str) -> DataFrame:
    """Every bar (repeats kept) of every ticker the named watchlist tracks."""
    return restrict_to_list(bars, watchlists, list_name).select(*bars.columns)


def watchlist_gaps(watchlists: DataFrame, bars: DataFrame) -> DataFrame:
    """Distinct (list_name, ticker) entries naming a ticker with no bar at all."""
    have = bars.select("ticker").where(F.col("ticker").isNotNull()).distinct()
    return (
        watchlists.select("list_name", "ticker")
        .distinct()
        .join(have, on="ticker", how="left_anti")
        .select("list_name", "ticker")
    )


def trading_days(bars: DataFrame) -> DataFrame:
    """Distinct bar dates, column ``day`` (bounded by the calendar span)."""
    return bars.select(F.to_date("bar_ts").alias("day")).distinct()


def window_first_day(bars: DataFrame, run_date: dt.date, n: int) -> dt.date | None:
    """First of the ``n`` latest trading days on or before ``run_date``.

    Looks back a few weeks first and widens only when fewer than ``n`` trading
    days were found and older bars exist, so the scan is normally limited to a
    short bar_ts range that the Parquet reader can prune.
    """
    if n <= 0:
        return None
    end = day_start(run_date + dt.timedelta(days=1))
    lookback = max(2 * n + 7, 14)
    while True:
        lo = run_date - dt.timedelta(days=lookback)
        recent = bars.where((F.col("bar_ts") >= day_start(lo)) & (F.col("bar_ts") < end))
        days = [
            r["day"]
            for r in trading_days(recent).orderBy(F.col("day").desc()).limit(n).collect()
        ]
        if len(days) >= n:
            return min(days)
        older = bars.where(F.col("bar_ts") < day_start(lo)).limit(1).count()
        if older == 0:
            return min(days) if days else None
        lookback *= 4


def latest_version(rows: DataFrame, keys: list[str], order: str = "seq") -> DataFrame:
    """One row per key: the row with the largest ``order`` value, all columns kept.

    ``max_by`` aggregates map-side, so repeated deliveries of a hot key are
    combined before the shuffle.  Rows equal in ``order`` are copies, so the
    choice among them does not matter.
    """
    cols = rows.columns
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_row"))
        .select([F.col(f"_row.{c}").alias(c) for c in cols])
    )


def trailing_bars(
    bars: DataFrame,
    run_date: dt.date,
    n: int = 5,
    tickers: DataFrame | None = None,
    window_first: dt.date | None = None,
) -> DataFrame:
    """The provider's ``n``-day history as known on ``run_date``.

    Rows with a ticker, a bar on one of the ``n`` latest trading days on or
    before ``run_date`` and fetched before the end of ``run_date``; for each
    (ticker, bar_ts) the latest delivery (largest seq), whatever its values.
    ``tickers`` optionally restricts the rows (not the trading days);
    ``window_first`` is the window's first trading day when already known.
    """
    first = window_first if window_first is not None else window_first_day(bars, run_date, n)
    if first is None:
        return bars.where(F.lit(False))
    end = day_start(run_date + dt.timedelta(days=1))
    rows = bars.where(
        F.col("ticker").isNotNull()
        & (F.col("bar_ts") >= day_start(first))
        & (F.col("bar_ts") < end)
        & (F.col("fetched_at") < end)
    )
    if tickers is not None:
        rows = keep_tickers(rows, tickers)
    return latest_version(rows, ["ticker", "bar_ts"]).select(*bars.columns)


def trading_calendar(bars: DataFrame, lookahead: int = 4) -> DataFrame:
    """Each trading day with the trading day ``lookahead`` days after it (NULL near the end)."""
    days = trading_days(bars)
    # A single ordered partition: the table has one row per calendar trading day.
    return days.withColumn("window_end", F.lead("day", lookahead).over(Window.orderBy("day")))


def late_bars(bars: DataFrame, lookback: int = 5) -> DataFrame:
    """Bars whose first valid delivery came after the last run that could load them.

    A bar stays in the ``lookback``-bar history until the (lookback - 1)-th trading
    day after its date.  Over cleaned bars with a ticker, the earliest fetch of
    each (ticker, bar_ts) is compared with that window end; bars whose window
    end lies beyond the data are left out.
    """
    first_fetch = (
        clean_quotes_strict(bars)
        .where(F.col("ticker").isNotNull())
        .groupBy("ticker", "bar_ts")
        .agg(F.min("fetched_at").alias("first_fetched_at"))
        .withColumn("day", F.to_date("bar_ts"))
    )
    calendar = F.broadcast(trading_calendar(bars, lookback - 1))
    fetched_day = F.to_date("first_fetched_at")
    return (
        first_fetch.join(calendar, on="day", how="inner")
        .where(F.col("window_end").isNotNull() & (fetched_day > F.col("window_end")))
        .select(
            "ticker",
            "bar_ts",
            "first_fetched_at",
            F.datediff(fetched_day, F.col("day")).cast("int").alias("days_late"),
        )
    )


def bar_corrections(bars: DataFrame) -> DataFrame:
    """Bars re-delivered with a different cleaned close: the kept first and the latest.

    kept_close is the close of the smallest seq (what the fact merge keeps),
    latest_close that of the largest; n_versions counts distinct deliveries.
    """
    return (
        clean_quotes_strict(bars)
        .where(F.col("ticker").isNotNull())
        .groupBy("ticker", "bar_ts")
        .agg(
            F.min("close").alias("_lo"),
            F.max("close").alias("_hi"),
            F.min_by("close", "seq").alias("kept_close"),
            F.max_by("close", "seq").alias("latest_close"),
            F.count_distinct("seq").alias("n_versions"),
        )
        .where(F.col("_lo") != F.col("_hi"))
        .select("ticker", "bar_ts", "kept_close", "latest_close", "n_versions")
    )
