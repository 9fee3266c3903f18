"""Default parameters derived from the tables themselves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def default_list(watchlists: DataFrame) -> str:
    """The first watchlist name in text order."""
    return watchlists.agg(F.min("list_name").alias("l")).first()["l"]


def last_trading_day(bars: DataFrame) -> dt.date:
    """The latest bar date."""
    return bars.agg(F.max(F.to_date("bar_ts")).alias("d")).first()["d"]


def run_date_span(silver: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last run date of the zone."""
    row = silver.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi")).first()
    return row["lo"], row["hi"]


def middle_run_date(silver: DataFrame) -> dt.date:
    """The run date halfway (by position) through the zone's run dates."""
    dates = [r["run_date"] for r in silver.select("run_date").distinct().orderBy("run_date").collect()]
    return dates[len(dates) // 2]


def last_two_run_dates(silver: DataFrame) -> tuple[dt.date, dt.date]:
    """The two latest run dates, older first."""
    rows = silver.select("run_date").distinct().orderBy(F.col("run_date").desc()).limit(2).collect()
    dates = sorted(r["run_date"] for r in rows)
    return (dates[0], dates[-1])
