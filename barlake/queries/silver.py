"""Jobs over the silver zone (``silver_quotes``) and the stored price facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import analytics
from barlake.queries.params import last_two_run_dates, middle_run_date, run_date_span
from barlake.sources.tables import read_table
from barlake.sources.zone import scan_zone as scan_zone_rows


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "silver_quotes")


def latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per (ticker, date) from the latest snapshot holding it."""
    return analytics.latest_bars(_silver(spark, root))


def gold_dedup_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker means with every bar counted once."""
    return analytics.gold_dedup_averages(_silver(spark, root))


def moving_average_close(spark: SparkSession, root: str) -> DataFrame:
    """Five-bar moving average of the close per ticker and date."""
    return analytics.moving_average_close(_silver(spark, root), 5)


def total_volume(spark: SparkSession, root: str) -> DataFrame:
    """Total shares per ticker over deduplicated bars."""
    return analytics.total_volume(_silver(spark, root))


def price_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose close differs between snapshots."""
    return analytics.price_corrections(_silver(spark, root))


def missing_runs(spark: SparkSession, root: str) -> DataFrame:
    """Weekdays inside the zone's span without a snapshot."""
    return analytics.missing_runs(_silver(spark, root))


def scan_zone(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of the two weeks either side of the middle of the zone's span."""
    silver = _silver(spark, root)
    lo, hi = run_date_span(silver)
    mid = lo + (hi - lo) / 2
    return scan_zone_rows(silver, mid - dt.timedelta(days=14), mid + dt.timedelta(days=14))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per snapshot."""
    return analytics.row_counts(_silver(spark, root))


def preview(spark: SparkSession, root: str) -> DataFrame:
    """First five rows of the latest snapshot in a repeatable order."""
    silver = _silver(spark, root)
    return analytics.preview(silver, run_date_span(silver)[1])


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Changes between the two latest snapshots."""
    silver = _silver(spark, root)
    first, second = last_two_run_dates(silver)
    return analytics.snapshot_diff(silver, first, second)


def gold_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The gold of the run halfway through the zone."""
    silver = _silver(spark, root)
    return analytics.gold_as_of(silver, middle_run_date(silver))


def star_ticker_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per-ticker means over the stored price facts."""
    return analytics.star_ticker_averages(read_table(spark, root, "price_facts"))
