"""Gold and warehouse refresh, and the scheduled end-to-end daily run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.operators.analytics import ticker_averages
from barlake.plans.ingest import ingest_quotes
from barlake.plans.lake import Lake
from barlake.sinks.gold import refresh_gold
from barlake.sinks.versioned import read_current, write_version
from barlake.sinks.warehouse import refresh_warehouse


def build_gold(spark: SparkSession, silver: DataFrame, gold_path: str) -> DataFrame:
    """Recompute gold from every snapshot and publish it as the next complete version."""
    write_version(ticker_averages(silver), gold_path)
    return read_current(spark, gold_path, schemas.GOLD)


def daily_refresh(
    spark: SparkSession,
    bars: DataFrame,
    instruments: DataFrame,
    watchlists: DataFrame,
    lake: Lake,
    run_date: dt.date,
    list_name: str,
    warehouse_table: str,
    warehouse_location: str | None = None,
    publish_root: str | None = None,
) -> DataFrame:
    """Ingest ``run_date``, add its snapshot to gold, reload the warehouse.

    Each stage runs only after the previous one succeeded; an exception stops
    the run.  Returns the warehouse table read back.
    """
    ingest_quotes(spark, bars, instruments, watchlists, lake, run_date, list_name, publish_root)
    gold = refresh_gold(spark, lake.silver_path, lake.gold_path)
    return refresh_warehouse(spark, gold, warehouse_table, warehouse_location)
