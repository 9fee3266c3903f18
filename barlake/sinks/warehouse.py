"""The warehouse copy of gold: a catalog table refreshed from a staged gold.

The refresh checks the ticker lengths before touching the table, stages gold in
scratch space, and only then replaces the table's rows from the staged copy, so
bad input never empties a good table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.session import scratch_path, stage

log = logging.getLogger(__name__)

WAREHOUSE_COLUMNS = ["ticker", "avg_close", "avg_volume"]
MAX_TICKER_LENGTH = 10


class TickerTooLong(ValueError):
    """A gold ticker does not fit the warehouse's VARCHAR(10)."""


def ensure_warehouse_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the warehouse table if missing; an existing table is left alone."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} "
        f"(ticker VARCHAR({MAX_TICKER_LENGTH}), avg_close DOUBLE, avg_volume DOUBLE) "
        f"USING parquet{where}"
    )


def too_long_tickers(gold: DataFrame) -> DataFrame:
    """Gold tickers longer than the warehouse allows."""
    return gold.where(F.length("ticker") > MAX_TICKER_LENGTH).select("ticker")


def refresh_warehouse(
    spark: SparkSession, gold: DataFrame, table: str, location: str | None = None
) -> DataFrame:
    """Replace the table's rows with ``gold`` and return the table read back.

    Raises ``TickerTooLong`` before any change, naming a ticker and the list of all.
    """
    ensure_warehouse_table(spark, table, location)
    staged = stage(gold.select(*WAREHOUSE_COLUMNS), "warehouse-stage")
    bad = too_long_tickers(staged)
    found = bad.agg(F.count("ticker").alias("n"), F.min("ticker").alias("first")).first()
    if found["n"]:
        path = scratch_path(spark, "long-tickers")
        bad.write.parquet(path)
        raise TickerTooLong(
            f"{found['n']} gold tickers are longer than {MAX_TICKER_LENGTH} characters, "
            f"such as {found['first']!r}; all are listed in {path}"
        )
    staged.write.insertInto(table, overwrite=True)
    log.info("warehouse table %s refreshed: %d rows", table, warehouse_row_count(spark, table))
    return read_warehouse(spark, table)


def read_warehouse(spark: SparkSession, table: str) -> DataFrame:
    """The warehouse table, unordered, with a STRING ticker."""
    return spark.table(table).select(
        F.col("ticker").cast("string").alias("ticker"), "avg_close", "avg_volume"
    )


def warehouse_row_count(spark: SparkSession, table: str) -> int:
    return spark.table(table).count()
