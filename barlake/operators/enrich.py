"""Attaching instrument metadata and shaping bars into quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions import bar_date_text

UNKNOWN = "Unknown"


def enrich_instruments(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every bar with company_name and sector of the instrument of exactly its ticker.

    A left join, so no bar is lost.  Without a metadata row (or with a NULL
    ticker) both fields are 'Unknown'; a NULL stored in the metadata stays NULL.
    The metadata side is one row per ticker and much smaller than the bars, so
    Spark broadcasts it when its measured size allows and sort-merges otherwise.
    """
    meta = instruments.select(
        "ticker",
        "company_name",
        "sector",
        F.lit(True).alias("_has_meta"),
    )
    joined = bars.join(meta, on="ticker", how="left")
    has_meta = F.col("_has_meta").isNotNull()
    return joined.withColumns(
        {
            "company_name": F.when(has_meta, F.col("company_name")).otherwise(F.lit(UNKNOWN)),
            "sector": F.when(has_meta, F.col("sector")).otherwise(F.lit(UNKNOWN)),
        }
    ).drop("_has_meta")


def enriched_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Enrichment reduced to seq, ticker, bar_ts, close, volume, company_name, sector."""
    return enrich_instruments(
        bars.select("seq", "ticker", "bar_ts", "close", "volume"), instruments
    ).select("seq", "ticker", "bar_ts", "close", "volume", "company_name", "sector")


def project_quotes(enriched: DataFrame) -> DataFrame:
    """Six-field raw quotes plus seq: the bar date becomes yyyy-MM-dd text."""
    return enriched.select(
        "seq",
        "ticker",
        "company_name",
        "sector",
        bar_date_text(F.col("bar_ts")).alias("date"),
        "close",
        "volume",
    )


def missing_metadata(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Bar tickers with no instrument row of exactly that text.

    Bars are aggregated per ticker first (partial aggregation before the
    shuffle), then the small per-ticker result is anti-joined with the metadata.
    """
    per_ticker = (
        bars.where(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(
            F.count_distinct("seq").alias("n_bars"),
            F.min(F.to_date("bar_ts")).alias("first_bar"),
            F.max(F.to_date("bar_ts")).alias("last_bar"),
        )
    )
    return per_ticker.join(instruments.select("ticker"), on="ticker", how="left_anti")
