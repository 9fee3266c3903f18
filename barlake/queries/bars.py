"""Jobs over the raw bar table: cleaning, reports, history, enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import cleaning, enrich, history
from barlake.queries.params import default_list, last_trading_day
from barlake.sources.tables import read_table


def _bars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_bars")


def filter_valid_price(spark: SparkSession, root: str) -> DataFrame:
    """Bars with a usable close, every column unchanged."""
    return cleaning.filter_valid_price(_bars(spark, root))


def round_price(spark: SparkSession, root: str) -> DataFrame:
    """Each valid close with its cent rounding (exact binary value, ties to even)."""
    return cleaning.rounded_prices(_bars(spark, root))


def coerce_volume(spark: SparkSession, root: str) -> DataFrame:
    """Each bar's volume as a whole share count, NULL where impossible."""
    return cleaning.coerced_volumes(_bars(spark, root))


def clean_quotes_strict(spark: SparkSession, root: str) -> DataFrame:
    """The strict cleaner over the whole bar table."""
    return cleaning.clean_quotes_strict(_bars(spark, root))


def clean_quotes_lenient(spark: SparkSession, root: str) -> DataFrame:
    """The lenient cleaner over every bar shaped as an enriched six-field quote."""
    quotes = enrich.project_quotes(
        enrich.enriched_bars(_bars(spark, root), read_table(spark, root, "instruments"))
    )
    return cleaning.clean_quotes_lenient(quotes)


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every bar the strict cleaner drops, with the first failing rule."""
    return cleaning.rejected_rows(_bars(spark, root))


def cleaning_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, kept and rejected by the strict cleaner."""
    return cleaning.cleaning_summary(_bars(spark, root))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected bars per ticker and cause."""
    return cleaning.reject_summary(_bars(spark, root))


def enrich_instruments(spark: SparkSession, root: str) -> DataFrame:
    """Every bar with its company name and sector ('Unknown' without metadata)."""
    return enrich.enriched_bars(_bars(spark, root), read_table(spark, root, "instruments"))


def missing_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Bar tickers without an instrument row."""
    return enrich.missing_metadata(_bars(spark, root), read_table(spark, root, "instruments"))


def scan_watchlist_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars of the first watchlist (by name)."""
    watchlists = read_table(spark, root, "watchlists")
    return history.scan_watchlist_bars(_bars(spark, root), watchlists, default_list(watchlists))


def watchlist_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist entries naming a ticker without bars."""
    return history.watchlist_gaps(read_table(spark, root, "watchlists"), _bars(spark, root))


def trailing_bars(spark: SparkSession, root: str) -> DataFrame:
    """The five-day history as of the last trading day."""
    bars = _bars(spark, root)
    return history.trailing_bars(bars, last_trading_day(bars), 5)


def extract_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Raw quotes of the first watchlist as of the last trading day."""
    from barlake.plans.ingest import extract_quotes as extract

    bars = _bars(spark, root)
    watchlists = read_table(spark, root, "watchlists")
    return extract(
        bars,
        read_table(spark, root, "instruments"),
        watchlists,
        last_trading_day(bars),
        default_list(watchlists),
    )


def late_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars first delivered after the five-bar lookback had passed."""
    return history.late_bars(_bars(spark, root))


def bar_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Bars re-delivered with a different cleaned close."""
    return history.bar_corrections(_bars(spark, root))
