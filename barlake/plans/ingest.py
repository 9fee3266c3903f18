"""The daily market ingest and its backfill.

For one run date and watchlist: take the provider-style five-day history of the
listed tickers, attach instrument metadata, clean it with the strict rule,
merge it into the price star (new tickers, then new (ticker, date) facts; the
first delivery wins), write the rejected rows and the run's silver snapshot,
publish a copy of the snapshot and record the run.  Rerunning a date with
unchanged input changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions import coerce_volume, is_valid_close, price_reject_reason, round_price
from barlake.operators import cleaning, enrich, history, merges
from barlake.plans.lake import Lake
from barlake.session import cut_lineage
from barlake.sinks.star import PriceStar
from barlake.sinks.zone import publish_snapshot, seed_zone, write_dated, write_zone_snapshot
from barlake.sources.zone import scan_snapshot

log = logging.getLogger(__name__)

LOOKBACK_BARS = 5


def extract_quotes(
    bars: DataFrame,
    instruments: DataFrame,
    watchlists: DataFrame,
    run_date: dt.date,
    list_name: str,
    lookback: int = LOOKBACK_BARS,
    tickers: DataFrame | None = None,
    window_first: dt.date | None = None,
) -> DataFrame:
    """Raw six-field quotes (plus seq) of a watchlist's trailing bars as of ``run_date``.

    ``tickers`` (the list's tickers, from ``history.listed_tickers``) and
    ``window_first`` (the first trading day of the window) save looking them up
    again when a caller runs many dates.
    """
    if tickers is None:
        tickers = history.listed_tickers(watchlists, list_name)
    trailing = history.trailing_bars(
        bars, run_date, lookback, tickers=tickers, window_first=window_first
    )
    return enrich.project_quotes(
        enrich.enrich_instruments(
            trailing.select("seq", "ticker", "bar_ts", "close", "volume"), instruments
        )
    ).select(*schemas.RAW_QUOTES.fieldNames())


def clean_batch(quotes: DataFrame, run_date: dt.date) -> DataFrame:
    """Strictly cleaned quotes in silver shape, with run_date and seq."""
    return quotes.where(_kept(F.col("close"), F.col("volume"))).select(
        F.lit(run_date).alias("run_date"),
        "ticker",
        "company_name",
        "sector",
        "date",
        round_price(F.col("close")).alias("close"),
        coerce_volume(F.col("volume")).alias("volume"),
        "seq",
    )


def rejected_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes the strict rule drops, with the first failing rule."""
    return (
        quotes.withColumn("reject_reason", price_reject_reason(F.col("close"), F.col("volume")))
        .where(F.col("reject_reason").isNotNull())
        .select("seq", "ticker", "date", "close", "volume", "reject_reason")
    )


def _kept(quotes_close: Column, quotes_volume: Column) -> Column:
    return is_valid_close(quotes_close) & coerce_volume(quotes_volume).isNotNull()


def batch_metrics() -> list[Column]:
    """Aggregates over raw quotes describing the batch the strict rule keeps."""
    kept = _kept(F.col("close"), F.col("volume"))
    return [
        F.count_if(kept).alias("n"),
        F.count_if(kept & F.col("ticker").isNull()).alias("null_tickers"),
        F.collect_set(F.when(kept, F.col("date"))).alias("dates"),
    ]


def batch_stats(batch: DataFrame):
    """One pass over a cleaned batch: rows, NULL tickers and the distinct dates."""
    return batch.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ticker").isNull()).alias("null_tickers"),
        F.collect_set("date").alias("dates"),
    ).first()


def merge_price_star(spark: SparkSession, lake: Lake, batch: DataFrame, stats=None) -> int:
    """Add the batch's unseen tickers, then its unseen facts; return the largest fact id.

    A batch with a NULL ticker is refused before anything is written.
    """
    star = lake.star
    stats = stats if stats is not None else batch_stats(batch)
    if stats["null_tickers"]:
        raise ValueError(
            f"batch has {stats['null_tickers']} rows with a NULL ticker; star left unchanged"
        )
    # A run's batch spans a few trading days, so its date set is tiny.
    dates = sorted(dt.date.fromisoformat(d) for d in stats["dates"] if d is not None)
    change = star.tables.change(spark)
    start = star.id_mark(spark)
    new_dims = merges.new_dimension_rows(batch, star.dim(spark))
    new_facts, n_new = merges.numbered_new_facts(
        merges.quotes_as_fact_input(batch), star.facts(spark, dates), start=start, dates=dates
    )
    star.load(new_dims, new_facts if n_new else None, start + n_new, change)
    return start + n_new


def merge_bars_into_star(
    spark: SparkSession,
    lake: Lake,
    bars: DataFrame,
    instruments: DataFrame,
    carried: tuple[str, ...] = (),
) -> DataFrame | None:
    """Merge raw bars into the price star, tickers first; return the new facts, None without any.

    The new facts also have the columns ``carried`` of the bars they come from.  Bars
    without a ticker are left out.
    """
    star = lake.star
    change = star.tables.change(spark)
    columns = ["seq", "ticker", "bar_ts", "close", "volume", *carried]
    clean = cleaning.clean_quotes_strict(bars.select(*columns)).where(F.col("ticker").isNotNull())
    # At most one date per calendar day, gathered while the bars are written.
    observed = Observation("clean-bars")
    clean = clean.withColumn("price_date", F.to_date("bar_ts")).observe(
        observed, F.collect_set("price_date").alias("dates")
    )
    clean = cut_lineage(clean, "clean-bars")
    dates = list(observed.get["dates"])
    tickers = cut_lineage(clean.select("ticker").distinct(), "tickers")
    unseen = tickers.join(star.dim(spark), "ticker", "left_anti")
    # Bars of many months, such as the history of new tickers, meet few of the facts stored for these months.
    stored = star.facts(spark, dates).join(tickers, "ticker", "left_semi")
    start = star.id_mark(spark)
    new_facts, n_new = merges.numbered_new_facts(clean, stored, start=start, dates=dates, carried=carried)
    star.load(enrich.enrich_instruments(unseen, instruments), new_facts if n_new else None, start + n_new, change)
    return new_facts if n_new else None


def ingest_quotes(
    spark: SparkSession,
    bars: DataFrame,
    instruments: DataFrame,
    watchlists: DataFrame,
    lake: Lake,
    run_date: dt.date,
    list_name: str,
    publish_root: str | None = None,
    tickers: DataFrame | None = None,
    window_first: dt.date | None = None,
) -> DataFrame:
    """Run the daily ingest for ``run_date`` and return the snapshot it wrote."""
    # The batch statistics are gathered while the quotes are written, in the same pass.
    observation = Observation("batch")
    quotes = cut_lineage(
        extract_quotes(bars, instruments, watchlists, run_date, list_name,
                       tickers=tickers, window_first=window_first).observe(
            observation, *batch_metrics()
        ),
        "quotes",
    )
    stats = observation.get
    batch = clean_batch(quotes, run_date)
    id_mark = merge_price_star(spark, lake, batch, stats) if stats["n"] else lake.star.id_mark(spark)
    write_dated(rejected_quotes(quotes), lake.root, run_date, zone="rejects")
    write_zone_snapshot(batch, lake.root, run_date)
    if publish_root is not None:
        publish_snapshot(lake.silver(spark), run_date, publish_root)
    lake.record_run(spark, run_date, list_name, stats["n"], id_mark)
    log.info("run %s for %s: %d quotes kept; largest fact id %d",
             run_date, list_name, stats["n"], id_mark)
    return scan_snapshot(lake.silver(spark), run_date)


def completed_runs(spark: SparkSession, lake: Lake, list_name: str) -> set[dt.date]:
    """Run dates recorded as complete for ``list_name``."""
    runs = lake.run_log(spark).where((F.col("list_name") == list_name) & F.col("done"))
    return {r["run_date"] for r in runs.select("run_date").distinct().collect()}


def backfill_runs(
    spark: SparkSession,
    bars: DataFrame,
    instruments: DataFrame,
    watchlists: DataFrame,
    lake: Lake,
    first: dt.date,
    last: dt.date,
    list_name: str,
    publish_root: str | None = None,
) -> DataFrame:
    """Run the ingest for every trading day in [first, last] in order; return price_facts.

    Dates already recorded as complete are skipped, so a restart after a stop
    resumes where it stopped and ends in the same state.  The trading days
    (one per calendar day at most) and the watchlist are looked up once, and the
    list's bars of the whole span are copied once, laid out by date for the runs.
    """
    start = history.window_first_day(bars, first, LOOKBACK_BARS) or first
    span = bars.where(
        (F.col("bar_ts") >= history.day_start(start))
        & (F.col("bar_ts") < history.day_start(last + dt.timedelta(days=1)))
    )
    days = [r["day"] for r in history.trading_days(span).orderBy("day").collect()]
    tickers = cut_lineage(history.listed_tickers(watchlists, list_name), "tickers")
    listed = history.keep_tickers(span, tickers).select(*bars.columns)
    bars = cut_lineage(listed.repartitionByRange("bar_ts").sortWithinPartitions("bar_ts"), "listed-bars")
    done = completed_runs(spark, lake, list_name)
    for i, day in enumerate(days):
        if day < first or day in done:
            continue
        window = days[max(0, i - LOOKBACK_BARS + 1): i + 1]
        ingest_quotes(spark, bars, instruments, watchlists, lake, day, list_name,
                      publish_root, tickers=tickers, window_first=window[0])
    return lake.star.facts(spark)


def restate_facts(spark: SparkSession, bars: DataFrame, star: PriceStar) -> DataFrame:
    """Bring stored facts up to their latest valid delivery; return the changed ones.

    The daily merge ignores corrections, so this job applies them.  The months that changed
    are written anew, and the star keeps the replaced values.
    """
    facts = star.facts(spark)
    incoming = merges.bars_as_fact_input(cleaning.clean_quotes_strict(bars))
    changes = cut_lineage(merges.changed_facts(incoming, facts), "fact-changes")
    if changes.isEmpty():
        return changes
    star.restate(changes)
    return changes


def seed_lake(spark: SparkSession, lake: Lake, stock_dim: DataFrame | None = None,
              price_facts: DataFrame | None = None, silver: DataFrame | None = None) -> Lake:
    """Create the lake's star, run log and silver zone from existing tables where missing."""
    lake.star.ensure(spark, stock_dim, price_facts)
    lake.ensure_run_log(spark)
    if silver is not None:
        seed_zone(silver, lake.root)
    return lake
