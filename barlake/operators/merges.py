"""Keyed merges into the star schemas.

* Price star: new tickers and new (ticker, date) facts are inserted; stored
  rows never change and the first incoming row (smallest seq) wins.
* User star: users are upserted; the last row (largest batch, then seq) gives
  the email, even a NULL one, while ``updated_at`` keeps its first value.

Each merge returns the whole target after the merge, as a DataFrame.  The
first/last row of a key is picked with ``min_by``/``max_by``, which aggregate
map-side, so a key that holds a large share of the incoming rows is combined
before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.operators.keys import max_key, number_in_order


def first_rows(rows: DataFrame, keys: list[str], values: list[str], order: str = "seq") -> DataFrame:
    """One row per key with ``values`` taken from its smallest-``order`` row, plus that order."""
    return (
        rows.groupBy(*keys)
        # One aggregate per column: numbers then need no sort, as a struct would.
        .agg(*[F.min_by(v, order).alias(v) for v in values], F.min(order).alias(order))
    )


def new_dimension_rows(incoming: DataFrame, dim: DataFrame) -> DataFrame:
    """Incoming tickers absent from ``dim``, each with its first incoming row's fields."""
    unseen = incoming.where(F.col("ticker").isNotNull()).join(dim.select("ticker"), "ticker", "left_anti")
    return first_rows(unseen, ["ticker"], ["company_name", "sector"]).drop("seq")


def insert_new_dimensions(incoming: DataFrame, dim: DataFrame) -> DataFrame:
    """``dim`` plus one row per unseen incoming ticker (first incoming row wins)."""
    base = dim.select("ticker", "company_name", "sector")
    return base.unionByName(new_dimension_rows(incoming, dim))


def new_fact_candidates(
    incoming: DataFrame, facts: DataFrame, dates: list | None = None, carried: tuple[str, ...] = ()
) -> DataFrame:
    """(ticker, price_date) pairs absent from ``facts``, from their smallest-seq row.

    ``incoming`` holds cleaned bars or quotes with ticker, price_date, close,
    volume and seq.  Where the caller knows its ``dates``, only stored facts of these
    dates are compared.  The columns ``carried`` come along from the same row.
    """
    rows = incoming.where(F.col("ticker").isNotNull() & F.col("price_date").isNotNull())
    firsts = first_rows(rows, ["ticker", "price_date"], ["close", "volume", *carried])
    stored = facts.select("ticker", "price_date")
    if dates is not None:
        stored = stored.where(F.col("price_date").isin(list(dates)))
    return firsts.join(stored, on=["ticker", "price_date"], how="left_anti")


def numbered_new_facts(
    incoming: DataFrame,
    facts: DataFrame,
    start: int | None = None,
    dates: list | None = None,
    carried: tuple[str, ...] = (),
) -> tuple[DataFrame, int]:
    """New facts with ids continuing after the largest stored id, in order of seq, and their count."""
    if start is None:
        start = max_key(facts, "fact_id")
    numbered, n = number_in_order(new_fact_candidates(incoming, facts, dates, carried), "seq", start)
    return numbered.select(
        "fact_id",
        "ticker",
        "price_date",
        F.col("close").alias("close_price"),
        "volume",
        *carried,
    ), n


def new_fact_rows(incoming: DataFrame, facts: DataFrame, start: int | None = None) -> DataFrame:
    """New facts with ids continuing after the largest stored id, in order of seq."""
    return numbered_new_facts(incoming, facts, start)[0]


def insert_new_facts(incoming: DataFrame, facts: DataFrame) -> DataFrame:
    """``facts`` plus the unseen (ticker, price_date) facts; corrections are ignored."""
    base = facts.select("fact_id", "ticker", "price_date", "close_price", "volume")
    return base.unionByName(new_fact_rows(incoming, facts))


def changed_facts(incoming: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored facts that differ from the largest-seq delivery of their ticker and date.

    Values before (``old_``) and after (``new_``); facts without a delivery are absent.
    """
    current = (
        incoming.where(F.col("ticker").isNotNull())
        .groupBy("ticker", "price_date")
        .agg(F.max_by("close", "seq").alias("new_close"), F.max_by("volume", "seq").alias("new_volume"))
    )
    same = F.col("close_price").eqNullSafe(F.col("new_close")) & F.col("volume").eqNullSafe(F.col("new_volume"))
    return facts.join(current, ["ticker", "price_date"]).where(~same).select(
        "fact_id", "ticker", "price_date",
        F.col("close_price").alias("old_close"), "new_close",
        F.col("volume").alias("old_volume"), "new_volume",
    )


def split_star(quotes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cleaned quotes into dimension rows and fact rows (both keep seq).

    Dimension rows: seq, ticker, company_name, sector.  Fact rows: seq, ticker,
    price_date (the date text as DATE), close_price, volume.  Persist ``quotes``
    first when it is expensive, since both halves read it.
    """
    dims = quotes.select("seq", "ticker", "company_name", "sector")
    facts = quotes_as_fact_input(quotes).withColumnRenamed("close", "close_price")
    return dims, facts


def bars_as_fact_input(clean_bars: DataFrame) -> DataFrame:
    """Cleaned bars shaped for the fact merge: price_date is the bar's date."""
    return clean_bars.select(
        "seq", "ticker", F.to_date("bar_ts").alias("price_date"), "close", "volume"
    )


def quotes_as_fact_input(quotes: DataFrame) -> DataFrame:
    """Cleaned quotes shaped for the fact merge: the date text becomes price_date."""
    return quotes.select(
        "seq", "ticker", F.to_date("date", "yyyy-MM-dd").alias("price_date"), "close", "volume"
    )


def user_changes(events: DataFrame) -> DataFrame:
    """One row per user that upserts like all of the user's ``events``.

    It has the email and the rank (batch_id, seq) of the last event and the load time of
    the first.
    """
    rank = F.struct("batch_id", "seq")
    return (
        events.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max_by("email", rank).alias("email"),
            F.min_by("received_at", rank).alias("received_at"),
            F.max(rank).alias("_last"),
        )
        .select("user_id", "email", "received_at", "_last.batch_id", "_last.seq")
    )


def upsert_dimension(
    dim: DataFrame,
    incoming: DataFrame,
    key: str = "user_id",
    value: str = "email",
    loaded_at: str = "received_at",
    order: tuple[str, ...] = ("batch_id", "seq"),
) -> DataFrame:
    """Insert new keys and overwrite ``value`` of existing ones with the last incoming row.

    The last row is the largest ``order`` tuple, and its value wins even when
    NULL.  A new key gets the ``loaded_at`` of its first incoming row; an
    existing key keeps its stored ``updated_at``.
    """
    rank = F.struct(*[F.col(c) for c in order])
    latest = (
        incoming.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max_by(F.col(value), rank).alias("_new_value"),
            F.min_by(F.col(loaded_at), rank).alias("_first_loaded"),
        )
        .withColumn("_incoming", F.lit(True))
    )
    stored = dim.select(key, value, "updated_at").withColumn("_stored", F.lit(True))
    merged = stored.join(latest, on=key, how="full_outer")
    is_incoming = F.col("_incoming").isNotNull()
    is_stored = F.col("_stored").isNotNull()
    return merged.select(
        key,
        F.when(is_incoming, F.col("_new_value")).otherwise(F.col(value)).alias(value),
        F.when(is_stored, F.col("updated_at"))
        .otherwise(F.col("_first_loaded"))
        .alias("updated_at"),
    )
