"""The strict and lenient bar cleaners and their reports.

Both cleaners keep a bar when its close is a usable price (see
``functions.is_valid_close``) and its volume truncates to a BIGINT, round the
close to cents from its exact binary value (ties to even) and make the volume a
whole share count.  The test runs on the stored close, so 0.004 is kept as 0.0.
The strict cleaner passes every other column through; the lenient one keeps
only the six quote fields and ``seq`` and gives an absent volume column 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions import coerce_volume, is_valid_close, price_reject_reason, round_price


def filter_valid_price(bars: DataFrame, close: str = "close") -> DataFrame:
    """Rows whose close is non-null, not NaN, > 0 and < 1e16; all columns unchanged."""
    return bars.where(is_valid_close(F.col(close)))


def rounded_prices(bars: DataFrame) -> DataFrame:
    """One row per distinct seq with a valid close: seq, close, close_2dp."""
    return (
        filter_valid_price(bars)
        .select("seq", "close", round_price(F.col("close")).alias("close_2dp"))
        .dropDuplicates(["seq"])
    )


def coerced_volumes(bars: DataFrame) -> DataFrame:
    """One row per distinct seq: seq, volume, volume_int (NULL when not a BIGINT)."""
    return bars.select(
        "seq", "volume", coerce_volume(F.col("volume")).alias("volume_int")
    ).dropDuplicates(["seq"])


def _keep(bars: DataFrame) -> Column:
    return is_valid_close(F.col("close")) & coerce_volume(F.col("volume")).isNotNull()


def clean_quotes_strict(bars: DataFrame) -> DataFrame:
    """Kept bars with close rounded and volume as BIGINT; other columns pass through.

    Repeated rows stay repeated and a NULL ticker is kept.
    """
    cleaned = bars.where(_keep(bars)).withColumns(
        {
            "close": round_price(F.col("close")),
            "volume": coerce_volume(F.col("volume")),
        }
    )
    return cleaned.select(*bars.columns)


def clean_quotes_lenient(quotes: DataFrame) -> DataFrame:
    """Lenient cleaner over six-field quotes: same rules, only quote fields plus seq.

    A ``quotes`` frame without a volume column is cleaned as if every volume
    were 0.  Columns: seq, ticker, company_name, sector, date, close, volume.
    """
    volume = F.col("volume") if "volume" in quotes.columns else F.lit(0).cast("double")
    kept = quotes.where(is_valid_close(F.col("close")) & coerce_volume(volume).isNotNull())
    return kept.select(
        F.col("seq").cast("bigint").alias("seq"),
        "ticker",
        "company_name",
        "sector",
        "date",
        round_price(F.col("close")).alias("close"),
        coerce_volume(volume).alias("volume"),
    )


def with_reject_reason(bars: DataFrame) -> DataFrame:
    """All bars with ``reject_reason``: NULL when kept, else the first failing rule."""
    return bars.withColumn(
        "reject_reason", price_reject_reason(F.col("close"), F.col("volume"))
    )


def rejected_rows(bars: DataFrame) -> DataFrame:
    """One row per distinct seq the strict cleaner drops: seq, ticker, bar_ts, reject_reason."""
    return (
        with_reject_reason(bars)
        .where(F.col("reject_reason").isNotNull())
        .select(*schemas.REJECTED_BARS.fieldNames())
        .dropDuplicates(["seq"])
    )


def cleaning_summary(bars: DataFrame) -> DataFrame:
    """One row: rows_read, rows_kept, rows_rejected (repeats counted), in one pass."""
    kept = _keep(bars)
    return bars.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(kept).alias("rows_kept"),
        F.count_if(~kept).alias("rows_rejected"),
    )


def observe_cleaning(bars: DataFrame, name: str = "cleaning") -> tuple[DataFrame, Observation]:
    """``bars`` plus an Observation of rows read, kept and rejected.

    The counts are gathered by whatever action next runs the returned frame
    (a write, for instance), in the same pass; read them with ``observation.get``.
    """
    observation = Observation(name)
    kept = _keep(bars)
    observed = bars.observe(
        observation,
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(kept).alias("rows_kept"),
        F.count_if(~kept).alias("rows_rejected"),
    )
    return observed, observation


def reject_summary(bars: DataFrame) -> DataFrame:
    """Rejected bars per (ticker, reject_reason): n_rows, first_bar, last_bar."""
    return (
        rejected_rows(bars)
        .groupBy("ticker", "reject_reason")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("bar_ts").alias("first_bar"),
            F.max("bar_ts").alias("last_bar"),
        )
    )
