"""Gold kept current as silver snapshots land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake import schemas
from barlake.functions import half_away_mean, mean_cents_to_price, price_cents
from barlake.sinks.versioned import read_current, write_version
from barlake.streaming.common import read_landing, run_batches


def start_ticker_averages(
    spark: SparkSession,
    landing: str,
    gold_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Maintain gold from arriving snapshot rows.

    A streaming aggregation keeps exact per-ticker sums (cents, shares, rows)
    in the checkpointed state store; after each micro-batch the complete
    result is rounded and published as the next gold version.
    """
    rows = read_landing(spark, landing, schemas.SILVER, max_files_per_trigger)
    sums = rows.groupBy("ticker").agg(
        F.sum(price_cents(F.col("close"))).alias("_cents"),
        F.sum(F.col("volume").cast("decimal(38,0)")).alias("_shares"),
        F.count(F.lit(1)).alias("_n"),
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        gold = batch.select(
            "ticker",
            mean_cents_to_price(half_away_mean(F.col("_cents"), F.col("_n"))).alias("avg_close"),
            half_away_mean(F.col("_shares"), F.col("_n")).cast("double").alias("avg_volume"),
        )
        write_version(gold, gold_path)

    return run_batches(sums, handle, checkpoint, available_now, output_mode="complete")


def read_stream_gold(spark: SparkSession, gold_path: str) -> DataFrame | None:
    return read_current(spark, gold_path, schemas.GOLD)
