"""Continuous bar cleaning and the continuous price-star merge."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barlake import schemas
from barlake.operators import cleaning
from barlake.plans.ingest import merge_bars_into_star
from barlake.plans.lake import Lake
from barlake.session import cut_lineage
from barlake.streaming.common import read_landing, refuse_older_rows, run_batches


log = logging.getLogger(__name__)


def clean_paths(out_root: str) -> tuple[str, str]:
    root = out_root.rstrip("/")
    return f"{root}/clean", f"{root}/rejects"


def start_clean_quotes(
    spark: SparkSession,
    landing: str,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Clean arriving bars; write kept rows and rejected rows with their reason.

    Each micro-batch replaces its own ``epoch=N`` folder in both outputs, so a
    replayed micro-batch overwrites instead of appending twice.
    """
    kept_path, rejects_path = clean_paths(out_root)

    def handle(batch: DataFrame, epoch: int) -> None:
        observed, summary = cleaning.observe_cleaning(batch, f"clean-{epoch}")
        batch = cut_lineage(observed)
        counts = summary.get
        log.info("micro-batch %d: %d bars read, %d kept, %d rejected", epoch,
                 counts["rows_read"], counts["rows_kept"], counts["rows_rejected"])
        cleaning.clean_quotes_strict(batch).write.mode("overwrite").parquet(
            f"{kept_path}/epoch={epoch}"
        )
        cleaning.rejected_rows(batch).write.mode("overwrite").parquet(
            f"{rejects_path}/epoch={epoch}"
        )

    stream = read_landing(spark, landing, schemas.PRICE_BARS, max_files_per_trigger)
    return run_batches(stream, handle, checkpoint, available_now)


def read_clean_quotes(spark: SparkSession, out_root: str) -> DataFrame:
    """All kept rows written so far, repeats kept."""
    kept_path, _ = clean_paths(out_root)
    return spark.read.schema(schemas.CLEAN_BARS).parquet(kept_path).select(
        *schemas.CLEAN_BARS.fieldNames()
    )


def read_stream_rejects(spark: SparkSession, out_root: str) -> DataFrame:
    """Rejected rows written so far, one per seq."""
    _, rejects_path = clean_paths(out_root)
    return (
        spark.read.schema(schemas.REJECTED_BARS)
        .parquet(rejects_path)
        .select(*schemas.REJECTED_BARS.fieldNames())
        .dropDuplicates(["seq"])
    )


def start_insert_new_facts(
    spark: SparkSession,
    landing: str,
    instruments: DataFrame,
    lake: Lake,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Merge arriving bars into the lake's price star, first delivery wins.

    Landing files must arrive in seq order, so that a later micro-batch holds
    only later deliveries; one with older rows stops the stream.  A replayed micro-batch finds its facts already
    stored and adds nothing.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        refuse_older_rows(batch, "seq", f"{lake.root.rstrip('/')}/stream_order", epoch)
        merge_bars_into_star(spark, lake, batch, instruments)

    stream = read_landing(spark, landing, schemas.PRICE_BARS, max_files_per_trigger)
    return run_batches(stream, handle, checkpoint, available_now)
