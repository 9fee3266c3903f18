"""Shared stream plumbing."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barlake.sinks.files import create_text, names, read_text


def read_landing(
    spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int = 1
) -> DataFrame:
    """Stream the Parquet files of ``landing`` oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def refuse_older_rows(batch: DataFrame, order: str, path: str, epoch: int) -> None:
    """Fail when ``batch`` has a smaller ``order`` value than the micro-batches before it.

    Files are read by their modification time, which does not always follow the order of
    their rows.  Each micro-batch leaves the largest value so far under ``path``.
    """
    spark = batch.sparkSession
    before = f"{epoch - 1:012d}"
    seen = json.loads(read_text(spark, f"{path}/{before}")) if before in names(spark, path) else None
    first, last = batch.agg(F.min(order), F.max(order)).first()
    if seen is not None and first is not None and first < seen:
        raise ValueError(f"micro-batch {epoch} starts at {order} {first}, but {seen} was already loaded")
    largest = max((v for v in (seen, last) if v is not None), default=None)
    # A replayed micro-batch finds its own mark.
    create_text(spark, f"{path}/{epoch:012d}", json.dumps(largest))


def run_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    output_mode: str = "append",
    name: str | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``stream`` with ``handle(batch, epoch)`` per micro-batch.

    With ``available_now`` the query processes what has landed, in several
    micro-batches, and then stops; otherwise it keeps running, starting a
    micro-batch every ``processing_time`` (e.g. "1 minute") or as soon as
    the previous one ends.
    """
    writer = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and re-raise its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
