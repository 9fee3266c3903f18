"""Continuous user upserts and spending-fact loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barlake import schemas
from barlake.operators import spending
from barlake.plans.spending import load_user_spending
from barlake.session import cut_lineage
from barlake.sinks.star import UserStar
from barlake.streaming.common import read_landing, run_batches


# Micro-batches between two whole versions of the user dimension.
COMPACT_EVERY = 100


def compact_now_and_then(spark: SparkSession, star: UserStar, epoch: int) -> None:
    """Keep the changes that a read of the users has to merge few."""
    if (epoch + 1) % COMPACT_EVERY == 0:
        star.compact_users(spark)


def start_user_upsert(
    spark: SparkSession,
    landing: str,
    star: UserStar,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Apply arriving spending batches to the user dimension.

    Landing files hold whole delivery batches in batch_id order.  Each
    micro-batch appends the users it changes; re-applying a replayed
    micro-batch gives the same dimension.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = cut_lineage(batch)
        if batch.isEmpty():
            return
        star.upsert_users(spending.applied_events(batch, one_per_seq=False))
        compact_now_and_then(spark, star, epoch)

    stream = read_landing(spark, landing, schemas.USER_EVENTS, max_files_per_trigger)
    return run_batches(stream, handle, checkpoint, available_now)


def start_load_user_spending(
    spark: SparkSession,
    landing: str,
    star: UserStar,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = 1,
) -> StreamingQuery:
    """Load arriving spending batches: upsert users, then append their facts.

    The load skips batches already present in the facts or recorded as failed,
    so a replayed micro-batch writes no fact twice.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        load_user_spending(spark, batch, star)
        compact_now_and_then(spark, star, epoch)

    stream = read_landing(spark, landing, schemas.USER_EVENTS, max_files_per_trigger)
    return run_batches(stream, handle, checkpoint, available_now)
