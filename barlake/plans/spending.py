"""Loading user spending batches into the user star.

Pending batches (not yet loaded and not recorded as failed) are loaded in one
set-based pass that ends in the same state as applying them one by one in
batch_id order.  The changed users, one spending fact per event with ids continuing in
seq order, and the lists of loaded and failed batches take effect together.  So a load
that stops at any point has loaded nothing, and the next one loads its batches whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import spending
from barlake.operators.merges import user_changes
from barlake.session import cut_lineage
from barlake.sinks.star import MAX_ID, UserStar


log = logging.getLogger(__name__)


def pending_events(spark: SparkSession, star: UserStar, events: DataFrame) -> DataFrame:
    """Events of batches neither loaded nor recorded as failed."""
    done = star.loaded(spark).select("batch_id").unionByName(star.failed(spark).select("batch_id"))
    return events.join(done.distinct(), on="batch_id", how="left_anti")


def load_user_spending(spark: SparkSession, events: DataFrame, star: UserStar) -> DataFrame:
    """Load every pending batch of ``events``; return the spending fact table."""
    change = star.tables.change(spark)
    # The events are re-read (column-pruned) rather than copied: only the small
    # failed-batch table and the numbered facts are staged.
    pending = pending_events(spark, star, events)
    if pending.isEmpty():
        return star.facts(spark)
    failures = cut_lineage(spending.batch_failures(pending), "failed-batches")
    start = change.notes[MAX_ID]
    applied = spending.applied_events(pending, failures, one_per_seq=False)
    facts, n = spending.numbered_spending_facts(applied, start)
    if n:
        change.append("user_changes", user_changes(applied))
        change.append("fact_spending", facts.select(*schemas.FACT_SPENDING_STORED.fieldNames()))
        change.append("loaded_batches", facts.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_facts")))
        change.notes[MAX_ID] = start + n
    n_failed = failures.count()
    if n_failed:
        change.append("failed_batches", failures)
        log.warning("%d spending batches not loaded; the star lists their causes", n_failed)
    change.record()
    return star.facts(spark)


def failed_batches(spark: SparkSession, star: UserStar) -> DataFrame:
    """Recorded failed batches with their cause."""
    return star.failed(spark).orderBy(F.col("batch_id"))
