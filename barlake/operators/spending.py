"""User spending batches: amount parsing, failed and repeated batches, the fact rows.

Batches apply in batch_id order.  A batch fails whole when one of its rows has
a NULL user_id or an amount text that is not a number; rows with the same seq
are one event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import amount_is_valid, parse_amount
from barlake.operators.keys import number_in_order
from barlake.operators.merges import upsert_dimension
from barlake.session import cut_lineage


def cast_load_types(events: DataFrame) -> DataFrame:
    """One row per distinct seq: seq, spent, amount_spent, valid."""
    return events.select(
        "seq",
        "spent",
        parse_amount(F.col("spent")).alias("amount_spent"),
        amount_is_valid(F.col("spent")).alias("valid"),
    ).dropDuplicates(["seq"])


def batch_failures(events: DataFrame) -> DataFrame:
    """Failed batches: batch_id, reason ('null_user_id' first, else 'invalid_spent'), n_rows."""
    per_batch = events.groupBy("batch_id").agg(
        F.count_if(F.col("user_id").isNull()).alias("_null_users"),
        F.count_if(~amount_is_valid(F.col("spent"))).alias("_bad_amounts"),
        F.count_distinct("seq").alias("n_rows"),
    )
    reason = F.when(F.col("_null_users") > 0, F.lit("null_user_id")).when(
        F.col("_bad_amounts") > 0, F.lit("invalid_spent")
    )
    return (
        per_batch.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("batch_id", "reason", "n_rows")
    )


def applied_events(
    events: DataFrame, failures: DataFrame | None = None, one_per_seq: bool = True
) -> DataFrame:
    """Events of the batches that load, one row per seq unless ``one_per_seq`` is False."""
    if failures is None:
        failures = batch_failures(events)
    applied = events.join(failures.select("batch_id"), on="batch_id", how="left_anti")
    return applied.dropDuplicates(["seq"]) if one_per_seq else applied


def upsert_user_dim(user_dim: DataFrame, events: DataFrame, failures: DataFrame | None = None) -> DataFrame:
    """user_dim after applying every loadable batch in batch_id order.

    ``failures`` are the failed batches where they are known already.

    Copies of an event (same seq) carry the same values, so the upsert's
    ``max_by``/``min_by`` need no prior de-duplication shuffle.
    """
    applied = applied_events(events, failures, one_per_seq=False)
    return upsert_dimension(user_dim, applied)


def spending_fact_rows(applied: DataFrame, start: int = 0) -> DataFrame:
    """One fact per applied event, fact_id = start + 1, ... in seq order.

    Columns: fact_id, user_id, amount_spent, transaction_date, batch_id, seq.
    """
    return numbered_spending_facts(applied, start)[0]


def numbered_spending_facts(applied: DataFrame, start: int = 0) -> tuple[DataFrame, int]:
    """``spending_fact_rows`` and the number of facts.  Copies of an event (same seq) give one fact."""
    rows = applied.select(
        "seq",
        "batch_id",
        "user_id",
        parse_amount(F.col("spent")).alias("amount_spent"),
        F.to_date("received_at").alias("transaction_date"),
        # Copies go once the texts are parsed: without texts that takes no sort.
    ).dropDuplicates(["seq"])
    numbered, n = number_in_order(rows, "seq", start)
    return numbered.select(
        "fact_id", "user_id", "amount_spent", "transaction_date", "batch_id", "seq"
    ), n


CONTENT = ("user_id", "email", "spent")


def _row_hash(seed: str, *more: str) -> Column:
    """Hash of a row's content and the columns ``more``, NULLs apart from values."""
    cols = []
    for c in CONTENT:
        cols += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(F.lit(seed), *cols, *more)


def alike_batches(events: DataFrame) -> DataFrame:
    """batch_id of every batch that may have the same rows as another one.

    Batches with equal rows have the same smallest and largest row hash, and so have most
    batches with nearly equal rows.  Copies of an event change neither, so events are
    combined per batch before the shuffle.
    """
    ends = events.groupBy("batch_id").agg(
        F.min(_row_hash("a")).alias("_least"), F.max(_row_hash("a")).alias("_most")
    )
    shared = ends.groupBy("_least", "_most").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return ends.join(shared, ["_least", "_most"], "left_semi").select("batch_id")


def duplicate_batches(events: DataFrame) -> DataFrame:
    """Batches whose rows equal, as a multiset, those of a batch with a smaller id.

    Only the rows of alike batches are compared.  Each of these batches gets an
    order-independent fingerprint (row count and two sums of 64-bit row hashes) computed by a
    partial aggregate, so no batch is ever collected into one task.  Batches sharing a
    fingerprint are then compared row-multiset against the smallest of them, so
    a reported match is exact.
    """
    # Steps that are read several times are written once.  Their size is then known, and
    # Spark need not shuffle all events to join them with a few batches.
    alike = cut_lineage(alike_batches(events), "alike-batches")
    rows = events.join(alike, "batch_id", "left_semi").dropDuplicates(["seq"])
    counts = cut_lineage(rows.groupBy("batch_id", *CONTENT).agg(F.count(F.lit(1)).alias("_k")), "alike-rows")
    prints = counts.groupBy("batch_id").agg(
        F.sum("_k").alias("n_rows"),
        F.sum(_row_hash("a", "_k").cast("decimal(38,0)")).alias("_h1"),
        F.sum(_row_hash("b", "_k").cast("decimal(38,0)")).alias("_h2"),
    )
    fp = ["n_rows", "_h1", "_h2"]
    originals = prints.groupBy(*fp).agg(F.min("batch_id").alias("original_batch_id"))
    candidates = prints.join(originals, on=fp, how="inner").where(
        F.col("batch_id") != F.col("original_batch_id")
    ).select("batch_id", "original_batch_id", "n_rows")
    candidates = cut_lineage(candidates, "repeated-batches")

    # Exact check: every (row, multiplicity) of a candidate must occur in its
    # original.  Both have the same row count, so that makes the multisets equal.
    # The join key includes the row itself, so even one huge batch spreads over
    # many tasks instead of sitting on a single batch-id key.
    mine = counts.join(
        candidates.select("batch_id", "original_batch_id"), on="batch_id", how="inner"
    )
    theirs = counts.withColumnRenamed("batch_id", "original_batch_id").join(
        candidates.select("original_batch_id").distinct(), on="original_batch_id", how="left_semi"
    )
    m, t = mine.alias("m"), theirs.alias("t")
    cond = [F.col("m.original_batch_id") == F.col("t.original_batch_id")] + [
        F.col(f"m.{c}").eqNullSafe(F.col(f"t.{c}")) for c in CONTENT
    ] + [F.col("m._k") == F.col("t._k")]
    unmatched = m.join(t, on=cond, how="left_anti").select("batch_id").distinct()
    return candidates.join(unmatched, on="batch_id", how="left_anti")
