"""Mixes the sources of a corpus to target weights by weighted fair queueing.

Each source serves its documents in a fixed random order, over and over, at a rate equal
to its target.  A document's virtual finish time is the number of words its source has
served up to its end, divided by the source's target.  Reading all sources by finish time
interleaves them in the wanted proportions at every point, and at virtual time 1 the
budget is used up: what is served later is cut off.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.keys import number_in_order
from barlake.session import cut_lineage

# Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17
# Documents whose running sum one task forms.
ROWS_PER_BLOCK = 5_000


def word_count(text: Column) -> Column:
    """Number of words, taking space and the controls tab to carriage return as separators."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Words wanted from each ``source`` of ``source_size`` words, in column ``target``.

    All words of the corpus are shared out by weight.  A target stops at ``max_repeats``
    times the source, and the excess is shared among the others by weight.
    """
    named, n = number_in_order(sizes.where("source IS NOT NULL"), "source", 0, "_rank")
    unnamed = sizes.where("source IS NULL").withColumn("_rank", F.lit(n + 1).cast("bigint"))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    shares = cut_lineage(
        named.unionByName(unnamed).select(
            "source", "source_size", weight.alias("_weight"), (F.col("source_size") * max_repeats).alias("_most")
        ),
        "sources",
    )
    level = 0.0
    while True:
        full = F.col("_most") <= F.lit(level) * F.col("_weight")
        row = shares.agg(
            F.sum("source_size").alias("budget"),
            F.sum(F.when(full, F.col("_most")).otherwise(0)).alias("fixed"),
            F.sum(F.when(full, 0.0).otherwise(F.col("_weight"))).alias("open"),
        ).first()
        raised = (row["budget"] - row["fixed"]) / row["open"] if row["open"] else level
        if raised <= level:
            break
        level = raised
    target = F.least(F.col("_most").cast("double"), F.lit(level) * F.col("_weight"))
    return shares.select("source", "source_size", target.alias("target"))


def schedule_documents(
    sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED
) -> DataFrame:
    """Adds ``source_size``, ``target``, ``taken`` and ``finish_time`` to documents with a ``size``.

    ``sized`` has ``doc_id``, ``source`` and ``size`` in words; other columns are passed
    on.  It is read twice.  ``taken`` is the number of words served up to virtual time 1,
    over all rounds through the source, and ``finish_time`` the end of the document's
    first serving.  A source's taken words add up to its target, rounded to whole words:
    the document in service when time runs out counts in part.  A null source is a source
    of its own, listed last.  Empty documents are never taken.  The order depends on
    ``doc_id`` and ``seed`` alone, so reruns agree.
    """
    n = sized.select(F.count(F.lit(1)).alias("n")).first()["n"]
    blocks = max(1, math.ceil(n / ROWS_PER_BLOCK))
    shuffled = F.xxhash64(F.col("doc_id"), F.lit(seed))
    # Equal ranges of the random order, so a block has about the same number of rows.
    block = F.floor((shuffled / 2.0**64 + 0.5) * blocks).cast("int")
    key = F.struct(F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    placed = sized.withColumns({"_key": key, "_block": block, "_order": shuffled})
    sums = cut_lineage(placed.groupBy("_key", "_block").agg(F.sum("size").alias("_size")), "block-sizes")
    by_source = sums.groupBy(F.when(~F.col("_key.none"), F.col("_key.name")).alias("source"))
    targets = source_targets(by_source.agg(F.sum("_size").alias("source_size")), weights, max_repeats)
    earlier = Window.partitionBy("_key").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_key", "_block", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    known = offsets.join(targets.select(key.alias("_key"), "source_size", "target"), "_key")
    ordered = Window.partitionBy("_key", "_block").orderBy("_order", "doc_id", "size")
    ordered = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("_offset") + F.sum("size").over(ordered)
    wanted = F.round("target").cast("bigint")
    rounds = F.floor(wanted / F.col("source_size"))
    rest = wanted - rounds * F.col("source_size")
    served_last = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("_end") - F.col("size"))))
    return (
        placed.join(known, ["_key", "_block"])
        .withColumn("_end", end)
        .withColumns(
            {
                "taken": F.when(F.col("size") > 0, rounds * F.col("size") + served_last).otherwise(0).cast("bigint"),
                "finish_time": F.try_divide(F.col("_end"), F.col("target")),
            }
        )
        .drop("_key", "_block", "_order", "_offset", "_end")
    )


def mix_report(docs: DataFrame) -> DataFrame:
    """One row per document with the words the mix takes, in the order in which it is first read."""
    sized = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = schedule_documents(sized)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "finish_time").orderBy("finish_time")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, rounded to whole documents.

    Keeps the columns of ``docs``.  Documents taken for less than half are left out.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    copies = F.round(F.try_divide(F.col("taken"), F.col("size"))).cast("int")
    mixed = schedule_documents(sized).where("taken > 0")
    return mixed.select(F.explode(F.array_repeat("row", copies)).alias("row")).select("row.*")
