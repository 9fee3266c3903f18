"""Exact histogram of encoded document lengths, and what every context limit costs.

Documents are counted by their number of tokens.  Sums over the histogram then answer,
for any context limit, how many documents fit, how many tokens remain after truncation
and which share of the corpus a length covers, without touching the texts again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.tokens import text_encoder
from barlake.llm.words import text_slices
from barlake.session import cut_lineage

# Lengths whose running sums one task forms; the sums of whole blocks are added to them.
LENGTHS_PER_BLOCK = 4096


def length_histogram(docs: DataFrame, definition: str) -> DataFrame:
    """Number of ``documents`` per ``n_tokens``.

    ``definition`` is the content of a tokenizer file.  A null or empty text has no
    tokens and is counted at length 0; repeated rows count each time.
    """

    def count(batches):
        for _, texts in text_slices(batches):
            lengths, documents = np.unique(text_encoder(definition).lengths(texts), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lengths, pa.int64()), pa.array(documents, pa.int64())],
                ["n_tokens", "documents"],
            )

    counted = docs.select("text").mapInArrow(count, "n_tokens bigint, documents bigint")
    return counted.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """One row per length that occurs, read as a context limit.

    ``fitting_documents`` and ``fitting_tokens`` belong to documents no longer than the
    limit, ``longer_documents`` is the number above it, ``truncated_tokens`` what remains
    when every document is cut at the limit, and ``quantile`` the share of documents that
    fit.  An empty histogram gives no rows.
    """
    blocks = histogram.withColumn("_block", F.floor(F.col("n_tokens") / LENGTHS_PER_BLOCK))
    tokens = F.col("n_tokens") * F.col("documents")
    # One row per block of lengths: as many as the longest document has blocks.
    above = Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    totals = (
        blocks.groupBy("_block")
        .agg(F.sum("documents").alias("_documents"), F.sum(tokens).alias("_tokens"))
        .select(
            "_block",
            F.coalesce(F.sum("_documents").over(above), F.lit(0)).alias("_documents_above"),
            F.coalesce(F.sum("_tokens").over(above), F.lit(0)).alias("_tokens_above"),
            F.sum("_documents").over(everything).alias("total_documents"),
            F.sum("_tokens").over(everything).alias("total_tokens"),
        )
    )
    longer = (
        Window.partitionBy("_block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    )
    suffixes = blocks.join(totals, "_block").select(
        "n_tokens",
        "documents",
        "total_documents",
        "total_tokens",
        (F.col("_documents_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias(
            "longer_documents"
        ),
        (F.col("_tokens_above") + F.coalesce(F.sum(tokens).over(longer), F.lit(0))).alias("_longer_tokens"),
    )
    fitting_tokens = F.col("total_tokens") - F.col("_longer_tokens")
    fitting = F.col("total_documents") - F.col("longer_documents")
    return suffixes.select(
        F.col("n_tokens").alias("context_limit"),
        "documents",
        fitting.alias("fitting_documents"),
        fitting_tokens.alias("fitting_tokens"),
        "longer_documents",
        (fitting_tokens + F.col("n_tokens") * F.col("longer_documents")).alias("truncated_tokens"),
        "total_tokens",
        (fitting / F.col("total_documents")).alias("quantile"),
    )


def token_length_report(docs: DataFrame, definition: str) -> DataFrame:
    """``context_limits`` of the documents; the histogram is written once and read for all sums."""
    return context_limits(cut_lineage(length_histogram(docs, definition), "token-lengths"))
