"""Bounded random samples of labelled documents, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def random_rows(rows: DataFrame, most: int, seed: int = 3) -> DataFrame:
    """At most ``most`` rows with a ``doc_id``, the same ones in every run."""
    return rows.where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(most)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and integer ``label`` of at most ``most`` labelled documents.

    The sample of labels is small enough to send to every task, so no text is shuffled to
    find the labelled ones.
    """
    sample = random_rows(labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna(), most)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
