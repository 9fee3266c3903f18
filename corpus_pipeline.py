"""Prepares a training corpus from raw documents, in five stages.

Documents of low quality go, one of each group of near copies stays, secrets are blotted
out, sources are mixed to their weights, and the result is packed into token sequences.
Each stage is written as Parquet and read again by the next, so a stage that fails or
loses executors starts from the last complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import mixing, near_duplicates, packing, quality, queries, secrets
from barlake.session import cut_lineage

# Share of common shingles, in percent, from which one of two documents adds too little to train on.
NEAR_COPY_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality model, learned from all labels, rejects."""
    labelled = queries.read(spark, sf_dir, "documents")
    model = quality.fit_quality_model(labelled, queries.read(spark, sf_dir, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.where(F.col("score") >= quality.THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies, and each row once."""
    dropped = near_duplicates.near_duplicates(docs, NEAR_COPY_PERCENT).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def blot_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents until each source has its share of the words."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in the training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_definition())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", blot_out_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder of tables."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
