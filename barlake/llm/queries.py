"""Ready-made training-data jobs over a folder of the standard tables.

Each is a function of (spark, folder) that applies one operator to its whole table and
returns the result in digest form.  Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import (
    merkle,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repetition,
    secrets,
    token_lengths,
    toxicity,
    warc,
)
from barlake.llm.tokens import read_definition
from barlake.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_definition() -> str:
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives every page and reads the records back, without their payloads."""
    records = warc.archive_pages(spark, read(spark, folder, "pages"), scratch_path(spark, "warc"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def count_token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """What every context limit keeps and cuts, over all documents."""
    return token_lengths.token_length_report(read(spark, folder, "documents"), tokenizer_definition())


def check_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether the rules keep it."""
    return repetition.repetition_rules(read(spark, folder, "documents"))


def predict_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four of five folds of the labels."""
    docs, held_out = read(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 0
    model = quality.fit_quality_model(docs, read(spark, folder, "labels").where(~held_out))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    predicted = (F.col("score") >= quality.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_definition(), with_ids=False)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"))


def predict_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from two of three folds of the labels."""
    docs, held_out = read(spark, folder, "documents"), fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit_toxicity_model(docs, read(spark, folder, "labels").where(~held_out))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted mix takes from every document."""
    return mixing.mix_report(read(spark, folder, "documents"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the pattern finds, and all spans."""
    found = secrets.find_secrets(read(spark, folder, "documents"))

    def of_kinds(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(k)).cast("bigint").alias(f"n_{k}") for k in secrets.PATTERN_KINDS]
    base = secrets.span_list(of_kinds(*secrets.PATTERN_KINDS))
    return found.select(
        "doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans")
    )


def check_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, checked where every fifth one had its text put in lower case."""
    docs = read(spark, folder, "documents")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    now = merkle.leaf_digest(*row, F.translate("text", upper, upper.lower()))
    leaves = docs.select(
        "source",
        "doc_id",
        merkle.leaf_digest(*row, F.col("text")).alias("digest"),
        F.when(fold(F.col("doc_id"), 5) == 0, now).alias("changed"),
    )
    return merkle.build_manifest(leaves).drop("copied")
