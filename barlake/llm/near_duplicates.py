"""Near-duplicate documents: MinHash candidates, exact confirmation, connected groups.

One permutation hashing makes a document's whole signature from a single hash of each
shingle; empty bins borrow from another bin by a fixed random order (optimal
densification).  Bands of the signature are bucket keys.  A bucket of n documents gives
n - 1 candidate links to its smallest member, not all pairs, so candidates grow with the
number of documents.  Their groups are then compared exactly on full shingle sets, so
that no link inside a group depends on which member was the centre.  Large groups are
compared in blocks, and only as far as links to the centres leave documents apart.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.words import mix64, split_words, text_numbers, text_slices
from barlake.session import cut_lineage

SHINGLE_WORDS = 5
# Share of the union, in percent, from which two documents are linked.
MIN_PERCENT = 85
# Chance that two documents just similar enough share no band, and so are never compared.
MISSED = 3e-6
# Longer bands let fewer unlike documents meet, but more bands are needed to miss no link.
MOST_ROWS, MOST_BANDS = 8, 80
# Documents of one candidate group, and their shingles, that are compared with as many in one task.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 2_000_000
PAIRS = "array<struct<low:bigint,high:bigint>>"
# Random odd multipliers, one per shingle position and one for the number of words.
POSITIONS = mix64(np.arange(101, 102 + SHINGLE_WORDS)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text.

    A to Z count as lower case.  A text of 1 to 4 words is one shingle, one without words
    has none.
    """
    words = split_words(texts)
    # Bytes have only A to Z in two cases.
    lowered = (word.encode().lower() for word in words.vocabulary.to_pylist())
    spelled = np.fromiter(map(xxhash.xxh3_64_intdigest, lowered), np.uint64, len(words.vocabulary))
    hashes = spelled[words.codes]
    owner = text_numbers(words.bounds)
    n = np.diff(words.bounds)
    combined = np.zeros(len(hashes), np.uint64)
    for i in range(min(SHINGLE_WORDS, len(hashes))):
        follows = owner[i:] == owner[: len(owner) - i]
        combined[: len(owner) - i] += np.where(follows, hashes[i:] * POSITIONS[i], 0)
    # Shorter texts hash apart from shingles by their number of words.
    combined += (np.minimum(n, SHINGLE_WORDS).astype(np.uint64) * POSITIONS[-1])[owner]
    combined = mix64(combined)
    windows = np.where(n > 0, np.maximum(n - SHINGLE_WORDS + 1, 1), 0)
    return [np.unique(combined[a : a + k]) for a, k in zip(words.bounds[:-1], windows, strict=True)]


def band_shape(min_percent: int) -> tuple[int, int]:
    """Number of bands and rows in each that miss a link at ``min_percent`` in ``MISSED`` of all cases."""
    # Equal sets share every band, so any shape finds them.
    similarity = min(max(min_percent, 1), 99) / 100
    for rows in range(MOST_ROWS, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log1p(-(similarity**rows)))
        if bands <= MOST_BANDS:
            break
    return bands, rows


@lru_cache(maxsize=1)
def _borrowing_order(n_bins: int) -> np.ndarray:
    """For each bin, a random order of all bins in which an empty one looks for a value."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(n_bins), (n_bins, 1)), axis=1)


def band_keys(shingles: np.ndarray, n_bands: int, n_rows: int) -> np.ndarray:
    """Bucket keys of a non-empty sorted shingle set, one per band."""
    n_bins = n_bands * n_rows
    bins = ((shingles >> np.uint64(32)) * np.uint64(n_bins) >> np.uint64(32)).astype(np.int64)
    # Sorted hashes fill the bins in order, so each bin's first hash is its smallest.
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    signature, full = np.zeros(n_bins, np.uint64), np.zeros(n_bins, bool)
    signature[bins[first]], full[bins[first]] = shingles[first], True
    empty = np.flatnonzero(~full)
    order = _borrowing_order(n_bins)[empty]
    signature[empty] = signature[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    table = mix64(signature + np.arange(n_bins, dtype=np.uint64)).reshape(n_bands, n_rows)
    weights = mix64(np.arange(1, n_rows + 1)) | np.uint64(1)
    return mix64((table * weights).sum(axis=1, dtype=np.uint64) + np.arange(n_bands, dtype=np.uint64))


def sign_documents(docs: DataFrame, min_percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` of the shingle set and ``bands`` (null without shingles)."""
    n_bands, n_rows = band_shape(min_percent)

    def sign(batches):
        for batch, texts in text_slices(batches):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array(
                        [band_keys(s, n_bands, n_rows).view(np.int64) if len(s) else None for s in sets],
                        pa.list_(pa.int64()),
                    ),
                ],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def candidate_groups(signed: DataFrame) -> DataFrame:
    """Groups of documents connected by shared buckets: ``id`` and ``component``."""
    buckets = signed.select(F.col("doc_id").alias("a"), F.explode("bands").alias("key"))
    centres = buckets.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last")
    return connected_components(buckets.join(centres, "key").select("a", "b").where("a <> b"))


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Matrix of intersection sizes between two lists of distinct-element sets."""
    sides = np.concatenate([*left, *right])
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    values, codes, counts = np.unique(sides, return_inverse=True, return_counts=True)
    common = counts > 1
    column = np.cumsum(common) - 1
    owner, codes = owner[common[codes]], column[codes[common[codes]]]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    total = np.zeros((len(left), len(right)), np.float32)
    width = 4096
    for start in range(0, int(common.sum()), width):
        a, b = np.searchsorted(codes, (start, start + width))
        present = np.zeros((len(left) + len(right), width), np.float32)
        present[owner[a:b], codes[a:b] - start] = 1
        total += present[: len(left)] @ present[len(left) :].T
    return total


def _spanning_links(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same documents as ``linked`` does, fewer than there are documents."""
    rows, columns = np.nonzero(linked)
    ids, codes = np.unique(np.concatenate([left[rows], right[columns]]), return_inverse=True)
    a, b = codes[: len(rows)], codes[len(rows) :]
    label = np.arange(len(ids))
    while len(a) and (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
    return [(int(ids[i]), int(ids[j])) for i, j in enumerate(label) if i != j]


def blocks_needed() -> Column:
    """Number of blocks, as a fraction, that a group of documents with ``n_shingles`` fills."""
    return F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)


def block_count() -> Column:
    """Blocks into which a group of documents is dealt, at least one document in each."""
    return F.least(F.count(F.lit(1)), F.ceil(blocks_needed()))


def dealt_block(blocks: str) -> Column:
    """Number of a document's block, from 1 to ``blocks``."""
    return F.pmod(F.xxhash64("id"), F.col(blocks)) + 1


def beside_centres(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Each document and the centre with which it shares most buckets, as blocks to compare.

    Documents around a common centre fill several blocks, and the centre joins each of them.
    """
    buckets = members.select("id", "n_shingles").join(classes.select(F.col("class_id").alias("id"), "bands"), "id")
    buckets = buckets.select("id", "n_shingles", F.explode("bands").alias("key"))
    shared = buckets.join(buckets.groupBy("key").agg(F.min("id").alias("centre")), "key").where("id <> centre")
    shared = shared.groupBy("id", "n_shingles", "centre").agg(F.count(F.lit(1)).alias("n"))
    nearest = shared.groupBy("id", "n_shingles").agg(F.max_by("centre", F.struct("n", "centre")).alias("component"))
    nearest = cut_lineage(nearest, "nearest-centres")
    sizes = nearest.groupBy("component").agg(block_count().alias("blocks"))
    around = nearest.join(sizes, "component").withColumn("block", dealt_block("blocks"))
    nothing = F.lit(0).cast("bigint")
    pair = F.struct(nothing.alias("low"), F.col("block").alias("high"))
    every = F.transform(F.sequence(F.lit(1).cast("bigint"), "blocks"), lambda i: F.struct(nothing.alias("low"), i.alias("high")))
    return around.select("id", "component", "block", F.array(pair).alias("pairs")).union(
        sizes.select(F.col("component").alias("id"), "component", nothing.alias("block"), every.alias("pairs"))
    )


def between_parts(members: DataFrame, min_percent: int) -> DataFrame:
    """Documents of large groups as blocks to compare, leaving out what cannot give a new link.

    ``part`` names the documents that are known to be connected.  A part that fills half a
    block has blocks of its own, which are not compared with each other.  Neither are
    blocks of documents whose sets differ too much in size.
    """
    # A little wider than the largest ratio of linked sizes, so these are at most one class apart.
    width = 1.001 * math.log(100 / min(max(min_percent, 1), 99))
    parts = members.groupBy("component", "part").agg(blocks_needed().alias("needed")).where("needed >= 0.5")
    members = members.join(parts.withColumn("own", F.lit(True)).drop("needed"), ["component", "part"], "left").select(
        "id", "component", "n_shingles",
        F.coalesce("own", F.lit(False)).alias("own"),
        F.when(F.col("own"), F.col("part")).otherwise(0).alias("part"),
        F.floor(F.ln("n_shingles") / width).alias("size_class"),
    )
    alike = ["component", "own", "part", "size_class"]
    sizes = cut_lineage(members.groupBy(*alike).agg(block_count().alias("blocks")), "block-sizes")
    numbered = sizes.withColumn("slot", F.explode(F.sequence(F.lit(1).cast("bigint"), "blocks"))).drop("blocks")
    numbered = cut_lineage(numbered.withColumn("block", F.monotonically_increasing_id() + 1), "blocks")
    a, b = numbered.alias("a"), numbered.alias("b")
    pairs = a.join(b, "component").where("a.block <= b.block AND abs(a.size_class - b.size_class) <= 1")
    pairs = pairs.where("NOT (a.own AND b.own AND a.part = b.part)")
    pair = F.struct(F.col("a.block").alias("low"), F.col("b.block").alias("high")).alias("pair")
    ends = pairs.select(pair, F.explode(F.array_distinct(F.array("a.block", "b.block"))).alias("block"))
    ends = ends.groupBy("block").agg(F.collect_list("pair").alias("pairs"))
    placed = members.join(sizes, alike).withColumn("slot", dealt_block("blocks")).join(numbered, [*alike, "slot"])
    return placed.join(ends, "block").select("id", "component", "block", "pairs")


def exact_links(docs: DataFrame, members: DataFrame, min_percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all documents in compared blocks whose full sets are similar enough.

    ``members`` has ``id``, ``component``, ``block`` and ``pairs``, the pairs of blocks of the
    component to which the document's block belongs.  Each pair is compared in a task of
    its own, which returns only as many links as connect its documents.
    """

    def collect(batches):
        for batch, texts in text_slices(batches):
            sets = pa.array([s.view(np.int64) for s in shingle_sets(texts)], pa.list_(pa.int64()))
            columns = [batch.column(c) for c in ("id", "component", "block", "pairs")]
            yield pa.RecordBatch.from_arrays([*columns, sets], ["id", "component", "block", "pairs", "shingles"])

    # Candidates grow with the corpus, so they are never broadcast, and no text is sorted.
    with_text = docs.select(F.col("doc_id").alias("id"), "text").join(members.hint("shuffle_hash"), "id")
    sets = with_text.select("id", "component", "block", "pairs", "text").mapInArrow(
        collect, f"id bigint, component bigint, block bigint, pairs {PAIRS}, shingles array<bigint>"
    )
    dealt = sets.select("id", "component", "block", "shingles", F.inline("pairs"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        within = rows.low.iloc[0] == rows.high.iloc[0]
        left = rows if within else rows[rows.block == rows.low]
        right = rows if within else rows[rows.block == rows.high]
        links = []
        if len(left) and len(right):
            shared = shared_shingles(list(left.shingles), list(right.shingles))
            n_left, n_right = left.shingles.map(len).to_numpy(), right.shingles.map(len).to_numpy()
            union = n_left[:, None] + n_right - shared.astype(np.int64)
            linked = 100 * shared.astype(np.int64) >= min_percent * union
            links = _spanning_links(linked, left.id.to_numpy(), right.id.to_numpy())
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.groupBy("component", "low", "high").applyInPandas(compare, "a bigint, b bigint")


def confirmed_links(docs: DataFrame, groups: DataFrame, classes: DataFrame, min_percent: int) -> DataFrame:
    """Links that connect all documents of candidate groups whose full sets are similar enough.

    ``groups`` has ``id``, ``component`` and ``n_shingles``.  A group that fits a block is
    compared at once.  In larger ones each document first meets the centre of its buckets,
    which connects most near copies; only what is still apart is then compared in full.
    """
    sizes = groups.groupBy("component").agg(block_count().alias("blocks"))
    large = cut_lineage(groups.join(sizes.where("blocks > 1"), "component"), "large-groups")
    nothing = F.lit(0).cast("bigint")
    whole = F.array(F.struct(nothing.alias("low"), nothing.alias("high"))).alias("pairs")
    small = groups.join(sizes.where("blocks = 1"), "component").select("id", "component", nothing.alias("block"), whole)
    if large.isEmpty():
        return exact_links(docs, small, min_percent)
    near = cut_lineage(exact_links(docs, beside_centres(large, classes), min_percent), "links-to-centres")
    parts = connected_components(near).withColumnRenamed("component", "part")
    parted = large.drop("blocks").join(parts, "id", "left").withColumn("part", F.coalesce("part", "id"))
    apart = between_parts(cut_lineage(parted, "parts"), min_percent)
    return near.union(exact_links(docs, small.union(apart), min_percent))


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their sets of 5-word shingles share at least
    ``min_percent`` of their union.  ``component_id`` is the smallest ``doc_id`` reachable
    over links, and only that document is kept.  Equal sets are one class, found by their
    digest, and only a class's first document is compared further.  Texts without words
    (null and empty too) are linked with nothing.  Rows without ``doc_id`` are kept and
    have no component; rows that repeat a ``doc_id`` share its component.
    """
    signed = cut_lineage(sign_documents(docs, min_percent), "signatures")
    classes = signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.first("bands").alias("bands"), F.first("n_shingles").alias("n_shingles")
    )
    classes = cut_lineage(classes.where("class_id IS NOT NULL"), "classes")
    groups = candidate_groups(classes.select(F.col("class_id").alias("doc_id"), "bands"))
    groups = cut_lineage(groups.join(classes.select(F.col("class_id").alias("id"), "n_shingles"), "id"), "groups")
    found = connected_components(confirmed_links(docs, groups, classes, min_percent))
    labels = classes.select("digest", "class_id").join(
        found.select(F.col("id").alias("class_id"), "component"), "class_id", "left"
    )
    labels = labels.select("digest", F.coalesce("component", "class_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
