"""Merkle tree over a dataset: one digest that stands for all rows, and proofs for each row.

Rows are leaves, in the order of their keys within each group.  Sixteen nodes in a row
make one node of the level above, up to a root per group and one over all groups.  Trees
are persistent: a changed leaf gives a new version that copies only the nodes on its way to
the root and shares all others.  So any number of versions, one for each changed row, fit
beside one stored tree.

The tree is cut into aligned blocks of 4096 nodes and their three levels.  A task folds
whole blocks; their tops are the nodes of the next round, so no task ever holds a tree.
On the way back each block gets what lies beside its path further up, and with it carries
its own versions on to the root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from barlake.operators.keys import number_in_order
from barlake.session import cut_lineage

FANOUT = 16
# Levels of the tree that one task folds at once.
LEVELS = 3
HEX_DIGITS = 64
LEAVES_PER_TASK = 1_000_000
# Bits of monotonically_increasing_id that number the rows of one partition.
ROW_BITS = 33

NODES = "tree bigint, pos bigint, size bigint, digest string"
PATHS = "tree bigint, pos bigint, beside array<string>, subroot string, root string"
MANIFEST = (
    "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, "
    "copied array<string>, folded_root string, verified boolean"
)


def leaf_digest(*values: Column) -> Column:
    """SHA-256 in hex of the values, each as its length in bytes, ``:`` and its text; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node_digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class BlockTree:
    """The nodes over consecutive ``digests`` of a tree that has ``size`` nodes on their level."""

    def __init__(self, digests: list[str], size: int, levels: int = LEVELS):
        self.runs: list[list[str]] = []
        while len(self.runs) < levels if size > FANOUT**levels else len(digests) > 1:
            runs = ["".join(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)]
            self.runs.append(runs)
            digests = [node_digest(run) for run in runs]
        self.top = digests[0]

    def beside(self, leaf: int) -> list[str]:
        """Digests to the left and to the right of the leaf's path, level by level."""
        found = []
        for runs in self.runs:
            leaf, place = divmod(leaf, FANOUT)
            at = place * HEX_DIGITS
            found += [runs[leaf][:at], runs[leaf][at + HEX_DIGITS :]]
        return found


def copy_path(digest: str, beside: list[str]) -> list[str]:
    """Nodes that a version with another leaf ``digest`` has of its own, up to its root."""
    copied = []
    for left, right in zip(beside[::2], beside[1::2], strict=True):
        digest = node_digest(left + digest + right)
        copied.append(digest)
    return copied


def whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each block, which may reach over several batches."""
    held, current = [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy() for c in ("tree", "block")])
        turns = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for start, stop in pairwise([0, *turns.tolist(), batch.num_rows]):
            if start == stop:
                continue
            key = tuple(keys[:, start])
            if held and key != current:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            current = key
    if held:
        yield pa.Table.from_batches(held)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows as record batches, since most blocks of small trees give only one row."""
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*held), strict=True)), schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pydict(dict(zip(schema.names, zip(*held), strict=True)), schema)


def dealt_in_blocks(nodes: DataFrame) -> DataFrame:
    """Each block whole in one task, its nodes in order.  A block is small, whatever its tree."""
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "pos")


def fold_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """The top node of each block, as nodes of the next round."""
    schema = pa.schema([("tree", pa.int64()), ("pos", pa.int64()), ("size", pa.int64()), ("digest", pa.string())])

    def fold(batches):
        def tops():
            for block in whole_blocks(batches):
                size = block["size"][0].as_py()
                top = BlockTree(block["digest"].to_pylist(), size, levels).top
                yield block["tree"][0].as_py(), block["block"][0].as_py(), -(-size // FANOUT**levels), top

        return in_batches(tops(), schema)

    placed = nodes.select("tree", F.expr(f"pos div {FANOUT**levels}").alias("block"), "pos", "size", "digest")
    return dealt_in_blocks(placed).mapInArrow(fold, NODES)


def rounds_to_the_top(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes of every round, the last with one node per tree."""
    rounds = [nodes]
    while not rounds[-1].where("size > 1").isEmpty():
        rounds.append(cut_lineage(fold_blocks(rounds[-1], levels), "merkle-nodes"))
    return rounds


def with_paths(nodes: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """Nodes in blocks, each led by a row with the path of its top node."""
    nodes = nodes.withColumn("block", F.expr(f"pos div {FANOUT**levels}"))
    above = paths.withColumnRenamed("pos", "block").withColumn("pos", F.lit(-1).cast("bigint"))
    return dealt_in_blocks(nodes.unionByName(above, allowMissingColumns=True))


def lead_down(nodes: DataFrame, paths: DataFrame, levels: int) -> DataFrame:
    """The path of every node, from those of the blocks' top nodes."""
    schema = pa.schema(
        [("tree", pa.int64()), ("pos", pa.int64()), ("beside", pa.list_(pa.string())), ("subroot", pa.string()), ("root", pa.string())]
    )

    def lead(batches):
        def found():
            for block in whole_blocks(batches):
                above = block.slice(0, 1).to_pylist()[0]
                rows = block.slice(1)
                tree = BlockTree(rows["digest"].to_pylist(), rows["size"][0].as_py(), levels)
                for i, pos in enumerate(rows["pos"].to_pylist()):
                    yield above["tree"], pos, tree.beside(i) + above["beside"], above["subroot"], above["root"]

        return in_batches(found(), schema)

    return with_paths(nodes, paths, levels).mapInArrow(lead, PATHS)


def place_leaves(leaves: DataFrame) -> DataFrame:
    """Leaves with ``tree``, which rises with ``source``, and ``pos`` and ``size`` within it.

    Ranges of sorted leaves are written once, and the small table of what each range holds
    of each source tells where its leaves stand.
    """
    counted = Observation("leaves")
    leaves = cut_lineage(leaves.observe(counted, F.count(F.lit(1)).alias("n")), "leaves")
    order = ["source", "doc_id", "digest"]
    ranges = max(1, math.ceil(counted.get["n"] / LEAVES_PER_TASK))
    ordered = leaves.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    ordered = cut_lineage(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    ordered = ordered.withColumn("range", F.shiftright("at", ROW_BITS))
    held = ordered.groupBy("range", "source").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("source")
    earlier = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select(
        F.col("range").alias("r"),
        F.col("source").alias("s"),
        "first",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.min("first").over(whole).alias("tree"),
        F.sum("n").over(whole).alias("size"),
    )
    placed = ordered.join(held, (F.col("range") == F.col("r")) & F.col("source").eqNullSafe(F.col("s")))
    pos = F.col("before") + F.col("at") - F.col("first")
    return placed.select("tree", pos.alias("pos"), "size", "digest", "doc_id", "changed")


def build_manifest(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """The tree's digests and a proof for every leaf, and the version that each changed leaf makes.

    ``leaves`` has ``source``, ``doc_id``, ``digest`` and ``changed``, the digest of the row as
    it is now, null if it was not looked at again.  Each source has a tree in the order of
    ``doc_id``, and their roots, in the order of ``source`` (nulls first, then by bytes), are
    leaves of the tree over all.

    Columns: ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``proof_sha256`` (digest of
    all nodes beside the leaf's path), ``copied`` (nodes that the changed leaf's version has of
    its own, null without one), ``folded_root`` (that version's root) and ``verified`` (whether it
    equals ``root``).  Repeated rows are leaves each time, and an empty table gives no rows.
    """
    rounds = rounds_to_the_top(place_leaves(leaves), levels)
    subroots, n = number_in_order(rounds[-1].select("tree", "digest"), "tree", -1, "pos")
    subroots = cut_lineage(subroots, "subroots")
    size = F.lit(n).cast("bigint").alias("size")
    upper = rounds_to_the_top(subroots.select(F.lit(-1).cast("bigint").alias("tree"), "pos", size, "digest"), levels)
    nothing = F.array().cast("array<string>")
    paths = upper[-1].select(
        "tree", "pos", nothing.alias("beside"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root")
    )
    for nodes in reversed(upper[:-1]):
        paths = lead_down(nodes, paths, levels)
    paths = paths.select("pos", "beside", "root").join(subroots.withColumnRenamed("digest", "subroot"), "pos")
    paths = paths.select("tree", F.lit(0).cast("bigint").alias("pos"), "beside", "subroot", "root")
    for nodes in reversed(rounds[1:-1]):
        paths = lead_down(nodes, paths, levels)

    def prove(batches):
        for block in whole_blocks(batches):
            above = block.slice(0, 1).to_pylist()[0]
            rows = block.slice(1)
            digests, changed = rows["digest"].to_pylist(), rows["changed"].to_pylist()
            tree = BlockTree(digests, rows["size"][0].as_py(), levels)
            further, root = "".join(above["beside"]), above["root"]
            proofs, copied, folded = [], [], []
            for i, digest in enumerate(changed):
                beside = tree.beside(i)
                proofs.append(node_digest("".join(beside) + further))
                copied.append(None if digest is None else copy_path(digest, beside + above["beside"]))
                # A lone leaf is the root itself.
                folded.append(root if digest is None else [digest, *copied[-1]][-1])
            yield pa.RecordBatch.from_arrays(
                [
                    rows["doc_id"].combine_chunks(),
                    pa.array(digests),
                    pa.array([above["subroot"]] * len(digests)),
                    pa.array([root] * len(digests)),
                    pa.array(proofs),
                    pa.array(copied, pa.list_(pa.string())),
                    pa.array(folded),
                    pa.array([f == root for f in folded]),
                ],
                ["doc_id", "leaf", "subroot", "root", "proof_sha256", "copied", "folded_root", "verified"],
            )

    return with_paths(rounds[0], paths, levels).mapInArrow(prove, MANIFEST)
