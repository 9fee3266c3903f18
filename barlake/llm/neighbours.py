"""Approximate nearest neighbours by inner product, over a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every vector is put into one of its leaves.  A
query walks the tree best bin first: a priority queue always opens the branch that
promises the largest product.  How many leaves to visit is calibrated on the sample, by
visiting more and more until enough true neighbours are found.  Neighbours in the whole
table lie closer than those in a sample, so the calibration errs on the safe side.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import cut_lineage

NEIGHBOURS = 20
# Vectors on which the tree is fitted and calibrated.
SAMPLE_VECTORS = 20_000
CALIBRATION_QUERIES = 400
TARGET_RECALL = 0.97
BRANCHES = 8
LEAF_SAMPLE = 250
# Vectors and queries that one task compares.
SHARD_VECTORS = 10_000
SHARD_QUERIES = 10_000
# Products held in memory at once.
MATRIX_VALUES = 5_000_000


class VectorTree:
    """Hierarchical k-means tree; ``visits`` leaves reach the wanted recall on the sample."""

    def __init__(self, sample: np.ndarray, k: int, target_recall: float = TARGET_RECALL):
        self.centres: list[np.ndarray] = []
        self.spreads: list[float] = []
        self.children: list[list[int]] = []
        self.leaves: dict[int, int] = {}
        self.random = np.random.default_rng(11)
        self._grow(sample)
        self.visits = self._calibrate(sample, k, target_recall)

    def _grow(self, rows: np.ndarray) -> int:
        node = len(self.centres)
        centre = rows.mean(axis=0) if len(rows) else np.zeros(rows.shape[1])
        self.centres.append(centre)
        # Deviation of the members' products with a unit vector, on average over directions.
        self.spreads.append(float(np.sqrt(np.square(rows - centre).mean())) if len(rows) else 0.0)
        self.children.append([])
        parts = self._split(rows) if len(rows) > LEAF_SAMPLE else []
        if len(parts) > 1:
            self.children[node] = [self._grow(part) for part in parts]
        else:
            self.leaves[node] = len(self.leaves)
        return node

    def _split(self, rows: np.ndarray) -> list[np.ndarray]:
        centres = rows[self.random.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(12):
            nearest = closest(rows, centres)
            filled = np.unique(nearest)
            centres = np.stack([rows[nearest == i].mean(axis=0) for i in filled])
        nearest = closest(rows, centres)
        return [rows[nearest == i] for i in np.unique(nearest)]

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """Leaf number of each vector, by the nearest centre at every level."""
        found = np.zeros(len(rows), np.int64)
        waiting = [(0, np.arange(len(rows)))]
        while waiting:
            node, at = waiting.pop()
            if node in self.leaves:
                found[at] = self.leaves[node]
                continue
            below = self.children[node]
            nearest = closest(rows[at], np.stack([self.centres[c] for c in below]))
            waiting += [(child, at[nearest == i]) for i, child in enumerate(below) if (nearest == i).any()]
        return found

    def visiting_order(
        self, query: np.ndarray, visits: int, sizes: dict[int, int] | None = None, least: int = 0
    ) -> list[int]:
        """The first ``visits`` leaves in the order in which the search opens them.

        More follow until those opened hold ``least`` vectors, by the ``sizes`` of the leaves.
        """
        size = float(np.linalg.norm(query))
        queue, order, held = [(0.0, 0)], [], 0
        while queue and (len(order) < visits or held < least):
            _, node = heapq.heappop(queue)
            if node in self.leaves:
                order.append(self.leaves[node])
                held += sizes.get(order[-1], 0) if sizes else 0
            for child in self.children[node]:
                promise = float(self.centres[child] @ query) + 3 * size * self.spreads[child]
                heapq.heappush(queue, (-promise, child))
        return order

    def _calibrate(self, sample: np.ndarray, k: int, target_recall: float) -> int:
        if len(self.leaves) == 1:
            return 1
        queries = self.random.choice(len(sample), min(CALIBRATION_QUERIES, len(sample)), replace=False)
        leaf = self.leaf_of(sample)
        needed = []
        for q in queries:
            products = sample @ sample[q]
            products[q] = -np.inf
            true = np.argpartition(-products, min(k, len(sample) - 1) - 1)[:k]
            rank = np.empty(len(self.leaves), np.int64)
            rank[self.visiting_order(sample[q], len(self.leaves))] = np.arange(1, len(self.leaves) + 1)
            needed.append(rank[leaf[true]])
        return int(np.quantile(np.concatenate(needed), target_recall, method="higher"))


def closest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Number of the centre nearest to each row."""
    return (np.square(centres).sum(axis=1) - 2 * (rows @ centres.T)).argmin(axis=1)


def best_products(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Query number, id and product of each query's ``k`` largest products, ties to smaller ids."""
    products = queries @ vectors.T
    k = min(k, len(ids))
    least = -np.partition(-products, k - 1, axis=1)[:, k - 1 : k]
    # The matrix product may round differently by its shape; the kept ones are summed anew.
    row, column = np.nonzero(products >= least - 1e-9 * np.maximum(np.abs(least), 1))
    exact = (queries[row] * vectors[column]).sum(axis=1)
    order = np.lexsort((ids[column], -exact, row))
    row, column, exact = row[order], column[order], exact[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], ids[column[place < k]], exact[place < k]


def distinct_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """One row per different vector: the smallest id as ``class_id`` and its ``members``.

    Of equal vectors only the ``k`` smallest ids can be among anyone's nearest, so the
    rest are left out before the shuffle.
    """
    place = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("_place", place)
        .where(F.col("_place") <= k)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("class_id"), F.sort_array(F.collect_list("vec_id")).alias("members"))
    )


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors with an id, of finite numbers that are not all zero, as doubles."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite)
    usable = usable.where(F.exists("embedding", lambda x: x != 0))
    return usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), values.alias("embedding"))


def _stack(column: pd.Series, width: int) -> np.ndarray:
    return np.stack(column.to_list()) if len(column) else np.empty((0, width))


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = NEIGHBOURS, target_recall: float = TARGET_RECALL
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest vectors of each query.

    ``is_query`` is a condition on ``vec_id``.  Nearest is the largest inner product, in
    double precision, ties to the smaller id; a query is not its own neighbour.  With
    fewer vectors, all are returned.  Vectors that are null, zero, or hold null or
    non-finite numbers take no part, nor do those of another length than most of the
    sample.  Equal vectors are searched once, so any number of copies adds no work.
    """
    usable = usable_vectors(vectors)
    classes = cut_lineage(distinct_vectors(usable, k + 1), "vectors")
    sample = classes.orderBy(F.xxhash64("class_id")).limit(SAMPLE_VECTORS).select("embedding").toPandas()
    width = int(sample.embedding.map(len).mode().max()) if len(sample) else 0
    tree = VectorTree(_stack(sample.embedding[sample.embedding.map(len) == width], width), k, target_recall)
    classes = classes.where(F.size("embedding") == width)

    def place(batches):
        for rows in batches:
            yield rows.assign(leaf=tree.leaf_of(_stack(rows.embedding, width)))

    index = classes.select("class_id", "embedding").mapInPandas(
        place, "class_id bigint, embedding array<double>, leaf bigint"
    )
    index = cut_lineage(index, "index")
    # Leaves in tree order share a shard until it is full; a larger leaf gets several.
    sizes = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}
    shards, next_shard, room = {}, 0, 0
    for leaf in range(len(tree.leaves)):
        size = sizes.get(leaf, 0)
        if size > room:
            parts, room = math.ceil(size / SHARD_VECTORS), SHARD_VECTORS
            first, next_shard = next_shard, next_shard + parts
            shards[leaf] = list(range(first, next_shard))
            room = 0 if parts > 1 else room - size
        else:
            shards[leaf] = [next_shard - 1] if size else []
            room -= size

    asked = usable.where(is_query).join(classes.select("embedding", "class_id"), "embedding")
    asked = cut_lineage(asked.select(F.col("vec_id").alias("query_id"), "class_id"), "queries")
    different = asked.select("class_id").distinct()
    blocks = max(1, math.ceil(different.count() / SHARD_QUERIES))

    def visit(batches):
        for rows in batches:
            found = []
            for class_id, vector in zip(rows.class_id, rows.embedding, strict=True):
                leaves: dict[int, list[int]] = {}
                for leaf in tree.visiting_order(vector, tree.visits, sizes, k + 1):
                    for shard in shards[leaf]:
                        leaves.setdefault(shard, []).append(leaf)
                found += [(shard, class_id, vector, wanted) for shard, wanted in leaves.items()]
            yield pd.DataFrame(found, columns=["shard", "class_id", "embedding", "leaves"])

    queries = different.join(classes.select("class_id", "embedding"), "class_id").mapInPandas(
        visit, "shard bigint, class_id bigint, embedding array<double>, leaves array<bigint>"
    )
    queries = queries.withColumn("block", F.pmod(F.xxhash64("class_id"), F.lit(blocks)))

    def deal(batches):
        for rows in batches:
            shard = [
                shards[leaf][class_id % len(shards[leaf])]
                for leaf, class_id in zip(rows.leaf, rows.class_id, strict=True)
            ]
            yield rows.assign(shard=shard)

    dealt = index.mapInPandas(deal, "class_id bigint, embedding array<double>, leaf bigint, shard bigint")
    dealt = dealt.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))))

    def compare(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        asking, wanted = _stack(queries.embedding, width), queries.leaves.map(set)
        found = []
        for leaf, rows in members.groupby("leaf"):
            at = np.flatnonzero([leaf in w for w in wanted])
            vectors, ids = _stack(rows.embedding, width), rows.class_id.to_numpy()
            for part in np.array_split(at, math.ceil(len(at) * len(ids) / MATRIX_VALUES)) if len(at) else []:
                row, near, score = best_products(asking[part], vectors, ids, k + 1)
                found.append(pd.DataFrame({"query_class": queries.class_id.to_numpy()[part[row]], "class_id": near, "score": score}))
        if not found:
            return pd.DataFrame({"query_class": [], "class_id": [], "score": []})
        ranked = pd.concat(found).sort_values(["query_class", "score", "class_id"], ascending=[True, False, True])
        return ranked.groupby("query_class").head(k + 1)

    found = (
        queries.groupBy("shard", "block")
        .cogroup(dealt.groupBy("shard", "block"))
        .applyInPandas(compare, "query_class bigint, class_id bigint, score double")
    )
    best = Window.partitionBy("query_class").orderBy(F.desc("score"), "class_id")
    found = found.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k + 1)
    expanded = found.join(classes.select("class_id", "members"), "class_id").select(
        "query_class", "score", F.explode("members").alias("vec_id")
    )
    best = Window.partitionBy("query_class").orderBy(F.desc("score"), "vec_id")
    expanded = expanded.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= k + 1)
    answers = expanded.groupBy(F.col("query_class").alias("class_id")).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("near")
    )
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return asked.join(answers, "class_id").select("query_id", F.posexplode(others).alias("at", "found")).select(
        "query_id",
        (F.col("at") + 1).cast("int").alias("rank"),
        F.col("found.vec_id").alias("vec_id"),
        (-F.col("found.far")).alias("score"),
    )
