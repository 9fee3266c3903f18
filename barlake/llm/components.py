"""Connected components of a link table, by repeated hooking to the smallest neighbour.

Each round replaces every link by links to the smallest id in its neighbourhood, first
for larger neighbours, then for smaller ones, until only stars around each component's
smallest member remain.  The number of rounds grows with the logarithm of the longest
chain.  Links stay distributed; each round is written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import cut_lineage


def _hook_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hook_smaller(links: DataFrame) -> DataFrame:
    nearest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(nearest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
    return moved.union(nearest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in links ``a``, ``b``.

    Links from an id to itself and links with a null are ignored; ids without any other
    link are absent, so an empty table gives no rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = cut_lineage(links.distinct(), "links")
    state = None
    while True:
        # Equal row count and equal sum of row hashes in two rounds: nothing has moved.
        row = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if tuple(row) == state:
            break
        state = tuple(row)
        links = cut_lineage(_hook_smaller(_hook_larger(links)), "links")
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("id"), "component").distinct())
