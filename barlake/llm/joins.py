"""Joins with a table of one row per key, where a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is common if it holds more than one in so many rows, so there are fewer common keys than this.
COMMON_SHARE = 1000


def join_common(rows: DataFrame, table: DataFrame, common: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table`` on ``key``, without moving the rows of ``common`` keys.

    ``common`` holds these keys, fewer than ``COMMON_SHARE``.  Their part of the table is
    broadcast, so their rows stay spread over all tasks.
    """
    common = F.broadcast(common)
    there = F.broadcast(table.join(common, key, "left_semi"))
    return rows.join(common, key, "left_semi").join(there, key, how).unionByName(
        rows.join(common, key, "left_anti").join(table, key, how)
    )


def join_one(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table``, which has each ``key`` once; ``how`` is inner or left."""
    total = F.count(F.lit(1))
    n = rows.agg(total).first()[0]
    common = rows.where(F.col(key).isNotNull()).groupBy(key).agg(total.alias("n")).where(F.col("n") * COMMON_SHARE > n)
    keys = common.select(key).collect()
    if not keys:
        return rows.join(table, key, how)
    return join_common(rows, table, rows.sparkSession.createDataFrame(keys, rows.select(key).schema), key, how)
