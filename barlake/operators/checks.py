"""Key and reference checks that block a star load.

Plain Parquet tables enforce no primary or foreign keys, so loads compute the
violations first and refuse to write when any exist.  Keys match exactly:
case and blanks count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _violation(target: str, violation: str, n: DataFrame) -> DataFrame:
    return n.select(
        F.lit(target).alias("target"), F.lit(violation).alias("violation"), "n_rows"
    )


def null_key_rows(rows: DataFrame, key: str, distinct_by: str = "seq") -> DataFrame:
    """One row, n_rows = distinct ``distinct_by`` values of rows with a NULL ``key``."""
    return rows.where(F.col(key).isNull()).agg(F.count_distinct(distinct_by).alias("n_rows"))


def duplicate_key_rows(table: DataFrame, keys: list[str]) -> DataFrame:
    """One row, n_rows = rows whose key appears in more than one row."""
    per_key = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.where(F.col("_c") > 1).agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def check_keys(
    clean_bars: DataFrame,
    events: DataFrame,
    stock_dim: DataFrame,
    price_facts: DataFrame,
    user_dim: DataFrame,
) -> DataFrame:
    """(target, violation, n_rows) for every violation with n_rows > 0."""
    parts = [
        _violation("stock_dim", "null_key", null_key_rows(clean_bars, "ticker")),
        _violation("user_dim", "null_key", null_key_rows(events, "user_id")),
        _violation("stock_dim", "duplicate_key", duplicate_key_rows(stock_dim, ["ticker"])),
        _violation(
            "price_facts", "duplicate_key", duplicate_key_rows(price_facts, ["ticker", "price_date"])
        ),
        _violation("user_dim", "duplicate_key", duplicate_key_rows(user_dim, ["user_id"])),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("n_rows") > 0)


def missing_references(
    facts: DataFrame, dim: DataFrame, key: str, count_distinct: str | None = None
) -> DataFrame:
    """Non-null ``key`` values of ``facts`` without a ``dim`` row: key, n_rows.

    Facts are aggregated per key before the anti join, so the join sees one row
    per key rather than every fact.
    """
    counter = (
        F.count_distinct(count_distinct) if count_distinct else F.count(F.lit(1))
    ).alias("n_rows")
    per_key = facts.where(F.col(key).isNotNull()).groupBy(key).agg(counter)
    return per_key.join(dim.select(key).distinct(), on=key, how="left_anti")


def check_references(
    price_facts: DataFrame, stock_dim: DataFrame, events: DataFrame, user_dim: DataFrame
) -> DataFrame:
    """(source, ref_key, n_rows) for facts and events pointing at a missing dimension row."""
    prices = missing_references(price_facts, stock_dim, "ticker").select(
        F.lit("price_facts").alias("source"), F.col("ticker").alias("ref_key"), "n_rows"
    )
    users = missing_references(events, user_dim, "user_id", count_distinct="seq").select(
        F.lit("user_events").alias("source"),
        F.col("user_id").cast("string").alias("ref_key"),
        "n_rows",
    )
    return prices.unionByName(users)
