"""The price star (stock_dim, price_facts) and the user star stored as Parquet.

Each star is a set of tables that change together (see ``sinks.recorded``), so a load
brings its dimension rows, its facts and its notes all at once or not at all.  The largest
fact id is noted with every load, so the next one never looks for it.  Price facts are
stored by month, so that merges and restatements read and write only the months they touch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barlake import schemas
from barlake.operators.keys import max_key
from barlake.operators.merges import upsert_dimension, user_changes
from barlake.sinks.recorded import Change, TableSet

MAX_ID = "max_fact_id"
REPLACED_FACTS = StructType([*schemas.FACT_CHANGES.fields, StructField("version", LongType(), True)])


def months_of(dates: Iterable[dt.date]) -> set[str]:
    """The parts of the price facts that hold these dates."""
    return {date.replace(day=1).isoformat() for date in dates}


def _by_month(facts: DataFrame) -> DataFrame:
    return facts.select(*schemas.PRICE_FACTS.fieldNames(), F.trunc("price_date", "month").alias("month"))


@dataclass(frozen=True)
class PriceStar:
    """The price star's tables under ``root``."""

    root: str

    @property
    def tables(self) -> TableSet:
        return TableSet(self.root)

    def ensure(self, spark: SparkSession, dim: DataFrame | None = None, facts: DataFrame | None = None) -> None:
        """Create the tables when missing, from existing rows when given; keep existing ones."""
        change = self.tables.change(spark)
        if change.before.number:
            return
        self.tables.refuse_unrecorded(spark, "stock_dim", "price_facts")
        dim = dim if dim is not None else spark.createDataFrame([], schemas.STOCK_DIM)
        change.replace("stock_dim", dim.select(*schemas.STOCK_DIM.fieldNames()))
        change.notes[MAX_ID] = 0
        if facts is not None:
            change.replace("price_facts", _by_month(facts), "month")
            change.notes[MAX_ID] = max_key(facts, "fact_id")
        change.record()

    def dim(self, spark: SparkSession) -> DataFrame:
        return self.tables.read(spark, "stock_dim", schemas.STOCK_DIM)

    def facts(self, spark: SparkSession, dates: Iterable[dt.date] | None = None) -> DataFrame:
        """The facts; with ``dates``, only the months that hold them."""
        months = None if dates is None else months_of(dates)
        return self.tables.read(spark, "price_facts", schemas.PRICE_FACTS, months)

    def load(self, dims: DataFrame, facts: DataFrame | None, max_id: int, change: Change | None = None) -> None:
        """Add new dimension rows and facts, whose largest id is ``max_id``, as one change."""
        change = change or self.tables.change(dims.sparkSession)
        change.append("stock_dim", dims.select(*schemas.STOCK_DIM.fieldNames()))
        if facts is not None:
            change.append("price_facts", _by_month(facts), "month")
            change.notes[MAX_ID] = max_id
        change.record()

    def append_facts(self, rows: DataFrame) -> None:
        """Add facts that have their ids already."""
        spark = rows.sparkSession
        largest = max(self.id_mark(spark), max_key(rows, "fact_id"))
        self.load(spark.createDataFrame([], schemas.STOCK_DIM), rows, largest)

    def restate(self, changes: DataFrame) -> None:
        """Put the new values of ``changes`` in place and keep the old ones; other months stay as they are."""
        spark = changes.sparkSession
        # At most one date per calendar day.
        dates = [r["price_date"] for r in changes.select("price_date").distinct().collect()]
        after = changes.select("fact_id", "new_close", "new_volume", F.lit(True).alias("changed"))
        restated = self.facts(spark, dates).join(after, "fact_id", "left").withColumns({
            "close_price": F.when(F.col("changed"), F.col("new_close")).otherwise(F.col("close_price")),
            "volume": F.when(F.col("changed"), F.col("new_volume")).otherwise(F.col("volume")),
        })
        change = self.tables.change(spark)
        change.append("replaced_facts", changes.withColumn("version", F.lit(change.before.number).cast("bigint")))
        change.replace("price_facts", _by_month(restated), "month", months_of(dates))
        change.record()

    def replaced_facts(self, spark: SparkSession) -> DataFrame:
        """Every replaced value, with the number of the last record that held it as ``version``."""
        return self.tables.read(spark, "replaced_facts", REPLACED_FACTS)

    def id_mark(self, spark: SparkSession) -> int:
        """Largest stored fact id, 0 before any."""
        return self.tables.state(spark).notes.get(MAX_ID, 0)


@dataclass(frozen=True)
class UserStar:
    """The user star's tables under ``root``."""

    root: str

    @property
    def tables(self) -> TableSet:
        return TableSet(self.root)

    def ensure(self, spark: SparkSession, dim: DataFrame | None = None) -> None:
        """Create the tables when missing, the users from existing rows when given; keep existing ones."""
        change = self.tables.change(spark)
        if change.before.number:
            return
        self.tables.refuse_unrecorded(spark, "user_dim", "fact_spending")
        dim = dim if dim is not None else spark.createDataFrame([], schemas.USER_DIM)
        change.replace("user_dim", dim.select(*schemas.USER_DIM.fieldNames()))
        change.notes[MAX_ID] = 0
        change.record()

    def dim(self, spark: SparkSession) -> DataFrame:
        """The users: the last whole version with all changes since then."""
        state = self.tables.state(spark)
        whole = self.tables.read(spark, "user_dim", schemas.USER_DIM, state=state)
        if not state.tables.get("user_changes"):
            return whole
        return upsert_dimension(whole, self.tables.read(spark, "user_changes", schemas.USER_CHANGES, state=state))

    def upsert_users(self, events: DataFrame) -> None:
        """Apply spending events to the users; applying them again changes nothing.

        Only the changed users are written, whatever the size of the dimension.
        """
        change = self.tables.change(events.sparkSession)
        change.append("user_changes", user_changes(events))
        change.record()

    def compact_users(self, spark: SparkSession) -> None:
        """Write the users as a new whole version, so that reads have no changes to merge."""
        change = self.tables.change(spark)
        change.replace("user_dim", self.dim(spark).select(*schemas.USER_DIM.fieldNames()))
        change.clear("user_changes")
        change.record()

    def stored_facts(self, spark: SparkSession) -> DataFrame:
        return self.tables.read(spark, "fact_spending", schemas.FACT_SPENDING_STORED)

    def facts(self, spark: SparkSession) -> DataFrame:
        return self.stored_facts(spark).select(*schemas.FACT_SPENDING.fieldNames())

    def loaded(self, spark: SparkSession) -> DataFrame:
        return self.tables.read(spark, "loaded_batches", schemas.LOADED_BATCHES)

    def failed(self, spark: SparkSession) -> DataFrame:
        return self.tables.read(spark, "failed_batches", schemas.FAILED_BATCHES)
