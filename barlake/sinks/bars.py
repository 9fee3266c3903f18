"""All raw bars as delivered, stored by trading day.

A daily run or a replay reads only the days it needs.  Late and corrected bars join their
own day, and days without new bars stay as they are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators import history
from barlake.session import cut_lineage
from barlake.sinks.recorded import TableSet

BARS, DAY = "bars", "bar_date"
DAYS_PER_TASK = 20


@dataclass(frozen=True)
class BarStore:
    """The bars under ``root``, each ``seq`` once."""

    root: str

    @property
    def tables(self) -> TableSet:
        return TableSet(self.root)

    def add(self, bars: DataFrame) -> None:
        """Store a delivery; bars that are stored already, or repeated in it, are left out."""
        spark = bars.sparkSession
        change = self.tables.change(spark)
        # At most one date per calendar day, gathered while the delivery is copied.
        observed = Observation("delivery")
        dated = bars.select(*schemas.PRICE_BARS.fieldNames(), F.to_date("bar_ts").alias(DAY))
        dated = cut_lineage(dated.observe(observed, F.collect_set(DAY).alias("days")), "delivery")
        touched = {day.isoformat() for day in observed.get["days"]}
        stored = self.tables.read(spark, BARS, schemas.PRICE_BARS, touched, change.before)
        change.append(BARS, dated.join(stored, "seq", "left_anti").dropDuplicates(["seq"]), DAY, max(1, len(touched) // DAYS_PER_TASK))
        if change.tables.get(BARS) != change.before.tables.get(BARS, []):
            change.record()

    def read(self, spark: SparkSession, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Bars of the days from ``first`` to ``last`` with their ``bar_date``; other days aren't opened."""
        low, high = (day and day.isoformat() for day in (first, last))
        days = {d for d in self.tables.parts(spark, BARS) if (low or d) <= d <= (high or d)}
        return self.tables.read(spark, BARS, schemas.PRICE_BARS, days).select(F.to_date("bar_ts").alias(DAY), "*")

    def trailing_bars(self, spark: SparkSession, run_date: dt.date, n: int = 5, tickers: DataFrame | None = None) -> DataFrame:
        """``history.trailing_bars`` over the store, which reads only the ``n`` days that it shows."""
        days = sorted(d for d in self.tables.parts(spark, BARS) if d <= run_date.isoformat())[-n:]
        first = dt.date.fromisoformat(days[0]) if days else run_date
        bars = self.read(spark, first, run_date).drop(DAY)
        return history.trailing_bars(bars, run_date, n, tickers=tickers, window_first=first)
