"""Gold that grows with new snapshots instead of being computed anew from all of them.

Beside the means, gold keeps the exact sums behind them, and the sums of each snapshot.  A
refresh adds the sums of new snapshots, takes off those of snapshots that were replaced
or removed, and reads no others.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.operators.analytics import averages_of_sums, ticker_sums
from barlake.sinks.files import names
from barlake.sinks.recorded import TableSet
from barlake.sinks.versioned import ROWS
from barlake.sources.zone import read_zone

SNAPSHOT_SUMS = "snapshot_sums"
# Snapshots in the sums, with a digest of their files' names.
INCLUDED = "snapshots"


def snapshot_files(spark: SparkSession, zone: str) -> dict[str, str]:
    """Run date of each snapshot with a digest of its files' names, which change when it is replaced."""
    found = {}
    for name in names(spark, zone):
        if name.startswith("run_date="):
            files = [f for f in names(spark, f"{zone}/{name}") if not f.startswith("_")]
            found[name.partition("=")[2]] = sha256("/".join(files).encode()).hexdigest()[:16]
    return found


def _add_up(sums: DataFrame) -> DataFrame:
    total = [F.sum(c).cast(schemas.TICKER_SUMS[c].dataType).alias(c) for c in ("cents", "shares", "n")]
    return sums.groupBy("ticker").agg(*total).where("n > 0")


def refresh_gold(spark: SparkSession, zone: str, gold_path: str) -> DataFrame:
    """Bring gold up to the snapshots in ``zone``; equals ``ticker_averages`` over all of them."""
    gold = TableSet(gold_path)
    change = gold.change(spark)
    included, present = change.notes.get(INCLUDED, {}), snapshot_files(spark, zone)
    new = {date for date, files in present.items() if included.get(date) != files}
    gone = {date for date, files in included.items() if present.get(date) != files}
    if new or gone or not change.before.number:
        rows = read_zone(spark, zone).where(F.col("run_date").cast("string").isin(sorted(new))) if new else None
        totals = gold.read(spark, ROWS, schemas.TICKER_SUMS, state=change.before) if included else None
        if gone:
            old = gold.read(spark, SNAPSHOT_SUMS, schemas.TICKER_SUMS, gone, change.before)
            totals = totals.unionByName(old.select("ticker", *[(-F.col(c)).alias(c) for c in ("cents", "shares", "n")]))
        added = ticker_sums(rows, "run_date") if new else spark.createDataFrame([], "run_date date, ticker string, cents decimal(38,0), shares decimal(38,0), n bigint")
        change.replace(SNAPSHOT_SUMS, added, "run_date", new | gone)
        written = gold.read(spark, SNAPSHOT_SUMS, schemas.TICKER_SUMS, new, change)
        totals = written if totals is None else totals.unionByName(written)
        change.replace(ROWS, averages_of_sums(_add_up(totals)))
        change.notes[INCLUDED] = present
        change.record()
    return gold.read(spark, ROWS, schemas.GOLD)
