"""Reading lake zones: Parquet datasets partitioned by ``run_date=YYYY-MM-DD``.

The zone root is read (not a ``*.parquet`` glob, which would miss the
partition folders), with the silver schema, so every snapshot and every
duplicate row is kept and ``run_date`` comes from the folder name.  Range
filters on ``run_date`` prune whole folders before any file is opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake import schemas


def zone_path(root: str, zone: str = "silver") -> str:
    return f"{root.rstrip('/')}/{zone}"


def snapshot_path(root: str, run_date: dt.date, zone: str = "silver") -> str:
    return f"{zone_path(root, zone)}/run_date={run_date.isoformat()}"


def read_zone(spark: SparkSession, path: str) -> DataFrame:
    """Every row of the zone at ``path`` (a zone root or a table with run_date)."""
    return spark.read.schema(schemas.SILVER).parquet(path)


def scan_zone(
    zone: DataFrame,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> DataFrame:
    """Rows with run_date in [first, last], duplicates kept, columns unchanged."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col("run_date") >= F.lit(first))
    if last is not None:
        cond = cond & (F.col("run_date") <= F.lit(last))
    return zone.where(cond).select(*schemas.SILVER.fieldNames())


def scan_snapshot(zone: DataFrame, run_date: dt.date) -> DataFrame:
    """The rows of one dated snapshot, pruned to its partition."""
    return scan_zone(zone, run_date, run_date)
