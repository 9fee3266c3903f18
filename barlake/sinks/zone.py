"""Dated snapshots in lake zones, their published copies and typed exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barlake import schemas
from barlake.functions import checked_timestamp_from_date
from barlake.functions.dates import parse_date_text
from barlake.sinks.files import create_text, names
from barlake.sources.zone import read_zone, scan_snapshot, snapshot_path, zone_path

# File in a zone whose existing snapshots were all written.
SEEDED = "_seeded"


def write_zone_snapshot(
    batch: DataFrame, root: str, run_date: dt.date, zone: str = "silver"
) -> str:
    """Replace the ``run_date`` snapshot of ``zone`` under ``root``; return its path.

    Other dates are untouched, and an empty batch leaves an empty snapshot.
    """
    return write_dated(batch.select(*schemas.SILVER_DATA_COLUMNS), root, run_date, zone)


def write_dated(rows: DataFrame, root: str, run_date: dt.date, zone: str) -> str:
    """Replace the ``run_date=<d>`` folder of ``zone`` with ``rows`` (any columns).

    The old folder goes only when the new files are complete, so a write that fails keeps it.
    """
    path = snapshot_path(root, run_date, zone)
    written = Observation("snapshot")
    dated = rows.observe(written, F.count(F.lit(1)).alias("n")).withColumn("run_date", F.lit(run_date))
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(
        zone_path(root, zone)
    )
    if not written.get["n"]:
        # Without rows there is no partition to swap in.
        rows.sparkSession.createDataFrame([], rows.schema).write.mode("overwrite").parquet(path)
    return path


def seed_zone(silver: DataFrame, root: str, zone: str = "silver") -> str:
    """Write existing snapshots (a frame with run_date) as the zone's partition folders.

    Happens once: a note in the zone tells that it is complete.  Snapshots that the zone
    holds already stay as they are, so after an aborted attempt only the others are written.
    """
    path, spark = zone_path(root, zone), silver.sparkSession
    if SEEDED in names(spark, path):
        return path
    present = [name.partition("=")[2] for name in names(spark, path) if name.startswith("run_date=")]
    missing = silver.select(*schemas.SILVER.fieldNames()).where(~F.col("run_date").cast("string").isin(present))
    # Snapshots are moved into place as whole folders once all are written.
    missing.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(path)
    create_text(spark, f"{path}/{SEEDED}", "")
    return path


def publish_snapshot(
    source: DataFrame, run_date: dt.date, target_root: str, zone: str = "silver"
) -> DataFrame:
    """Copy one snapshot to a second store under its zone prefix; return the copy.

    ``target_root`` is any Hadoop URI (``file://``, ``hdfs://``, ``s3a://``).
    Only the copy of ``run_date`` is replaced; a failed write raises.
    """
    spark = source.sparkSession
    write_zone_snapshot(scan_snapshot(source, run_date), target_root, run_date, zone)
    return scan_snapshot(read_zone(spark, zone_path(target_root, zone)), run_date)


def export_typed_parquet(snapshot: DataFrame, path: str) -> DataFrame:
    """Write one snapshot as typed, Snappy-compressed Parquet and return it read back.

    The date text becomes a midnight TIMESTAMP_NTZ.  The dates are checked
    before anything is written, so a bad date fails the export and leaves
    ``path`` as it was; the cast in the write is checked as well.
    """
    spark = snapshot.sparkSession
    bad = snapshot.where(F.col("date").isNotNull() & parse_date_text(F.col("date")).isNull())
    first_bad = bad.select("date").limit(1).collect()
    if first_bad:
        raise ValueError(f"invalid date text in snapshot: {first_bad[0]['date']!r}")
    typed = snapshot.select(
        "ticker",
        "company_name",
        "sector",
        checked_timestamp_from_date(F.col("date")).alias("date"),
        F.col("close").cast("double").alias("close"),
        F.col("volume").cast("bigint").alias("volume"),
    )
    typed.write.mode("overwrite").option("compression", "snappy").parquet(path)
    return spark.read.schema(schemas.TYPED_EXPORT).parquet(path)
