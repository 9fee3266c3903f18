"""Reading the standard tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the standard tables with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def scan_bar_batches(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Bars from several delivery folders as one table, duplicates kept.

    One multi-path scan rather than a union per folder, so Spark plans the
    files of all folders as one set of splits.
    """
    return spark.read.schema(schemas.PRICE_BARS).parquet(*paths)


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Concatenate already loaded batches by column name, keeping duplicates."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
