"""Small files and folder listings on any Hadoop file system, from the driver."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    context = spark.sparkContext
    where = context._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(context._jsc.hadoopConfiguration()), where


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder in text order, without hidden ones; none where it doesn't exist."""
    system, where = _locate(spark, folder)
    if not system.exists(where):
        return []
    found = [status.getPath().getName() for status in system.listStatus(where)]
    return sorted(name for name in found if not name.startswith("."))


def read_text(spark: SparkSession, path: str) -> str:
    system, where = _locate(spark, path)
    stream = system.open(where)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file that appears whole or not at all; False where it exists already."""
    system, where = _locate(spark, path)
    _, draft = _locate(spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}")
    stream = system.create(draft, False)
    stream.write(text.encode())
    stream.close()
    if not system.exists(where) and system.rename(draft, where):
        return True
    system.delete(draft, False)
    return False
