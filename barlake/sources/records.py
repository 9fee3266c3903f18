"""Loose records delivered as JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake import schemas


def scan_records(
    spark: SparkSession, path: str, schema: StructType = schemas.USER_EVENTS
) -> DataFrame:
    """Read JSON-lines records into a typed table with a fixed schema.

    One object per line; JSON null becomes NULL, timestamps are ISO text with no
    zone.  Text is kept exactly as delivered.  A line that does not parse fails
    the read instead of silently becoming a row of NULLs.
    """
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .json(path)
    )
