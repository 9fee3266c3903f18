"""Datasets replaced as a whole: a reader sees either the old version or the complete new one."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake.sinks.recorded import TableSet

ROWS = "rows"


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The Parquet rows under ``path``, None where nothing exists; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """Rows of the current version, None when never written."""
    state = TableSet(path).state(spark)
    return TableSet(path).read(spark, ROWS, schema, state=state) if state.number else None


def write_version(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next version under ``path``, record it and return its number."""
    change = TableSet(path).change(df.sparkSession)
    change.tables.clear()
    change.notes.clear()
    change.replace(ROWS, df)
    return change.record()
