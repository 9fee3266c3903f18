"""Session-level helpers: scratch locations for staged writes and lineage cuts.

Scratch data lives under the folder the cluster names in ``spark.checkpoint.dir``,
which is shared by every executor.  A machine-local temporary folder is only
used when no checkpoint folder is set and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only when unset in local mode.

    A remote (Spark Connect) session has no SparkContext; there the folder must
    be named by the ``spark.checkpoint.dir`` setting.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            ) from None
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barlake-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the checkpoint root."""
    return f"{checkpoint_root(spark)}/barlake/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, label: str = "lineage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the checkpoint folder and read it back.

    Unlike an RDD checkpoint, which computes an unpersisted plan twice (once
    for the action, once to write the checkpoint), the write computes it once,
    and the copy is columnar, so later reads prune columns and push filters.
    """
    return stage(df, label)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder and return it read back.

    Used before replacing a target from a plan that depends on it, and to fix
    values (such as surrogate keys) so a retried task cannot change them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
