"""Loading bars that arrived in several delivery folders as one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions import price_reject_reason
from barlake.operators.cleaning import rejected_rows
from barlake.plans.ingest import merge_bars_into_star
from barlake.plans.lake import Lake
from barlake.session import cut_lineage
from barlake.sinks.versioned import write_version
from barlake.sources.tables import scan_bar_batches


def load_deliveries(
    spark: SparkSession, folders: list[str], instruments: DataFrame, lake: Lake
) -> DataFrame:
    """Merge the bars of all ``folders`` into the price star; return what each contributed.

    The first valid delivery of a (ticker, date) wins over all folders, in whatever order
    they are named, and loading them again adds nothing.  Rejected bars go to the next
    version of the lake's ``delivery_rejects``, with their reason.

    Columns: ``delivery`` (the folder's full path), ``rows_read``, ``rows_kept`` (both with
    repeated rows and bars without a ticker) and ``new_facts``.  Folders without any row
    are absent.
    """
    bars = scan_bar_batches(spark, folders).withColumn(
        "delivery", F.regexp_extract("_metadata.file_path", "^(.*)/", 1)
    )
    kept = price_reject_reason(F.col("close"), F.col("volume")).isNull()
    report = cut_lineage(
        bars.groupBy("delivery").agg(
            F.count(F.lit(1)).alias("rows_read"), F.count_if(kept).alias("rows_kept")
        ),
        "deliveries",
    )
    write_version(rejected_rows(bars.drop("delivery")), lake.delivery_rejects_path)
    # A number per folder instead of its path keeps the bars narrow and their merge free of sorts.
    numbered = bars.withColumn("folder", F.xxhash64("delivery"))
    added = merge_bars_into_star(spark, lake, numbered, instruments, carried=("folder",))
    if added is None:
        return report.withColumn("new_facts", F.lit(0).cast("bigint"))
    counts = added.groupBy("folder").agg(F.count(F.lit(1)).alias("new_facts"))
    return (
        report.withColumn("folder", F.xxhash64("delivery"))
        .join(counts, "folder", "left")
        .select("delivery", "rows_read", "rows_kept", F.coalesce("new_facts", F.lit(0)).alias("new_facts"))
    )


def load_checked_deliveries(
    spark: SparkSession, bars: DataFrame, delivery: str, instruments: DataFrame, lake: Lake
) -> DataFrame:
    """Load each delivery into the price star whole or not at all; return one row per delivery.

    ``delivery`` names a column of ``bars`` that tells deliveries apart and by which they
    are ordered.  One with a valid bar without a ticker would break the star's key: it is
    held back, with its cause in the star's ``failed_deliveries``, and changes nothing.  The
    others are merged in one pass that ends as if they were loaded one after another, so
    for a new (ticker, date) the earliest delivery wins.  Loading them again adds nothing.

    Columns: ``delivery``, ``rows_kept`` (valid bars, repeated ones each time), ``null_keys``
    (those without a ticker), ``loaded`` and ``new_facts``.
    """
    kept = price_reject_reason(F.col("close"), F.col("volume")).isNull()
    report = bars.groupBy(F.col(delivery).alias("delivery")).agg(
        F.count_if(kept).alias("rows_kept"), F.count_if(kept & F.col("ticker").isNull()).alias("null_keys")
    )
    report = cut_lineage(report.withColumn("loaded", F.col("null_keys") == 0), "checked-deliveries")
    failed = report.where("NOT loaded")
    star = lake.star
    change = star.tables.change(spark)
    change.replace("failed_deliveries", failed.select("delivery", "null_keys", F.lit("null_ticker").alias("reason")))
    change.record()
    sound = bars.withColumn("delivery", F.col(delivery)).join(failed.select("delivery"), "delivery", "left_anti")
    in_order = sound.withColumn("seq", F.struct("delivery", "seq"))
    added = merge_bars_into_star(spark, lake, in_order, instruments, carried=("delivery",))
    if added is None:
        return report.withColumn("new_facts", F.lit(0).cast("bigint"))
    counts = added.groupBy("delivery").agg(F.count(F.lit(1)).alias("new_facts"))
    return report.join(counts, "delivery", "left").withColumn("new_facts", F.coalesce("new_facts", F.lit(0)))
