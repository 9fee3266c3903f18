"""Repairing the price star from silver, since a run whose star load fails still writes its snapshot."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from barlake import schemas
from barlake.functions.dates import parse_date_text
from barlake.operators.keys import number_in_order
from barlake.session import cut_lineage
from barlake.sinks.star import PriceStar

log = logging.getLogger(__name__)

# Of several rows for a bar or a ticker, the smallest in this order counts.
ROW_ORDER = ("run_date", "date", "close", "volume", "company_name", "sector")
SET_ASIDE = StructType([*schemas.SILVER.fields, StructField("reason", StringType(), True)])


def repair_star(spark: SparkSession, silver: DataFrame, star: PriceStar) -> DataFrame:
    """Add the bars that only snapshots hold to the star; return them with their ticker's dimension row.

    Rows without a ticker or with an invalid date text are set aside in the star's
    ``set_aside`` table with their reason.  Stored rows never change, and a second run adds
    nothing.  Columns: those of the facts, ``company_name``, ``sector`` and the ``run_date`` of the
    snapshot that each fact comes from.
    """
    change = star.tables.change(spark)
    price_date = parse_date_text(F.col("date"))
    reason = F.when(F.col("ticker").isNull(), "null_ticker").when(price_date.isNull(), "invalid_date")
    judged = silver.select(*schemas.SILVER.fieldNames(), reason.alias("reason"))
    first = F.min(F.struct(*ROW_ORDER)).alias("row")
    valid = judged.where("reason IS NULL").withColumn("price_date", price_date)
    bars = valid.groupBy("ticker", "price_date").agg(first)
    missing = bars.join(star.facts(spark), ["ticker", "price_date"], "left_anti").select(
        "ticker", "price_date", F.col("row.close").alias("close_price"), "row.volume", "row.run_date",
        F.struct("row.run_date", "ticker", "price_date").alias("order"),
    )
    start = star.id_mark(spark)
    added, n = number_in_order(missing, "order", start)
    unseen = valid.join(star.dim(spark), "ticker", "left_anti").groupBy("ticker").agg(first)
    unseen = cut_lineage(unseen.select("ticker", "row.company_name", "row.sector"), "unseen-tickers")
    aside = cut_lineage(judged.where("reason IS NOT NULL"), "set-aside")
    change.replace("set_aside", aside)
    star.load(unseen, added if n else None, start + n, change)
    log.info("star repaired: %d facts added, %d rows set aside", n, aside.count())
    return added.drop("order").join(star.dim(spark), "ticker").select(
        *schemas.PRICE_FACTS.fieldNames(), "company_name", "sector", "run_date"
    )
