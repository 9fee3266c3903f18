"""Prices made comparable over time, and what watchlists earned on them.

Windows here run over one row per ticker (or list) and day, so a partition is bounded by
the calendar, however often a day was delivered or stored.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.history import day_start


def _usable(value: Column) -> Column:
    """The value where it is finite and above 0, else NULL."""
    return F.when((value > 0) & (value < math.inf), value)


def _ticker_days(facts: DataFrame, bars: DataFrame) -> DataFrame:
    """One row per ticker and day with a stored fact, a split or a dividend.

    ``price`` is the day's usable price of the smallest fact_id; ``split`` and ``dividend``
    come from the bar delivered last.
    """
    span = facts.agg(F.min("price_date").alias("first"), F.max("price_date").alias("last")).first()
    first, last = (day or dt.date(1970, 1, 1) for day in span)
    # Only splits and dividends between two stored prices matter, so other days are never read.
    between = (F.col("bar_ts") > day_start(first)) & (F.col("bar_ts") < day_start(last + dt.timedelta(days=1)))
    delivered = bars.where(between).where("ticker IS NOT NULL").select(
        "ticker", F.to_date("bar_ts").alias("day"), "seq", "stock_splits", "dividends"
    )
    stored = facts.select("ticker", F.col("price_date").alias("day"), "fact_id", "close_price")
    days = (
        stored.unionByName(delivered, allowMissingColumns=True)
        .groupBy("ticker", "day")
        .agg(
            F.min_by("close_price", F.when(_usable(F.col("close_price")).isNotNull(), F.col("fact_id"))).alias("price"),
            F.max(F.when(F.col("fact_id").isNotNull(), F.col("day"))).alias("stored_day"),
            F.max_by(F.struct("stock_splits", "dividends"), "seq").alias("bar"),
        )
    )
    return days.select(
        "ticker", "day", "price", "stored_day",
        _usable(F.col("bar.stock_splits")).alias("split"), _usable(F.col("bar.dividends")).alias("dividend"),
    ).where("stored_day IS NOT NULL OR split IS NOT NULL OR dividend IS NOT NULL")


def adjusted_prices(facts: DataFrame, bars: DataFrame) -> DataFrame:
    """Every stored fact with its price and volume in terms of the ticker's last stored day.

    A later split divides the price and multiplies the volume by its ratio.  A later
    dividend lowers the price by its share of the last usable price before it, itself
    adjusted for splits since; a dividend without such a price, or not below it, is
    ignored.  Splits and dividends after the last stored day do not count yet.  Facts
    without a date keep their values; an empty table gives no rows.
    """
    ticker = Window.partitionBy("ticker")
    before = ticker.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        _ticker_days(facts, bars)
        .withColumn("last_day", F.max("stored_day").over(ticker))
        .where("day <= last_day")
        .withColumn("last_price", F.last("price", ignorenulls=True).over(before))
        .withColumn("prices_before", F.count("price").over(before))
    )
    # Days that look back to the same price: its splits since then are those up to each day.
    since_price = Window.partitionBy("ticker", "prices_before").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    worth = F.col("last_price") / F.coalesce(F.product("split").over(since_price), F.lit(1.0))
    days = days.withColumn("worth", worth).withColumn(
        "left_over", F.when(F.col("dividend") < F.col("worth"), 1 - F.col("dividend") / F.col("worth"))
    )
    later = ticker.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    factors = days.select(
        "ticker", F.col("day").alias("price_date"), "stored_day",
        F.product("split").over(later).alias("ratio"), F.product("left_over").over(later).alias("left_over"),
    )
    factors = factors.where("stored_day IS NOT NULL AND (ratio IS NOT NULL OR left_over IS NOT NULL)")
    ratio, left_over = (F.coalesce(c, F.lit(1.0)) for c in ("ratio", "left_over"))
    return facts.join(factors, ["ticker", "price_date"], "left").select(
        "fact_id", "ticker", "price_date",
        (F.col("close_price") / ratio * left_over).alias("adj_close"),
        (F.col("volume") * ratio).alias("adj_volume"),
    )


def watchlist_performance(watchlists: DataFrame, adjusted: DataFrame) -> DataFrame:
    """Daily value of each watchlist, held in equal parts and evened out daily, from 100.

    ``adjusted`` are the rows of ``adjusted_prices``.  A ticker counts from the day after it
    was first listed, on every date on which it has a price and an earlier one.
    ``share_of_peak`` compares the value with its highest so far.
    """
    prices = (
        adjusted.where(_usable(F.col("adj_close")).isNotNull())
        .groupBy("ticker", "price_date")
        .agg(F.min_by("adj_close", "fact_id").alias("price"))
    )
    previous = F.lag("price").over(Window.partitionBy("ticker").orderBy("price_date"))
    growth = prices.select("ticker", "price_date", (F.col("price") / previous).alias("growth")).dropna()
    listed = watchlists.groupBy("list_name", "ticker").agg(F.to_date(F.min("added_at")).alias("since"))
    days = (
        growth.join(listed, "ticker")
        .where("price_date > since")
        .groupBy("list_name", "price_date")
        .agg(F.count(F.lit(1)).alias("n_tickers"), F.avg("growth").alias("growth"))
    )
    so_far = Window.partitionBy("list_name").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("index_value", 100 * F.product("growth").over(so_far))
    peak = F.greatest(F.lit(100.0), F.max("index_value").over(so_far))
    return days.select(
        "list_name", "price_date", "n_tickers", "index_value", (F.col("index_value") / peak).alias("share_of_peak")
    )
