"""Business reports over the star schemas."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions import parse_amount
from barlake.operators.enrich import UNKNOWN
from barlake.operators.spending import applied_events, duplicate_batches
from barlake.session import cut_lineage


def sector_activity(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Tickers, shares and value traded per sector and calendar month.

    A ticker without a dimension row counts as 'Unknown'; a NULL sector is one of its own.
    Facts are summed per ticker and month before they meet the dimension.
    """
    per_ticker = facts.groupBy("ticker", F.trunc("price_date", "month").alias("month")).agg(
        F.sum("volume").alias("volume"), F.sum(F.col("close_price") * F.col("volume")).alias("value")
    )
    sectors = dim.select("ticker", "sector", F.lit(True).alias("known"))
    sector = F.when(F.col("known"), F.col("sector")).otherwise(UNKNOWN).alias("sector")
    return per_ticker.join(sectors, "ticker", "left").groupBy(sector, "month").agg(
        F.count("ticker").alias("n_tickers"),
        F.sum("volume").alias("total_volume"),
        F.sum("value").alias("traded_value"),
    )


def spending_report(events: DataFrame, users: DataFrame, failures: DataFrame | None = None) -> DataFrame:
    """Events and amount spent per user and calendar month, with the address from ``users``.

    Batches that fail the load, and those delivered again, count nowhere.  Amounts that are
    NULL, NaN or infinite are left out of the sum.  ``failures`` are the failed batches
    where they are known already.
    """
    applied = applied_events(events, failures, one_per_seq=False)
    counted = applied.join(duplicate_batches(events), "batch_id", "left_anti")
    amount = parse_amount(F.col("spent"))
    # Copies go once rows are short.  They are equal, so the least value is that of any copy.
    facts = counted.select(
        "seq",
        "user_id",
        F.trunc("received_at", "month").alias("month"),
        F.when(F.abs(amount) < math.inf, amount).alias("amount"),
    ).groupBy("seq").agg(*[F.min(c).alias(c) for c in ("user_id", "month", "amount")])
    # Summing in the tasks that remove copies would need memory for the keys of both at once.
    facts = cut_lineage(facts, "counted-events")
    per_user = facts.groupBy("user_id", "month").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("amount").alias("total_spent")
    )
    return per_user.join(users.select("user_id", "email"), "user_id", "left").select(
        "user_id", "month", "email", "n_events", "total_spent"
    )


def daily_returns(facts: DataFrame) -> DataFrame:
    """Change of each ticker's price since its previous one: ``ticker``, ``price_date``, ``change``.

    Prices that are not finite or not above 0 are skipped; of several on one day, the
    smallest fact_id counts.
    """
    prices = (
        facts.where((F.col("close_price") > 0) & (F.col("close_price") < math.inf))
        .groupBy("ticker", "price_date")
        .agg(F.min_by("close_price", "fact_id").alias("price"))
    )
    before = F.lag("price").over(Window.partitionBy("ticker").orderBy("price_date"))
    return prices.select("ticker", "price_date", (F.col("price") / before - 1).alias("change")).dropna()


def return_correlations(watchlists: DataFrame, facts: DataFrame) -> DataFrame:
    """Correlation of daily returns for every pair of tickers on a watchlist.

    Pairs need two shared dates.  A pair on several lists is computed once.  The
    correlation is NULL where either ticker's returns are all equal.
    """
    listed = watchlists.select("list_name", "ticker").distinct()
    pairs = listed.withColumnRenamed("ticker", "ticker_a").join(
        listed.withColumnRenamed("ticker", "ticker_b"), "list_name"
    ).where("ticker_a < ticker_b")
    returns = daily_returns(facts)
    a = returns.select(F.col("ticker").alias("ticker_a"), "price_date", F.col("change").alias("a"))
    b = returns.select(F.col("ticker").alias("ticker_b"), "price_date", F.col("change").alias("b"))
    shared = pairs.select("ticker_a", "ticker_b").distinct().join(a, "ticker_a").join(b, ["ticker_b", "price_date"])
    measured = shared.groupBy("ticker_a", "ticker_b").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_pop("a", "b").alias("together"),
        (F.stddev_pop("a") * F.stddev_pop("b")).alias("apart"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("moves"),
    )
    ratio = F.try_divide("together", "apart")
    # Rounding may carry a perfect correlation just past 1.
    correlation = F.when(F.col("moves") & ratio.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio)))
    return pairs.join(measured.where("n_days >= 2"), ["ticker_a", "ticker_b"]).select(
        "list_name", "ticker_a", "ticker_b", "n_days", correlation.alias("correlation")
    )
