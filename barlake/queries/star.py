"""Jobs over the star schemas and the user spending batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators import checks, cleaning, enrich, merges, reports, returns, spending
from barlake.session import cut_lineage
from barlake.sources.tables import read_table


def insert_new_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """stock_dim after merging every cleaned bar (first row per ticker wins)."""
    dim = read_table(spark, root, "stock_dim")
    clean = cleaning.clean_quotes_strict(read_table(spark, root, "price_bars"))
    # Metadata depends on the ticker alone, so only unseen tickers are joined with it.
    unseen = clean.join(dim, "ticker", "left_anti").groupBy("ticker").agg(F.min("seq").alias("seq"))
    return merges.insert_new_dimensions(
        enrich.enrich_instruments(unseen, read_table(spark, root, "instruments")), dim
    )


def insert_new_facts(spark: SparkSession, root: str) -> DataFrame:
    """price_facts after merging every cleaned bar (first delivery wins)."""
    clean = cleaning.clean_quotes_strict(read_table(spark, root, "price_bars"))
    incoming = merges.bars_as_fact_input(clean)
    return merges.insert_new_facts(incoming, read_table(spark, root, "price_facts"))


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Primary-key violations that would block a star load."""
    return checks.check_keys(
        cleaning.clean_quotes_strict(read_table(spark, root, "price_bars")),
        read_table(spark, root, "user_events"),
        read_table(spark, root, "stock_dim"),
        read_table(spark, root, "price_facts"),
        read_table(spark, root, "user_dim"),
    )


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Facts and events pointing at a dimension row that does not exist."""
    return checks.check_references(
        read_table(spark, root, "price_facts"),
        read_table(spark, root, "stock_dim"),
        read_table(spark, root, "user_events"),
        read_table(spark, root, "user_dim"),
    )


def cast_load_types(spark: SparkSession, root: str) -> DataFrame:
    """Each spending text parsed as the load would, with its validity."""
    return spending.cast_load_types(read_table(spark, root, "user_events"))


def upsert_user_dim(spark: SparkSession, root: str) -> DataFrame:
    """user_dim after applying every loadable spending batch."""
    return spending.upsert_user_dim(
        read_table(spark, root, "user_dim"), read_table(spark, root, "user_events")
    )


def duplicate_batches(spark: SparkSession, root: str) -> DataFrame:
    """Spending batches delivered again under a new batch id."""
    return spending.duplicate_batches(read_table(spark, root, "user_events"))


def failed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Spending batches the load would refuse, with the cause and their event count."""
    return spending.batch_failures(read_table(spark, root, "user_events"))


def sector_activity(spark: SparkSession, root: str) -> DataFrame:
    """What was traded per sector and month."""
    return reports.sector_activity(
        read_table(spark, root, "price_facts"), read_table(spark, root, "stock_dim")
    )


def spending_report(spark: SparkSession, root: str) -> DataFrame:
    """What each user spent per month, batches delivered again counted once."""
    events = read_table(spark, root, "user_events")
    # Both the users and the report leave these batches out.  Counting their rows would shuffle all events.
    failures = cut_lineage(spending.batch_failures(events).drop("n_rows"), "failed-batches")
    users = spending.upsert_user_dim(read_table(spark, root, "user_dim"), events, failures)
    return reports.spending_report(events, users, failures)


def return_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How closely the stocks of each watchlist move together."""
    return reports.return_correlations(
        read_table(spark, root, "watchlists"), read_table(spark, root, "price_facts")
    )


def adjusted_prices(spark: SparkSession, root: str) -> DataFrame:
    """Stored prices and volumes, adjusted for later splits and dividends."""
    return returns.adjusted_prices(read_table(spark, root, "price_facts"), read_table(spark, root, "price_bars"))


def watchlist_performance(spark: SparkSession, root: str) -> DataFrame:
    """What each watchlist would have been worth day by day, held in equal parts."""
    return returns.watchlist_performance(read_table(spark, root, "watchlists"), adjusted_prices(spark, root))
