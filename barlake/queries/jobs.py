"""End-to-end jobs over a folder of tables, writing into a fresh lake.

The lake lives under the session's checkpoint folder.  Its star and silver
zone start from the folder's ``stock_dim``, ``price_facts``, ``user_dim`` and
``silver_quotes`` tables; the jobs then run exactly as they would against a
production lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.operators.analytics import ticker_averages
from barlake.plans import ingest, refresh, repair, spending
from barlake.plans.lake import Lake
from barlake.queries.params import default_list, last_trading_day, run_date_span
from barlake.session import cut_lineage, scratch_path
from barlake.sinks import warehouse, zone
from barlake.sources.tables import read_table
from barlake.sources.zone import scan_snapshot

WAREHOUSE_TABLE = "gold_ticker_averages"


def _lake(spark: SparkSession, root: str, with_silver: bool = False) -> Lake:
    lake = Lake(scratch_path(spark, "lake"))
    silver = read_table(spark, root, "silver_quotes") if with_silver else None
    return ingest.seed_lake(
        spark,
        lake,
        read_table(spark, root, "stock_dim"),
        read_table(spark, root, "price_facts"),
        silver,
    )


def _bar_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, "price_bars"),
        read_table(spark, root, "instruments"),
        read_table(spark, root, "watchlists"),
    )


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold over every snapshot of ``silver_quotes``, written and read back."""
    silver = read_table(spark, root, "silver_quotes")
    return refresh.build_gold(spark, silver, scratch_path(spark, "gold"))


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse table after reloading it from the gold of ``silver_quotes``.

    The table is shared by later refreshes, so the rows read back right after
    this refresh are pinned in a staged copy.
    """
    gold = ticker_averages(read_table(spark, root, "silver_quotes"))
    return cut_lineage(
        warehouse.refresh_warehouse(spark, gold, WAREHOUSE_TABLE, scratch_path(spark, "warehouse")),
        "warehouse-read-back",
    )


def ingest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The daily ingest of the first watchlist for the last trading day."""
    bars, instruments, watchlists = _bar_inputs(spark, root)
    lake = _lake(spark, root)
    return ingest.ingest_quotes(
        spark, bars, instruments, watchlists, lake,
        last_trading_day(bars), default_list(watchlists),
        publish_root=scratch_path(spark, "published"),
    )


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled run for the last trading day: ingest, gold, warehouse."""
    bars, instruments, watchlists = _bar_inputs(spark, root)
    lake = _lake(spark, root, with_silver=True)
    table = refresh.daily_refresh(
        spark, bars, instruments, watchlists, lake,
        last_trading_day(bars), default_list(watchlists),
        WAREHOUSE_TABLE, scratch_path(spark, "warehouse"),
        publish_root=scratch_path(spark, "published"),
    )
    return cut_lineage(table, "warehouse-read-back")


def _backfill(spark: SparkSession, root: str) -> tuple[Lake, DataFrame]:
    bars, instruments, watchlists = _bar_inputs(spark, root)
    days = [
        r["d"]
        for r in bars.select(F.to_date("bar_ts").alias("d")).distinct()
        .orderBy(F.col("d").desc()).limit(5).collect()
    ]
    lake = _lake(spark, root)
    facts = ingest.backfill_runs(
        spark, bars, instruments, watchlists, lake, min(days), max(days),
        default_list(watchlists), publish_root=scratch_path(spark, "published"),
    )
    return lake, facts


def backfill_runs(spark: SparkSession, root: str) -> DataFrame:
    """Backfill of the first watchlist over the last five trading days."""
    return _backfill(spark, root)[1]


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """The runs that the backfill completed, to spot those that loaded nothing."""
    lake, _ = _backfill(spark, root)
    return lake.run_log(spark).where("done").select(
        "run_date", "list_name", F.col("n_quotes").alias("quotes_kept"),
        F.nullif("max_fact_id", F.lit(0)).alias("max_fact_id"),
    )


def preview_gold(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 rows of gold by ticker."""
    return build_gold(spark, root).orderBy(F.asc_nulls_first("ticker")).limit(20)


def restate_facts(spark: SparkSession, root: str) -> DataFrame:
    """The stored facts that later deliveries corrected, before and after."""
    return ingest.restate_facts(spark, read_table(spark, root, "price_bars"), _lake(spark, root).star)


def repair_star(spark: SparkSession, root: str) -> DataFrame:
    """The bars of all silver snapshots that the price star lacked."""
    return repair.repair_star(spark, read_table(spark, root, "silver_quotes"), _lake(spark, root).star)


def load_user_spending(spark: SparkSession, root: str) -> DataFrame:
    """Spending facts after loading every batch of ``user_events``."""
    lake = Lake(scratch_path(spark, "lake"))
    lake.users.ensure(spark, read_table(spark, root, "user_dim"))
    return spending.load_user_spending(spark, read_table(spark, root, "user_events"), lake.users)


def export_typed_parquet(spark: SparkSession, root: str) -> DataFrame:
    """The latest snapshot exported as typed Parquet, read back."""
    silver = read_table(spark, root, "silver_quotes")
    run_date = run_date_span(silver)[1]
    return zone.export_typed_parquet(
        scan_snapshot(silver, run_date).drop("run_date"), scratch_path(spark, "export")
    )


def publish_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest snapshot copied to a second store, read back."""
    silver = read_table(spark, root, "silver_quotes")
    run_date = run_date_span(silver)[1]
    return zone.publish_snapshot(silver, run_date, scratch_path(spark, "store"))
