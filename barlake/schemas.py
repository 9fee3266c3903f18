"""Explicit schemas of every dataset the library reads or writes.

Readers always pass one of these to ``spark.read.schema(...)`` so that a
missing or retyped column fails fast instead of being inferred differently
from file to file.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw daily bars as the quote provider delivers them, in arrival (seq) order.
PRICE_BARS = _schema(
    ("seq", LongType()),
    ("ticker", StringType()),
    ("bar_ts", TimestampNTZType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("dividends", DoubleType()),
    ("stock_splits", DoubleType()),
    ("fetched_at", TimestampNTZType()),
)

# Bars after the strict cleaner: close rounded to cents, volume a whole count.
CLEAN_BARS = _schema(
    ("seq", LongType()),
    ("ticker", StringType()),
    ("bar_ts", TimestampNTZType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("dividends", DoubleType()),
    ("stock_splits", DoubleType()),
    ("fetched_at", TimestampNTZType()),
)

INSTRUMENTS = _schema(
    ("ticker", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("industry", StringType()),
    ("exchange", StringType()),
    ("currency", StringType()),
    ("updated_at", TimestampNTZType()),
)

WATCHLISTS = _schema(
    ("list_name", StringType()),
    ("ticker", StringType()),
    ("added_at", TimestampNTZType()),
)

# The six-field quote plus its arrival number, before cleaning.
RAW_QUOTES = _schema(
    ("seq", LongType()),
    ("ticker", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("date", StringType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
)

# Cleaned quote as the lenient cleaner returns it.
CLEAN_QUOTES = _schema(
    ("seq", LongType()),
    ("ticker", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("date", StringType()),
    ("close", DoubleType()),
    ("volume", LongType()),
)

# One row of a silver snapshot; run_date is the partition column of the zone.
SILVER = _schema(
    ("run_date", DateType()),
    ("ticker", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("date", StringType()),
    ("close", DoubleType()),
    ("volume", LongType()),
)
SILVER_DATA_COLUMNS = ["ticker", "company_name", "sector", "date", "close", "volume"]

# Downstream export of one snapshot with a real timestamp for the date.
TYPED_EXPORT = _schema(
    ("ticker", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
    ("date", TimestampNTZType()),
    ("close", DoubleType()),
    ("volume", LongType()),
)

STOCK_DIM = _schema(
    ("ticker", StringType()),
    ("company_name", StringType()),
    ("sector", StringType()),
)

PRICE_FACTS = _schema(
    ("fact_id", LongType()),
    ("ticker", StringType()),
    ("price_date", DateType()),
    ("close_price", DoubleType()),
    ("volume", LongType()),
)

FACT_CHANGES = _schema(
    ("fact_id", LongType()),
    ("ticker", StringType()),
    ("price_date", DateType()),
    ("old_close", DoubleType()),
    ("new_close", DoubleType()),
    ("old_volume", LongType()),
    ("new_volume", LongType()),
)

GOLD = _schema(
    ("ticker", StringType()),
    ("avg_close", DoubleType()),
    ("avg_volume", DoubleType()),
)

# Exact sums of silver rows that can be added up, per ticker and per snapshot and ticker.
TICKER_SUMS = _schema(
    ("ticker", StringType()),
    ("cents", DecimalType(38, 0)),
    ("shares", DecimalType(38, 0)),
    ("n", LongType()),
)

USER_EVENTS = _schema(
    ("seq", LongType()),
    ("batch_id", LongType()),
    ("user_id", LongType()),
    ("email", StringType()),
    ("spent", StringType()),
    ("received_at", TimestampNTZType()),
)

USER_DIM = _schema(
    ("user_id", LongType()),
    ("email", StringType()),
    ("updated_at", TimestampNTZType()),
)

# What one load changes in the user dimension: a row per user, ranked by its last event.
USER_CHANGES = _schema(
    ("user_id", LongType()),
    ("email", StringType()),
    ("received_at", TimestampNTZType()),
    ("batch_id", LongType()),
    ("seq", LongType()),
)

FACT_SPENDING = _schema(
    ("fact_id", LongType()),
    ("user_id", LongType()),
    ("amount_spent", DoubleType()),
    ("transaction_date", DateType()),
)

# Stored spending facts keep the batch and event they came from.
FACT_SPENDING_STORED = _schema(
    ("fact_id", LongType()),
    ("user_id", LongType()),
    ("amount_spent", DoubleType()),
    ("transaction_date", DateType()),
    ("batch_id", LongType()),
    ("seq", LongType()),
)

FAILED_BATCHES = _schema(
    ("batch_id", LongType()),
    ("reason", StringType()),
    ("n_rows", LongType()),
)

# One row per loaded spending batch.
LOADED_BATCHES = _schema(
    ("batch_id", LongType()),
    ("n_facts", LongType()),
)

REJECTED_BARS = _schema(
    ("seq", LongType()),
    ("ticker", StringType()),
    ("bar_ts", TimestampNTZType()),
    ("reject_reason", StringType()),
)

# One row per completed daily run; max_fact_id is the price star's largest id after the run.
RUN_LOG = _schema(
    ("run_date", DateType()),
    ("list_name", StringType()),
    ("n_quotes", LongType()),
    ("max_fact_id", LongType()),
    ("done", BooleanType()),
)

TABLES = {
    "price_bars": PRICE_BARS,
    "instruments": INSTRUMENTS,
    "watchlists": WATCHLISTS,
    "silver_quotes": SILVER,
    "stock_dim": STOCK_DIM,
    "price_facts": PRICE_FACTS,
    "user_events": USER_EVENTS,
    "user_dim": USER_DIM,
}
