"""Loading the price star into an external relational database in one transaction.

Executors write the new rows in parallel into two staging tables with Spark's
JDBC writer; the driver then moves them into the target tables with set-based
statements inside one database transaction, so the target sees either the
whole load or none of it.  New rows are computed in Spark against what the
database already holds (first row per key wins, fact ids continue after the
largest stored id), exactly as the Parquet star merge does.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import merges

DIM_TABLE = "dim_stocks"
FACT_TABLE = "fact_prices"

# Column types for the staging tables; text keys must be comparable, so they
# are VARCHAR rather than a dialect's default large-object type.
STAGING_TYPES = {
    "dim": "ticker VARCHAR(64), company_name VARCHAR(2000), sector VARCHAR(256)",
    "fact": "ticker VARCHAR(64)",
}

TARGET_DDL = {
    DIM_TABLE: (
        "CREATE TABLE {t} (ticker VARCHAR(64) NOT NULL PRIMARY KEY, "
        "company_name VARCHAR(2000), sector VARCHAR(256))"
    ),
    FACT_TABLE: (
        "CREATE TABLE {t} (fact_id BIGINT NOT NULL PRIMARY KEY, "
        "ticker VARCHAR(64) REFERENCES {dim}(ticker), price_date DATE, "
        "close_price DOUBLE PRECISION, volume BIGINT, UNIQUE (ticker, price_date))"
    ),
}


@dataclass(frozen=True)
class JdbcTarget:
    """A JDBC URL plus connection properties (user, password, driver)."""

    url: str
    properties: dict[str, str] = field(default_factory=dict)
    dim_table: str = DIM_TABLE
    fact_table: str = FACT_TABLE


def _connection(spark: SparkSession, target: JdbcTarget):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        if k != "driver":
            props.setProperty(k, v)
    if "driver" in target.properties:
        jvm.java.lang.Class.forName(target.properties["driver"])
    return jvm.java.sql.DriverManager.getConnection(target.url, props)


def _table_exists(conn, name: str) -> bool:
    meta = conn.getMetaData()
    for candidate in (name, name.upper(), name.lower()):
        rs = meta.getTables(None, None, candidate, None)
        try:
            if rs.next():
                return True
        finally:
            rs.close()
    return False


def ensure_target_tables(spark: SparkSession, target: JdbcTarget) -> None:
    """Create the dimension and fact tables when missing; keep existing ones."""
    conn = _connection(spark, target)
    try:
        stmt = conn.createStatement()
        for name, ddl in ((target.dim_table, TARGET_DDL[DIM_TABLE]),
                          (target.fact_table, TARGET_DDL[FACT_TABLE])):
            if not _table_exists(conn, name):
                stmt.executeUpdate(ddl.format(t=name, dim=target.dim_table))
        stmt.close()
    finally:
        conn.close()


def read_target(spark: SparkSession, target: JdbcTarget, table: str) -> DataFrame:
    return spark.read.jdbc(target.url, table, properties=target.properties)


def move_statements(target: JdbcTarget, dim_stage: str, fact_stage: str) -> list[str]:
    """The set-based statements that move staged rows into the targets."""
    return [
        f"INSERT INTO {target.dim_table} (ticker, company_name, sector) "
        f"SELECT s.ticker, s.company_name, s.sector FROM {dim_stage} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {target.dim_table} d WHERE d.ticker = s.ticker)",
        f"INSERT INTO {target.fact_table} (fact_id, ticker, price_date, close_price, volume) "
        f"SELECT s.fact_id, s.ticker, s.price_date, s.close_price, s.volume FROM {fact_stage} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {target.fact_table} f "
        f"WHERE f.ticker = s.ticker AND f.price_date = s.price_date)",
    ]


def write_star_jdbc(
    spark: SparkSession, quotes: DataFrame, target: JdbcTarget, partitions: int = 8
) -> None:
    """Merge cleaned quotes (seq, ticker, company_name, sector, date, close, volume).

    Raises after rolling back when any statement fails; staging tables are
    dropped either way.
    """
    ensure_target_tables(spark, target)
    stored_dim = read_target(spark, target, target.dim_table)
    stored_facts = read_target(spark, target, target.fact_table)
    stored_dim = stored_dim.toDF(*[c.lower() for c in stored_dim.columns])
    stored_facts = stored_facts.toDF(*[c.lower() for c in stored_facts.columns])
    new_dims = merges.new_dimension_rows(quotes, stored_dim)
    new_facts = merges.new_fact_rows(merges.quotes_as_fact_input(quotes), stored_facts)

    tag = uuid.uuid4().hex[:12]
    dim_stage, fact_stage = f"stg_dim_{tag}", f"stg_fact_{tag}"
    writer_props = dict(target.properties)
    new_dims.repartition(partitions).write.option(
        "createTableColumnTypes", STAGING_TYPES["dim"]
    ).jdbc(target.url, dim_stage, mode="errorifexists", properties=writer_props)
    new_facts.repartition(partitions).write.option(
        "createTableColumnTypes", STAGING_TYPES["fact"]
    ).jdbc(target.url, fact_stage, mode="errorifexists", properties=writer_props)

    conn = _connection(spark, target)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in move_statements(target, dim_stage, fact_stage):
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.setAutoCommit(True)
            for stage_table in (dim_stage, fact_stage):
                stmt.executeUpdate(f"DROP TABLE {stage_table}")
            stmt.close()
    finally:
        conn.close()
