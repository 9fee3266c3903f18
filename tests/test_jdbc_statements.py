"""The JDBC star loader's set-based statements (no database is started here)."""

from __future__ import annotations

from barlake.sinks.jdbc import TARGET_DDL, JdbcTarget, move_statements


def test_move_statements_insert_only_unseen_keys():
    target = JdbcTarget("jdbc:example:db", dim_table="dim_s", fact_table="fact_p")
    dims, facts = move_statements(target, "stg_d", "stg_f")
    assert dims.startswith("INSERT INTO dim_s (ticker, company_name, sector) SELECT")
    assert "FROM stg_d s WHERE NOT EXISTS (SELECT 1 FROM dim_s d WHERE d.ticker = s.ticker)" in dims
    assert facts.startswith("INSERT INTO fact_p (fact_id, ticker, price_date, close_price, volume)")
    assert "f.ticker = s.ticker AND f.price_date = s.price_date" in facts


def test_target_tables_carry_the_star_keys():
    dim = TARGET_DDL["dim_stocks"].format(t="dim_s", dim="dim_s")
    fact = TARGET_DDL["fact_prices"].format(t="fact_p", dim="dim_s")
    assert "ticker VARCHAR(64) NOT NULL PRIMARY KEY" in dim
    assert "fact_id BIGINT NOT NULL PRIMARY KEY" in fact
    assert "REFERENCES dim_s(ticker)" in fact and "UNIQUE (ticker, price_date)" in fact
