"""Reference SQL for the queries: plain SQL over views named after the tables.

Each ``sql/<name>.sql`` file states what the query of the same name returns,
in SQL that runs on DuckDB over the same Parquet tables.  The test suite runs
both and compares the rows.  ``ticker_averages.sql`` states gold, which both
``build_gold`` and ``refresh_warehouse`` return.
"""

from __future__ import annotations

from importlib import resources

# Queries whose result is the gold of the whole silver zone.
GOLD_QUERIES = ("build_gold", "refresh_warehouse")


def reference_sql(name: str) -> str:
    """The SQL text of ``sql/<name>.sql``."""
    return resources.files("barlake.queries").joinpath("sql", f"{name}.sql").read_text()


def _complete_sql(name: str) -> str:
    """The SQL of a query, with that of the adjusted prices where it builds on them."""
    return reference_sql(name).replace("{adjusted_prices}", reference_sql("adjusted_prices"))


def reference_names() -> list[str]:
    """Names of all reference SQL files."""
    folder = resources.files("barlake.queries").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def query_reference_sql() -> dict[str, str]:
    """Query name -> reference SQL, for every query that has one."""
    out = {}
    for name in reference_names():
        if name == "ticker_averages":
            for q in GOLD_QUERIES:
                out[q] = reference_sql(name)
        else:
            out[name] = _complete_sql(name)
    return out
