"""barlake: daily equity-price and user-spending ETL on Apache Spark.

The library turns raw daily price bars into cleaned quotes, keeps a price star
schema (stock dimension plus price facts) through keyed merges, writes dated
Parquet snapshots into lake zones, aggregates them into a per-ticker gold
dataset and reloads a warehouse table from it.  A second star keeps users and
their spending facts.  Every step is a DataFrame transformation, so Catalyst
plans it and the work runs on the cluster.

Sub-packages:

* ``functions``  - column expressions (price rounding, volume coercion, amount
  parsing, exact rounded means, checked casts).
* ``sources``    - readers with explicit schemas (tables, lake zones, JSON records).
* ``operators``  - DataFrame -> DataFrame transforms (cleaning, enrichment,
  history, merges, checks, analytics, spending).
* ``sinks``      - writers (zone snapshots, gold, warehouse, star tables, JDBC).
* ``plans``      - composite jobs (daily ingest, refresh, backfill, user load).
* ``streaming``  - Structured Streaming versions of the incremental jobs.
* ``queries``    - ready-made jobs over a folder of the standard tables.
"""

__version__ = "0.1.0"
