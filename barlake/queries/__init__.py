"""Ready-made jobs over a folder of the standard tables.

Each function takes a SparkSession and the folder holding
``price_bars.parquet``, ``silver_quotes.parquet`` and the other tables, reads
what it needs with explicit schemas and returns the result DataFrame (a job
that writes returns what it wrote, read back).  Parameters such as the run
date or the watchlist are derived from the tables, as documented per function.
Writers put their output under the session's checkpoint folder.
"""
