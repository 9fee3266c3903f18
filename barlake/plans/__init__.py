"""Composite jobs: the daily ingest, its backfill, gold and warehouse refresh, the user load."""
