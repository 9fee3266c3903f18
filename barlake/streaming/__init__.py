"""Structured Streaming versions of the incremental jobs.

Each stream reads a landing folder of Parquet files with an explicit schema,
one file per micro-batch by default, in file arrival order, and keeps its
progress in a checkpoint folder so a restart resumes where it stopped.  Writes
made inside ``foreachBatch`` are idempotent per micro-batch (an epoch's output
folder is replaced, merges anti-join what is already stored), so a micro-batch
replayed after a failure writes nothing twice.
"""
