"""Readers.  Every reader passes an explicit schema."""

from barlake.sources.records import scan_records
from barlake.sources.tables import read_table, scan_bar_batches
from barlake.sources.zone import scan_snapshot, scan_zone

__all__ = [
    "read_table",
    "scan_bar_batches",
    "scan_records",
    "scan_snapshot",
    "scan_zone",
]
