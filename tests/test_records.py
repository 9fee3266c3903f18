"""JSON-lines records read into the fixed event schema, text kept exactly."""

from __future__ import annotations

import datetime as dt
import json
import os

from barlake.session import scratch_path
from barlake.sources.records import scan_records


def test_json_lines_round_trip(spark):
    # Addresses and amounts are made up for the test.
    long_email = "x" * 390 + "@example.com"
    records = [
        {"seq": 1, "batch_id": 1, "user_id": 7, "email": " Ünïcode@Example.COM ",
         "spent": " 1,234.56 ", "received_at": "2024-01-03T02:16:36"},
        {"seq": 2, "batch_id": 1, "user_id": None, "email": long_email,
         "spent": None, "received_at": "2024-01-03T02:16:36.250000"},
        {"seq": 2, "batch_id": 1, "user_id": None, "email": long_email,
         "spent": None, "received_at": "2024-01-03T02:16:36.250000"},
    ]
    folder = scratch_path(spark, "records").removeprefix("file:")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as out:
        for record in records:
            out.write(json.dumps(record, ensure_ascii=False) + "\n")
    rows = sorted(scan_records(spark, folder).collect(), key=lambda r: r["seq"])
    assert len(rows) == 3
    assert rows[0]["email"] == " Ünïcode@Example.COM " and rows[0]["spent"] == " 1,234.56 "
    assert rows[0]["received_at"] == dt.datetime(2024, 1, 3, 2, 16, 36)
    assert rows[1]["user_id"] is None and rows[1]["spent"] is None
    assert rows[1]["email"] == long_email
    assert rows[1]["received_at"] == dt.datetime(2024, 1, 3, 2, 16, 36, 250000)
    assert rows[1] == rows[2]
