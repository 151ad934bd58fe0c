"""Visits and lifetime purchases with results worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

from landfall.plans.users import sessions
from landfall.sources.jsonl import scan_jsonl


def test_a_pause_of_exactly_the_gap_goes_on(spark):
    start = datetime(2026, 1, 5, 23, 50)
    minutes = {"u1": [0, 30, 60, 90.5, 90.5, 200], "u2": [5]}
    rows = [(u, "purchase" if m == 30 else "view", 2.5, start + timedelta(minutes=m)) for u, times in minutes.items() for m in reversed(times)]
    found = sessions(spark.createDataFrame(rows, "user_id string, event string, amount double, at timestamp")).collect()
    at = lambda m: start + timedelta(minutes=m)
    assert {tuple(r) for r in found} == {
        ("u1", at(0), at(60), 3, 2, 1, 2.5), ("u1", at(90.5), at(90.5), 2, 2, 0, 0.0), ("u1", at(200), at(200), 1, 1, 0, 0.0), ("u2", at(5), at(5), 1, 1, 0, 0.0)
    }
