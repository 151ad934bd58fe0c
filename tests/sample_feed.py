"""A small JSON Lines feed, made up for the tests, with hand-worked results.

Ten records and two blank lines.  e22 comes again with another user, amount and
earlier time; e23 has an upper-case event name; x26 has a bad id and e27 a bad
user.  Seven first copies are valid.  Every record also has a session and props.
"""

from __future__ import annotations

import json

SAMPLE = [
    ("e21", "u7", "view", 0, "2026-01-05T08:15:00+07:00"),
    ("e22", "u7", "purchase", 49.5, "2026-01-05T08:15:20+07:00"),
    ("e23", "u8", "PURCHASE", 12, "2026-01-05T08:40:00+07:00"),
    ("e24", "u8", "purchase", 60, "2026-01-06T23:30:00+07:00"),
    ("e22", "u9", "purchase", 80, "2026-01-04T10:00:00+07:00"),
    ("e25", "u9", "refund", -15, "2026-01-06T23:45:00+07:00"),
    ("x26", "u9", "purchase", 5, "2026-01-07T12:00:00+07:00"),
    ("e27", "guest", "purchase", 9, "2026-01-07T12:05:00+07:00"),
    ("e28", "u8", "purchase", 30.5, "2026-01-07T12:10:00+07:00"),
    ("e29", "u7", "view", 0, "2026-01-08T00:05:00+07:00"),
]


def sample_lines() -> list[str]:
    names = ("event_id", "user_id", "event", "amount", "ts")
    records = [dict(zip(names, row)) | {"session_id": f"s-{row[0]}", "props": {"page": i}} for i, row in enumerate(SAMPLE)]
    return [json.dumps(r) for r in records] + ["", "   "]


def write_sample_tables(spark, folder: str, lines: list[str] | None = None) -> str:
    """Write ``lines`` (default: the sample) as ``event_lines.parquet`` in ``folder``."""
    from tests.conftest import lines_frame

    lines_frame(spark, lines if lines is not None else sample_lines()).write.mode("overwrite").parquet(
        f"{folder}/event_lines.parquet"
    )
    return folder
