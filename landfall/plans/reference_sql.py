"""Reference SQL for DuckDB, stating what the named queries return.

Each ``sql/<query>.sql`` file holds the final SELECT of one query; all of
them share ``sql/feed_prefix.sql``, which restates the feed scan, the
derived values, the ordered rules and keep-first dedupe in DuckDB terms.
The landing tables are registered as views under their own names.  Tests
compare the Spark queries with these statements on small tables.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX_FILE = "feed_prefix.sql"
# Queries over quarantine_lines only; they need no feed prefix.
STANDALONE = ("quarantine_compaction",)


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL."""
    prefix = (SQL_DIR / PREFIX_FILE).read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name == PREFIX_FILE:
            continue
        body = path.read_text()
        out[path.stem] = body if path.stem in STANDALONE else f"{prefix}\n{body}"
    return out
