"""Queries without reference SQL, checked against brute force or exact counts."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from landfall.plans import jobs as J
from landfall.plans import queries as Q
from landfall.sources.jsonl import scan_jsonl
from tests.conftest import data_root, lines_frame
from tests.sample_feed import sample_lines, write_sample_tables


@pytest.fixture()
def sample_dir(spark, scratch_dir):
    return write_sample_tables(spark, scratch_dir)


def test_profile_table_on_sample(spark, sample_dir):
    rows = {(r.stage, r.column_name): r for r in Q.profile_table(spark, sample_dir).collect()}
    raw = {k[1]: r for k, r in rows.items() if k[0] == "raw"}
    clean = {k[1]: r for k, r in rows.items() if k[0] == "clean"}
    assert set(raw) == {"event_id", "user_id", "event", "amount", "ts", "session_id", "props"}
    assert all(r.rows == 10 and r.columns == 7 for r in raw.values())
    assert set(clean) == {"event_id", "user_id", "event", "amount", "ts", "event_date", "event_hour"}
    assert clean["amount"].data_type == "double" and clean["ts"].data_type == "timestamp"
    assert all(r.rows == 10 and r.columns == 7 for r in clean.values())


def test_profile_marks_mixed_amounts_as_not_numeric(spark, scratch_dir):
    lines = ['{"amount": 1.5}', '{"amount": "abc"}', '{"amount": 2}']
    folder = write_sample_tables(spark, scratch_dir, lines)
    raw = [r for r in Q.profile_table(spark, folder).collect() if r.stage == "raw"]
    assert [r.column_name for r in raw] == ["amount"]
    assert raw[0].data_type not in ("BIGINT", "DOUBLE") and not raw[0].data_type.startswith("DECIMAL")


def test_approximate_counts_within_bounds(spark):
    folder = f"{data_root()}/odd"
    con = duckdb.connect()
    exact_ids = con.execute(
        f"SELECT count(DISTINCT json_extract_string(line, '$.event_id')) FROM read_parquet('{folder}/event_lines.parquet') "
        "WHERE NOT regexp_full_match(line, '[\\t\\n\\x0b\\f\\r\\x{1c}-\\x{1f}\\x{85}\\p{Z}]*')"
    ).fetchone()[0]
    est = Q.approx_distinct_event_ids(spark, folder).collect()[0]
    assert abs(est.ids_estimate - exact_ids) <= 0.02 * exact_ids
    approx = {r.event_date: r for r in Q.approx_distinct_users_by_date(spark, folder).collect()}
    valid = J.valid_enriched(Q.feed(spark, folder))
    exact = {r.event_date: (r.users, r.events) for r in valid.groupBy("event_date").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events")).collect()}
    assert set(approx) == set(exact)
    for day, (users, events) in exact.items():
        assert approx[day].events == events
        assert abs(approx[day].users_estimate - users) <= 0.05 * users


def test_clean_table_upsert_keeps_stored_rows_and_is_idempotent(spark, scratch_dir):
    stamp = dt.datetime(2026, 1, 1, 0, 0, 0)
    target = spark.createDataFrame(
        [
            ("e24", "u8", "purchase", 60.0, stamp, "2026-01-06", "23", stamp),
            ("e24", "u8", "purchase", 60.0, stamp, "2026-01-06", "23", stamp + dt.timedelta(days=1)),
            ("e900", "u7", "view", 0.0, stamp, "2025-12-31", "07", stamp),
        ],
        "event_id string, user_id string, event string, amount double, ts timestamp, event_date string, event_hour string, loaded_at timestamp",
    )
    records = scan_jsonl(lines_frame(spark, sample_lines()))
    merged = J.clean_table_upsert(target, records, f"{scratch_dir}/m1", loaded_at="2026-02-01 00:00:00")
    rows = {r.event_id: r for r in merged.collect()}
    assert len(rows) == merged.count() == 2 + 6
    assert rows["e24"].loaded_at == stamp and rows["e900"].event_date == "2025-12-31"
    assert rows["e28"].amount == 30.5 and rows["e28"].event_date == "2026-01-07" and rows["e28"].event_hour == "12"
    before = sorted(map(tuple, merged.collect()))
    again = J.clean_table_upsert(target, records, f"{scratch_dir}/m1", loaded_at="2026-03-01 00:00:00")
    assert sorted(map(tuple, again.collect())) == before


def test_backfill_replaces_only_that_day(spark, sample_dir, scratch_dir):
    records = Q.feed(spark, sample_dir)
    out = f"{scratch_dir}/hourly"
    J.hourly_load(records, out, f"{scratch_dir}/q", f"{scratch_dir}/r")
    # A stale hour of the backfilled day must disappear; other days stay.
    spark.createDataFrame([("stale",)], "event_id string").write.parquet(f"{out}/date=2026-01-05/hour=23")
    report = {(r.date, r.hour): r.rows for r in J.backfill_day(records, "2026-01-05", out, f"{scratch_dir}/r").collect()}
    assert report == {("2026-01-05", "08"): 3}
    back = spark.read.option("basePath", out).parquet(out).select("event_id", F.col("date").cast("string").alias("d"))
    assert back.where(F.col("event_id") == "stale").count() == 0
    assert back.where(F.col("d") != "2026-01-05").count() == 4


def test_quarantine_recheck_and_compaction(spark, scratch_dir):
    good = json.dumps({"event_id": "e1", "user_id": "u1", "event": "view", "amount": 0, "ts": "2026-01-11T09:05:00+07"})
    bad = json.dumps({"event_id": "e2", "user_id": "uu", "event": "view", "amount": 0, "ts": "2026-01-11T09:05:00+07:00"})
    store = spark.createDataFrame(
        [("2026-01-11", good), ("2026-01-11", good), ("2026-01-11", bad), ("unknown", bad)], "date string, line string"
    )
    store.write.parquet(f"{scratch_dir}/quarantine_lines.parquet")
    checked = {(r.date, r.line): (r.ok, r.error_code) for r in Q.quarantine_recheck(spark, scratch_dir).collect()}
    assert checked == {
        ("2026-01-11", good): (True, None),
        ("2026-01-11", bad): (False, "user_id_format"),
        ("unknown", bad): (False, "user_id_format"),
    }
    compacted = {(r.date, r.line): r.copies for r in Q.quarantine_compaction(spark, scratch_dir).collect()}
    assert compacted == {("2026-01-11", good): 2, ("2026-01-11", bad): 1, ("unknown", bad): 1}


def test_raw_feed_audit_measures(spark, sample_dir):
    rows = Q.raw_feed_audit(spark, sample_dir).collect()
    overall = {r.measure: r.value for r in rows if r.user_id is None and r.event_id is None and r.event is None}
    assert overall["records"] == 10 and overall["distinct_event_ids"] == 9
    assert overall["purchase_total_before"] == 234.0 and overall["purchase_total_after"] == 154.0
    dups = {r.event_id: r.value for r in rows if r.measure == "duplicate_copies"}
    assert dups == {"e22": 2.0}
    user_purchases = {r.user_id: r.value for r in rows if r.measure == "user_purchases"}
    assert user_purchases == {"u7": 1.0, "u8": 2.0, "u9": 2.0, "guest": 1.0}
