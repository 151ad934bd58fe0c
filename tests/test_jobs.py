"""End-to-end jobs on the small sample feed, with hand-worked results."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from landfall.plans import jobs as J
from landfall.plans import queries as Q
from landfall.sources import sinks
from landfall.sources.jsonl import scan_jsonl
from tests.conftest import lines_frame
from tests.sample_feed import sample_lines, write_sample_tables


@pytest.fixture()
def sample_dir(spark, scratch_dir):
    return write_sample_tables(spark, scratch_dir)


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_validated_purchase_totals_on_sample(spark, sample_dir, scratch_dir):
    records = Q.feed(spark, sample_dir)
    result = J.validated_purchase_totals(records, f"{scratch_dir}/out", f"{scratch_dir}/quarantine")
    assert _as_dict(result.totals, "user_id", "purchase_total") == {"u7": 49.5, "u8": 90.5}
    assert _as_dict(result.summary, "outcome", "records") == {"valid": 7, "event_id_prefix": 1, "user_id_format": 1}
    quarantined = spark.read.text(f"{scratch_dir}/quarantine").collect()
    assert sorted(json.loads(r.value)["event_id"] for r in quarantined) == ["e27", "x26"]
    J.validated_purchase_totals(records, f"{scratch_dir}/out", f"{scratch_dir}/quarantine")
    assert spark.read.text(f"{scratch_dir}/quarantine").count() == 4


def test_reports_on_sample(spark, sample_dir):
    report = Q.purchase_report(spark, sample_dir).collect()[0]
    assert (report.total_records, report.after_dedupe, report.purchase_records, report.total_purchase) == (10, 9, 5, 154.0)
    counts = Q.purchase_counts_report(spark, sample_dir).collect()[0]
    assert (counts.total_records, counts.after_dedupe, counts.purchase_total) == (10, 9, 154.0)
    impact = Q.dedupe_impact(spark, sample_dir).collect()[0]
    assert (impact.total_before, impact.total_after) == (234.0, 154.0)
    stats = {r.user_id: (r.purchase_count, r.purchase_total) for r in Q.user_event_stats(spark, sample_dir).collect()}
    assert stats == {"u7": (1, 49.5), "u8": (3, 102.5), "u9": (1, 5.0), "guest": (1, 9.0)}
    minutes = Q.count_by_minute(spark, sample_dir).collect()
    assert len(minutes) == 9 and max(r.records for r in minutes) == 2


def test_hourly_load_layout_and_rerun(spark, sample_dir, scratch_dir):
    records = Q.feed(spark, sample_dir)
    out = f"{scratch_dir}/hourly"
    report = J.hourly_load(records, out, f"{scratch_dir}/q", f"{scratch_dir}/reports")
    parts = {(r.date, r.hour): r.rows for r in report.collect()}
    assert parts == {("2026-01-05", "08"): 3, ("2026-01-06", "23"): 2, ("2026-01-07", "12"): 1, ("2026-01-08", "00"): 1}
    assert os.path.isdir(f"{out}/date=2026-01-05/hour=08")
    # A partition this load does not write must survive a rerun.
    spark.createDataFrame([("x", "2025-12-01", "00")], "event_id string, event_date string, event_hour string").write.parquet(
        f"{out}/date=2025-12-01/hour=00"
    )
    J.hourly_load(records, out, f"{scratch_dir}/q", f"{scratch_dir}/reports")
    back = sinks.read_partitioned(spark, out, spark.read.parquet(f"{out}/date=2026-01-05").schema.add("date", "string").add("hour", "string"))
    assert back.where(F.col("date") != "2025-12-01").count() == 7
    assert os.path.isdir(f"{out}/date=2025-12-01/hour=00")
    files = spark.read.parquet(f"{out}/date=2026-01-05/hour=08")
    assert {"event_date", "event_hour", "event_dt_utc"} <= set(files.columns)


def test_daily_export_and_unknown_dates(spark, scratch_dir):
    lines = sample_lines()
    lines[5] = lines[5].replace("2026-01-06T23:45:00+07:00", "2026-01")
    folder = write_sample_tables(spark, scratch_dir, lines)
    report = {r.date: r.rows for r in Q.daily_export(spark, folder).collect()}
    assert report == {"2026-01-05": 3, "2026-01-06": 1, "2026-01-07": 3, "2026-01-08": 1, "unknown": 1}


def test_batch_load_single_partition(spark, sample_dir, scratch_dir):
    records = Q.feed_with_seq(spark, sample_dir)
    counts = J.batch_load(records, f"{scratch_dir}/batch", f"{scratch_dir}/batch_q", f"{scratch_dir}/r").collect()[0]
    assert (counts.total_records, counts.after_dedupe, counts.valid_records, counts.invalid_records) == (10, 9, 7, 2)
    assert spark.read.parquet(f"{scratch_dir}/batch/date=2026-01-05").count() == 7
    assert spark.read.text(f"{scratch_dir}/batch_q").count() == 2


def test_route_by_date_without_dedupe(spark, sample_dir, scratch_dir):
    records = Q.feed(spark, sample_dir)
    report = J.route_by_date(records, f"{scratch_dir}/v", f"{scratch_dir}/q", f"{scratch_dir}/r")
    rows = {(r.zone, r.date): r.rows for r in report.collect()}
    assert sum(v for (z, _), v in rows.items() if z == "valid") == 8
    assert rows[("quarantine", "2026-01-07")] == 2
    assert spark.read.text(f"{scratch_dir}/q/date=2026-01-07").count() == 2


def test_strict_gates_fail(spark, sample_dir):
    with pytest.raises(Exception, match="invalid record"):
        Q.validate_strict(spark, sample_dir).collect()
    good = write_sample_tables(spark, sample_dir + "_good", [sample_lines()[2]])
    assert Q.validate_strict(spark, good).count() == 1


def test_invalid_first_copy_hides_valid_later_copy(spark, scratch_dir):
    lines = [
        '{"event_id": "e1", "user_id": "uu", "event": "purchase", "amount": 5, "ts": "2026-01-11T09:05:00+07:00"}',
        '{"event_id": "e1", "user_id": "u1", "event": "purchase", "amount": 5, "ts": "2026-01-11T09:05:00+07:00"}',
    ]
    records = scan_jsonl(lines_frame(spark, lines))
    result = J.validated_purchase_totals(records, f"{scratch_dir}/o", f"{scratch_dir}/q")
    assert result.totals.count() == 0


def test_append_sink_query_counts_two_copies_on_every_run(spark, sample_dir):
    for _ in range(2):
        rows = Q.sink_jsonl_append(spark, sample_dir).collect()
        assert sorted(r.event_id for r in rows) == ["e27", "x26"]
        assert all(r.copies == 2 for r in rows)


def test_loads_keep_every_field(spark, sample_dir, scratch_dir):
    records = Q.feed(spark, sample_dir)
    J.hourly_load(records, f"{scratch_dir}/hourly", f"{scratch_dir}/q1", f"{scratch_dir}/r1")
    J.daily_export(records, f"{scratch_dir}/daily", f"{scratch_dir}/r2")
    J.route_by_date(records, f"{scratch_dir}/routed", f"{scratch_dir}/q3", f"{scratch_dir}/r3")
    J.batch_load(records, f"{scratch_dir}/batch", f"{scratch_dir}/q4", f"{scratch_dir}/r4")
    for table in ("hourly", "daily", "routed", "batch"):
        rows = spark.read.parquet(f"{scratch_dir}/{table}").where("event_id = 'e24'").select("extra_fields").collect()
        assert [r.extra_fields for r in rows] == [{"session_id": "s-e24", "props": '{"page":3}'}], table


def test_offsets_up_to_a_day_load(spark, scratch_dir):
    ts = {"e1": "2026-01-05T20:00:00+19:00", "e2": "2026-01-05T01:00:00-23:59"}
    lines = [json.dumps({"event_id": e, "user_id": "u1", "event": "view", "amount": 0, "ts": t}) for e, t in ts.items()]
    rows = {r.event_id: (r.event_dt_utc, r.event_date, r.event_hour) for r in J.valid_enriched(scan_jsonl(lines_frame(spark, lines))).collect()}
    assert rows == {"e1": ("2026-01-05T01:00:00+00:00", "2026-01-05", "08"), "e2": ("2026-01-06T00:59:00+00:00", "2026-01-06", "07")}


def test_hourly_load_again_leaves_the_quarantine_as_it_was(spark, scratch_dir):
    records = scan_jsonl(lines_frame(spark, sample_lines()))
    found = []
    for _ in range(2):
        J.hourly_load(records, f"{scratch_dir}/events", f"{scratch_dir}/quarantine", f"{scratch_dir}/reports")
        found.append(sorted(r.value for r in spark.read.text(f"{scratch_dir}/quarantine").collect()))
    assert found[0] == found[1] and len(found[0]) == 2


def test_clean_table_recovers_from_a_stopped_first_write(spark, scratch_dir):
    table = f"{scratch_dir}/clean"
    os.makedirs(f"{table}/_temporary/0")
    row = ("e1", "u1", "view", 0.0, "2026-01-01 00:00:00", "2026-01-01", "07", "2026-01-02 00:00:00")
    names = J.CLEAN_TABLE_COLUMNS
    target = spark.createDataFrame([row], names).selectExpr(*[f"timestamp({c}) as {c}" if c in ("ts", "loaded_at") else c for c in names])
    records = scan_jsonl(lines_frame(spark, sample_lines()))
    assert [J.clean_table_upsert(target, records, table).count() for _ in range(2)] == [8, 8]


@pytest.mark.parametrize("load", ["hourly_load", "batch_load"])
def test_loads_dedupe_without_columns_that_only_rules_read(spark, sample_dir, scratch_dir, monkeypatch, load):
    given, dedupe = [], J.count_first_copies
    monkeypatch.setattr(J, "count_first_copies", lambda records: given.extend(records.columns) or dedupe(records))
    report = getattr(J, load)(Q.feed(spark, sample_dir), f"{scratch_dir}/events", f"{scratch_dir}/quarantine", f"{scratch_dir}/reports")
    assert report.count() and {"ok", "line", "event_id"} <= set(given)
    assert not {"present_keys", "error_code", "error_type", "message"} & set(given)


def test_ranking_the_feed_does_not_parse_it_to_count_it(spark, scratch_dir):
    # The second line is made up for this test: parsing it fails.
    lines = lines_frame(spark, ['{"event_id": "e1"}', "not JSON", " "])
    lines.write.parquet(f"{scratch_dir}/event_lines.parquet")
    ranked = Q.feed_with_seq(spark, scratch_dir)
    with pytest.raises(Exception, match="malformed JSON line"):
        ranked.count()
