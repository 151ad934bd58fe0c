"""Reading JSON Lines and CSV feeds, and ranking records in feed order."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from landfall.operators.ordering import exclusive_prefix_sum, head_rows, tail_rows, with_feed_seq
from landfall.sources import jsonl
from landfall.sources.jsonl import read_jsonl, scan_jsonl, split_lines, spread_lines
from tests.conftest import lines_frame


def test_scan_fields_as_text_and_present_keys(spark):
    lines = [
        '{"event_id": "e1", "user_id": "u1", "event": "caf\\u00e9", "amount": 120.5, "ts": "2026-01-11T09:05:00+07:00"}',
        '{"event_id": 12, "amount": 0, "user_id": null, "ts": 1767252011}',
        '{"amount": -30.0, "event": "view", "extra": {"a": [1, 2]}}\r',
        "",
        " \t ",
        '{"event_id": "e1", "user_id": "u1", "event": "café", "amount": "12.50", "ts": "2026-01-11"}',
    ]
    got = scan_jsonl(lines_frame(spark, lines)).orderBy("line_no").collect()
    assert [r.line_no for r in got] == [1, 2, 3, 6]
    assert got[0].event == "café" and got[0].amount == "120.5"
    assert got[1].event_id == "12" and got[1].amount == "0" and got[1].user_id is None
    assert got[1].present_keys == ["event_id", "user_id", "amount", "ts"]
    assert got[1].ts == "1767252011" and got[1].ts_is_string is False
    assert got[2].amount == "-30.0" and got[2].present_keys == ["event", "amount"]
    assert got[3].amount == "12.50" and got[3].ts_is_string is True


def test_malformed_line_fails_even_a_count(spark):
    # Deliberately broken JSON, made up for the test.
    df = scan_jsonl(lines_frame(spark, ['{"event_id": "e1"}', '{"event_id": "e2"']))
    with pytest.raises(Exception, match="malformed JSON line"):
        df.count()


def test_feed_seq_matches_brute_force_across_blocks_and_ranges(spark):
    rnd = random.Random(7)
    rows = []
    for f in range(9):
        name = f"landing/events/2026-01-{f % 3 + 10}/{f:04d}.jsonl"
        for n in range(1, rnd.randint(1, 25) + 1):
            rows.append((name, n, "" if rnd.random() < 0.15 else '{"event_id": "e%d"}' % rnd.randint(1, 40)))
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").repartition(5)
    records = scan_jsonl(df)
    ranked = with_feed_seq(records, block_lines=4)
    got = {(r.file_name, r.line_no): r.seq for r in ranked.collect()}
    kept = sorted((f, n) for f, n, line in rows if line.strip())
    assert got == {key: i + 1 for i, key in enumerate(kept)}


def test_prefix_sum_with_many_ranges(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(200)], "k long, v long")
    out = {r.k: r.s for r in exclusive_prefix_sum(df, ["k"], "v", "s", ranges=6).collect()}
    running, want = 0, {}
    for i in range(200):
        want[i] = running
        running += i % 7
    assert out == want


def test_head_and_tail_in_feed_order(spark):
    lines = ['{"event_id": "e%d"}' % i for i in range(10)]
    records = scan_jsonl(lines_frame(spark, lines[:5], "b.jsonl").unionByName(lines_frame(spark, lines[5:], "a.jsonl")))
    head = head_rows(records, 3).collect()
    assert [(r.seq, r.file_name, r.line_no) for r in head] == [(1, "a.jsonl", 1), (2, "a.jsonl", 2), (3, "a.jsonl", 3)]
    tail = tail_rows(records, 5).collect()
    assert [(r.seq, r.file_name, r.line_no) for r in tail] == [(6, "b.jsonl", 1), (7, "b.jsonl", 2), (8, "b.jsonl", 3), (9, "b.jsonl", 4), (10, "b.jsonl", 5)]
    assert len(tail_rows(records, 50).collect()) == 10


def test_split_lines_numbers_physical_lines(spark):
    files = spark.createDataFrame([("f", "a\nb\r\n\nc\n"), ("g", "")], "file_name string, value string")
    got = [(r.file_name, r.line_no, r.line) for r in split_lines(files).orderBy("file_name", "line_no").collect()]
    assert got == [("f", 1, "a"), ("f", 2, "b\r"), ("f", 3, ""), ("f", 4, "c")]


def test_scan_with_inferred_types(spark):
    from landfall.sources.jsonl import scan_jsonl_inferred

    lines = [
        '{"n": 1, "x": 1.5, "s": "a", "mixed": 1, "obj": {"k": 1}, "flag": true}',
        '{"n": 2, "x": 2, "s": "b", "mixed": "two", "obj": {"k": 2}, "flag": false}',
        "",
        '{"n": 3, "only_here": "z"}',
    ]
    df = scan_jsonl_inferred(lines_frame(spark, lines))
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    assert types["n"] == "bigint" and types["x"] == "double" and types["s"] == "string" and types["flag"] == "boolean"
    assert types["mixed"] == "variant" and types["obj"] == "variant" and types["only_here"] == "string"
    rows = df.orderBy("line_no").collect()
    assert [r.n for r in rows] == [1, 2, 3]
    assert [r.x for r in rows] == [1.5, 2.0, None]
    assert rows[2].only_here == "z" and rows[0].only_here is None


def test_numbers_keep_their_spelling(spark):
    lines = [r'{"amount": 1.50, "ts": 1e3, "note": "\"amount\": 7.0"}', '{"amount": -2E+1, "props": {"amount": 3.0}}']
    rows = scan_jsonl(lines_frame(spark, lines)).orderBy("line_no").select("amount", "ts", "ts_is_string").collect()
    assert [tuple(r) for r in rows] == [("1.50", "1e3", False), ("-2E+1", None, False)]


@pytest.mark.parametrize("line", ['{"amount": 1}{"amount": 2}', '{"amount": 1} rest', '{"amount": 1},{"amount": 2}'])
def test_text_after_the_object_fails_even_a_count(spark, line):
    with pytest.raises(Exception, match="malformed JSON line"):
        scan_jsonl(lines_frame(spark, [line])).count()


def test_large_files_are_read_in_parts(spark, scratch_dir):
    # Blank lines, carriage returns and equal lines, in files that are cut every few hundred bytes.
    lines = [["", " \r", f'{{"event_id": "e{i % 7}", "note": "{"é" * (i % 50)}"}}' + "\r" * (i % 2)][min(i % 5, 2)] for i in range(600)]
    for name in ("a", "b"):
        with open(f"{scratch_dir}/{name}.jsonl", "w", encoding="utf-8", newline="") as file:
            file.write("\n".join(lines))
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "10"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = read_jsonl(spark, scratch_dir).orderBy("file_name", "record_no").collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    want = [line for line in lines if line.strip()]
    assert [r.record_no for r in rows] == list(range(1, len(want) + 1)) * 2
    assert [r.line.rstrip("\r") for r in rows] == [line.rstrip("\r") for line in want] * 2


def test_numbers_keep_their_spelling(spark):
    spelled = ["1.50", "1.5", "-0", "1e3", "1.0E2", "12345678.5", "0.00001", "0.1234567890123456789", "7", "1.00", "12345678901234567890123"]
    lines = [f'{{"event_id": "e{i}", "props": {{"amount": 2.0}}, "amount": {n}, "user_id":{n}}}' for i, n in enumerate(spelled)]
    rows = {r.event_id: (r.amount, r.user_id) for r in scan_jsonl(lines_frame(spark, lines)).collect()}
    assert rows == {f"e{i}": (n, n) for i, n in enumerate(spelled)}


def test_spread_lines_bounds_the_lines_of_a_task(spark):
    """One large file is read by many tasks, each with its share, and no line is lost."""
    lines = lines_frame(spark, ["{}"] * 2000).coalesce(1)
    spread = spread_lines(lines, task_lines=100)
    per_task = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert spread.rdd.getNumPartitions() == 20 and max(per_task) < 200
    assert sorted(r.line_no for r in spread.collect()) == list(range(1, 2001))


def test_only_lines_that_need_it_are_parsed_twice(spark):
    """A second parse keeps a number's spelling and tells a text ``ts`` from other values."""
    time = '"ts":"2026-01-11T10:00:00Z"'
    once = ['{"event_id":"e1","amount":0.0,%s}' % time, '{"event_id":"e2","amount":30.0,%s}' % time, '{"amount":7.05,%s}' % time]
    twice = ['{"amount":1.50,%s}' % time, '{"amount":1.00,%s}' % time, '{"amount":1.0e3,%s}' % time, '{"amount":1,"ts":20260111}', '{"ts":{"a":"b:c"}}']
    lines = lines_frame(spark, once + twice)
    first = F.from_json("line", jsonl._PARSE_SCHEMA)
    needed = [r[0] for r in lines.orderBy("line_no").select(jsonl._needs_typed_parse(F.col("line"), first)).collect()]
    assert needed == [False] * len(once) + [True] * len(twice)
    rows = jsonl.scan_jsonl(lines).orderBy("line_no").collect()
    assert [r.amount for r in rows] == ["0.0", "30.0", "7.05", "1.50", "1.00", "1.0e3", "1", None]
    assert [r.ts_is_string for r in rows] == [True] * 6 + [False] * 2
    assert rows[6].ts == "20260111"
