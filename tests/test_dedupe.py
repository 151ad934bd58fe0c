"""Keep-first dedupe and duplicate inspection against brute force."""

from __future__ import annotations

import random


from landfall.operators.dedupe import count_first_copies, dedupe_keep_first, duplicate_keys, duplicate_rows, mark_first_copies, replay_conflicts
from landfall.sources.jsonl import scan_jsonl


def _random_feed(spark, seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = rnd.choice([None, None, "e1", "e2", " e2", "E2", "e3"] + [f"e{k}" for k in range(4, 30)])
        body = '{"event": "view"}' if key is None else '{"event_id": "%s", "amount": %d}' % (key, rnd.randint(0, 9))
        rows.append((f"f{rnd.randint(0, 6)}", i, body))
    return rows, scan_jsonl(spark.createDataFrame(rows, "file_name string, line_no bigint, line string").repartition(7))


def _key(line):
    import json

    return json.loads(line).get("event_id")


def test_keep_first_matches_brute_force(spark):
    rows, records = _random_feed(spark)
    want = {}
    for f, n, line in sorted(rows):
        want.setdefault(_key(line), (f, n))
    got = {r.event_id: (r.file_name, r.line_no) for r in dedupe_keep_first(records).collect()}
    assert got == want
    again = dedupe_keep_first(dedupe_keep_first(records))
    assert {r.event_id: (r.file_name, r.line_no) for r in again.collect()} == want


def test_duplicates_and_first_copy_marks(spark):
    rows, records = _random_feed(spark, seed=11)
    counts = {}
    for _, _, line in rows:
        counts[_key(line)] = counts.get(_key(line), 0) + 1
    dup = {r.event_id: r.copies for r in duplicate_keys(records).collect()}
    assert dup == {k: c for k, c in counts.items() if c >= 2}
    assert duplicate_rows(records).count() == sum(dup.values())
    marked = mark_first_copies(records)
    assert marked.where("is_first").count() == len(counts)
    assert marked.count() == len(rows)


def test_replay_conflicts_tells_resends_from_conflicts(spark):
    lines = [
        ("a", 1, '{"event_id": "e1", "user_id": "u1", "amount": 1}'),
        ("a", 2, '{"event_id": "e1", "user_id": "u1", "amount": 1}'),
        ("b", 1, '{"event_id": "e2", "user_id": "u1", "amount": 1}'),
        ("a", 3, '{"event_id": "e2", "user_id": "u1", "amount": 2}'),
        ("a", 4, '{"event_id": null}'),
        ("a", 5, '{"event_id": null}'),
    ]
    records = scan_jsonl(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    got = {r.event_id: (r.copies, r.variants, r.conflicting, r.kept_file, r.kept_line) for r in replay_conflicts(records).collect()}
    assert got == {"e1": (2, 1, False, "a", 1), "e2": (2, 2, True, "a", 3)}


def test_counted_first_copies_are_the_kept_rows(spark):
    rows = [("b", 2, None), ("a", 9, "x"), ("a", 1, "y"), ("b", 1, "x"), ("a", 3, None), ("a", 4, "")]
    records = spark.createDataFrame(rows, "file_name string, line_no long, event_id string")
    counted = count_first_copies(records)
    assert sorted(counted.drop("copies").collect(), key=str) == sorted(dedupe_keep_first(records).collect(), key=str)
    assert {r.event_id: r.copies for r in counted.collect()} == {None: 2, "x": 2, "y": 1, "": 1}
    assert count_first_copies(records.limit(0)).count() == 0
