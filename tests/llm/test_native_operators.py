"""Sharding and quality rules against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from landfall.llm.quality import apply_host_rules, measure_documents
from landfall.llm.sharding import communication_matrix, draw_hypergeometric, shuffle_into_shards
from tests.llm.odd_texts import no_documents, odd_documents, odd_texts


def test_matrix_has_exact_sums_and_expected_mean():
    matrix = communication_matrix([10, 0, 7, 25], [11, 11, 10, 10], seed=3)
    assert [sum(row) for row in matrix] == [10, 0, 7, 25]
    assert [sum(column) for column in zip(*matrix)] == [11, 11, 10, 10]
    rng = random.Random(1)
    draws = [draw_hypergeometric(rng, 30, 70, 20) for _ in range(4000)]
    assert abs(sum(draws) / len(draws) - 6) < 0.15 and 0 <= min(draws) and max(draws) <= 20


def test_shards_hold_every_row_once(spark):
    docs = odd_documents(spark).union(odd_documents(spark))
    rows = shuffle_into_shards(docs, shards=4, keys=["doc_id"], rows_per_block=5).collect()
    assert Counter((r.doc_id, r.text, r.block) for r in rows) == Counter((r.doc_id, r.text, r.block) for r in docs.collect())
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shuffle_into_shards(no_documents(spark), shards=4).count() == 0


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_plain_counts(spark):
    rows = measure_documents(odd_documents(spark)).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found == {i: measures(t) for i, t in odd_texts()}


def test_a_failing_host_loses_its_good_documents(spark):
    rows = [(i, h, i % 10 < bad) for h, bad in (("good", 1), ("bad", 9), ("fair", 1)) for i in range(200)] + [(0, "new", True), (1, "new", False), (2, None, False)]
    judged = apply_host_rules(spark.createDataFrame(rows, "doc_id long, source string, base_failed boolean"), "source").collect()
    kept = Counter(r.source for r in judged if r.kept)
    assert kept["good"] == kept["fair"] == 180 and kept["bad"] == 0 and kept["new"] == 1 and kept[None] == 1
    assert apply_host_rules(measure_documents(no_documents(spark)), "source").count() == 0
