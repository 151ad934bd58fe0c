"""The source mix against targets found step by step in plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

from landfall.llm.mixing import queue_documents, serve
from tests.llm.odd_texts import no_documents, odd_documents, odd_texts, prose


def plain_targets(sizes: dict[str | None, int], cycle=(5, 2, 1), share=1.5, repeats=2) -> dict[str | None, float]:
    """Deal the budget by weight again and again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: cycle[i % len(cycle)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = share * sum(sizes.values()) - sum(repeats * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        found = {s: repeats * sizes[s] if s in full else left * weight[s] / total for s in names}
        above = {s for s in names if s not in full and found[s] > repeats * sizes[s]}
        if not above:
            return found
        full |= above


def test_sources_get_their_targets(spark):
    texts = [(i, prose(i, 5 + i % 40), ["a", "b", "Z", "é", None][min(i % 9, 4)]) for i in range(400)]
    texts += [(1000 + i, t, "tiny") for i, t in odd_texts()[:5]] + texts[:3]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    queued = queue_documents(docs, ["doc_id"])
    sizes: dict = defaultdict(int)
    for _, text, source in texts:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = plain_targets(sizes)
    assert any(want[s] == 2 * sizes[s] for s in sizes) and any(want[s] < 2 * sizes[s] for s in sizes)

    source_of = {i: s for i, _, s in texts}
    rows = {r.row: r for r in queued.collect()}
    assert len(rows) == len(texts)
    assert all(abs(r.target - want[source_of[r.doc_id]]) < 1e-6 and r.source_size == sizes[source_of[r.doc_id]] for r in rows.values())

    mix = sorted(serve(queued).collect(), key=lambda r: r.position)
    taken, words_at = defaultdict(int), 0
    for copy in mix:
        assert copy.position == words_at and 0 < copy.words <= copy.size
        words_at += copy.words
        taken[source_of[copy.doc_id]] += copy.words
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    # Half way through the mix, every source has served about half of its target.
    half = defaultdict(int)
    for copy in mix:
        half[source_of[copy.doc_id]] += copy.words if copy.position < words_at / 2 else 0
    assert all(abs(half[s] - want[s] / 2) <= 45 for s in sizes)


def test_a_rerun_gives_the_same_mix(spark):
    served = [{(r.doc_id, r["pass"], r.words) for r in serve(queue_documents(docs, ["doc_id"])).collect()}
              for docs in (odd_documents(spark), odd_documents(spark).repartition(5))]
    assert served[0] == served[1]
    assert queue_documents(no_documents(spark), ["doc_id"]).count() == 0 == serve(queue_documents(no_documents(spark), ["doc_id"])).count()
