"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

from landfall.llm.components import connected_components
from landfall.llm.near_duplicates import disputed_regions, links_between_groups, listed_shingles, near_duplicates, signatures
from landfall.llm.repeats import LENGTH, remove_repeats
from tests.llm.odd_texts import no_documents, odd_documents, odd_texts, prose


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def smallest_reachable(texts: list[tuple[int, str | None]], percent: int) -> dict[int, int]:
    sets = {i: shingle_set(t) for i, t in texts}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_groups_match_brute_force(spark):
    rows = near_duplicates(odd_documents(spark), "doc_id").collect()
    assert {r.id: r.component_id for r in rows} == smallest_reachable(odd_texts(), 85)
    assert {r.id: r.n_shingles for r in rows} == {i: len(shingle_set(t)) for i, t in odd_texts()}
    assert all(r.kept == (r.id == r.component_id) for r in rows)
    assert near_duplicates(no_documents(spark), "doc_id").count() == 0


def test_crowded_regions_keep_their_links(spark):
    words = prose(9, 300).split()
    texts = [(i, " ".join(words[: 3 * i] + [f"edit{i}"] + words[3 * i + 1 :])) for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = near_duplicates(docs, "doc_id", crowd=16).collect()
    assert {r.component_id for r in rows} == {0}


def test_pairs_among_texts_of_one_template_are_found(spark):
    template, texts = [f"{word}{i}" for i, word in enumerate(prose(10, 200).split())], []
    for i in range(150):
        own = list(template)
        for j in range(3):
            own[(7 * i + 61 * j) % 195 + 2] = f"own{i}-{j}"
        copy = list(own)
        for j in range(3):
            copy[(7 * i + 61 * j + 30) % 195 + 2] = f"copy{i}-{j}"
        texts += [" ".join(own), " ".join(copy)]
    sets = [shingle_set(t) for t in texts]
    similar = {(a, b) for b in range(300) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for crowd in (8, 40):
        group = {r.id: r.component_id for r in near_duplicates(docs, "doc_id", crowd=crowd).collect()}
        assert [(a, b) for a, b in sorted(similar) if group[a] != group[b]] == []
    assert len(set(group.values())) > 100


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 0 for i in range(1, 41)} | {90: 80}


def kept_bytes(texts: list[tuple[int, str | None]]) -> dict[int, tuple[int, bytes]]:
    """Runs of removed bytes and the remaining bytes of every text."""
    seen: set[bytes] = set()
    found = {}
    for i, text in texts:
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - LENGTH + 1):
            part = data[start : start + LENGTH]
            if part in seen:
                removed[start : start + LENGTH] = b"x" * LENGTH
            seen.add(part)
        runs = sum(1 for at, gone in enumerate(removed) if gone and (at == 0 or not removed[at - 1]))
        found[i] = runs, bytes(b for b, gone in zip(data, removed) if not gone)
    return found


def test_a_common_phrase_is_compared_string_by_string(spark):
    phrase = "Licensed under the terms that are given below. "
    texts = [(i, prose(100 + i % 90, 12) + phrase + prose(200 + i % 70, 12)) for i in range(300)]
    docs = spark.createDataFrame(texts + odd_texts()[5:], "doc_id long, text string").selectExpr("monotonically_increasing_id() as doc_id", "text")
    rows = docs.collect()
    found = {r.id: (r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, "doc_id", most_bytes=1000).collect()}
    assert found == kept_bytes([(r.doc_id, r.text) for r in rows])


def test_removed_bytes_match_brute_force(spark):
    rows = {r.id: r for r in remove_repeats(odd_documents(spark), "doc_id", carry=["n"]).collect()}
    seen: set[bytes] = set()
    for i, text in odd_texts():
        data = (text or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - LENGTH + 1):
            part = data[start : start + LENGTH]
            if part in seen:
                removed[start : start + LENGTH] = b"x" * LENGTH
            seen.add(part)
        kept = bytes(b for b, gone in zip(data, removed) if not gone)
        runs = sum(1 for at, gone in enumerate(removed) if gone and (at == 0 or not removed[at - 1]))
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) == (len(data), len(data) - len(kept), runs, kept)
        assert rows[i].carried.n == i
    assert remove_repeats(no_documents(spark), "doc_id").count() == 0


def test_texts_that_are_almost_similar_send_few_rows(spark):
    template, texts = [f"{word}{i}" for i, word in enumerate(prose(14, 120).split())], []
    for i in range(400):
        own = list(template)
        own[(7 * i) % 116 + 2] = f"own{i}"
        own[(11 * i + 50) % 116 + 2] = f"mine{i}"
        texts.append((i, " ".join(own), i, 116))
    sets = [shingle_set(t) for _, t, *_ in texts]
    similar = [(a, b) for b in range(400) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(texts, "id long, text string, group long, n_shingles long")
    sent = disputed_regions(docs.selectExpr("1L as region", "id"), signatures(docs, "id", "text").join(docs.select("id", "group"), "id"), 85)
    assert sent.count() <= 400
    full = listed_shingles(docs.select("id", "text")).join(docs.select("id", "group"), "id")
    links = [(r.a, r.b) for r in links_between_groups(sent, full, 85).collect()]
    assert len(links) < 400 and set(links) <= set(similar)
    want = list(range(400))
    for a, b in sorted(similar) * 3:
        low = min(want[a], want[b])
        want = [low if w in (want[a], want[b]) else w for w in want]
    assert {r.id: r.component_id for r in near_duplicates(docs, "id").collect()} == dict(enumerate(want))
