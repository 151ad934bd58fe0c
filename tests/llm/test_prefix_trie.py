"""The prefix trie against every prefix listed in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from landfall.llm.prefix_trie import prefix_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    ends = {n: ",".join(str(c) for c in m if len(conversations[c]) == len(n)) for n, m in members.items()}
    return {
        (m[0], len(n), members[n[:-1]][0] if n else None, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    }


def made_up_conversations(n: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations made up for the test: a third are equal, some are empty or very long."""
    rng = random.Random(5)
    talk = lambda length: [(rng.choice(["user", ""]), rng.choice(["hi", "no", "é😀", ""])) for _ in range(length)]
    common, long = talk(4), talk(600)
    found = {i: common if i % 3 == 0 else talk(rng.choice([0, 1, 2, 3, 6])) for i in range(n)}
    return found | {n: long, n + 1: long[:500], n + 2: long[:500] + talk(3)}


def test_nodes_match_plain_python(spark):
    conversations = made_up_conversations(400)
    rows = [(c, None if at == 0 else at, role or None, text or None, "x") for c, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "left out", "x")], "conv_id long, turn long, role string, text string, depth string")
    others = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    want = plain_trie(conversations)
    for rows_per_range in (7, 100_000):
        found = prefix_trie(turns, "conv_id", "turn", others=others, rows_per_range=rows_per_range).select(*COLUMNS).collect()
        assert len(found) == len(want) and set(map(tuple, found)) == want


def test_small_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema), "conv_id", "turn").count() == 0
    # Repeated rows are turns of their own.
    twice = spark.createDataFrame([(7, 1, "user", "again")] * 2, schema)
    assert {tuple(r) for r in prefix_trie(twice, "conv_id", "turn").select(*COLUMNS).collect()} == plain_trie({7: [("user", "again")] * 2})
