"""Token alignment against the tokenizer libraries and plain Python."""

from __future__ import annotations

from collections import Counter

from tokenizers import Tokenizer

from landfall.llm.alignment import align_tokens, aligner, count_links
from landfall.llm.byte_tokens import byte_of_letter
from landfall.llm.token_counts import piece_model, read_bytes, tokenizer_file
from tests.llm.odd_texts import no_documents, odd_documents, odd_texts


def files(spark) -> tuple[bytes, bytes]:
    return tuple(read_bytes(spark, tokenizer_file(name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_groups(text: str | None, tokenizer: Tokenizer, model) -> list[tuple[list[int], list[int]]]:
    """Groups of ids of both tokenizers, cut wherever both have a token's end."""
    if not text:
        return []
    letters = byte_of_letter()
    of_a = lambda i: bytes(letters[c] for c in tokenizer.id_to_token(i))
    of_b = lambda p: bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode()
    a = tokenizer.encode(" " + text, add_special_tokens=False).ids
    b = model.encode(text)
    spelled = [of_b(model.id_to_piece(i)) for i in b]
    if b"".join(spelled) != (" " + text).encode():
        return []
    groups, at_a, at_b, start_a, start_b, i, j = [], 0, 0, 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at_a <= at_b:
            at_a, i = at_a + len(of_a(a[i])), i + 1
        else:
            at_b, j = at_b + len(spelled[j]), j + 1
        if at_a == at_b:
            groups.append((a[start_a:i], b[start_b:j]))
            start_a, start_b = i, j
    return groups


def test_groups_and_counts_match_plain_python(spark):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    definition, model = files(spark)
    groups = {i: plain_groups(t, tokenizer, piece_model(model)) for i, t in odd_texts()}
    assert any(len(a) > 1 and len(b) > 1 for found in groups.values() for a, b in found)
    links = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    best = {b: max(n for (_, other), n in links.items() if other == b) for _, b in links}
    listed = lambda ids: ",".join(map(str, ids))
    want = {
        i: (
            sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found),
            ";".join(f"{listed(a)}|{listed(b)}" for a, b in found),
            sum(links[a[-1], b[-1]] for a, b in found), sum(links[a[-1], b[-1]] == best[b[-1]] for a, b in found),
        )
        for i, found in groups.items()
    }
    for most_common in (0, 10, 1000):
        rows = count_links(align_tokens(odd_documents(spark), ["doc_id"], definition, model), definition, model, most_common).collect()
        assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, r.count_sum, r.n_best) for r in rows} == want
    twice = count_links(align_tokens(odd_documents(spark).union(odd_documents(spark)), ["doc_id"], definition, model), definition, model)
    assert sorted((r.doc_id, r.count_sum) for r in twice.collect()) == sorted([(i, 2 * w[4]) for i, w in want.items()] * 2)
    assert count_links(align_tokens(no_documents(spark), ["doc_id"], definition, model), definition, model).count() == 0


def test_long_texts_align_in_parts(spark):
    tool = aligner(*files(spark))
    for _, text in odd_texts():
        assert tool.text(text, most=50)[:4] == tool.text(text)[:4]
