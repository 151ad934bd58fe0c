"""Token counts, packing and unigram pieces against the tokenizer libraries."""

from __future__ import annotations

import zlib

import numpy as np
from tokenizers import Tokenizer

from landfall.llm.packing import pack_documents, pack_pieces, plan_sequences
from landfall.llm.token_counts import count_tokens, piece_model, read_bytes, tokenizer_file
from landfall.llm.unigram import UnigramPieces, encode_documents
from tests.llm.odd_texts import no_documents, odd_documents, odd_texts


def test_token_counts_match_the_library(spark):
    model = read_bytes(spark, tokenizer_file("piece_bpe_32k.model"))
    want = {i: len(piece_model(model).encode(t or "")) for i, t in odd_texts()}
    for most_common in (0, 1000):
        rows = count_tokens(odd_documents(spark), ["doc_id"], model, most_common=most_common).collect()
        assert {r.doc_id: r.n_tokens for r in rows} == want
    assert count_tokens(odd_documents(spark).union(odd_documents(spark)), ["doc_id"], model).count() == 2 * len(want)
    assert count_tokens(no_documents(spark), ["doc_id"], model).count() == 0


def test_every_token_lies_in_one_piece(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(odd_documents(spark), ["doc_id"], read_bytes(spark, path)).collect()
    for i, text in odd_texts():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows if r.doc_id == i)
        assert [p[0] for p in pieces] == list(range(0, len(ids), 2048))
        assert all((crc, total) == (zlib.crc32(ids[start : start + n].tobytes()), len(ids)) for start, n, crc, total in pieces)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for offset, length in sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence):
            assert offset == at
            at += length
        assert at <= 2048
    assert pack_documents(no_documents(spark), ["doc_id"], read_bytes(spark, path)).count() == 0


def test_plan_holds_every_piece_with_little_room_left():
    histogram = {size: 1 + (size * 37) % 400 for size in range(3, 128, 2)}
    plan = plan_sequences(histogram, 128)
    assert all(sum(size * n for size, n in pattern.items()) <= 128 for pattern, _ in plan)
    assert {s: sum(p.get(s, 0) * times for p, times in plan) for s in histogram} == histogram
    assert sum(s * n for s, n in histogram.items()) > 0.95 * 128 * sum(times for _, times in plan)


def best_score(pieces: UnigramPieces, scores: dict[bytes, float], word: bytes) -> float:
    """The best total over all segmentations, one end position after the other."""
    best = [0.0] + [-np.inf] * len(word)
    for end in range(1, len(word) + 1):
        best[end] = max(best[start] + scores.get(word[start:end], -np.inf) for start in range(end))
    return best[-1]


def test_pieces_have_the_best_score_and_decode(spark):
    model = read_bytes(spark, tokenizer_file("piece_bpe_32k.model"))
    pieces, loaded = UnigramPieces.from_model(model), piece_model(model)
    scores = {loaded.id_to_piece(i).encode(): loaded.get_score(i) for i in range(259, loaded.get_piece_size())}
    words = ["▁the".encode(), "▁unbelievable,".encode(), "straße".encode(), "▁x".encode(), "naturalmente".encode()]
    for word, ids in zip(words, pieces.segment(words)):
        assert sum(loaded.get_score(int(i)) for i in np.frombuffer(ids, "<i4")) == best_score(pieces, scores, word)
    rows = {r.doc_id: r for r in encode_documents(odd_documents(spark), ["doc_id"], model).collect()}
    for i, text in odd_texts():
        assert rows[i].restored == (None if text is None else "▁" not in text)
    assert encode_documents(no_documents(spark), ["doc_id"], model).count() == 0


def test_short_documents_leave_little_padding(spark):
    for lengths in ([17] * 3000 + [2048, 900], [20 + i % 41 for i in range(4000)]):
        pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, start long, length long")
        rows = pack_pieces(pieces, ["doc_id"]).collect()
        filled: dict = {}
        for r in rows:
            filled[r.sequence_id] = max(filled.get(r.sequence_id, 0), r.offset + r.length)
        assert sum(filled.values()) == sum(lengths) and max(filled.values()) <= 2048
        assert sum(lengths) > 0.98 * 2048 * (len(filled) - 1)


def test_a_very_long_word_has_a_block_of_its_own(spark):
    pieces = UnigramPieces.from_model(read_bytes(spark, tokenizer_file("piece_bpe_32k.model")))
    texts = ["word " * 50 + "ab" * 15_000, *(f"short{i}" for i in range(3000))]
    assert [pieces.decode(ids.tolist()) for ids in pieces.encode(texts)] == texts
