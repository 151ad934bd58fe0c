"""Every column of the corpus queries against plain Python, on odd and empty tables."""

from __future__ import annotations

import hashlib
import math
import random
import tempfile
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from landfall.llm import queries
from landfall.llm.token_counts import piece_model, read_bytes, tokenizer_file
from tests.llm.odd_texts import odd_texts
from tests.llm.test_duplicates import kept_bytes, shingle_set, smallest_reachable
from tests.llm.test_models import SYLLABLES, sentence
from tests.llm.test_native_operators import measures


def corpus() -> dict[int, str | None]:
    """The odd texts, and sentences of two invented languages."""
    rng = random.Random(21)
    spoken = {i: sentence("aa" if i % 2 else "bb", rng, 30) for i in range(100, 160)}
    return dict(odd_texts()) | spoken


def vectors() -> dict[int, list[float | None] | None]:
    rng = random.Random(22)
    sound = {i: [rng.choice([-0.5, -0.001, 0.25, 0.7501, rng.random()]) for _ in range(4)] for i in range(130)}
    return sound | {150: None, 200: [0.1, None, 0.1, 0.1], 250: [float("nan")] * 4, 131: [float("inf")] * 4}


def write_tables(spark, empty: bool = False) -> str:
    folder = tempfile.mkdtemp(prefix="landfall-corpus-")
    docs = [(i, t, ("aa" if i % 2 else "bb") if i >= 100 else None, None if i % 7 == 0 else f"host{i % 3}", len(t or "")) for i, t in corpus().items()]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int(i % 10 == 0)) for i in corpus()], "doc_id long, quality int, toxic int"),
        "embeddings": ([(i, v, 0) for i, v in vectors().items()], "vec_id long, embedding array<float>, label int"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame([] if empty else rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(spark)


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_shards(spark, tables):
    rows = queries.uniform_shards(spark, tables).collect()
    want = {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "rows", None) for i, t in corpus().items()}
    assert {r.doc_id: (r["size"], r.text_crc32, r.law, r.grown_shard) for r in rows} == want and len(rows) == len(want)
    counts = Counter(r.shard for r in rows)
    assert set(counts) == set(range(16)) and max(counts.values()) - min(counts.values()) <= 1
    assert {(r.shard, r.slot) for r in rows} == {(s, slot) for s, n in counts.items() for slot in range(n)}


def test_near_duplicates(spark, tables):
    rows = queries.near_duplicate_groups(spark, tables).collect()
    group = smallest_reachable(list(corpus().items()), 85)
    want = {(i, len(shingle_set(t)), group[i], group[i] == i) for i, t in corpus().items()}
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == want and len(rows) == len(want)


def test_languages(spark, tables):
    rows = {r.doc_id: r for r in queries.document_languages(spark, tables).collect()}
    assert {i: r.held_out for i, r in rows.items()} == {i: held_out(i) for i in corpus()}
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert all(r.lang_pred == ("aa" if i % 2 else "bb") for i, r in rows.items() if i >= 100)
    unlettered = {i for i, t in corpus().items() if not any(c.isalpha() for c in t or "")}
    assert {i for i, r in rows.items() if r.lang_pred == "und"} >= unlettered
    assert {r.lang_pred for r in rows.values()} <= {*SYLLABLES, "und"}


def test_packed_pieces(spark, tables):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    rows = queries.packed_sequences(spark, tables).collect()
    sizes = {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in corpus().items()}
    assert {r.doc_id: r.doc_tokens for r in rows} == sizes
    assert sum(r.length for r in rows) == sum(sizes.values())
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048 and len(filled) <= math.ceil(sum(sizes.values()) / 2048) + 1


def test_quality(spark, tables):
    rows = queries.host_quality(spark, tables).collect()
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert found == {i: measures(t) for i, t in corpus().items()}
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in rows)
    assert not any(r.kept and r.base_failed for r in rows)


def test_passages_left(spark, tables):
    rows = {r.doc_id: tuple(r)[1:] for r in queries.unrepeated_documents(spark, tables).collect()}
    want = {}
    for i, (runs, kept) in kept_bytes(sorted(corpus().items())).items():
        size = len((corpus()[i] or "").encode())
        want[i] = (size, size - len(kept), runs, hashlib.sha256(kept).hexdigest())
    assert rows == want


def test_nearest(spark, tables):
    single = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()}
    scaled = {i: [math.floor(256 * x) for x in v] for i, v in single.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    want = set()
    for q in (i for i in scaled if i % 50 == 0):
        scores = sorted((-sum(x * y for x, y in zip(scaled[q], v)), i) for i, v in scaled.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], start=1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, tables).collect()} == want


def test_token_counts(spark, tables):
    model = piece_model(read_bytes(spark, tokenizer_file("piece_bpe_32k.model")))
    want = {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in corpus().items()}
    rows = queries.token_counts(spark, tables).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == want
    assert all(r.over_limit == (r.n_tokens > 4096) for r in rows) and any(r.over_limit for r in rows)


def test_toxicity(spark, tables):
    rows = queries.document_toxicity(spark, tables).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: held_out(i) for i in corpus()}
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in rows)


def test_empty_tables_give_empty_results(spark):
    folder = write_tables(spark, empty=True)
    for query in (
        queries.uniform_shards, queries.near_duplicate_groups, queries.document_languages, queries.encoded_documents,
        queries.packed_sequences, queries.host_quality, queries.unrepeated_documents, queries.nearest_vectors,
        queries.token_counts, queries.document_toxicity, queries.source_mix, queries.aligned_tokens,
    ):
        assert query(spark, folder).count() == 0, query.__name__
