"""Stages of the corpus pipeline on texts made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.odd_texts import prose
from tests.llm.test_duplicates import shingle_set
from tests.llm.test_queries import corpus, write_tables


def test_documents_that_are_82_percent_alike_count_as_near_duplicates(spark):
    text = " ".join(f"{word}{i}" for i, word in enumerate(prose(11, 104).split()))
    edited = text.split()
    edited[30] = edited[70] = "changed"
    texts = [text, " ".join(edited), prose(12, 104)]
    a, b = map(shingle_set, texts[:2])
    assert 0.81 < len(a & b) / len(a | b) < 0.83
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {0, 2}


def test_cuts_remove_half_characters_but_no_replacement_characters(spark):
    # The replacement characters stand for damaged web text and are made up for the test.
    passage = prose(13, 30)
    texts = ["first " + passage + "é one", "second\ufffd" + passage + "è two", "no cut \ufffd here"]
    docs = spark.createDataFrame([(i, t, "web", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_chars long")
    rows = corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()
    assert {r.doc_id: r.text for r in rows} == {0: texts[0], 1: "second\ufffd two", 2: texts[2]}
    assert all(r.n_chars == len(r.text) for r in rows)


def test_all_stages_on_odd_and_empty_tables(spark):
    packed = corpus_pipeline.run(spark, write_tables(spark)).collect()
    ids = {r.doc_id for r in packed}
    assert {i for i in corpus() if i >= 100 and i % 10} <= ids <= set(corpus())
    copies = {i for i, t in corpus().items() if t and t.lower() == corpus()[11]}
    assert len(copies) == 3 and len(copies & ids) <= 1
    assert corpus_pipeline.run(spark, write_tables(spark, empty=True)).count() == 0
