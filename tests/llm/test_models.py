"""Learned models by held-out accuracy; vector search against all scores."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from landfall.llm import language, toxicity
from landfall.llm.nearest import Cells, largest_inner_products
from tests.llm.odd_texts import no_documents, odd_documents, prose

# Invented languages: each has syllables of its own.
SYLLABLES = {"aa": ["ka", "ren", "tol"], "bb": ["shi", "vu", "mez"]}


def sentence(lang: str, rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words))


def test_languages_of_unseen_words(spark):
    rng = random.Random(5)
    rows = [(sentence(lang, rng, 40), lang) for lang in SYLLABLES for _ in range(30)] + [(None, "aa"), ("kare", None)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    assert all(model.predict(sentence(lang, rng, 5))[0] == lang for lang in SYLLABLES for _ in range(50))
    assert model.words.places(["karentolkarentol"])[0] == -1 and model.predict("karentolkarentol")[0] == "aa"
    found = odd_documents(spark).select("doc_id", language.identify(model, F.col("text")).alias("x")).collect()
    assert all(0 <= r.x.score <= 1 for r in found) and found[0].x.lang == found[1].x.lang == language.UNKNOWN
    assert model.predict("½ ² 12 _") == (language.UNKNOWN, 0.0)
    assert language.WORD.findall("हिन्दी में") == ["हिन्दी", "में"]
    nothing = language.train(no_documents(spark).withColumn("lang", F.lit("aa")))
    assert nothing.predict("any text") == (language.UNKNOWN, 0.0)


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)
    # "grumbol" and "snarfit" stand for insults.
    bad = lambda text: text + " " + rng.choice(["grumbol", "snarfit"])
    texts = [(i, bad(prose(i, 40)) if i % 8 == 0 else prose(i, 40)) for i in range(800)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    confirmed = docs.where("doc_id % 16 = 0").select("doc_id")
    model = toxicity.train(docs, confirmed, "doc_id", prior=1 / 8)
    fresh = [prose(i, 40) for i in range(1000, 1200)]
    assert sum(model.score(t) >= 0.5 for t in fresh) <= 4
    assert sum(model.score(bad(t)) >= 0.5 for t in fresh) >= 190
    assert model.score(None) == model.score("") < 0.5
    empty = no_documents(spark)
    assert toxicity.train(empty, empty.select("doc_id"), "doc_id", prior=0.1).score("grumbol") < 0.01


def test_nearest_vectors_match_all_scores(spark):
    rng = random.Random(7)
    vectors = {i: [float(rng.randint(-3, 3)) for _ in range(6)] for i in range(400)}
    odd = {400: None, 401: [1.0, None], 402: [float("nan")] * 6, 403: [float("inf")] * 6, 404: [], 405: [2.0]}
    rows = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, v array<double>")
    search = lambda df: largest_inner_products(df, "vec_id", F.col("v"), F.col("vec_id") % 9 == 0, k=5, rows_per_shard=90, sample_rows=50)
    sound = vectors | {404: [], 405: [2.0]}
    want = set()
    for q in (i for i in sound if i % 9 == 0):
        scores = sorted((-sum(x * y for x, y in zip(sound[q], v)), i) for i, v in sound.items() if i != q)
        want |= {(q, rank, i, int(-s)) for rank, (s, i) in enumerate(scores[:5], start=1)}
    assert {tuple(r) for r in search(rows).collect()} == want
    assert {tuple(r) for r in search(rows.union(rows)).collect()} == want
    assert search(rows.limit(0)).count() == 0


def test_far_cells_are_not_visited():
    rng = np.random.default_rng(8)
    corners = 1000.0 * np.eye(6)
    vectors = np.rint(np.repeat(corners, 50, axis=0) + rng.normal(0, 5, (300, 6)))
    cells = Cells(vectors, most=6)
    cell = cells.of(vectors)
    away = np.sqrt(((vectors - cells.centers[cell]) ** 2).sum(axis=1))
    cells.measure([(c, (cell == c).sum(), away[cell == c].max()) for c in np.unique(cell)], rows_per_shard=20)
    bounds, scores = cells.bounds(vectors), vectors @ vectors.T
    assert all((scores[:, cell == c] <= bounds[:, [c]]).all() for c in np.unique(cell))
    fifth = np.sort(scores, axis=1)[:, -5]
    assert (bounds >= fifth[:, None]).sum(axis=1).mean() < 2
    shard = cells.shard(cell, np.arange(300))
    assert set(shard) <= set(range(cells.shards.sum())) and all(len(set(cell[shard == s])) == 1 for s in set(shard))


def test_a_small_language_keeps_its_words(spark):
    # The large language has more frequent words than the model may hold in all.
    rows = [(" ".join(f"{chr(97 + i % 26)}{chr(97 + j)}lo" for j in range(26)), "large") for i in range(260)] + [("kesk tamm kuub", "small")] * 2
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), most_entries=40)
    assert model.predict("kesk kuub")[0] == "small" and model.predict("aalo bblo")[0] == "large"
    assert len(model.words.entries) == 23
