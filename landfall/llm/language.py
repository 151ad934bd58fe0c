"""Language identification, word first.

A known word is scored by its log frequency in each language.  A word never
seen in training falls back to its character n-grams: the longest length of
which the model knows any, down to single letters.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from landfall.session import cut_lineage

#: Letters with their combining marks, as vowel signs are.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
LONGEST = 5
UNKNOWN = "und"
WORDS, GRAMS = 0, 1


def grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its ends marked by spaces."""
    marked = f" {word} "
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


def hashed(entries: Iterable[str]) -> np.ndarray:
    """What the model knows words and n-grams by."""
    return np.fromiter(map(xxh3_64_intdigest, entries), np.uint64).view(np.int64)


@dataclass
class ScoreTable:
    """Log chance of each language per entry; ``entries`` are sorted hashes."""

    entries: np.ndarray
    scores: np.ndarray

    def places(self, entries: Iterable[str]) -> np.ndarray:
        """The row of each entry, or -1."""
        wanted = hashed(entries)
        at = np.searchsorted(self.entries, wanted)
        at[at == len(self.entries)] = -1
        return np.where(self.entries[at] == wanted, at, -1) if len(self.entries) else at


@dataclass
class LanguageModel:
    """Scores of words and n-grams over ``languages``.

    ``met`` numbers the words that a worker has met; ``rows`` holds their scores.
    """

    languages: list[str]
    words: ScoreTable
    grams: ScoreTable
    met: dict[str, int] = field(default_factory=dict)
    rows: np.ndarray | None = None

    def back_off(self, words: list[str]) -> np.ndarray:
        """Mean score of each word's longest n-grams of which any are known."""
        found = np.full((len(words), len(self.languages)), -math.log(len(self.languages)), np.float32)
        left = np.arange(len(words))
        for length in range(LONGEST, 0, -1):
            parts = [grams(words[i], length) for i in left.tolist()]
            at = self.grams.places(chain.from_iterable(parts))
            of = np.repeat(np.arange(len(left)), np.fromiter(map(len, parts), np.int64))[at >= 0]
            n = np.bincount(of, minlength=len(left))
            sums = np.array([np.bincount(of, column, len(left)) for column in self.grams.scores[at[at >= 0]].T])
            found[left[n > 0]] = (sums[:, n > 0] / n[n > 0]).T
            left = left[n == 0]
        return found

    def add_up(self, words: list[str], most: int = 200_000) -> np.ndarray:
        """Sum of the scores of up to ``most`` words."""
        if self.rows is None or len(self.met) + len(words) > most:
            self.met, self.rows = {}, np.empty((most, len(self.languages)), np.float32)
        new = list(set(words).difference(self.met))
        at = self.words.places(new)
        added = self.rows[len(self.met) : len(self.met) + len(new)]
        added[at >= 0] = self.words.scores[at[at >= 0]]
        added[at < 0] = self.back_off([new[i] for i in np.flatnonzero(at < 0).tolist()])
        self.met.update(zip(new, range(len(self.met), len(self.met) + len(new))))
        return self.rows[list(map(self.met.__getitem__, words))].sum(axis=0, dtype=float)

    def predict(self, text: str | None) -> tuple[str, float]:
        found = WORD.findall(text.lower()) if text else []
        if not found or not self.languages:
            return UNKNOWN, 0.0
        total = sum(self.add_up(found[i : i + 100_000]) for i in range(0, len(found), 100_000))
        chances = np.exp(total - total.max())
        best = int(total.argmax())
        return self.languages[best], float(chances[best] / chances.sum())


def score_table(counts: pa.Table, languages: int) -> ScoreTable:
    """Log chances from rows of ``entry``, ``lang`` (its number) and ``n``."""
    entries, at = np.unique(counts.column("entry").to_numpy(), return_inverse=True)
    n = np.zeros((len(entries), languages))
    n[at, counts.column("lang").to_numpy()] = counts.column("n").to_numpy()
    rates = np.log((n + 0.05) / (n.sum(axis=0) + 1))
    return ScoreTable(entries, (rates - np.logaddexp.reduce(rates, axis=1, keepdims=True)).astype(np.float32))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 2000, most_entries: int = 150_000) -> LanguageModel:
    """Fit the model on about ``docs_per_language`` random documents of each.

    Rows with a null text or language are left out.  The model holds at most
    ``most_entries`` words and as many n-grams.  Every language has an equal
    share of them for the most frequent ones of its own.
    """
    rows = labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).dropna()
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    number = {name: i for i, name in enumerate(languages)}
    shares = {name: min(1.0, docs_per_language / n) for name, n in sizes.items()}
    sample = rows.sampleBy("lang", shares, seed=7) if shares else rows

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for value, name in zip(*(c.to_pylist() for c in batch.columns)):
                words.setdefault(name, Counter()).update(WORD.findall(value.lower()))
        for name, found in words.items():
            parts: Counter = Counter()
            for word, n in found.items():
                for length in range(1, LONGEST + 1):
                    for gram in grams(word, length):
                        parts[gram] += n
            for kind, table in ((WORDS, found), (GRAMS, parts)):
                same = [pa.array(np.full(len(table), value, np.int32)) for value in (kind, number[name])]
                yield pa.RecordBatch.from_arrays([*same, pa.array(hashed(table)), pa.array(table.values(), pa.int64())], ["kind", "lang", "entry", "n"])

    counts = sample.mapInArrow(counted, "kind int, lang int, entry long, n long").groupBy("kind", "lang", "entry").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts.where("n > 1"))
    rank = F.row_number().over(Window.partitionBy("kind", "lang").orderBy(F.desc("n"), "entry"))
    frequent = counts.withColumn("rank", rank).where(F.col("rank") <= most_entries // max(1, len(languages))).select("kind", "entry").distinct()
    known = cut_lineage(counts.join(frequent, ["kind", "entry"]))
    tables = [score_table(known.where(F.col("kind") == kind).select("lang", "entry", "n").toArrow(), len(languages)) for kind in (WORDS, GRAMS)]
    return LanguageModel(languages, *tables)


def identify(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    Texts that are null or hold no letters get ``und`` and 0.
    """
    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return predicted(text)
