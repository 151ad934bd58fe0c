"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Confirmed clean examples are not needed.  The risk on negatives is the risk on
unlabelled text less the part that its toxic share explains, and is kept from
falling below zero (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")


def word_hashes(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct words of a text."""
    found = set(WORD.findall(text.lower())) if text else ()
    return np.array(sorted(zlib.crc32(w.encode("utf-8", "replace")) for w in found), np.uint32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """A logistic model over the presence of words."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found, total = word_hashes(text), self.bias
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
            total += self.weights[at[self.words[at] == found]].sum()
        return float(sigmoid(total))


def fit(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 1000, rate: float = 0.05,
    decay: float = 1e-5, least_contrast: float = 4.0,
) -> ToxicityModel:
    """Minimise the non-negative risk estimate by Adam over all examples.

    Features are the words found in clearly more toxic examples than their
    frequency in unlabelled text explains: by ``least_contrast`` standard
    errors and three documents more, which keeps chance finds among rare words
    out of small samples.
    """
    if not toxic or not unlabelled:
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), -30.0)
    docs = toxic + unlabelled
    words, columns, seen = np.unique(np.concatenate(docs), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    among_toxic = np.bincount(columns[rows < len(toxic)], minlength=len(words))
    expected = len(toxic) * (seen - among_toxic + 0.5) / (len(unlabelled) + 1)
    common = among_toxic >= expected + least_contrast * np.sqrt(expected) + 3
    words, numbers = words[common], np.cumsum(common) - 1
    rows, columns = rows[common[columns]], numbers[columns[common[columns]]]
    positive = np.arange(len(docs)) < len(toxic)
    weights, bias = np.zeros(len(words)), -1.0
    first, second = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        margin = bias + np.bincount(rows, weights[columns], len(docs))
        chance = sigmoid(margin)
        # Logistic losses: log(1 + exp(-m)) for the toxic label, log(1 + exp(m)) for the clean one.
        clean_loss = np.logaddexp(0, margin)
        negative_risk = clean_loss[~positive].mean() - prior * clean_loss[positive].mean()
        negative = np.where(positive, -prior * chance / len(toxic), chance / len(unlabelled))
        if negative_risk < 0:
            slope = -negative
        else:
            slope = negative + np.where(positive, prior * (chance - 1) / len(toxic), 0)
        gradient = np.append(np.bincount(columns, slope[rows], len(words)) + decay * weights, slope.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        change = rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return ToxicityModel(words, weights, float(bias))


def train(docs: DataFrame, toxic: DataFrame, id: str, prior: float, text: str = "text", most_toxic: int = 3000, most_unlabelled: int = 9000) -> ToxicityModel:
    """Fit on random samples of at most about the given numbers of documents.

    ``toxic`` lists the ``id`` of confirmed toxic documents, each once; nothing
    is known about the others.  ``prior`` is the share of toxic documents in all
    text.  Without toxic documents every score is near 0.
    """
    # The sample is drawn before the join, so that it is small enough to send to every task.
    chosen = toxic.select(id).sample(min(1.0, most_toxic / max(1, toxic.count())), seed=3)
    unlabelled = docs.sample(min(1.0, most_unlabelled / max(1, docs.count())), seed=4)
    body = F.col(f"`{text}`").alias("text")
    sample = docs.join(F.broadcast(chosen), id, "left_semi").select(body, F.lit(True).alias("toxic")).union(
        unlabelled.select(body, F.lit(False).alias("toxic"))
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_hashes(t).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["words", "toxic"])

    examples = sample.mapInArrow(hashed, "words binary, toxic boolean").collect()
    split = {kind: [np.frombuffer(r[0], np.uint32) for r in examples if r[1] == kind] for kind in (True, False)}
    return fit(split[True], split[False], prior)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score of each whole text, 0 to 1; empty and null texts get the base rate."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return scored(text)
