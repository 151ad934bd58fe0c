"""Texts made up for the tests: null, empty, blank, repeated, tied and very long ones."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

VOCABULARY = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sol", "vad") for c in ("", "o", "est")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) + rng.choice([".\n", ",", "", "", "", ""]) for _ in range(words))


def odd_texts() -> list[tuple[int, str | None]]:
    base = prose(1, 120)
    edited = base.split(" ")
    edited[60] = "changed"
    texts = [
        None, "", "   \n\t", "one two", "one two", "-" * 350, base, base.upper(), " ".join(edited), prose(2, 90) + base,
        "é€😀 ▁x  y \n\n z", prose(3, 30) + "\n" + prose(3, 30), prose(4, 20_000), base, "<|endoftext|> and <s>",
    ]
    return list(enumerate(texts, start=5))


def odd_documents(spark: SparkSession) -> DataFrame:
    """The odd texts with columns that are named like the operators' own."""
    rows = [(i, t, None if i % 4 == 0 else "host", "cut", i) for i, t in odd_texts()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, block string, n long")


def no_documents(spark: SparkSession) -> DataFrame:
    return odd_documents(spark).limit(0)
