"""Token counts of whole texts without materialising token ids.

A text's pieces never cross the boundary before a space, so a text is a bag of
pre-tokens.  Common pre-tokens are counted once and sent to every task.  The
others travel to the task that owns them, which counts each distinct one once
and multiplies it by its frequency in every document.  Common words would be
hot keys in that exchange, which is why they stay out of it.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import spare_names

#: A line break, a word with the spaces before it, or spaces at the end of a line.
PRE_TOKEN = re.compile(r"\n| *[^ \n]+| +")
MARKER = "▁"


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A small file's content, from local storage or any store Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pre_tokens(text: str) -> list[str]:
    """The pre-tokens of a non-empty text, the first with its leading marker."""
    return PRE_TOKEN.findall(" " + text.replace(MARKER, " "))


@lru_cache(maxsize=1)
def piece_model(model: bytes):
    """The loaded model, once it is known that pre-tokens are independent."""
    import sentencepiece

    loaded = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (loaded.id_to_piece(i) for i in range(loaded.get_piece_size()))
    if any("\n" in p or MARKER in p.lstrip(MARKER) for p in pieces):
        raise ValueError("this model has pieces that cross word or line boundaries")
    return loaded


def pieces_in(model: bytes, tokens: Iterable[str]) -> list[int]:
    """Number of pieces in each pre-token.

    The model puts a marker before every text.  It stands for the leading
    space where there is one, and is counted off behind a line break otherwise.
    """
    loaded = piece_model(model)
    # Behind a line break there is no marker, and an empty text would not get one.
    spaced = [t[1:] if t[0] == " " and t != " " else "\n" + t for t in tokens]
    extra = len(loaded.encode("\n"))
    return [len(ids) - (extra if s[:1] == "\n" else 0) for s, ids in zip(spaced, loaded.encode(spaced))]


def common_pre_tokens(docs: DataFrame, text: str, model: bytes, sample_rows: int, most: int) -> dict[str, int]:
    """Piece counts of up to ``most`` pre-tokens that repeat in a sample.

    The sample only decides which way a pre-token is counted, never its count.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                if value:
                    seen.update(pre_tokens(value))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["token", "n"])

    counted = docs.select(F.col(f"`{text}`").alias("text")).sample(share, seed=1).mapInArrow(found, "token string, n long")
    common = counted.groupBy("token").agg(F.sum("n").alias("n")).where("n > 2").orderBy(F.desc("n"), "token").limit(most)
    tokens = [row[0] for row in common.select("token").collect()]
    return dict(zip(tokens, pieces_in(model, tokens)))


def count_tokens(
    docs: DataFrame, ids: Sequence[str], model: bytes, text: str = "text", sample_rows: int = 8000, most_common: int = 200_000
) -> DataFrame:
    """One row per row of ``docs``: its ``ids``, ``n_bytes`` and ``n_tokens``.

    A null or empty text has no tokens.  Repeated rows are counted each.
    """
    common = common_pre_tokens(docs, text, model, sample_rows, most_common)
    row, token, n, size = spare_names(docs.select(*ids), "row", "token", "n", "size")
    rows = docs.select(*ids, F.monotonically_increasing_id().alias(row), F.col(f"`{text}`").alias(token))
    schema = rows.drop(token).schema.add(token, "string").add(n, "long").add(size, "long")
    kept = len(ids) + 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each text a row of what is known, and one for each rarer pre-token."""
        for batch in batches:
            of, tokens, counts, sizes = [], [], [], []
            for i, value in enumerate(batch.column(kept).to_pylist()):
                found = pre_tokens(value) if value else []
                known = list(map(common.get, found))
                rare = Counter(t for t, k in zip(found, known) if k is None)
                of.extend([i] * (len(rare) + 1))
                tokens.append(None)
                tokens.extend(rare)
                counts.append(sum(filter(None, known)))
                counts.extend(rare.values())
                sizes.append(len(value.encode()) if value else 0)
                sizes.extend([0] * len(rare))
            left = batch.select(range(kept)).take(pa.array(of, pa.int64()))
            added = [pa.array(tokens, pa.string()), pa.array(counts, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays([*left.columns, *added], [*left.schema.names, token, n, size])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Multiply frequencies by the piece count of each distinct pre-token."""
        counts: dict[str | None, int] = {None: 1}
        for batch in batches:
            words = batch.column(0).dictionary_encode()
            distinct = words.dictionary.to_pylist()
            if len(counts) > 1_000_000:
                counts = {None: 1}
            new = [w for w in distinct if w not in counts]
            counts.update(zip(new, pieces_in(model, new)))
            pieces = np.array([counts[w] for w in distinct] + [1], np.int64)
            at = words.indices.fill_null(len(distinct)).to_numpy(zero_copy_only=False)
            total = pa.array(pieces[at] * batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([total, *batch.columns[2:]], [n, *batch.schema.names[2:]])

    pairs = rows.mapInArrow(split, schema)
    owned = pairs.repartition(F.when(F.col(token).isNull(), F.col(row)).otherwise(F.xxhash64(token)))
    owned = owned.select(token, n, *ids, row, size)
    weighed = owned.mapInArrow(weigh, owned.drop(token).schema)
    return weighed.groupBy(*ids, row).agg(F.sum(size).alias("n_bytes"), F.sum(n).alias("n_tokens")).drop(row)
