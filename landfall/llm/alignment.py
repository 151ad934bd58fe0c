"""Aligning the tokens of two tokenizers, and how often they end together.

A text's tokens are cut into groups wherever a token of either tokenizer ends
at the same byte.  Most groups are one token each with the same bytes, so an
array from the first vocabulary to the second names their partner, and they are
counted in vectors as long as the vocabulary.  Only the other groups are counted
as pairs in a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.byte_tokens import byte_tokens
from landfall.llm.frames import stored
from landfall.llm.token_counts import MARKER, piece_model

#: Neither tokenizer has a token across a single space between letters or digits.
GAP = re.compile(r"(?<=\w) (?=\w)")
SLICE = 1024


class Aligner:
    """Tokens ``a`` of a byte-level vocabulary and ``b`` of a piece model.

    ``partner`` maps each ``a`` id to the ``b`` id of the same bytes, or to -1.
    """

    def __init__(self, tokenizer: bytes, model: bytes):
        self.a, self.b = byte_tokens(tokenizer).encoding, piece_model(model)
        of_a = [self.a.decode_single_token_bytes(i) for i in range(self.a.max_token_value + 1)]
        ids = range(self.b.get_piece_size())
        pieces = map(self.b.id_to_piece, ids)
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(MARKER, " ").encode() for i, p in zip(ids, pieces)]
        self.length_a, self.length_b = (np.array([*map(len, table)]) for table in (of_a, self.bytes_b))
        known = {t: i for i, t in enumerate(self.bytes_b) if self.b.is_byte(i)}
        known |= {t: i for i, t in enumerate(self.bytes_b) if not (self.b.is_byte(i) or self.b.is_control(i) or self.b.is_unknown(i))}
        self.partner = np.array([known.get(t, -1) for t in of_a])
        # Every id as text, followed by what may stand behind it in a list of groups.
        self.words = [f"{i}{end}" for size, ends in ((len(of_a), ",|"), (len(ids), ",;")) for i in range(size) for end in ends]

    def part(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, str] | None:
        """Both id lists, where groups end in each, and the groups as text."""
        content = (" " + text).encode()
        a, b = np.array(self.a.encode_ordinary(" " + text)), self.b.encode(text)
        if b"".join(map(self.bytes_b.__getitem__, b)) != content:
            return None
        b = np.array(b)
        end_a, end_b = self.length_a[a].cumsum(), self.length_b[b].cumsum()
        ends = np.zeros((2, len(content) + 1), bool)
        ends[0, end_a], ends[1, end_b] = True, True
        last_a, last_b = ends[1, end_a], ends[0, end_b]
        # A token stands behind the tokens of its own list and the other list's earlier groups.
        at_a, at_b = np.flatnonzero(last_a), np.flatnonzero(last_b)
        group_a, group_b = last_a.cumsum() - last_a, last_b.cumsum() - last_b
        listed = np.empty(len(a) + len(b), np.int64)
        listed[np.arange(len(a)) + np.append(0, at_b + 1)[group_a]] = 2 * a + last_a
        listed[np.arange(len(b)) + at_a[group_b] + 1] = 2 * (len(self.length_a) + b) + last_b
        return a, b, at_a, at_b, "".join(map(self.words.__getitem__, listed.tolist()))

    def text(self, text: str | None, most: int = 1_000_000) -> tuple[int, int, int, str, bytes, bytes]:
        """Token numbers, group number, groups, and the last tokens of every group.

        Long texts are aligned in parts of about ``most`` characters.
        """
        n_a = n_b = start = 0
        groups, same, pairs = [], [np.empty(0, np.int32)], [np.empty(0, np.int64)]
        while text and start < len(text):
            gap = GAP.search(text, start + most)
            found = self.part(text[start : gap.start() if gap else len(text)])
            if found is None:
                return 0, 0, 0, "", b"", b""
            a, b, at_a, at_b, listed = found
            start = gap.end() if gap else len(text)
            n_a, n_b = n_a + len(a), n_b + len(b)
            alike = self.partner[a[at_a]] == b[at_b]
            groups.append(listed)
            same.append(a[at_a][alike].astype(np.int32))
            pairs.append(a[at_a][~alike] * len(self.length_b) + b[at_b][~alike])
        same, pairs = np.concatenate(same), np.concatenate(pairs)
        return n_a, n_b, len(same) + len(pairs), "".join(groups)[:-1], same.tobytes(), np.sort(pairs).tobytes()


@lru_cache(maxsize=1)
def aligner(tokenizer: bytes, model: bytes) -> Aligner:
    return Aligner(tokenizer, model)


def align_tokens(docs: DataFrame, ids: Sequence[str], tokenizer: bytes, model: bytes, text: str = "text") -> DataFrame:
    """Per row of ``docs``: its ``ids``, ``n_a``, ``n_b``, ``n_groups`` and ``groups``.

    ``groups`` lists token ids as ``a1,a2|b1;a3|b2``.  Both tokenizers see the
    text behind one space.  A text that is null or empty, or that the pieces do
    not spell byte by byte, has no tokens.  ``same`` and ``pairs`` hold the last
    tokens of each group for :func:`count_links`.
    """
    rows = docs.select(*ids, F.col(f"`{text}`"))
    schema = docs.select(*ids).schema
    for name, kind in (("n_a", "long"), ("n_b", "long"), ("n_groups", "long"), ("groups", "string"), ("same", "binary"), ("pairs", "binary")):
        schema = schema.add(name, kind)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(tokenizer, model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                columns = zip(*map(tool.text, part.column(len(ids)).to_pylist()))
                kinds = [pa.int64()] * 3 + [pa.string()] + [pa.binary()] * 2
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, columns, kinds)], schema.names)

    return rows.mapInArrow(aligned, schema)


def numbers(column: pa.Array, kind: str) -> np.ndarray:
    """All numbers in a column of binary values."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def same_counts(links: DataFrame, size: int) -> np.ndarray:
    """How often each ``a`` token is linked to its partner, as one vector.

    Every task adds up a vector of its own.  Slices of these vectors are then
    added where the shuffle brings them together.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-size // SLICE) * SLICE, np.int64)
        for batch in batches:
            total += np.bincount(numbers(batch.column(0), "<i4"), minlength=len(total))
        parts = total.reshape(-1, SLICE)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts])], ["slice", "counts"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                totals[part] = totals.get(part, 0) + np.frombuffer(counts, "<i8")
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["slice", "counts"])

    vectors = links.select("same").mapInArrow(counted, "slice int, counts binary")
    whole = vectors.repartition("slice").mapInArrow(added, "slice int, counts binary").toArrow().sort_by("slice")
    return np.append(numbers(whole.column("counts"), "<i8"), np.zeros(size, np.int64))[:size]


def pair_counts(links: DataFrame) -> DataFrame:
    """``pair`` and ``n``, the number of links, of all links between other tokens."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n = np.unique(numbers(batch.column(0), "<i8"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n, pa.int64())], ["pair", "n"])

    return links.select("pairs").mapInArrow(counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def count_links(aligned: DataFrame, tokenizer: bytes, model: bytes, most_common: int = 500_000) -> DataFrame:
    """``aligned`` with ``count_sum`` and ``n_best`` in place of ``same`` and ``pairs``.

    The last tokens of a group are linked.  A link's count is how many links of
    the whole table join its two ids.  ``count_sum`` adds up the counts of a
    row's links, and ``n_best`` are those whose ``b`` id has no higher count.
    Counts of the ``most_common`` pairs go to every task; rarer ones are joined.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()))
    tool = aligner(tokenizer, model)
    partner, size_b = tool.partner, len(tool.length_b)
    same = same_counts(rows, len(partner))
    pairs = stored(pair_counts(rows))
    best = np.zeros(size_b, np.int64)
    np.maximum.at(best, partner[partner >= 0], same[partner >= 0])
    highest = pairs.groupBy((F.col("pair") % size_b).alias("b")).agg(F.max("n").alias("n")).toArrow()
    np.maximum.at(best, highest.column("b").to_numpy(), highest.column("n").to_numpy())
    common = pairs.orderBy(F.desc("n"), "pair").limit(most_common).toArrow().sort_by("pair")
    known, counts = (np.append(common.column(c).to_numpy(), last) for c, last in (("pair", 2**63 - 1), ("n", 0)))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per row what is known, under a key of its own, and each rarer pair."""
        for batch in batches:
            found = []
            for row, alike, other in zip(*(c.to_pylist() for c in batch.columns)):
                alike, other = np.frombuffer(alike, "<i4"), np.frombuffer(other, "<i8")
                at = np.searchsorted(known, other)
                common = known[at] == other
                n = np.concatenate([same[alike], counts[at[common]]])
                top = best[np.concatenate([partner[alike], other[common] % size_b])]
                found.append(([row], [-1 - row], [n.sum()], [(n == top).sum()], [0]))
                if not common.all():
                    rare, times = np.unique(other[~common], return_counts=True)
                    found.append((np.full(len(rare), row), rare, np.zeros(len(rare), np.int64), times, best[rare % size_b]))
            columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)] or [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays(columns, ["row", "pair", "sum", "times", "top"])

    parts = rows.select("row", "same", "pairs").mapInArrow(weighed, "row long, pair long, sum long, times long, top long")
    sums = parts.join(pairs, "pair", "left").groupBy("row").agg(
        F.sum(F.when(F.col("pair") < 0, F.col("sum")).otherwise(F.col("times") * F.col("n"))).alias("count_sum"),
        F.sum(F.when((F.col("pair") < 0) | (F.col("n") == F.col("top")), F.col("times")).otherwise(0)).alias("n_best"),
    )
    return rows.drop("same", "pairs").join(sums, "row").drop("row")
