"""Unigram encoding and decoding of texts with the pieces of a given model.

The pieces lie in a double-array trie.  Viterbi finds the segmentation with the
highest total score.  Pieces never cross the boundary before a space, so each
distinct word of a batch is segmented once, all words of a batch together: the
trie is walked from one start position of every word at a time.  Characters
that no piece covers become bytes.  Decoding turns markers into spaces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from landfall.llm.token_counts import MARKER, piece_model, pre_tokens

BLOCK = 4096
#: Characters in the words of a block, at most, padding included.
CELLS = 200_000


def double_array(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``base``, ``check`` and ``value`` of a trie over ``keys``.

    The child of node ``n`` by byte ``c`` is ``base[n] + c + 1`` if that cell's
    ``check`` is ``n``.  ``value`` is the key's number, or -1.
    """
    root: dict = {}
    for key, number in keys.items():
        node = root
        for byte in key:
            node = node.setdefault(byte, {})
        node[-1] = number
    base, check, value = [0], [-2], [-1]

    def grow(size: int) -> None:
        more = size - len(check)
        if more > 0:
            base.extend([0] * more), check.extend([-1] * more), value.extend([-1] * more)

    # Nodes with most children go first, while there is room between others;
    # nodes with one child fill the gaps.
    free, first, waiting = 1, 0, [(-len(root), 0, root)]
    while waiting:
        _, at, node = heappop(waiting)
        value[at] = node.pop(-1, -1)
        if not node:
            continue
        bytes_ = sorted(node)
        if len(bytes_) == 1:
            while free < len(check) and (check[free] != -1 or free <= bytes_[0]):
                free += 1
            offset = free - bytes_[0] - 1
            grow(free + 258)
        else:
            offset = first
            grow(offset + 258)
            while any(check[offset + b + 1] != -1 for b in bytes_):
                offset += 1
                grow(offset + 258)
            first = max(first, offset - 100)
        base[at] = offset
        for b in bytes_:
            check[offset + b + 1] = at
            heappush(waiting, (-len(node[b]), offset + b + 1, node[b]))
    grow(max(base) + 258)
    return np.array(base, np.int32), np.array(check, np.int32), np.array(value, np.int32)


@dataclass
class UnigramPieces:
    """Pieces, scores and byte ids of a model, ready to encode and decode."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    content: list[bytes]
    words: dict[str, bytes] = field(default_factory=dict)
    most_words: int = 500_000

    @classmethod
    def from_model(cls, model: bytes) -> UnigramPieces:
        loaded = piece_model(model)
        size = loaded.get_piece_size()
        pieces = [loaded.id_to_piece(i) for i in range(size)]
        is_byte = [loaded.is_byte(i) for i in range(size)]
        special = [loaded.is_control(i) or loaded.is_unknown(i) or loaded.is_unused(i) for i in range(size)]
        byte_ids = np.array([i for i in range(size) if is_byte[i]], np.int32)
        if len(byte_ids) != 256:
            raise ValueError("this model has no byte pieces")
        content = [bytes([int(p[3:5], 16)]) if b else b"" if s else p.replace(MARKER, " ").encode() for p, b, s in zip(pieces, is_byte, special)]
        keys = {p.encode(): i for i, p in enumerate(pieces) if not is_byte[i] and not special[i]}
        scores = np.array([loaded.get_score(i) for i in range(size)], np.float32)
        return cls(*double_array(keys), scores, byte_ids, content)

    def segment(self, words: Sequence[bytes]) -> list[bytes]:
        """Ids of each word, as 32-bit numbers, by Viterbi over all words at once."""
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max())
        text = np.frombuffer(b"".join(w.ljust(width + 1, b"\0") for w in words), np.uint8).reshape(len(words), -1).astype(np.int32)
        begins = (text & 0xC0) != 0x80
        unknown = self.scores[self.value[self.value >= 0]].min() - np.float32(10)
        best = np.full(text.shape, -np.inf, np.float32)
        best[:, 0] = 0
        start, piece = np.zeros(text.shape, np.int32), np.full(text.shape, -1, np.int32)
        for at in range(width):
            rows = np.flatnonzero((at < sizes) & begins[:, at])
            if not len(rows):
                continue
            # Where this character ends, and whether a piece covers just it.
            after = at + 1 + np.argmax(begins[rows, at + 1 : at + 5] | (np.arange(at + 1, min(at + 5, width + 1)) >= sizes[rows, None]), axis=1)
            alone = np.zeros(len(rows), bool)
            walking, node, end = np.arange(len(rows)), np.zeros(len(rows), np.int32), at
            while len(walking) and end < width:
                cell = self.base[node] + text[rows[walking], end] + 1
                end += 1
                on = (self.check[cell] == node) & (end <= sizes[rows[walking]])
                walking, node = walking[on], cell[on]
                found = self.value[node]
                hit = np.flatnonzero(found >= 0)
                where, ids = rows[walking[hit]], found[hit]
                score = best[where, at] + self.scores[ids]
                better = score > best[where, end]
                best[where[better], end], start[where[better], end], piece[where[better], end] = score[better], at, ids[better]
                alone[walking[hit]] |= after[walking[hit]] == end
            where, end = rows[~alone], after[~alone]
            score = best[where, at] + unknown
            better = score > best[where, end]
            best[where[better], end[better]], start[where[better], end[better]], piece[where[better], end[better]] = score[better], at, -1
        found, at, rows = [], sizes.copy(), np.arange(len(words))
        steps: list[list[int]] = [[] for _ in words]
        while len(rows):
            ids, begin = piece[rows, at[rows]], start[rows, at[rows]]
            for row, id, b, e in zip(rows.tolist(), ids.tolist(), begin.tolist(), at[rows].tolist()):
                steps[row].extend([id] if id >= 0 else self.byte_ids[text[row, b:e][::-1]].tolist())
            at[rows] = begin
            rows = rows[begin > 0]
        found = [np.array(s[::-1], "<i4").tobytes() for s in steps]
        return found

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; null and empty texts have none."""
        cut = [pre_tokens(t) if t else [] for t in texts]
        if len(self.words) > self.most_words:
            self.words.clear()
        new = sorted({w for words in cut for w in words if w not in self.words}, key=len, reverse=True)
        while new:
            # All words of a block are padded to its longest one, so long words go in small blocks.
            size = max(1, min(BLOCK, CELLS // len(new[0])))
            part, new = new[:size], new[size:]
            self.words.update(zip(part, self.segment([w.replace(" ", MARKER).encode() for w in part])))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<i4") for words in cut]

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        return b"".join(map(self.content.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, ids: Sequence[str], model: bytes, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its ``ids`` columns, ``pieces`` and ``restored``.

    ``pieces`` are the piece ids of the whole text.  ``restored`` tells whether
    decoding gives the text back; only texts that hold the marker character
    itself do not.  A null text has null for both.
    """
    pieces = UnigramPieces.from_model(model)
    rows = docs.select(*ids, F.col(f"`{text}`"))
    schema = docs.select(*ids).schema.add("pieces", ArrayType(IntegerType())).add("restored", "boolean")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column(len(ids)).to_pylist()
                found = [None if t is None else i for t, i in zip(texts, pieces.encode(texts))]
                same = [None if t is None else pieces.decode(i.tolist()) == t for t, i in zip(texts, found)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(ids)], pa.array(found, pa.list_(pa.int32())), pa.array(same, pa.bool_())], schema.names)

    return rows.mapInArrow(encoded, schema)
