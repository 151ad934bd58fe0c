"""Packing tokenized documents into training sequences of fixed length.

Long documents fill whole sequences; what is left of each document is a piece
shorter than a sequence.  Which pieces share a sequence is a cutting-stock
problem over the histogram of piece lengths, whose size does not depend on the
number of documents.  Its linear program is solved by column generation: a
knapsack finds the next useful pattern of lengths at the current prices.
Patterns are rounded down to whole sequences, the few pieces that remain are
packed best fit, and documents take the places of their length by rank.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.byte_tokens import byte_tokens
from landfall.llm.frames import random_order, spare_names, with_positions
from landfall.session import cut_lineage

Pattern = tuple[dict[int, int], int]


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` that fits (unbounded knapsack)."""
    value, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        value[room] = value[room - 1]
        fitting = int(np.searchsorted(sizes, room, "right"))
        if fitting:
            worth = value[room - sizes[:fitting]] + prices[:fitting]
            i = int(worth.argmax())
            if worth[i] > value[room] + 1e-12:
                value[room], chosen[room] = worth[i], i
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            pattern[chosen[room]] += 1
            room -= sizes[chosen[room]]
    return float(value[capacity]), pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 0.002) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often the linear program uses each.

    Every round keeps all demand met.  It stops when the number of sequences is
    within ``gap`` of the least possible, which the best price bounds, or after
    a number of rounds that follows the number of sizes.
    """
    # Slightly uneven demand keeps the exchange of columns from going in circles.
    demand = demand + np.linspace(1e-3, 2e-3, len(sizes))
    columns = np.diag((capacity // sizes).astype(float))
    inverse, used = np.diag(1 / np.diag(columns)), demand / np.diag(columns)
    for _ in range(20 * len(sizes)):
        worth, pattern = best_pattern(sizes, inverse.sum(axis=0), capacity)
        if worth <= 1 + gap:
            break
        change = inverse @ pattern
        ratio = np.where(change > 1e-9, used / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        used = np.maximum(used - ratio[out] * change, 0)
        used[out] = ratio[out]
        columns[:, out] = pattern
        inverse[out] /= change[out]
        others = np.arange(len(sizes)) != out
        inverse[others] -= np.outer(change[others], inverse[out])
    return columns, used


def best_fit(left: dict[int, int], capacity: int) -> list[Counter]:
    """Sequences for a few remaining pieces, the largest first."""
    open_by_room: dict[int, list[Counter]] = {}
    filled = []
    for size in sorted(left, reverse=True):
        for _ in range(left[size]):
            room = next((r for r in range(size, capacity) if open_by_room.get(r)), None)
            if room is None:
                room, sequence = capacity, Counter()
                filled.append(sequence)
            else:
                sequence = open_by_room[room].pop()
            sequence[size] += 1
            open_by_room.setdefault(room - size, []).append(sequence)
    return filled


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns ``({size: pieces per sequence}, sequences)`` that hold every piece."""
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    demand = np.array([histogram[s] for s in sizes.tolist()], float)
    columns, used = solve_patterns(sizes, demand, capacity)
    plan, left = [], demand.astype(np.int64)
    for pattern, times in zip(columns.T.astype(np.int64), np.floor(used + 1e-6).astype(np.int64)):
        items = pattern > 0
        times = min([int(times), *(left[items] // pattern[items]).tolist()])
        if times > 0:
            left -= pattern * times
            plan.append((dict(zip(sizes[items].tolist(), pattern[items].tolist())), times))
    rest = Counter(tuple(sorted(s.items())) for s in best_fit(dict(zip(sizes.tolist(), left.tolist())), capacity))
    return plan + [(dict(items), times) for items, times in rest.items()]


def best_levels(histogram: dict[int, int], most: int) -> np.ndarray:
    """Up to ``most`` lengths to round the others up to, with the least room lost."""
    sizes = np.array(sorted(histogram))
    if len(sizes) <= most:
        return sizes
    n = np.array([histogram[s] for s in sizes.tolist()], float)
    pieces, tokens = np.append(0, n.cumsum()), np.append(0, (n * sizes).cumsum())
    # Room lost if the sizes from one row's to one column's are all rounded up to the column's.
    lost = sizes * (pieces[None, 1:] - pieces[:-1, None]) - (tokens[None, 1:] - tokens[:-1, None])
    lost[np.tril_indices(len(sizes), -1)] = np.inf
    least, starts = lost[0], []
    for _ in range(most - 1):
        more = np.append(np.inf, least[:-1])[:, None] + lost
        starts.append(more.argmin(axis=0))
        least = more.min(axis=0)
    levels, at = [len(sizes) - 1], len(sizes) - 1
    for start in reversed(starts):
        at = int(start[at]) - 1
        levels.append(at)
    return sizes[levels[::-1]]


def planned_sizes(histogram: dict[int, int], capacity: int, unit: int, most_levels: int = 48) -> tuple[np.ndarray, int]:
    """The size that each length up to ``capacity`` counts as, and the unit of sizes.

    Lengths are rounded up to ``unit``, which suits long pieces, or to the best
    few lengths of their own, which suits short ones, whichever loses less room.
    """
    lengths = np.arange(capacity + 1)
    by_unit = -(-lengths // unit)
    levels = np.append(best_levels(histogram, most_levels), capacity)
    by_level = levels[np.searchsorted(levels[:-1], lengths)]
    rounded = lambda sizes: sum(int(sizes[length]) * n for length, n in histogram.items())
    return (by_unit, unit) if rounded(by_unit) * unit <= rounded(by_level) else (by_level, 1)


def cut_documents(
    docs: DataFrame, ids: Sequence[str], tokenizer: bytes, text: str = "text", capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """Pieces of every document: ``start``, ``length``, ``ids_crc32``, ``doc_tokens``.

    A document is the token ids of its whole text and then ``end_id``.  It is
    cut after every ``capacity`` ids.  A null text counts as empty.
    """
    rows = docs.select(*ids, F.col(f"`{text}`"))
    schema = docs.select(*ids).schema
    added = ["start", "length", "ids_crc32", "doc_tokens"]
    for name in added:
        schema = schema.add(name, "long")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(tokenizer)
        for batch in batches:
            of, found = [], []
            for i, value in enumerate(batch.column(len(ids)).to_pylist()):
                content = (tokens.text(value) if value else b"") + end
                for at in range(0, len(content), 4 * capacity):
                    piece = content[at : at + 4 * capacity]
                    of.append(i)
                    found.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(content) // 4))
            left = batch.select(range(len(ids))).take(pa.array(of, pa.int64()))
            numbers = np.array(found, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays([*left.columns, *[pa.array(c) for c in numbers.T]], schema.names)

    return rows.mapInArrow(cut, schema)


def pack_pieces(pieces: DataFrame, ids: Sequence[str], capacity: int = 2048, unit: int = 16, pieces_per_run: int = 1000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each piece.

    Lengths are rounded up for planning only, to ``unit`` or less.  An empty table stays
    empty.  Input columns of these two names are replaced.  ``pieces`` is read
    three times and should be a stored table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    units, rank, order = spare_names(pieces, "units", "rank", "order")
    lengths = {row[0]: row[1] for row in pieces.groupBy("length").count().collect()}
    sizes, unit = planned_sizes(lengths, capacity, unit) if lengths else (np.zeros(1, int), 1)
    size = F.get(F.lit(sizes.tolist()), F.col("length").cast("int"))
    sized = pieces.withColumn(units, size).withColumn(order, random_order(0, *ids, "start"))
    histogram: Counter = Counter()
    for length, n in lengths.items():
        histogram[int(sizes[length])] += n
    plan = plan_sequences(histogram, capacity // unit)

    # Places of one size, in order: from which rank on a pattern takes pieces, how many per sequence, and where.
    places: dict[int, list[tuple[int, int, int]]] = {size: [] for size in histogram}
    first, taken = 0, Counter()
    for pattern, times in plan:
        for size, per_sequence in pattern.items():
            places[size].append((taken[size], per_sequence, first))
            taken[size] += per_sequence * times
        first += times
    tables = {size: np.array(rows, np.int64).T for size, rows in places.items()}

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, position: pd.Series) -> pd.Series:
        found = np.empty(len(size), np.int64)
        for s, at in size.groupby(size).indices.items():
            starts, per_sequence, sequence = tables[s]
            ranks = position.to_numpy()[at]
            row = np.searchsorted(starts, ranks, "right") - 1
            found[at] = sequence[row] + (ranks - starts[row]) // per_sequence[row]
        return pd.Series(found)

    runs = min(1000, -(-sum(histogram.values()) // pieces_per_run)) or 1
    ranked = with_positions(sized, sized.select(units, order), units, F.col(order), [*map(F.col, ids), F.col("start")], runs, rank)
    before = Window.partitionBy("sequence_id").orderBy(order, *ids, "start").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranked.withColumn("sequence_id", sequence_of(units, rank))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .drop(units, rank, order)
    )


def pack_documents(docs: DataFrame, ids: Sequence[str], tokenizer: bytes, text: str = "text", capacity: int = 2048) -> DataFrame:
    """Place every token id of every document in a sequence of ``capacity``."""
    return pack_pieces(cut_lineage(cut_documents(docs, ids, tokenizer, text, capacity)), ids, capacity)
