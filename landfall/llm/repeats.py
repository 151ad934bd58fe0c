"""Removal of long passages that occurred before, in any document.

Every string of ``LENGTH`` bytes belongs to the smallest hash among its short
grams, so equal strings meet under one hash wherever they stand.  Neighbouring
strings under one hash form a stretch of text.  Stretches whose hash occurs
only once cannot repeat and are dropped before any text moves, and equal
stretches count as one.  What remains is sorted into suffix arrays.  A
common-prefix interval of at least ``LENGTH`` bytes holds all occurrences of a
repeat, and all but its earliest are removed.

A common phrase can bring very many different stretches under one hash.  Their
strings are then sorted one by one, each under its own hash, and all but the
first are removed as they pass, so no task holds such a group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.runs import whole_runs

LENGTH, GRAM = 100, 24
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def words_at(data: bytes, order: str) -> np.ndarray:
    """The 8 bytes from every position on, as one number each."""
    found = np.empty(len(data) - 7, np.uint64)
    for shift in range(8):
        part = np.frombuffer(data, order + "u8", (len(data) - shift) // 8, shift)
        found[shift::8] = part
    return found


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Least gram hash, first start and number of starts of each stretch.

    The last array tells which stretches may repeat within themselves: long
    ones, and those where a string holds its least gram twice.
    """
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)
    eight = words_at(data, "<")
    grams = (eight[:-16] ^ MIX[2]) * MIX[0]
    grams ^= grams >> np.uint64(31)
    grams = (grams + eight[8:-8]) * MIX[1]
    grams ^= grams >> np.uint64(29)
    grams = (grams + eight[16:]) * MIX[2]
    grams ^= grams >> np.uint64(32)
    least, width, window = grams, 1, LENGTH - GRAM + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    strings = len(data) - LENGTH + 1
    again = grams[:strings] == np.minimum(least[1 : strings + 1], least[window - width :][:strings])
    least = np.minimum(least[:strings], least[window - width :])
    starts = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
    counts = np.diff(np.append(starts, strings))
    return least[starts].view(np.int64), starts, counts, np.logical_or.reduceat(again, starts) | (counts > window)


def repeated_ranges(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and end of what repeats an earlier part of ``texts``.

    Builds the suffix array of all texts up to ``LENGTH`` bytes by prefix
    doubling.  Its order is stable, so each interval begins with its earliest
    suffix.
    """
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    rank = np.unique(words_at(b"".join(texts) + bytes(LENGTH), ">"), return_inverse=True)[1].astype(np.int64)
    length = 8
    while length < LENGTH:
        step = min(length, LENGTH - length)
        pairs = rank[:-step] * (rank.max() + 1) + rank[step:]
        length += step
        if length < LENGTH:
            rank = np.unique(pairs, return_inverse=True)[1]
    text = np.repeat(np.arange(len(texts)), sizes)
    whole = np.flatnonzero(np.arange(ends[-1]) + LENGTH <= ends[text])
    pairs = pairs[whole]
    suffixes = np.argsort(pairs, kind="stable")
    in_interval = np.append(False, pairs[suffixes[1:]] == pairs[suffixes[:-1]])
    later = np.sort(whole[suffixes[in_interval]])
    if not len(later):
        return later, later, later
    breaks = np.flatnonzero((np.diff(later) > 1) | (np.diff(text[later]) > 0))
    first, last = later[np.append(0, breaks + 1)], later[np.append(breaks, len(later) - 1)]
    of = text[first]
    begin = (ends - sizes)[of]
    return of, first - begin, last - begin + LENGTH


def without_firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows without the first of each string; strings are rows without a piece.

    The strings that are left get different keys, as they need no comparing.
    """
    last, passed = None, 0
    for batch in batches:
        keys, single = batch.column(0).to_numpy(), batch.column(3).is_null().to_numpy(zero_copy_only=False)
        if single.any():
            strings = keys[single]
            first = np.append(strings[0] != last, strings[1:] != strings[:-1])
            last, keys = strings[-1], keys.copy()
            keys[single] = np.arange(passed, passed + len(strings))
            passed += len(strings)
            kept = ~single
            kept[single] = ~first
            batch = pa.RecordBatch.from_arrays([pa.array(keys), *batch.columns[1:]], batch.schema.names).filter(pa.array(kept))
        yield batch


def repeated_spans(docs: DataFrame, most_bytes: int) -> DataFrame:
    """``id``, ``begin``, ``end`` of bytes in repeats that occur earlier.

    ``docs`` begins with a distinct whole number ``id`` and a ``text``.  Spans may
    overlap.  Earlier means a smaller id, or a smaller start in one document.
    Only up to ``most_bytes`` of different stretches are compared at once.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [stretches(t.encode()) for t in batch.column(0).to_pylist() if t]
            if found:
                least, at, counts = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True, return_counts=True)
                counts = counts + np.bincount(at[np.concatenate([f[3] for f in found])], minlength=len(least))
                yield pa.RecordBatch.from_arrays([pa.array(least), pa.array(np.minimum(counts, 2))], ["least", "n"])

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(stretches(t.encode())[0]) if t else np.empty(0, np.int64) for t in batch.column(1).to_pylist()]
            if found:
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(found))], ["id", "least"])

    columns = docs.columns

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches whose hash repeats, each known by a hash of its content."""
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            rows = []
            for id, value, wanted in zip(*(batch.column(c).to_pylist() for c in (0, 1, -1))):
                if not wanted or not value:
                    continue
                data = value.encode()
                least, starts, counts, inner = stretches(data)
                kept = np.isin(least, np.array(wanted))
                for key, begin, n, repeats in zip(*(x[kept].tolist() for x in (least, starts, counts, inner))):
                    end = begin + n + LENGTH - 1
                    rows.append((key, xxh3_64_intdigest(data[begin:end]) - 2**63, id, begin, end, repeats))
            cells = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64()] * 5 + [pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cells, kinds)], ["least", "content", "id", "begin", "end", "inner"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text of the asked stretches, or a hash of each string where there are many."""
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            rows = []
            for id, value, asked in zip(*(batch.column(c).to_pylist() for c in (0, 1, -1))):
                data = value.encode() if asked else b""
                for a in asked or ():
                    if a["many"]:
                        starts = range(a["begin"], a["end"] - LENGTH + 1)
                        rows.extend((xxh3_64_intdigest(data[at : at + LENGTH]) - 2**63, id, at, None) for at in starts)
                    else:
                        rows.append((a["least"], id, a["begin"], data[a["begin"] : a["end"]]))
            cells = list(zip(*rows)) or [[]] * 4
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(cells, kinds)], ["least", "id", "begin", "piece"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_runs(without_firsts(batches)):
            single = table.column("piece").is_null()
            strings, table = table.filter(single), table.filter(pc.invert(single))
            start = strings.column("begin").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(strings.column("id").to_numpy()), pa.array(start), pa.array(start + LENGTH)], ["id", "begin", "end"])
            if table.num_rows:
                of, begin, end = repeated_ranges(table.column("piece").to_pylist())
                start = table.column("begin").to_numpy()[of]
                yield pa.RecordBatch.from_arrays([pa.array(table.column("id").to_numpy()[of]), pa.array(start + begin), pa.array(start + end)], ["id", "begin", "end"])

    repeated = docs.select("text").mapInArrow(hashes, "least long, n long").groupBy("least").agg(F.sum("n").alias("n")).where("n > 1").select("least")
    wanted = docs.select("id", "text").mapInArrow(owners, "id long, least long").join(repeated, "least").groupBy("id").agg(F.collect_list("least").alias("wanted"))
    # All columns go along, so that Spark can use this exchange of the texts each time it needs them.
    found = docs.join(wanted, "id", "left").select(*columns, "wanted").mapInArrow(
        located, "least long, content long, id long, begin long, end long, inner boolean"
    )
    # One struct holds all that is needed of a first occurrence, so that every use reads the same exchange.
    firsts = found.groupBy("content").agg(F.min(F.struct("id", "begin", "end", "least", "inner")).alias("first"))
    copies = found.select("content", "id", "begin").join(firsts, "content").where(
        (F.col("id") != F.col("first.id")) | (F.col("begin") != F.col("first.begin"))
    )
    # Equal contents are equally long, so the end need not travel with every copy.
    copies = copies.withColumn("end", F.col("begin") + F.col("first.end") - F.col("first.begin"))
    # Only different stretches under one hash can share more than what equal stretches do.
    many = (F.sum(F.col("first.end") - F.col("first.begin")) > most_bytes).alias("many")
    mixed = firsts.groupBy("first.least").agg(F.count("*").alias("n"), F.max("first.inner").alias("inner"), many).where("n > 1 or inner")
    asked = firsts.select("first.*").drop("inner").join(mixed, "least").groupBy("id").agg(
        F.collect_list(F.struct("least", "begin", "end", "many")).alias("asked")
    )
    texts = docs.join(asked, "id", "left").select(*columns, "asked").mapInArrow(pieces, "least long, id long, begin long, piece binary")
    by_hash = texts.repartition("least").sortWithinPartitions("least", "id", "begin")
    return by_hash.mapInArrow(compared, "id long, begin long, end long").union(copies.select("id", "begin", "end"))


def remove_repeats(docs: DataFrame, id: str, text: str = "text", carry: Sequence[str] = (), most_bytes: int = 4_000_000, whole_characters: bool = False) -> DataFrame:
    """Every document without the passages that occur earlier.

    Removes each byte covered by a string of 100 bytes that also starts earlier
    in the table.  Returns ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    of removed bytes), ``kept``, the remaining bytes, and a struct ``carried`` of
    the columns to ``carry``.  With ``whole_characters``, what a cut leaves of a
    character at its edge is removed too.  A null text counts as empty.  ``id`` is a column of distinct whole numbers.
    """
    rows = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"), F.struct(*carry, F.lit(None).cast("int").alias("_")).alias("carried"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value, spans in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist()):
                data, kept, at, runs = (value or "").encode(), [], 0, 0
                for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
                    if begin > at or not runs:
                        kept.append(data[at:begin])
                        runs += 1
                    at = max(at, end)
                kept.append(data[at:])
                if whole_characters:
                    kept = [part.decode("utf-8", "ignore").encode() for part in kept]
                kept = b"".join(kept)
                found.append((len(data), len(data) - len(kept), runs, kept))
            columns = list(zip(*found)) or [[], [], [], []]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *[pa.array(c, k) for c, k in zip(columns, kinds)]], schema.names)

    schema = rows.select("id", "carried").schema
    for name, kind in (("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary")):
        schema = schema.add(name, kind)
    spans = repeated_spans(rows, most_bytes).groupBy("id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    return rows.join(spans, "id", "left").select("id", "text", "carried", "spans").mapInArrow(cut, schema)
