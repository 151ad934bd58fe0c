"""Near-duplicate documents by an LSH forest of MinHash signatures.

A document is the set of its 5-word shingles.  Every tree of the forest orders
the documents by another part of their signatures, so that documents with long
common prefixes lie together.  Documents that share two hashes form a region.
Where that is a crowd, such as pages from one template, longer prefixes connect
most of what is alike, and an exact join on the rarest shingles finds the rest.
Documents of a region whose whole signatures agree well enough are candidates.
The best pairs are confirmed first.  Candidates that this leaves in different
groups meet once more with their full shingle sets, and only the links that
connect groups leave the region.  Documents with equal sets are one from the
start, so copies never meet in pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import connected_components
from landfall.llm.runs import whole_runs
from landfall.session import cut_lineage

SHINGLE = 5
HASHES = 256
TREES, DEPTH = 8, 8
RANDOM = np.random.default_rng(20240229)
FACTORS = RANDOM.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = RANDOM.integers(0, 2**63, HASHES, dtype=np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)
#: A document weighs as much as the documents of this many shingles that it could stand for.
WEIGHT = 2048


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words are runs without ASCII white space, with A-Z in lower case.  Fewer
    words than a shingle count as one; no words give an empty set.
    """
    from xxhash import xxh3_64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE, len(words))
    found = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        found = (found ^ hashed[i : len(words) - width + 1 + i]) * MIX
        found ^= found >> np.uint64(29)
    return np.unique(found)


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of the hash functions."""
    least = np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(found), 1024):
        part = found[start : start + 1024, None] * FACTORS + OFFSETS
        np.minimum(least, (part.min(axis=0) >> np.uint64(32)).astype(np.uint32), out=least)
    return least


def signatures(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Per document: set size, set identity, signature and tree paths."""
    from xxhash import xxh3_128_digest

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1).to_pylist():
                found = shingles(value)
                if not len(found):
                    rows.append((0, None, None, None))
                    continue
                least = minima(found)
                path = (least[: TREES * DEPTH] >> np.uint32(8)).astype(">u2")
                rows.append((len(found), xxh3_128_digest(found.tobytes()), least.astype(np.uint8).tobytes(), path.tobytes()))
            sizes, *rest = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *[pa.array(c, pa.binary()) for c in rest]],
                ["id", "n_shingles", "set_id", "signature", "path"],
            )

    rows = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(signed, "id long, n_shingles long, set_id binary, signature binary, path binary")


def weight() -> Column:
    return F.ceil(F.col("n_shingles") / WEIGHT)


def split_trees(trees: DataFrame, depth: int, crowd: int) -> tuple[DataFrame, DataFrame]:
    """Regions of ``depth`` hashes that weigh up to ``crowd``, and the rows of larger ones."""
    keyed = trees.withColumn("region", F.xxhash64("tree", F.substring("way", 1, 2 * depth)))
    sizes = keyed.groupBy("region").agg(F.count("*").alias("documents"), F.sum("weight").alias("n")).where("documents > 1").drop("documents")
    keyed = cut_lineage(keyed.join(sizes, "region"))
    return keyed.where(F.col("n") <= crowd).select("region", "id"), keyed.where(F.col("n") > crowd)


def forest_regions(sets: DataFrame, crowd: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``region`` and ``id`` of documents that share a prefix in some tree.

    Returns the regions that weigh at most ``crowd``, parts of the larger ones,
    and the ``id`` of every document in a larger one.  The parts share longer
    prefixes, or are chunks where whole paths are equal.  They connect most of
    what is alike, but not all of it.
    """
    trees = sets.select("id", weight().alias("weight"), F.posexplode(F.array(*[F.substring("path", 1 + 2 * DEPTH * t, 2 * DEPTH) for t in range(TREES)])).alias("tree", "way"))
    sparse, trees = split_trees(trees, 2, crowd)
    crowded, parts = trees.select("id").distinct(), sparse.limit(0)
    for depth in range(3, DEPTH + 1):
        if trees.isEmpty():
            return sparse, parts, crowded
        settled, trees = split_trees(trees.drop("region", "n"), depth, crowd)
        parts = parts.union(settled)
    chunk = F.pmod(F.xxhash64("id", "tree"), F.ceil(F.col("n") / crowd))
    return sparse, parts.union(trees.select(F.xxhash64("region", chunk).alias("region"), "id")), crowded


def listed_shingles(rows: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` of rows of ``id`` and ``text``."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(t).view(np.int64) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    return rows.mapInArrow(listed, "id long, shingles array<long>")


def shingle_regions(texts: DataFrame, percent: int, crowd: int, sample_rows: int = 20_000, most: int = 500_000) -> DataFrame:
    """``region`` and ``id``: all similar pairs of different groups share a region.

    ``texts`` has ``id``, ``text``, ``group`` and ``n_shingles``.  With all shingles in one order,
    rare ones first, the first that a similar pair shares is near the start of
    both documents, and within the first ``(100 - percent) / (100 + percent)`` of
    at least one, the front.  Any order is right; the counts of a sample make
    the regions small.

    Where the documents with a shingle weigh more than ``crowd``, some of them lead: those
    in front or those outside the largest group, whichever are fewer.  Every
    wanted pair has a leader, so chunks of leaders meet chunks of all.
    """
    share = min(1.0, sample_rows / max(1, texts.count()))
    counted = listed_shingles(texts.select("id", "text").sample(share, seed=7)).select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    common = counted.where("count > 1").orderBy(F.desc("count"), "shingle").limit(most).toArrow().sort_by("shingle")
    known, counts = (np.append(common.column(c).to_numpy(), last) for c, last in (("shingle", 2**63 - 1), ("count", 0)))

    def first_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, front = [np.empty(0, np.int64)], [np.empty(0, bool)]
            for value in batch.column(1).to_pylist():
                found = shingles(value).view(np.int64)
                at = np.searchsorted(known, found)
                order = np.lexsort((found, np.where(known[at] == found, counts[at], 0)))
                needed = -(-percent * len(found) // 100)
                keys.append(found[order[: len(found) - needed + 1]])
                front.append((100 + percent) * np.arange(len(keys[-1])) <= (100 - percent) * len(found))
            of = pa.array(np.repeat(np.arange(batch.num_rows), [len(k) for k in keys[1:]]))
            columns = [pa.array(np.concatenate(keys)), *[batch.column(i).take(of) for i in (0, 2, 3)], pa.array(np.concatenate(front))]
            yield pa.RecordBatch.from_arrays(columns, ["shingle", "id", "group", "weight", "front"])

    schema = "shingle long, id long, group long, weight long, front boolean"
    rows = cut_lineage(texts.select("id", "text", "group", weight().alias("weight")).mapInArrow(first_ones, schema))
    useful = rows.groupBy("shingle").agg(
        F.sum("weight").alias("n"), F.sum(F.when(F.col("front"), F.col("weight")).otherwise(0)).alias("fronts"), F.min("group").alias("low"), F.max("group").alias("high")
    )
    useful = cut_lineage(rows.join(useful.where("fronts > 0 and low < high").drop("low", "high"), "shingle"))
    small, large = useful.where(F.col("n") <= crowd), useful.where(F.col("n") > crowd)
    found = small.select(F.xxhash64("shingle").alias("region"), "id")
    if large.isEmpty():
        return found
    sizes = large.groupBy("shingle", "group").agg(F.sum("weight").alias("count")).groupBy("shingle").agg(F.max(F.struct("count", "group")).alias("largest"))
    outside = F.col("n") - F.col("largest.count")
    large = large.join(sizes, "shingle").withColumn("leads", F.when(outside < F.col("fronts"), F.col("group") != F.col("largest.group")).otherwise(F.col("front")))
    chunks = lambda n: F.ceil(2 * n / crowd).cast("int")
    rows_of, columns_of = chunks(F.least(outside, "fronts")), chunks(F.col("n"))
    row, column = F.pmod(F.xxhash64("id"), rows_of).cast("int"), F.pmod(F.xxhash64("id", F.lit(1)), columns_of).cast("int")
    met = F.transform(F.sequence(F.lit(0), rows_of - 1), lambda r: F.struct(r.alias("row"), column.alias("column")))
    led = F.transform(F.sequence(F.lit(0), columns_of - 1), lambda c: F.struct(row.alias("row"), c.alias("column")))
    cells = large.select("shingle", "id", F.explode(F.when(F.col("leads"), F.array_union(met, led)).otherwise(met)).alias("cell"))
    return found.union(cells.select(F.xxhash64("shingle", "cell.row", "cell.column").alias("region"), "id"))


def alike(signature: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a region that may be similar, and in how many hashes they agree.

    Agreement lies at most 4.5 standard errors below the wanted similarity.
    """
    wanted = percent / 100
    least = lambda n: wanted * n - 4.5 * np.sqrt(n * wanted * (1 - wanted))
    left, right, agreed = [], [], []
    for start in range(0, len(sizes), 64):
        block = slice(start, start + 64)
        quick = (signature[block, None, :64] == signature[None, start:, :64]).sum(axis=2, dtype=np.uint8) >= least(64)
        low, high = np.minimum(sizes[block, None], sizes[None, start:]), np.maximum(sizes[block, None], sizes[None, start:])
        a, b = np.nonzero(quick & (100 * low >= percent * high))
        a, b = a[a < b] + start, b[a < b] + start
        count = (signature[a] == signature[b]).sum(axis=1)
        near = count >= least(HASHES)
        left.append(a[near]), right.append(b[near]), agreed.append(count[near])
    return np.concatenate(left), np.concatenate(right), np.concatenate(agreed)


def spanning(size: int, left: np.ndarray, right: np.ndarray, agreed: np.ndarray) -> np.ndarray:
    """The pairs, best first, that connect what no better pair connects."""
    parent, kept = list(range(size)), []

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for i in np.argsort(-agreed, kind="stable").tolist():
        x, y = root(int(left[i])), root(int(right[i]))
        if x != y:
            parent[x] = y
            kept.append(i)
    return np.array(kept, np.int64)


def members(regions: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """The documents of every region, together and with the given columns of ``sets``."""
    rows = regions.join(sets.select("id", *columns), "id").select("region", "id", *columns)
    return rows.repartition("region").sortWithinPartitions("region")


def regions_of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """One table per region that holds two documents or more."""
    for table, starts in whole_runs(batches):
        for start, end in zip(starts, np.append(starts[1:], table.num_rows)):
            if end - start > 1:
                yield table.slice(start, end - start)


def alike_in(region: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    signature = np.frombuffer(b"".join(region.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES)
    return alike(signature, region.column("n_shingles").to_numpy(), percent)


def candidate_pairs(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a < b``, the best by signature that connect each region."""

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region in regions_of(batches):
            ids = region.column("id").to_numpy()
            left, right, agreed = alike_in(region, percent)
            kept = spanning(len(ids), left, right, agreed)
            a, b = ids[left[kept]], ids[right[kept]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return members(regions, sets, "n_shingles", "signature").mapInArrow(paired, "a long, b long").where("a < b").distinct()


def disputed_regions(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``region`` and ``id`` of documents that may be similar to one of another group.

    Regions of the same documents are one, whichever trees they come from.
    """

    def disputed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for region in regions_of(batches):
            groups = region.column("group").to_numpy()
            if (groups == groups[0]).all():
                continue
            left, right, _ = alike_in(region, percent)
            apart = groups[left] != groups[right]
            ids = np.sort(region.column("id").to_numpy()[np.union1d(left[apart], right[apart])])
            name = np.full(len(ids), xxh3_64_intdigest(ids.tobytes()), np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(ids)], ["region", "id"])

    return members(regions, sets, "n_shingles", "signature", "group").mapInArrow(disputed, "region long, id long").distinct()


def common_shingles(owner: np.ndarray, shingle: np.ndarray, size: int) -> np.ndarray:
    """How many shingles every two of ``size`` documents share, as a matrix."""
    _, column, n = np.unique(shingle, return_inverse=True, return_counts=True)
    shared = n[column] > 1
    owner, column = owner[shared], (np.cumsum(n > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((size, size), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, WEIGHT):
        part = slice(*np.searchsorted(column, [start, start + WEIGHT]))
        has = np.zeros((size, WEIGHT), np.float32)
        has[owner[part], column[part] - start] = 1
        common += has @ has.T
    return common


def links_between_groups(regions: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the groups of every region, confirmed in place.

    ``sets`` has ``id``, ``group`` and the full ``shingles``.  All pairs of a
    region are compared where its documents meet, and only as many links leave
    it as connect its groups.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for region in regions_of(batches):
            ids, shingles = region.column("id").to_numpy(), region.column("shingles").combine_chunks()
            sizes = shingles.value_lengths().to_numpy().astype(np.int64)
            common = common_shingles(np.repeat(np.arange(len(ids)), sizes), shingles.flatten().to_numpy(), len(ids))
            groups = np.unique(region.column("group").to_numpy(), return_inverse=True)[1]
            left, right, share = [], [], []
            for start in range(0, len(ids), 64):
                a, b = np.nonzero(common[start : start + 64])
                a += start
                both = common[a, b].astype(np.int64)
                either = sizes[a] + sizes[b] - both
                near = (100 * both >= percent * either) & (groups[a] < groups[b])
                left.append(a[near]), right.append(b[near]), share.append(both[near] / either[near])
            left, right = np.concatenate(left), np.concatenate(right)
            kept = spanning(len(ids), groups[left], groups[right], np.concatenate(share))
            yield pa.RecordBatch.from_arrays([pa.array(ids[left[kept]]), pa.array(ids[right[kept]])], ["a", "b"])

    return members(regions, sets, "group", "shingles").mapInArrow(linked, "a long, b long")


def confirmed_links(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    full = cut_lineage(listed_shingles(texts.join(needed, "id", "left_semi")))
    both = pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(
        full.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b"
    )
    common = F.size(F.array_intersect("left", "right"))
    shared = both.select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("total"))
    return shared.where(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b")


def near_duplicates(docs: DataFrame, id: str, text: str = "text", percent: int = 85, crowd: int = 4096) -> DataFrame:
    """Groups of documents that chains of similar pairs connect.

    Two documents are similar if their shingle sets share at least ``percent``
    of their union.  Returns one row per row of ``docs``: ``id``,
    ``n_shingles``, ``component_id`` (the smallest id of the group) and
    ``kept``, true for that document.  Null and empty texts are similar to
    nothing.  ``id`` is a column of distinct whole numbers.
    """
    signed = cut_lineage(signatures(docs, id, text))
    sets = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("id").alias("id"), *[F.any_value(c).alias(c) for c in ("n_shingles", "signature", "path")]
    )
    sets = cut_lineage(sets)
    sparse, parts, crowded = forest_regions(sets, crowd)
    texts = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))

    # The best pairs connect most of every group.  Only pairs between the groups
    # found so far can add anything, so large groups never meet in all pairs.
    pairs = cut_lineage(candidate_pairs(sparse.union(parts), sets, percent))
    groups = connected_components(confirmed_links(pairs, texts, percent), "a", "b")
    grouped = cut_lineage(sets.join(groups, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "id")).drop("node", "component"))
    regions = sparse
    if not crowded.isEmpty():
        known = grouped.select("id", "group", "n_shingles").join(crowded, "id")
        regions = sparse.union(shingle_regions(texts.join(known, "id"), percent, crowd))
    disputed = cut_lineage(disputed_regions(regions, grouped, percent))
    full = listed_shingles(texts.join(disputed.select("id").distinct(), "id", "left_semi")).join(grouped.select("id", "group"), "id")
    found = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links_between_groups(disputed, full, percent))
    groups = connected_components(found, "a", "b")
    of_set = sets.join(groups, F.col("id") == F.col("node"), "left").select("set_id", F.coalesce("component", "id").alias("group"))
    return signed.join(of_set, "set_id", "left").select(
        "id", "n_shingles", F.coalesce("group", "id").alias("component_id"), (F.coalesce("group", "id") == F.col("id")).alias("kept")
    )
