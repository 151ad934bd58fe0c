"""Exact search for the vectors with the largest inner products.

Near vectors are dealt into one cell, and large cells into shards of bounded
size.  Each shard is a ball tree, searched for a block of queries at once: a
node whose upper bound on the inner product is below a query's current k-th
best score is skipped, and the more promising child goes first.

Cells have such bounds too.  Every query first visits its most promising cell.
It then travels only to cells whose bound reaches the k-th best score that it
found there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.runs import whole_runs
from landfall.session import stored

LEAF = 64


def split_balls(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row order and nodes of a ball tree.

    A node is start, end, left child, right child (0: leaf), radius, center.
    """
    order, nodes = np.arange(len(vectors)), []

    def build(start: int, end: int) -> int:
        rows = vectors[order[start:end]]
        center = rows.mean(axis=0)
        away = np.sqrt(((rows - center) ** 2).sum(axis=1))
        at = len(nodes)
        nodes.append(np.concatenate([[start, end, 0, 0, away.max()], center]))
        if end - start > LEAF and away.max() > 0:
            pole = rows[away.argmax()]
            other = rows[((rows - pole) ** 2).sum(axis=1).argmax()]
            halves = np.argpartition(((rows - pole) * (other - pole)).sum(axis=1), (end - start) // 2)
            order[start:end] = order[start:end][halves]
            middle = start + (end - start) // 2
            nodes[at][2:4] = build(start, middle), build(middle, end)
        return at

    build(0, len(vectors))
    return order, np.array(nodes)


class Best:
    """The ``k`` best candidates so far of every query in a block."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray):
        self.queries, self.ids, self.least = queries, ids, least.copy()
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.norms = np.sqrt((queries**2).sum(axis=1))

    def add(self, rows: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        scores = self.queries[rows] @ vectors.T
        scores[self.ids[rows, None] == ids[None, :]] = -np.inf
        scores = np.hstack([self.scores[rows], scores])
        found = np.hstack([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        top = np.lexsort((found, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, top, 1)
        self.found[rows] = np.take_along_axis(found, top, 1)
        self.least[rows] = np.maximum(self.least[rows], self.scores[rows, -1])

    def search(self, nodes: np.ndarray, vectors: np.ndarray, ids: np.ndarray) -> None:
        def bound(rows: np.ndarray, node: int) -> np.ndarray:
            upper = self.queries[rows] @ nodes[node, 5:] + self.norms[rows] * nodes[node, 4]
            return upper + 1e-9 * abs(upper) + 1e-6

        waiting = [(0, np.arange(len(self.ids)))]
        while waiting:
            node, rows = waiting.pop()
            rows = rows[bound(rows, node) >= self.least[rows]]
            if not len(rows):
                continue
            start, end, *children = nodes[node, :4].astype(int)
            if children[0]:
                # The child popped next is the one with the larger bound.
                waiting += [(c, rows) for c in sorted(children, key=lambda c: bound(rows, c).mean())]
            else:
                self.add(rows, vectors[start:end], ids[start:end])


class Cells:
    """Regions of space, each around a center: a vector lies in the one with the nearest center."""

    def __init__(self, sample: np.ndarray, most: int):
        """Centers of at most ``most`` cells, by a few steps of k-means on a sample."""
        distinct = np.unique(sample, axis=0)
        self.centers = np.random.default_rng(5).permutation(distinct)[:most] if len(distinct) else np.zeros((1, sample.shape[1]))
        for _ in range(5):
            cell = self.of(sample)
            self.centers = np.array([sample[cell == c].mean(axis=0) if (cell == c).any() else old for c, old in enumerate(self.centers)])

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return ((self.centers**2).sum(axis=1) - 2 * vectors @ self.centers.T).argmin(axis=1)

    def measure(self, found: list[tuple[int, int, float]], rows_per_shard: int) -> None:
        """Take in the rows and the radius of every cell that is not empty, and number the shards."""
        self.radius, self.shards = np.full(len(self.centers), -np.inf), np.zeros(len(self.centers), np.int64)
        for cell, rows, radius in found:
            self.radius[cell], self.shards[cell] = radius, -(-rows // rows_per_shard)
        self.first = np.cumsum(self.shards) - self.shards

    def shard(self, cell: np.ndarray, ids: np.ndarray) -> np.ndarray:
        mixed = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)
        return self.first[cell] + mixed.astype(np.int64) % self.shards[cell]

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bound on the inner product of every query with the vectors of every cell."""
        upper = np.full((len(queries), len(self.centers)), -np.inf)
        full = self.shards > 0
        upper[:, full] = queries @ self.centers[full].T + np.sqrt((queries**2).sum(axis=1))[:, None] * self.radius[full]
        upper[:, full] += 1e-9 * abs(upper[:, full]) + 1e-6
        return upper


def distinct_rows(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows without repeated ones; an id may stay with several vectors."""
    if len(np.unique(ids)) < len(ids):
        kept = np.unique(np.column_stack([ids.view(np.float64), vectors]).view(np.int64), axis=0, return_index=True)[1]
        ids, vectors = ids[kept], vectors[kept]
    return ids, vectors


def largest_inner_products(
    rows: DataFrame, id: str, vector: Column, is_query: Column, k: int,
    rows_per_shard: int = 4096, sample_rows: int = 2000, most_cells: int = 128,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id``, ``score``: the ``k`` best per query.

    Queries are the rows with ``is_query``; candidates are all rows but those
    with the query's id.  Equal scores go by smaller id.  ``vector`` holds whole
    numbers whose products sum to less than 2**53; a shorter vector counts as
    filled up with zeros.  Rows with a null vector, or one holding null, NaN or
    infinity, take no part.  Repeated rows count once.  An id with several
    vectors is a candidate by each, and asks by all of them together.
    """
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(f"`{id}`").cast("long").alias("id"), vector.cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & sound)
    total, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        filled = np.zeros((len(column), width))
        for row, values in zip(filled, column.to_pylist()):
            row[: len(values)] = values
        return filled

    seeds = rows.sample(min(1.0, sample_rows / max(1, total)), seed=5).select("id", "vector").toArrow()
    seed_ids, seed_vectors = distinct_rows(seeds.column("id").to_numpy(), matrix(seeds.column("vector")))
    cells = Cells(seed_vectors, min(most_cells, -(-total // rows_per_shard) or 1))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(0))
            cell = cells.of(vectors)
            away = np.sqrt(((vectors - cells.centers[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(away)], ["cell", "away"])

    sizes = rows.select("vector").mapInArrow(placed, "cell long, away double").groupBy("cell").agg(F.count("*"), F.max("away"))
    cells.measure([tuple(row) for row in sizes.collect()], rows_per_shard)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = cells.shard(cells.of(matrix(batch.column(1))), batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(shard), *batch.columns], ["shard", "id", "vector"])

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches):
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
                part = table.slice(start, end - start)
                ids, vectors = distinct_rows(part.column("id").to_numpy(), matrix(part.column("vector")))
                order, nodes = split_balls(vectors)
                packed = (ids[order], vectors[order], nodes)
                yield pa.RecordBatch.from_arrays([part.column(0)[:1].combine_chunks(), *[pa.array([x.tobytes()]) for x in packed]], ["shard", "ids", "vectors", "nodes"])

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The queries with their k-th best score among the sample."""
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                ids = part.column(0).to_numpy()
                best = Best(matrix(part.column(1)), ids, k, np.full(len(ids), -np.inf))
                best.add(np.arange(len(ids)), seed_vectors, seed_ids)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(best.least)], ["id", "vector", "least"])

    def asked(first: bool):
        """Blocks of queries for the most promising cell of each, or for all others that can matter."""

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, 1024):
                    part = batch.slice(start, 1024)
                    ids, queries, least = part.column(0).to_numpy(), matrix(part.column(1)), part.column(2).to_numpy()
                    bounds = cells.bounds(queries)
                    promising = bounds.argmax(axis=1)[:, None] == np.arange(bounds.shape[1])
                    wanted = promising if first else ~promising & (bounds >= least[:, None]) & (cells.shards > 0)
                    for cell in np.flatnonzero(wanted.any(axis=0)):
                        of = wanted[:, cell]
                        shards = [int(cells.first[cell]), int(cells.first[cell] + cells.shards[cell] - 1)]
                        packed = (ids[of], queries[of], least[of])
                        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in shards] + [pa.array([x.tobytes()]) for x in packed], ["low", "high", "query_ids", "queries", "least"])

        return blocks

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                vectors, queries = (np.frombuffer(row[c]).reshape(len(of), width) for c, of in (("vectors", ids), ("queries", query_ids)))
                least = np.frombuffer(row["least"])
                best = Best(queries, query_ids, k, least)
                best.search(np.frombuffer(row["nodes"]).reshape(-1, width + 5), vectors, ids)
                useful = np.isfinite(best.scores) & (best.scores >= least[:, None])
                found = [np.repeat(query_ids, useful.sum(axis=1)), best.found[useful], best.scores[useful].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    by_shard = rows.select("id", "vector").mapInArrow(dealt, "shard long, id long, vector array<double>").repartition("shard").sortWithinPartitions("shard")
    # Both visits read the same trees.
    trees = stored(by_shard.mapInArrow(grown, "shard long, ids binary, vectors binary, nodes binary"))

    def visit(queries: DataFrame, first: bool) -> DataFrame:
        blocks = queries.mapInArrow(asked(first), "low long, high long, query_ids binary, queries binary, least binary")
        sent = blocks.select(F.explode(F.sequence("low", "high")).alias("shard"), "query_ids", "queries", "least")
        columns = ["ids", "vectors", "nodes", "query_ids", "queries", "least"]
        return trees.join(sent, "shard").select(*columns).mapInArrow(searched, "query_id long, vec_id long, score long")

    def ranked(found: DataFrame) -> DataFrame:
        best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)

    queries = stored(rows.where("asks").select("id", "vector").distinct().mapInArrow(seeded, "id long, vector array<double>, least double"))
    near = stored(ranked(visit(queries, first=True)))
    reached = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("reached"))
    others = queries.join(reached, "id", "left").select("id", "vector", F.greatest("least", "reached").alias("least"))
    return ranked(near.drop("rank").union(visit(others, first=False))).select("query_id", "rank", "vec_id", "score")
