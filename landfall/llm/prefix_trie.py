"""Trie of conversations that begin with the same turns.

A conversation is the string of its turns' digests.  Sorted by these strings,
conversations that share their first turns are neighbours, and the number of
turns that two neighbours share is an edge.  Within a range of the sorted
conversations, union-find takes the edges from the deepest up: every merge of
two components is a node where they branch.  Nodes that start the first or last
conversation of a range may go on in the next one.  Of each range only these
are sent on, and one pass over them joins the ranges' trees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import stored

DIGEST = 16
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
#: An open node's own values leave out what other open nodes below it will add.
OPEN = "prefix binary, step long, size long, ends string"


def turn_paths(turns: DataFrame, id: str, order: str, role: str, text: str, others: DataFrame | None) -> DataFrame:
    """``id``, ``path`` (16 bytes a turn) and ``sizes`` (code points a turn)."""
    says, said = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text))
    digest = F.md5(F.concat(F.length(says).cast("string"), F.lit(":"), says, said))
    turn = F.struct(F.col(f"`{order}`").alias("at"), digest.alias("digest"), F.length(said).alias("size"))
    rows = turns.select(F.col(f"`{id}`").cast("long").alias("id"), turn.alias("turn"))
    if others is not None:
        rows = rows.union(others.select(F.col(f"`{id}`").cast("long"), F.lit(None)))
    listed = rows.where("id is not null").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    most = min(len(a), len(b))
    at = next((i for i in range(0, most, DIGEST) if a[i : i + DIGEST] != b[i : i + DIGEST]), most)
    return at // DIGEST


class Forest:
    """The trie of sorted conversations, without the nodes that do not branch.

    The first nodes are those where conversations end, one per distinct path.
    ``saved`` adds up what is saved below a node.
    """

    def __init__(self, ids: np.ndarray, paths: list[bytes], sizes: np.ndarray, turns: np.ndarray):
        new = [0, *(i for i in range(1, len(paths)) if paths[i] != paths[i - 1])]
        self.groups = np.split(ids, new[1:])
        self.paths = [paths[i] for i in new]
        self.sums, first = np.append(0, sizes.cumsum()), np.append(0, turns.cumsum())
        self.depth = [len(p) // DIGEST for p in self.paths]
        self.n, self.low, self.start = [len(g) for g in self.groups], [int(g[0]) for g in self.groups], first[new].tolist()
        self.kids, self.leaves, self.saved, self.up = ([v] * len(new) for v in (0, 0, 0, -1))
        self.of = list(range(len(new)))
        self.connect([shared_turns(a, b) for a, b in zip(self.paths, self.paths[1:])])

    def connect(self, shared: list[int]) -> None:
        """Merge neighbours, those that share the most turns first."""
        component, top = list(range(len(self.paths))), list(range(len(self.paths)))

        def find(x: int) -> int:
            while component[x] != x:
                component[x] = x = component[component[x]]
            return x

        for edge in np.argsort(-np.array(shared, np.int64), kind="stable").tolist():
            left, right = find(edge), find(edge + 1)
            # The left one may end or branch at this depth already; the right one sorts behind it and cannot.
            top[left] = self.branch(top[left], shared[edge])
            self.hang(top[right], top[left])
            component[right] = left
        self.root = self.branch(top[0], 0)

    def branch(self, node: int, depth: int) -> int:
        """``node`` if it lies at ``depth``, else a new node there that holds it."""
        if self.depth[node] == depth:
            return node
        for column, value in ((self.depth, depth), (self.n, 0), (self.low, self.low[node]), (self.start, self.start[node]), (self.of, self.of[node]),
                              (self.kids, 0), (self.leaves, 0), (self.saved, 0), (self.up, -1)):
            column.append(value)
        self.hang(node, len(self.depth) - 1)
        return len(self.depth) - 1

    def saving(self, node: int, depth: int) -> int:
        """What ``node`` and all below it save, with the turns from ``depth`` on."""
        start = self.start[node]
        return self.saved[node] + (self.n[node] - 1) * int(self.sums[start + self.depth[node]] - self.sums[start + depth])

    def hang(self, node: int, above: int) -> None:
        self.up[node] = above
        self.n[above] += self.n[node]
        self.low[above] = min(self.low[above], self.low[node])
        self.kids[above] += 1
        self.leaves[above] += self.leaves[node] or 1
        self.saved[above] += self.saving(node, self.depth[above])

    def line(self, node: int) -> list[int]:
        """The nodes from the root down to ``node``."""
        found = [node]
        while self.up[found[-1]] >= 0:
            found.append(self.up[found[-1]])
        return found[::-1]

    def open_nodes(self) -> tuple[list[tuple], dict[int, bytes]]:
        """Rows of the nodes that may go on in another range, and their prefixes."""
        lines = [self.line(0), self.line(len(self.paths) - 1)]
        rows, prefixes = [], {}
        for line in lines:
            prefix, path = b"", self.paths[self.of[line[-1]]]
            for node, below in zip(line, [*line[1:], None]):
                above = self.depth[self.up[node]] if node != self.root else -1
                for depth in range(above + 1, self.depth[node] + 1):
                    prefix = hashlib.md5(prefix + path[DIGEST * (depth - 1) : DIGEST * depth]).digest() if depth else b""
                    if node in prefixes:
                        continue
                    kids = leaves = saved = 0
                    ends = ""
                    if depth == self.depth[node]:
                        under = {line[i + 1] for line in lines for i, other in enumerate(line[:-1]) if other == node}
                        kids = self.kids[node] - len(under)
                        leaves = self.leaves[node] - sum(self.leaves[u] or 1 for u in under)
                        saved = self.saved[node] - sum(self.saving(u, depth) for u in under)
                        ends = self.ends(node)
                    size = int(self.sums[self.start[node] + depth] - self.sums[self.start[node] + max(depth - 1, 0)])
                    rows.append((self.low[node], depth, None, self.n[node], kids, leaves, saved, None, prefix, len(rows), size, ends))
                prefixes.setdefault(node, prefix)
        return rows, prefixes

    def ends(self, node: int) -> str:
        """Ids of the conversations that end at a node, ascending."""
        return ",".join(map(str, self.groups[node].tolist())) if node < len(self.groups) else ""

    def closed_nodes(self, prefixes: dict[int, bytes]) -> list[pa.Array]:
        """Columns of all other nodes, those that do not branch included.

        Where the node above is open, its prefix stands in for its ``conv_id``.
        """
        whole = np.array([node for node in range(len(self.depth)) if node not in prefixes], np.int64)
        depth, n, low, start, kids, leaves, saved, up = (np.array(c, np.int64) for c in (
            self.depth, self.n, self.low, self.start, self.kids, self.leaves, self.saved, self.up))
        length = depth[whole] - depth[up[whole]]
        node = np.repeat(whole, length)
        lower = np.arange(len(node)) - np.repeat(length.cumsum() - length, length)
        at = depth[node] - lower
        last, above = lower == 0, at - 1 == depth[up[node]]
        saving = saved[node] + (n[node] - 1) * (self.sums[start[node] + depth[node]] - self.sums[start[node] + at - 1])
        digests = [hashlib.sha256(self.ends(i).encode()).hexdigest() if end else NOTHING for i, end in zip(node.tolist(), last.tolist())]
        prefix = [prefixes.get(i) if first else None for i, first in zip(up[node].tolist(), above.tolist())]
        return [
            pa.array(low[node]), pa.array(at), pa.array(np.where(above, low[up[node]], low[node])), pa.array(n[node]),
            pa.array(np.where(last, kids[node], 1)), pa.array(np.maximum(leaves[node], 1)), pa.array(saving), pa.array(digests, pa.string()),
            pa.array(prefix, pa.binary()),
        ]


NOTHING = hashlib.sha256().hexdigest()


def range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range of sorted conversations; open nodes have a ``step``."""
    table = pa.Table.from_batches(batches) if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    sizes = table.column("sizes").combine_chunks()
    forest = Forest(
        table.column("id").to_numpy(), table.column("path").to_pylist(), sizes.flatten().to_numpy().astype(np.int64), sizes.value_lengths().to_numpy()
    )
    rows, prefixes = forest.open_nodes()
    names = [part.split()[0] for part in f"{NODE}, {OPEN}, block int".split(", ")]
    kinds = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.string()]
    block = table.column("block")[0].as_py()
    found = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
    yield pa.RecordBatch.from_arrays([*found, pa.array([block] * len(rows), pa.int32())], names)
    closed = forest.closed_nodes(prefixes)
    none = [pa.nulls(len(closed[0]), k) for k in (*kinds[9:], pa.int32())]
    yield from pa.Table.from_arrays([*closed, *none], names).to_batches(max_chunksize=10_000)


@dataclass
class OpenNode:
    """A node whose conversations have not all been seen."""

    prefix: bytes
    depth: int
    low: int
    size: int
    n: int = 0
    kids: int = 0
    leaves: int = 0
    saved: int = 0
    ends: "hashlib._Hash | None" = None
    below: list = field(default_factory=list)

    def add(self, row: dict) -> None:
        self.low = min(self.low, row["conv_id"])
        self.n += row["n_convs"]
        self.kids += row["n_children"]
        self.leaves += row["n_leaves"]
        self.saved += row["saved_tokens"]
        if row["ends"]:
            comma, self.ends = (",", self.ends) if self.ends else ("", hashlib.sha256())
            self.ends.update((comma + row["ends"]).encode())


def joined_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The open nodes of all ranges, in order, with equal ones made one."""
    line: list[OpenNode] = []
    names = [part.split()[0] for part in f"{NODE}, prefix binary".split(", ")]
    kinds = [pa.int64()] * 7 + [pa.string(), pa.binary()]

    def close(depth: int) -> list[tuple]:
        """Finish the nodes from ``depth`` on; a node waits for the one above to know its parent."""
        done = []
        while len(line) > depth:
            node = line.pop()
            leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.size
            digest = node.ends.hexdigest() if node.ends else NOTHING
            done += [(low, at, node.low, *rest) for low, at, _, *rest in node.below]
            row = (node.low, node.depth, None, node.n, node.kids, leaves, saved, digest, node.prefix)
            if not line:
                done.append(row)
                continue
            above = line[-1]
            above.kids, above.leaves, above.saved = above.kids + 1, above.leaves + leaves, above.saved + saved
            above.below.append(row)
        return done

    def batch(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for part in batches:
        for row in part.to_pylist():
            depth = row["depth"]
            if depth >= len(line) or line[depth].prefix != row["prefix"]:
                yield from batch(close(depth))
                line.append(OpenNode(row["prefix"], depth, row["conv_id"], row["size"]))
            line[depth].add(row)
    yield from batch(close(0))


def prefix_trie(
    turns: DataFrame, id: str, order: str, role: str = "role", text: str = "text", others: DataFrame | None = None, rows_per_range: int = 100_000
) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one on.

    A node's members are the conversations that begin with its turns.  It has
    ``conv_id`` (the smallest member), ``depth`` (its number of turns),
    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` and
    ``saved_tokens``: the code points of repeated turns, in all nodes below it
    and itself, that need not be processed again.  ``ends_sha256`` is the
    digest of the ids that end there, ascending and joined by commas.

    Turns are equal if role and text are, with null as empty.  They are taken
    by ``order``, null first, and ties by content.  Rows without an ``id`` are
    left out; ``others`` names conversations that may have no turns.  Without
    any conversation there are no nodes.  A task holds the digests of about
    ``rows_per_range`` conversations, and of whole conversations.
    """
    paths = stored(turn_paths(turns, id, order, role, text, others))
    ranges = max(paths.sparkSession.sparkContext.defaultParallelism, -(-paths.count() // rows_per_range))
    dealt = paths.repartitionByRange(ranges, "path", "id").sortWithinPartitions("path", "id").withColumn("block", F.spark_partition_id())
    nodes = stored(dealt.mapInArrow(range_nodes, f"{NODE}, {OPEN}, block int"))
    in_order = nodes.where("step is not null").coalesce(1).sortWithinPartitions("block", "step")
    joined = stored(in_order.mapInArrow(joined_nodes, f"{NODE}, prefix binary"))
    columns = [part.split()[0] for part in NODE.split(", ")]
    closed = nodes.where("step is null")
    under = closed.where("prefix is not null").drop("parent_conv_id").join(joined.select("prefix", F.col("conv_id").alias("parent_conv_id")), "prefix")
    return closed.where("prefix is null").select(columns).union(under.select(columns)).union(joined.select(columns))
