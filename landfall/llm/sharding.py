"""Uniform shuffle of a table into shards of exact size.

Rows fall into blocks by a hash of their key.  For every block the number of
rows it sends to each shard is drawn exactly as a uniform shuffle would deal
them: a matrix with the block sizes as row sums and the shard sizes as column
sums, drawn from the hypergeometric distribution.  Each block then permutes
its own rows and cuts them at those counts, and each shard permutes what it
receives.  No task ever holds more than one block or one run of a shard.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.frames import random_order, small_table, spare_names


def draw_hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken without return, are among the good.

    Inverts the distribution outward from its mode, so the work follows the
    standard deviation and not the population.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    up = down = mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    p_up = p_down = math.exp(log_choose(good, mode) + log_choose(bad, drawn - mode) - log_choose(good + bad, drawn))
    left = rng.random() - p_up
    while left > 0 and (p_up or p_down):
        if up < high:
            p_up *= (good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1))
            up += 1
            left -= p_up
            if left <= 0:
                return up
        else:
            p_up = 0.0
        if down > low:
            p_down *= down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1))
            down -= 1
            left -= p_down
            if left <= 0:
                return down
        else:
            p_down = 0.0
    return mode


def communication_matrix(block_sizes: Sequence[int], shard_sizes: Sequence[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard under a uniform shuffle."""
    rng, free, matrix = random.Random(seed), list(shard_sizes), []
    for size in block_sizes:
        row, room = [], sum(free)
        for shard, places in enumerate(free):
            room -= places
            taken = draw_hypergeometric(rng, places, room, size)
            free[shard] -= taken
            size -= taken
            row.append(taken)
        matrix.append(row)
    return matrix


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    keys: Sequence[str] | None = None,
    seed: int = 0,
    rows_per_block: int = 1000,
    max_blocks: int = 50_000,
) -> DataFrame:
    """``df`` with ``shard`` and ``slot``: a uniform random order of all rows.

    Shard sizes differ by at most one row; slots count from 0 without gaps in
    every shard.  ``keys`` spread the rows over blocks and default to all
    columns; rows that agree in them stay whole and only share a block.  Nulls
    are ordinary values.  An empty table stays empty.  Input columns named
    ``shard`` or ``slot`` are replaced.  The driver holds one number per block
    and shard, at most ``max_blocks * shards``.
    """
    df = df.drop("shard", "slot")
    keys = list(keys or df.columns)
    block, place, cut, order, run, first = spare_names(df, "block", "place", "cut", "order", "run", "first")
    total = df.count()
    blocks = min(max_blocks, max(1, -(-total // rows_per_block)))
    key_columns = [F.col(f"`{k}`") for k in keys]
    in_blocks = df.withColumn(block, F.pmod(random_order(seed, *key_columns), F.lit(blocks)))

    sizes = {r[0]: r[1] for r in in_blocks.groupBy(block).count().collect()}
    shard_sizes = [total // shards + (s < total % shards) for s in range(shards)]
    numbers = sorted(sizes)
    matrix = communication_matrix([sizes[b] for b in numbers], shard_sizes, seed)
    cuts = [[b, [sum(row[: s + 1]) for s in range(shards)]] for b, row in zip(numbers, matrix)]
    cuts = small_table(df.sparkSession, cuts, f"{block} bigint, {cut} array<bigint>")
    runs = -(-max(shard_sizes) // max(rows_per_block, -(-total // max_blocks))) or 1

    def dealt(rows: DataFrame) -> DataFrame:
        """Permute every block, cut it at its counts, name the run of the shard."""
        # Rows with equal keys are told apart by their content, so a repeated task deals alike.
        ties = [F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns if c != block])]
        local = Window.partitionBy(block).orderBy(random_order(seed + 1, *key_columns), *ties)
        return (
            rows.withColumn(place, F.row_number().over(local))
            .join(F.broadcast(cuts), block)
            .withColumn("shard", F.size(F.filter(cut, lambda end: end < F.col(place))))
            .withColumn(order, random_order(seed + 2, *key_columns))
            .withColumn(run, F.pmod(F.shiftrightunsigned(order, 20), F.lit(runs)))
            .drop(cut, block, place)
        )

    run_sizes = dealt(in_blocks.select(block, *key_columns)).groupBy("shard", run).count()
    before = Window.partitionBy("shard").orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    starts = run_sizes.select("shard", run, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first))
    received = dealt(in_blocks)
    again = Window.partitionBy("shard", run).orderBy(order, F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]))
    return (
        received.withColumn(place, F.row_number().over(again))
        .join(F.broadcast(starts), ["shard", run])
        .withColumn("slot", F.col(first) + F.col(place) - 1)
        .select(*[F.col(f"`{c}`") for c in df.columns], "shard", "slot")
    )
