"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import cut_lineage


def toward_minimum(links: DataFrame, all_neighbours: bool) -> DataFrame:
    """Link neighbours of each node to the smallest one instead.

    With ``all_neighbours`` the larger neighbours move, otherwise the smaller
    ones and the node itself.  ``links`` go from ``node`` to a smaller ``to``.
    """
    if all_neighbours:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        moved = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
    else:
        least = links.groupBy("node").agg(F.min("to").alias("least"))
        moved = links.join(least, "node").select(F.inline(F.array(
            F.struct(F.col("to").alias("node"), F.col("least").alias("to")), F.struct("node", F.col("least").alias("to"))
        )))
    return moved.where("node > to").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and the smallest ``component`` node it can reach, for linked nodes.

    Every round moves links toward smaller nodes until each node points at its
    component's smallest.  The number of rounds grows with the logarithm of the
    longest path.  Smallest nodes themselves are not returned.
    """
    a, b = F.col(f"`{left}`"), F.col(f"`{right}`")
    links = cut_lineage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node > to").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("to").alias("component"))
        before = state
        links = cut_lineage(toward_minimum(toward_minimum(links, True), False))
