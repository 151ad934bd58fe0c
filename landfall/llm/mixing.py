"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in random order.  A document's virtual
finish time is the number of words its source has served by its end, divided by
the source's target, so all sources reach their targets at time 1.  All
documents are then sorted by that time and the order is cut where the total
budget is spent.  A source whose target exceeds its size is served again from
the start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import random_order
from landfall.llm.quality import SPACE, SPACES
from landfall.operators.ordering import exclusive_prefix_sums
from landfall.session import cut_lineage


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    stripped = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(stripped == "", F.lit(0)).otherwise(F.size(F.split(stripped, SPACES))).cast("long")


def source_targets(sources: DataFrame, cycle: Sequence[int], share: float, repeats: int) -> DataFrame:
    """``sources`` (``queue``, ``source_size``) with ``first`` and ``target``.

    In the order of ``queue`` the weights of ``cycle`` repeat.  ``share`` times
    all words are dealt by weight, at most ``repeats`` times its own words to a
    source.  What that leaves over is dealt again, so every other source gets
    its weight times one common rate.  ``first`` is the number of words of the
    sources before.
    """
    numbered = exclusive_prefix_sums(sources.withColumn("one", F.lit(1)), ["queue"], {"number": "one", "first": "source_size"})
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.col("number") % len(cycle) + 1).cast("int"))
    weighed = numbered.drop("one").withColumn("weight", weight).withColumn("most", repeats * F.col("source_size"))
    # Sources reach their limits in the order of limit to weight.  The rate after the last one that does is the highest.
    filled = exclusive_prefix_sums(weighed.withColumn("fill", F.col("most") / F.col("weight")), ["fill", "queue"], {"spent": "most", "gone": "weight"})
    words, weights = (weighed.agg(F.sum(c)).scalar() for c in ("source_size", "weight"))
    rate = filled.agg(F.max((share * words - F.col("spent")) / (weights - F.col("gone")))).scalar()
    return weighed.select("queue", "source_size", "first", F.least(F.col("most").cast("double"), F.col("weight") * rate).alias("target"))


def queue_documents(
    docs: DataFrame, ids: Sequence[str], source: str = "source", text: str = "text",
    cycle: Sequence[int] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 0,
) -> DataFrame:
    """One row per row of ``docs``: its ``ids`` and its place in its source's queue.

    Adds ``row``, ``size`` (words), ``source_size``, ``target`` and ``ahead``,
    the words before it in the queue; ``ids`` need other names.  Sources are in
    code point order and null is the last one.  Repeated rows queue one by one.
    The result is a stored table, so the order holds for all that read it.
    """
    name = F.col(f"`{source}`")
    sized = cut_lineage(docs.select(
        *ids,
        F.monotonically_increasing_id().alias("row"),
        F.struct(name.isNull().alias("unnamed"), F.coalesce(name, F.lit("")).alias("name")).alias("queue"),
        word_count(F.col(f"`{text}`")).alias("size"),
    ))
    targets = source_targets(sized.groupBy("queue").agg(F.sum("size").alias("source_size")), cycle, share, repeats)
    shuffled = sized.withColumn("order", random_order(seed, *[F.col(i) for i in ids], F.col("size")))
    placed = exclusive_prefix_sums(shuffled, ["queue", "order", "row"], {"before": "size"})
    return cut_lineage(placed.join(targets, "queue").select(
        *ids, "row", "size", "source_size", "target", (F.col("before") - F.col("first")).alias("ahead")
    ))


def serve(queued: DataFrame, repeats: int = 2) -> DataFrame:
    """The mix: one row per served copy, with ``words`` and its ``position``.

    ``queued`` is a table of :func:`queue_documents`.  Sorted by ``position``,
    the words before a copy, the rows are the mix in training order.  The
    document that a source is serving when the budget is spent is taken up to
    there, so every source gets its target to the word.
    """
    copies = queued.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    start = F.col("pass") * F.col("source_size") + F.col("ahead")
    words = F.least(F.col("size"), F.floor("target") - start)
    timed = copies.withColumn("words", words).where("words > 0").withColumn("finish", (start + F.col("words")) / F.col("target"))
    return exclusive_prefix_sums(timed, ["finish", "row", "pass"], {"position": "words"})
