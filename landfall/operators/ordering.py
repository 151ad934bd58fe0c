"""Feed order: ranks, previews and prefix sums without a single-task window.

Feed order is ``file_name`` then ``line_no``.  A record's ``seq`` is its
1-based rank in that order.  Ranking a large table with one unpartitioned
window would send every row to one task, so :func:`with_feed_seq` ranks in
two levels:

1. Lines are grouped into blocks of at most ``block_lines`` consecutive
   line numbers of one file, so even one huge file splits into bounded groups.
   Each record's rank inside its block comes from a window partitioned by
   (file, block).
2. Block sizes (one row per block, about one per file) get an exclusive
   prefix sum in feed order by :func:`exclusive_prefix_sum`, which range
   partitions the blocks, checkpoints that assignment so it stays fixed, sums
   inside each range and adds the totals of earlier ranges (one row per
   range, broadcast).

seq is then the block's start plus the rank inside the block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from landfall.session import cut_lineage

# Maximum number of consecutive line numbers ranked together in one group.
BLOCK_LINES = 1 << 16


def default_ranges(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.sparkContext.defaultParallelism))


def exclusive_prefix_sums(df: DataFrame, order: Sequence[str], sums: Mapping[str, str], ranges: int | None = None) -> DataFrame:
    """Add, per ``{out: value}`` of ``sums``, the sum of ``value`` over all rows before this one in ``order``.

    ``order`` must identify rows uniquely.  Work is spread over ``ranges``
    sorted ranges; only the per-range totals (``ranges`` rows) meet in one
    task.
    """
    n = ranges or default_ranges(df)
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range").agg(*[F.sum(value).alias(f"_total_{out}") for out, value in sums.items()])

    def so_far(value: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0)).cast("long")

    starts = totals.select("_range", *[so_far(f"_total_{out}", earlier).alias(f"_start_{out}") for out in sums])
    local = ranged.withColumns({f"_local_{out}": so_far(value, before) for out, value in sums.items()})
    return local.join(F.broadcast(starts), "_range").select(
        *df.columns, *[(F.col(f"_start_{out}") + F.col(f"_local_{out}")).alias(out) for out in sums]
    )


def exclusive_prefix_sum(df: DataFrame, order: Sequence[str], value: str, out: str, ranges: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before this one in ``order``."""
    return exclusive_prefix_sums(df, order, {out: value}, ranges)


def with_feed_seq(
    records: DataFrame,
    out: str = "seq",
    file_col: str = "file_name",
    line_col: str = "line_no",
    block_lines: int = BLOCK_LINES,
    places: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based rank of each row in (``file_col``, ``line_col``) order.

    The rows are read once to count them and once to rank them.  ``places``, with
    the same two columns of the same rows, is counted instead where that costs less.
    """
    block = F.floor((F.col(line_col) - 1) / F.lit(block_lines)).cast("long")
    keyed = records.withColumn("_block", block)
    counted = keyed if places is None else places.withColumn("_block", block)
    sizes = counted.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    starts = exclusive_prefix_sum(sizes, [file_col, "_block"], "_n", "_block_start")
    inside = Window.partitionBy(file_col, "_block").orderBy(line_col)
    ranked = keyed.withColumn("_rank", F.row_number().over(inside))
    joined = ranked.join(starts.select(file_col, "_block", "_block_start"), [file_col, "_block"])
    return joined.select(
        (F.col("_block_start") + F.col("_rank")).cast("long").alias(out), *records.columns
    )


def head_rows(records: DataFrame, n: int = 3, order: Sequence[str] = ("file_name", "line_no"), out: str = "seq") -> DataFrame:
    """The first ``n`` records in feed order, with their ``seq`` (1 to n).

    The first n records of the feed have ranks 1 to n, so no global rank is
    needed: a top-n (``TakeOrderedAndProject``) picks them and a window over
    those n rows numbers them.
    """
    top = records.orderBy(*order).limit(n)
    return top.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("long"))


def tail_rows(records: DataFrame, n: int = 5, order: Sequence[str] = ("file_name", "line_no"), out: str = "seq") -> DataFrame:
    """The last ``n`` records in feed order, ascending, with their ``seq``.

    ``seq`` of the k-th last record is the record count minus k plus 1; the
    count is one global aggregate.
    """
    desc = [F.col(c).desc() for c in order]
    bottom = records.orderBy(*desc).limit(n)
    total = records.agg(F.count(F.lit(1))).scalar()
    numbered = bottom.withColumn("_k", F.row_number().over(Window.orderBy(*desc)))
    return numbered.withColumn(out, (total - F.col("_k") + 1).cast("long")).drop("_k").orderBy(*order)
