"""Keep-first deduplication and duplicate inspection.

"First" means first in feed order, never first in time.  Keys compare as
exact text, and all null keys form one key.

Dedupe is ``row_number() == 1`` over a window partitioned by the key.  Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so every map
task forwards at most one row per key: a hot key (even a null key holding a
third of the feed) shrinks to one row per task before it moves.  Duplicate
lookups join the rows back to a pre-aggregated key table (a left-semi join
that AQE can split when one key is skewed) instead of counting over a window,
which would gather a hot key's rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEED_ORDER = ("file_name", "line_no")


def feed_order(df: DataFrame) -> list[str]:
    """``seq`` when the frame has it, else file name and line number."""
    return ["seq"] if "seq" in df.columns else list(FEED_ORDER)


def dedupe_keep_first(records: DataFrame, key: str = "event_id", order: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``key``: the first in ``order``, fields unchanged."""
    by = list(order) if order else feed_order(records)
    first = Window.partitionBy(key).orderBy(*by)
    return records.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1).drop("_rn")


def count_first_copies(records: DataFrame, key: str = "event_id", order: Sequence[str] | None = None, out: str = "copies") -> DataFrame:
    """The rows of :func:`dedupe_keep_first`, with the number of rows per key.

    The counts add up to the size of the input, so a job that reports it need
    not read its input again.
    """
    position = F.struct(*(order or feed_order(records)))
    grouped = records.groupBy(F.col(key).alias("_key")).agg(
        F.min_by(F.struct(*[F.col(c) for c in records.columns]), position).alias("_first"), F.count(F.lit(1)).alias(out)
    )
    return grouped.select("_first.*", out)


def mark_first_copies(records: DataFrame, key: str = "event_id", out: str = "is_first") -> DataFrame:
    """Add Boolean ``out``: the row is the one :func:`dedupe_keep_first` keeps.

    Implemented as a left join of all rows to the kept rows' positions, so the
    key's rows are never gathered in one window.
    """
    order = feed_order(records)
    kept = dedupe_keep_first(records.select(key, *order), key, order).select(*order).withColumn(out, F.lit(True))
    return records.join(kept, list(order), "left").withColumn(out, F.coalesce(F.col(out), F.lit(False)))


def duplicate_keys(records: DataFrame, key: str = "event_id", out: str = "copies") -> DataFrame:
    """Keys held by two or more rows, with their row count (null is one key)."""
    return records.groupBy(key).agg(F.count(F.lit(1)).alias(out)).where(F.col(out) >= 2)


def duplicate_rows(records: DataFrame, key: str = "event_id") -> DataFrame:
    """Every row whose key repeats, all copies included."""
    keys = duplicate_keys(records, key).select(F.col(key).alias("_dup_key"))
    return records.join(keys, records[key].eqNullSafe(keys["_dup_key"]), "left_semi")


def distinct_values(records: DataFrame, col: str = "event_id") -> DataFrame:
    """Distinct values of ``col`` (null once when it occurs)."""
    return records.select(col).distinct()


def replay_conflicts(records: DataFrame, key: str = "event_id", content: Sequence[str] = ("user_id", "event", "amount", "ts")) -> DataFrame:
    """Per non-null key held twice or more: copies, distinct contents, kept copy.

    ``variants`` counts distinct content tuples with nulls equal to each
    other; ``conflicting`` is true when there is more than one.  The kept copy
    is the first in feed order.  One grouped aggregate: ``count(DISTINCT
    struct)`` and ``min_by`` both combine partially before the shuffle.
    """
    order = feed_order(records)
    position = F.struct(*[F.col(c) for c in order])
    # Content tuples compare with nulls equal: distinct over a struct of the
    # fields does exactly that.
    grouped = records.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*[F.col(c) for c in content])).alias("variants"),
        F.min_by(F.struct(F.col("file_name"), F.col("line_no")), position).alias("_kept"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        key,
        "copies",
        "variants",
        (F.col("variants") > 1).alias("conflicting"),
        F.col("_kept.file_name").alias("kept_file"),
        F.col("_kept.line_no").alias("kept_line"),
    )
