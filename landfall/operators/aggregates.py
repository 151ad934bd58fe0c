"""Counts and sums over event records.

Every aggregate here is a built-in grouped or global aggregate, planned with
partial aggregation before the shuffle.  Sums read amounts with
:func:`~landfall.functions.numbers.coerce_number` (junk adds 0, NaN
propagates) and give 0, not null, when nothing is summed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.numbers import coerce_number
from landfall.functions.text import normalize_event
from landfall.operators.dedupe import dedupe_keep_first


def amount_value(col: str = "amount") -> Column:
    return coerce_number(F.col(col), 0.0)


def exact_event(name: str, col: str = "event") -> Column:
    """Exact, case-sensitive match; null never matches."""
    return F.coalesce(F.col(col) == F.lit(name), F.lit(False))


def normalized_event(name: str, col: str = "event") -> Column:
    """Match after trimming and lower-casing the column; ``name`` is lower-cased only."""
    return F.coalesce(normalize_event(F.col(col)) == F.lit(name.lower()), F.lit(False))


def sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def filter_rows(records: DataFrame, condition: Column) -> DataFrame:
    """Rows where ``condition`` is true (false and null drop the row)."""
    return records.where(F.coalesce(condition, F.lit(False)))


def flag_purchase(records: DataFrame, name: str = "purchase", out: str = "is_purchase") -> DataFrame:
    return records.withColumn(out, normalized_event(name))


def count_rows(records: DataFrame) -> DataFrame:
    """Records, exact-match purchases and normalized purchases, in one pass."""
    return records.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(exact_event("purchase")).alias("exact_purchases"),
        F.count_if(normalized_event("purchase")).alias("normalized_purchases"),
    )


def sum_amount(records: DataFrame) -> DataFrame:
    """Amount totals over all records and over normalized purchases."""
    return records.agg(
        sum_or_zero(amount_value()).alias("total_amount"),
        sum_or_zero(F.when(normalized_event("purchase"), amount_value())).alias("purchase_amount"),
    )


def event_amount(deduped: DataFrame, name: str = "refund") -> DataFrame:
    """Total and count of rows whose event equals ``name`` exactly."""
    hit = exact_event(name)
    return deduped.agg(
        F.lit(name).alias("event"),
        sum_or_zero(F.when(hit, amount_value())).alias("amount_total"),
        F.count_if(hit).alias("records"),
    )


def group_sum(
    records: DataFrame,
    key: str = "user_id",
    value: str = "amount",
    condition: Column | None = None,
    out: str = "amount_total",
) -> DataFrame:
    """Sum of coerced ``value`` per ``key``; groups without rows are absent."""
    rows = records if condition is None else filter_rows(records, condition)
    return rows.groupBy(key).agg(F.sum(amount_value(value)).alias(out))


def group_count(records: DataFrame, key: str = "event", condition: Column | None = None, out: str = "records") -> DataFrame:
    """Row count per ``key`` (null is one group)."""
    rows = records if condition is None else filter_rows(records, condition)
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def group_multi_key(records: DataFrame, is_first: str = "is_first") -> DataFrame:
    """Per (user_id, event): deduplicated count, raw count and raw amount sum.

    ``records`` must carry the Boolean ``is_first`` of
    :func:`~landfall.operators.dedupe.mark_first_copies`.
    """
    return records.groupBy("user_id", "event").agg(
        F.count_if(F.col(is_first)).alias("deduped_records"),
        F.count(F.lit(1)).alias("raw_records"),
        F.sum(amount_value()).alias("raw_amount"),
    )


def user_event_stats(records: DataFrame, name: str = "purchase") -> DataFrame:
    """Per-user count and total: normalized filter, then keep-first, then group.

    The filter comes before dedupe, so a view followed by a purchase with the
    same id keeps the purchase.  Null users are dropped; the count skips null
    ids.  Sorted by user.
    """
    kept = dedupe_keep_first(records.where(normalized_event(name)))
    return (
        kept.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("event_id").alias("purchase_count"), sum_or_zero(amount_value()).alias("purchase_total"))
        .orderBy("user_id")
    )


def count_by(records: DataFrame, keys: Sequence[str], out: str = "records") -> DataFrame:
    return records.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def bucket_rows(enriched: DataFrame, keys: Sequence[str] = ("event_date", "event_hour")) -> DataFrame:
    """Per bucket: record count and event ids in feed order.

    The id list of a bucket is as long as the bucket; sinks that only need
    the layout use ``partitionBy`` instead and never build lists.
    """
    order = ["seq"] if "seq" in enriched.columns else ["file_name", "line_no"]
    item = F.struct(*[F.col(c) for c in order], F.col("event_id").alias("_id"))
    return enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.transform(F.sort_array(F.collect_list(item)), lambda s: s["_id"]).alias("event_ids"),
    )
