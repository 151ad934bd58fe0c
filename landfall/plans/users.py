"""Reports that follow users over time: visits, cohorts and lifetime purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions import timestamps as TS
from landfall.functions.numbers import coerce_number
from landfall.functions.text import normalize_event
from landfall.operators.dedupe import dedupe_keep_first
from landfall.operators.enrich import parse_timestamps
from landfall.plans.jobs import csv_records_for_validation, first_copies_judged, valid_enriched


def timed_events(records: DataFrame, zone: str = TS.DEFAULT_ZONE) -> DataFrame:
    """Valid first copies with their instant, name and amount, ready for reports."""
    return parse_timestamps(valid_enriched(records, zone), "offset", "at").select(
        "event_id", "user_id", normalize_event(F.col("event")).alias("event"), coerce_number(F.col("amount"), 0.0).alias("amount"), "at"
    )


def sessions(events: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Visits of each user: runs of events with no more than the gap between two.

    ``events`` has ``user_id``, ``event``, ``amount`` and the instant ``at``.  A
    user's events are first joined to runs within each hour, and the runs then
    across hours, so a very active user is not one task's work.
    """
    gap = int(gap_minutes * 60_000_000)

    def joined(rows: DataFrame, keys: list[str]) -> DataFrame:
        """One row per run of ``rows``, which have a first and last instant and sums."""
        in_order = Window.partitionBy(*keys).orderBy("first", "last")
        pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
        marked = rows.withColumn("starts", F.when(pause <= gap, 0).otherwise(1))
        numbered = marked.withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        return numbered.groupBy(*keys, "run").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), *[F.sum(c).alias(c) for c in ("events", "views", "purchases", "purchase_total")]
        )

    bought = F.col("event") == "purchase"
    single = events.select(
        "user_id", F.floor(F.unix_micros("at") / 3_600_000_000).alias("hour"), F.col("at").alias("first"), F.col("at").alias("last"), F.lit(1).alias("events"),
        (F.col("event") == "view").cast("int").alias("views"), bought.cast("int").alias("purchases"), F.when(bought, F.col("amount")).otherwise(0.0).alias("purchase_total"),
    )
    return joined(joined(single, ["user_id", "hour"]).drop("hour", "run"), ["user_id"]).select(
        "user_id", F.col("first").alias("session_start"), F.col("last").alias("session_end"), "events", "views", "purchases", "purchase_total"
    )


def retention(events: DataFrame) -> DataFrame:
    """Per first day of users and days since: how many of them are active.

    ``events`` has ``user_id`` and ``event_date``.  Every event counts, and
    several on one date count once.
    """
    active = events.select("user_id", "event_date").distinct()
    joined = active.groupBy("user_id").agg(F.min("event_date").alias("cohort_date"))
    days = active.join(joined, "user_id").groupBy("cohort_date", F.date_diff(F.to_date("event_date"), F.to_date("cohort_date")).alias("day"))
    sizes = joined.groupBy("cohort_date").agg(F.count("*").alias("cohort_users"))
    return days.agg(F.count("*").alias("active_users")).join(sizes, "cohort_date").select("cohort_date", "day", "active_users", "cohort_users")


def lifetime_purchases(stored: DataFrame, records: DataFrame, csv_records: DataFrame) -> DataFrame:
    """Per user: number, total, first and last time of purchases in all sources.

    An event counts once, from the first source that has its id: the ``stored``
    table (its earliest load), the feed, then the CSV exports.  Only then are
    purchases picked, so a stored view hides a later purchase of that id.
    """
    shaped = csv_records_for_validation(csv_records)
    judged = first_copies_judged(shaped, "_dedupe_key", ["file_name", "record_no"], keep_derived=True).where("ok")
    exported = parse_timestamps(judged, "offset", "at").withColumn("amount", coerce_number(F.col("amount"), 0.0))
    columns = ["event_id", "user_id", "event", "amount", "at"]
    sources = [stored.withColumn("at", F.col("ts")).select(*columns, "loaded_at"), *[s.select(*columns, F.lit(None).cast("timestamp").alias("loaded_at")) for s in (timed_events(records), exported)]]
    first, *others = [source.withColumn("source", F.lit(rank)) for rank, source in enumerate(sources)]
    for other in others:
        first = first.union(other)
    known = dedupe_keep_first(first, "event_id", ["source", "loaded_at"])
    return known.where(normalize_event(F.col("event")) == "purchase").groupBy("user_id").agg(
        F.count("*").alias("purchase_count"), F.sum("amount").alias("purchase_total"), F.min("at").alias("first_purchase"), F.max("at").alias("last_purchase")
    )
