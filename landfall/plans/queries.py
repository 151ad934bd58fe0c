"""Named queries over a folder of landing tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it needs
from ``<tables_dir>/<name>.parquet`` and returns a DataFrame with a fixed set
of columns.  Jobs with side outputs write under
:func:`landfall.session.output_path`, a fresh folder per session on the
checkpoint storage unless ``landfall.output.root`` is set.

Tables used:
    event_lines       one row per physical line of the JSON Lines landing files
    csv_drops         one row per point-of-sale CSV export, body held whole
    processed_events  the clean event table left by earlier loads
    quarantine_lines  rejected records appended by earlier runs
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import numbers as N
from landfall.functions import rules as R
from landfall.functions import timestamps as TS
from landfall.functions.text import normalize_event
from landfall.operators import aggregates as A
from landfall.operators import dedupe as D
from landfall.operators import enrich as E
from landfall.operators import ordering as O
from landfall.operators import profile as P
from landfall.operators import validation as V
from landfall.operators.derived import local, offset, with_time_parts
from landfall.plans import jobs as J
from landfall.plans import stores, users
from landfall.session import output_path
from landfall.sources import sinks as K
from landfall.sources.jsonl import EVENT_FIELDS, filled_lines, scan_jsonl, scan_jsonl_inferred, spread_lines
from landfall.sources.tables import read_table

RECORD_COLUMNS = ("seq", "event_id", "user_id", "event", "amount", "ts")


# --------------------------------------------------------------------------
# Inputs


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "event_lines")


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the JSON Lines feed, ordered by file name and line number."""
    return scan_jsonl(landing_lines(spark, tables_dir))


def spread_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the feed for jobs that dedupe them whole."""
    return scan_jsonl(spread_lines(landing_lines(spark, tables_dir)))


def feed_with_seq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the feed with ``seq``, their 1-based rank in feed order."""
    return O.with_feed_seq(feed(spark, tables_dir), places=filled_lines(landing_lines(spark, tables_dir)))


def valid_first_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid first copies, with ``seq``."""
    return J.first_copies_judged(feed_with_seq(spark, tables_dir), keep_derived=True).where(F.col("ok"))


def _records(df: DataFrame) -> DataFrame:
    return df.select(*RECORD_COLUMNS)


# --------------------------------------------------------------------------
# Sources


def scan_jsonl_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per non-blank landing line, in feed order, fields as text."""
    return feed_with_seq(spark, tables_dir).select(
        "seq", "file_name", "line_no", *EVENT_FIELDS, "present_keys"
    )


def scan_jsonl_inferred_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing lines with every top-level key as a column of inferred type."""
    return scan_jsonl_inferred(landing_lines(spark, tables_dir))


# --------------------------------------------------------------------------
# Dedupe and duplicates


def dedupe_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = D.dedupe_keep_first(feed_with_seq(spark, tables_dir))
    return kept.select(*RECORD_COLUMNS, "present_keys")


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.duplicate_keys(feed(spark, tables_dir))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(D.duplicate_rows(feed_with_seq(spark, tables_dir)))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.distinct_values(feed(spark, tables_dir), "event_id")


def dedupe_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = feed(spark, tables_dir)
    exact = A.exact_event("purchase")
    before = records.agg(A.sum_or_zero(F.when(exact, A.amount_value())).alias("total_before"))
    after = D.dedupe_keep_first(records).agg(A.sum_or_zero(F.when(exact, A.amount_value()))).scalar()
    return before.select("total_before", after.alias("total_after")).withColumn(
        "difference", F.col("total_before") - F.col("total_after")
    )


def replay_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.replay_conflicts(feed(spark, tables_dir))


# --------------------------------------------------------------------------
# Previews


def head_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.head_rows(feed(spark, tables_dir), 3).select(
        "seq", "file_name", "line_no", *EVENT_FIELDS
    )


def tail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.tail_rows(feed(spark, tables_dir), 5).select(
        "seq", "file_name", "line_no", *EVENT_FIELDS
    )


# --------------------------------------------------------------------------
# Cleaning functions


def coerce_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_with_seq(spark, tables_dir).select(
        "seq", "amount", N.coerce_number(F.col("amount"), 0.0).alias("amount_value")
    )


def coerce_number_fill_nan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_with_seq(spark, tables_dir).select(
        "seq", "amount", N.coerce_number_fill_nan(F.col("amount")).alias("amount_value")
    )


def normalize_event_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_with_seq(spark, tables_dir).select("seq", "event", normalize_event(F.col("event")).alias("event_norm"))


def normalize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount as a number and event lower-cased; fails on a missing id key."""
    records = feed_with_seq(spark, tables_dir)
    keys = F.col("present_keys")
    missing = R.missing_keys(keys, ("event_id", "user_id"))
    gated = records.where(
        F.when(
            F.size(missing) > 0,
            F.raise_error(F.concat(F.lit("record lacks required key: "), F.array_join(missing, ", "))),
        ).otherwise(F.lit(True))
    )
    return gated.select(
        "seq",
        "event_id",
        "user_id",
        F.lower(F.col("event")).alias("event"),
        N.coerce_number(F.col("amount"), 0.0).alias("amount"),
        "ts",
    )


def cast_number_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = feed_with_seq(spark, tables_dir)
    present = F.array_contains(F.col("present_keys"), "amount")
    return records.select("seq", N.cast_number_strict(F.col("amount"), present).alias("amount_value"))


# --------------------------------------------------------------------------
# Time functions


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.parse_timestamps(valid_first_copies(spark, tables_dir), "strict").select("seq", "ts", "ts_instant")


def parse_timestamps_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.parse_timestamps(feed_with_seq(spark, tables_dir), "lenient").select("seq", "ts", "ts_instant")


def timestamps_to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.utc_text(valid_first_copies(spark, tables_dir)).select("seq", "ts", "event_dt_utc")


def timestamps_to_zone(spark: SparkSession, tables_dir: str, zone: str = TS.DEFAULT_ZONE) -> DataFrame:
    return E.zone_local_time(valid_first_copies(spark, tables_dir), zone).select("seq", "ts", "local_time")


def local_vs_utc_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.local_vs_utc_date(valid_first_copies(spark, tables_dir)).select("seq", "bkk_date", "utc_date", "differs")


def enrich_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.enrich_datetime(valid_first_copies(spark, tables_dir)).select(
        *RECORD_COLUMNS, "event_dt_utc", "event_date", "event_hour"
    )


def wall_clock_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.wall_clock_parts(feed_with_seq(spark, tables_dir)).select(
        "seq", "ts", "local_date", "local_hour", "local_minute"
    )


def date_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.add_date_prefix(feed_with_seq(spark, tables_dir)).select("seq", "ts", "date_label")


def add_ingest_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.add_ingest_date(feed_with_seq(spark, tables_dir)).select("seq", "ts", "ingest_date")


# --------------------------------------------------------------------------
# Filters and projections


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = feed_with_seq(spark, tables_dir)
    value = A.amount_value()
    return _records(A.filter_rows(records, (value > 100) & ~F.isnan(value)))


def filter_event_exact(spark: SparkSession, tables_dir: str, name: str = "purchase") -> DataFrame:
    return _records(feed_with_seq(spark, tables_dir).where(A.exact_event(name)))


def filter_event_normalized(spark: SparkSession, tables_dir: str, name: str = "Purchase") -> DataFrame:
    return _records(feed_with_seq(spark, tables_dir).where(A.normalized_event(name)))


def flag_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.flag_purchase(feed_with_seq(spark, tables_dir)).select("seq", "event", "is_purchase")


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_with_seq(spark, tables_dir).where(A.exact_event("purchase")).select("seq", "event_id", "amount")


# --------------------------------------------------------------------------
# Rules, one at a time


def check_required_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    missing = R.missing_keys(F.col("present_keys"))
    return feed_with_seq(spark, tables_dir).select("seq", missing.alias("missing"), (F.size(missing) > 0).alias("fails"))


def check_event_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    fails = R.event_empty_fails(normalize_event(F.col("event")))
    return feed_with_seq(spark, tables_dir).select("seq", "event", fails.alias("fails"))


def check_event_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_with_seq(spark, tables_dir).select("seq", "event_id", R.event_id_code(F.col("event_id")).alias("error_code"))


def check_event_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_with_seq(spark, tables_dir).select(
        "seq",
        normalize_event(F.col("event")).alias("event_norm"),
        R.event_domain_fails(normalize_event(F.col("event"))).alias("fails"),
    )


def check_amount_sign(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_with_seq(spark, tables_dir).select(
        "seq",
        "amount",
        R.amount_sign_code(normalize_event(F.col("event")), N.coerce_number(F.col("amount"))).alias("error_code"),
    )


def check_user_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_with_seq(spark, tables_dir).select("seq", "user_id", R.user_id_fails(F.col("user_id")).alias("fails"))


def check_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = with_time_parts(feed_with_seq(spark, tables_dir))
    return parts.select("seq", "ts", R.timestamp_code(local(), offset()).alias("error_code"))


# --------------------------------------------------------------------------
# Validation


def validate_annotate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validate_annotate(feed_with_seq(spark, tables_dir)).select(
        *RECORD_COLUMNS, "ok", "error_code", "error_type", "message"
    )


def validate_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _records(V.gate_on_verdict(J.first_copies_judged(feed_with_seq(spark, tables_dir))))


def split_valid_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.with_side(V.validate_annotate(feed_with_seq(spark, tables_dir))).select("seq", "event_id", "side")


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.validation_summary(J.first_copies_judged(feed(spark, tables_dir)))


# --------------------------------------------------------------------------
# Aggregates


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.count_rows(feed(spark, tables_dir))


def sum_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.sum_amount(feed(spark, tables_dir))


def event_amount(spark: SparkSession, tables_dir: str, name: str = "refund") -> DataFrame:
    return A.event_amount(D.dedupe_keep_first(feed(spark, tables_dir)), name)


def group_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.group_sum(feed(spark, tables_dir), "user_id", "amount")


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.group_count(feed(spark, tables_dir), "event")


def group_multi_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.group_multi_key(D.mark_first_copies(feed(spark, tables_dir)))


def user_event_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.user_event_stats(feed(spark, tables_dir), "purchase")


def count_by_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = E.wall_clock_parts(feed(spark, tables_dir))
    return A.count_by(parts, ["local_date", "local_hour", "local_minute"])


def bucket_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.bucket_rows(J.valid_enriched(feed(spark, tables_dir)))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = E.clean_columns(feed(spark, tables_dir))
    return P.null_counts(cleaned, ["event_id", "user_id", "event", "amount", "ts", "event_date", "event_hour"])


def profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    from landfall.functions.text import is_blank

    lines = landing_lines(spark, tables_dir)
    non_blank = lines.where(~F.coalesce(is_blank(F.col("line")), F.lit(False)))
    raw = P.inferred_json_profile(non_blank, "raw")
    clean = P.declared_profile(
        E.clean_columns(feed(spark, tables_dir)).select(
            "event_id", "user_id", "event", "amount", "ts", "event_date", "event_hour"
        ),
        "clean",
    )
    return raw.unionByName(clean)


def approx_distinct_users_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.approx_distinct_users_by_date(feed(spark, tables_dir))


def approx_distinct_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.approx_distinct_event_ids(feed(spark, tables_dir))


# --------------------------------------------------------------------------
# Jobs


def validated_purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: per-user totals of valid, deduplicated exact purchases."""
    out = output_path(spark, "validated_purchase_totals")
    result = J.validated_purchase_totals(feed(spark, tables_dir), out, output_path(spark, "quarantine", "events"))
    return result.totals


def raw_feed_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.raw_feed_audit(feed(spark, tables_dir))


def purchase_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.purchase_counts_report(feed(spark, tables_dir), output_path(spark, "purchase_counts_report"))


def purchase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.purchase_report(feed(spark, tables_dir), output_path(spark, "purchase_report"))


def batch_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_path(spark, "batch_load")
    return J.batch_load(feed_with_seq(spark, tables_dir), f"{out}/events", f"{out}/quarantine", f"{out}/reports")


def route_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_path(spark, "route_by_date")
    return J.route_by_date(feed(spark, tables_dir), f"{out}/valid", f"{out}/quarantine", f"{out}/reports")


def hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_path(spark, "hourly_load")
    return J.hourly_load(spread_feed(spark, tables_dir), f"{out}/events", f"{out}/quarantine", f"{out}/reports")


def loaded_extra_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every producer-specific field that the written hourly table holds per event."""
    out = output_path(spark, f"loaded_extra_fields-{uuid.uuid4().hex[:12]}")
    J.hourly_load(spread_feed(spark, tables_dir), f"{out}/events", f"{out}/quarantine", f"{out}/reports")
    return spark.read.parquet(f"{out}/events").select("event_id", F.explode("extra_fields").alias("field", "value"))


def item_sales_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.item_sales_by_day(feed(spark, tables_dir))


def backfill_day_partitions(spark: SparkSession, tables_dir: str, day: str = "2026-01-15") -> DataFrame:
    out = output_path(spark, "backfill_day_partitions")
    return J.backfill_day(feed(spark, tables_dir), day, f"{out}/events", f"{out}/reports")


def clean_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_path(spark, "clean_table_load")
    return J.clean_table_load(feed(spark, tables_dir), f"{out}/events", f"{out}/reports")


def daily_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = output_path(spark, "daily_export")
    return J.daily_export(feed(spark, tables_dir), f"{out}/events", f"{out}/reports")


def clean_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = read_table(spark, tables_dir, "processed_events")
    # Each source of tables has a clean table of its own, which later runs merge into.
    source = uuid.uuid5(uuid.NAMESPACE_URL, tables_dir).hex
    return J.clean_table_upsert(target, feed(spark, tables_dir), output_path(spark, "clean_table_upsert", source))


def quarantine_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    store = read_table(spark, tables_dir, "quarantine_lines")
    return J.quarantine_compaction(store, output_path(spark, "quarantine_compaction", "store"))


def quarantine_recheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.quarantine_recheck(read_table(spark, tables_dir, "quarantine_lines"))


def file_ingest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = landing_lines(spark, tables_dir)
    return J.file_ingest_report(lines, scan_jsonl(lines))


def daily_user_purchase_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.daily_user_purchase_totals(feed(spark, tables_dir))


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.hourly_event_counts(feed(spark, tables_dir))


def error_codes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.error_codes_by_day(feed(spark, tables_dir))


def late_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.late_row_counts(feed(spark, tables_dir))


def producer_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First copies per landing producer and outcome."""
    return J.producer_quality(feed(spark, tables_dir))


# --------------------------------------------------------------------------
# Users


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each user, separated by more than 30 minutes without an event."""
    return users.sessions(users.timed_events(feed(spark, tables_dir)))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users first seen on a day who are active again on each later day."""
    return users.retention(clean_table_upsert(spark, tables_dir))


def user_erasure(spark: SparkSession, tables_dir: str, user_ids: tuple[str, ...] = ("u100",)) -> DataFrame:
    """Erase users from copies of the hourly, the clean and the quarantine store."""
    out = output_path(spark, f"user_erasure-{uuid.uuid4().hex[:12]}")
    J.hourly_load(feed(spark, tables_dir), f"{out}/hourly", f"{out}/rejects", f"{out}/reports")
    K.sink_parquet_by_date(read_table(spark, tables_dir, "processed_events"), f"{out}/clean", "event_date")
    K.sink_parquet_by_date(read_table(spark, tables_dir, "quarantine_lines"), f"{out}/quarantine", "date")
    return stores.erase_users(spark, user_ids, f"{out}/journal", f"{out}/hourly", f"{out}/clean", f"{out}/quarantine")


def quarantine_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release valid records from a copy of the quarantine, twice; count what moved."""
    out = output_path(spark, f"quarantine_release-{uuid.uuid4().hex[:12]}")
    lines = read_table(spark, tables_dir, "quarantine_lines")
    K.sink_parquet_by_date(lines, f"{out}/store", "date")
    for run in ("first", "second"):
        stores.release_quarantined(spark, f"{out}/store", f"{out}/raw", f"{out}/journal/{run}")
    added = spark.read.parquet(f"{out}/raw").groupBy("file_name").agg(F.count("*").alias("released"))
    left = spark.read.parquet(f"{out}/store").groupBy("line").agg(F.count("*").alias("remaining"))
    named = lines.select("line").distinct().withColumn("file_name", F.concat(F.lit("quarantine/"), F.sha2("line", 256)))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("released", "remaining")]
    return named.join(added, "file_name", "left").join(left, "line", "left").select("line", *counts)


# --------------------------------------------------------------------------
# Sinks with read-back


def sink_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the first copies as JSON Lines, replacing the folder; read back."""
    path = output_path(spark, "sink_jsonl", "events")
    kept = D.dedupe_keep_first(feed(spark, tables_dir)).select(*EVENT_FIELDS)
    K.sink_jsonl(kept, path)
    return K.read_jsonl_fields(spark, path)


def sink_jsonl_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the rejected first copies twice to an empty folder; count copies."""
    # A fresh folder per run, so the two appends start from an empty folder.
    path = output_path(spark, "sink_jsonl_append", uuid.uuid4().hex, "rejects")
    annotated = J.first_copies_judged(feed(spark, tables_dir))
    rejects = annotated.where(~F.col("ok")).select(*EVENT_FIELDS)
    with J.persisted(rejects):
        K.sink_jsonl_append(rejects, path)
        K.sink_jsonl_append(rejects, path)
    back = K.read_jsonl_fields(spark, path)
    return back.groupBy(*EVENT_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
