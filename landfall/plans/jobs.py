"""End-to-end jobs over event records.

Each job takes record DataFrames and output paths, runs its writes as Spark
actions, and returns small report DataFrames.  Stage order is part of each
job's meaning (dedupe before or after a filter or validation changes the
result), so every job documents its order.

When one intermediate table feeds several outputs, the job persists it
(memory and disk) for its own actions and releases it before returning; a
lost executor only means recomputing the lost blocks from lineage.  Reports
are written next to the outputs and read back, so nothing is collected to
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import timestamps as TS
from landfall.functions.columns import AMOUNT_VALUE, EVENT_NORM
from landfall.functions.numbers import coerce_number
from landfall.functions.text import is_blank, normalize_event
from landfall.operators.aggregates import amount_value, exact_event, normalized_event, sum_or_zero
from landfall.operators.dedupe import count_first_copies, dedupe_keep_first, duplicate_rows, feed_order, mark_first_copies
from landfall.operators.enrich import (
    add_date_prefix,
    add_ingest_date,
    clean_columns,
    enrich_datetime,
    parse_timestamps,
    wall_clock_parts,
)
from landfall.operators.profile import null_counts
from landfall.operators.validation import validate_annotate, validation_summary
from landfall.session import cut_lineage, path_exists
from landfall.sources import sinks
from landfall.sources.jsonl import EVENT_FIELDS, scan_jsonl


@contextmanager
def persisted(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a block of actions."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def keep_raw_for_rejects(annotated: DataFrame, line_col: str = "line") -> DataFrame:
    """Null the raw line of valid rows where only rejects are written raw.

    The raw text is most of a row's size, and neither the dedupe shuffle nor
    a persisted table then moves or holds it.
    """
    if line_col not in annotated.columns:
        return annotated
    return annotated.withColumn(line_col, F.when(~F.col("ok"), F.col(line_col)))


def without_rule_inputs(judged: DataFrame) -> DataFrame:
    """Judged records without the columns that only the rules and their reports read.

    No load writes them, and they are a good part of a row that a dedupe sorts
    and moves.
    """
    return judged.drop("present_keys", "error_code", "error_type", "message", EVENT_NORM, AMOUNT_VALUE)


def _write_report(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _reject_sink(rejects: DataFrame, path: str, mode: str) -> None:
    if "line" in rejects.columns:
        sinks.quarantine_lines(rejects, path, mode)
    else:
        sinks.quarantine_records(rejects, path, mode)


def first_copies_judged(records: DataFrame, key: str = "event_id", order=None, keep_derived: bool = False) -> DataFrame:
    """First copies per ``key`` with their verdicts: dedupe, then validate.

    The verdict of a record depends on that record alone, so judging every
    record and then keeping first copies gives each kept record the verdict
    that judging after dedupe would give.  Judging below the dedupe window
    keeps later filters on ``ok`` a plain column test: above it, Catalyst
    would inline the whole rule chain into each filter.  ``keep_derived``
    keeps the parsed time and amount columns for later time functions.
    """
    return dedupe_keep_first(validate_annotate(records, keep_derived=keep_derived), key, order)


def rows_before_dedupe() -> Column:
    """Size of the input of :func:`count_first_copies`."""
    return F.coalesce(F.sum("copies"), F.lit(0))


# --------------------------------------------------------------------------
# Validated purchase totals (the flagship) and its CSV twin


@dataclass(frozen=True)
class PurchaseTotals:
    totals: DataFrame
    summary: DataFrame


def purchase_totals(annotated: DataFrame) -> DataFrame:
    """Per-user sum of valid exact purchases (``Purchase`` does not count)."""
    chosen = annotated.where(F.col("ok") & exact_event("purchase"))
    return chosen.groupBy("user_id").agg(F.sum(amount_value()).alias("purchase_total"))


def validated_purchase_totals(records: DataFrame, out_dir: str, quarantine_path: str) -> PurchaseTotals:
    """Dedupe by event_id, validate, quarantine the rejects, total exact purchases.

    Order: keep first copies, then validate, so an invalid first copy hides a
    valid later copy.  Rejected first copies are appended to the quarantine
    unchanged and without a reason.  Writes ``purchase_totals`` and
    ``validation_summary`` under ``out_dir``.
    """
    judged = keep_raw_for_rejects(validate_annotate(records))
    needed = ("ok", "error_code", "event_id", "user_id", "event", "amount", "line", "file_name", "line_no", "seq")
    annotated = dedupe_keep_first(judged.select(*[c for c in needed if c in judged.columns]))
    with persisted(annotated):
        _reject_sink(annotated.where(~F.col("ok")), quarantine_path, "append")
        summary = _write_report(validation_summary(annotated), f"{out_dir}/validation_summary")
        totals = _write_report(purchase_totals(annotated), f"{out_dir}/purchase_totals")
    return PurchaseTotals(totals, summary)


def csv_records_for_validation(csv_records: DataFrame) -> DataFrame:
    """Shape scanned CSV records for the event rules.

    Every field of a CSV record is present (an empty field is empty text), and
    all values are text.  Empty and null ids form one dedupe key.
    """
    return csv_records.withColumns(
        {
            "present_keys": F.array(*[F.lit(k) for k in EVENT_FIELDS]),
            "ts_is_string": F.col("ts").isNotNull(),
            "_dedupe_key": F.nullif(F.col("event_id"), F.lit("")),
        }
    )


def csv_validated_purchase_totals(csv_records: DataFrame, out_dir: str, quarantine_path: str) -> PurchaseTotals:
    """The flagship over CSV exports, in file then record order."""
    shaped = csv_records_for_validation(csv_records)
    annotated = first_copies_judged(shaped, key="_dedupe_key", order=["file_name", "record_no"]).drop("_dedupe_key")
    with persisted(annotated):
        scanned = [c for c in csv_records.columns if c not in ("file_name", "received_at", "record_no")]
        sinks.quarantine_records(annotated.where(~F.col("ok")), quarantine_path, "append", scanned)
        summary = _write_report(validation_summary(annotated), f"{out_dir}/validation_summary")
        totals = _write_report(purchase_totals(annotated), f"{out_dir}/purchase_totals")
    return PurchaseTotals(totals, summary)


# --------------------------------------------------------------------------
# Loads


def batch_load(records: DataFrame, events_path: str, quarantine_path: str, report_dir: str) -> DataFrame:
    """Dedupe, validate, replace the quarantine, load valid rows into one partition.

    All valid rows go to ``date=D`` where D is the date label (first ten
    characters of ts) of the valid row first in feed order, whatever their own
    dates.  The quarantine is replaced only when there are rejects; nothing
    is loaded when no row is valid.  Returns one row of counts.
    """
    annotated = add_date_prefix(count_first_copies(without_rule_inputs(validate_annotate(records))))
    with persisted(annotated):
        counts = _write_report(
            annotated.agg(
                rows_before_dedupe().alias("total_records"),
                F.count(F.lit(1)).alias("after_dedupe"),
                F.count_if(F.col("ok")).alias("valid_records"),
                F.count_if(~F.col("ok")).alias("invalid_records"),
            ),
            f"{report_dir}/load_report",
        )
        rejects = annotated.where(~F.col("ok"))
        if not rejects.isEmpty():
            _reject_sink(rejects, quarantine_path, "overwrite")
        valid = annotated.where(F.col("ok"))
        if not valid.isEmpty():
            loaded = sinks.loadable(valid.drop("copies"), keep=("seq",))
            sinks.sink_parquet_batch_date(loaded, events_path)
    return counts.select("total_records", "after_dedupe", "valid_records", "invalid_records")


def route_by_date(records: DataFrame, valid_path: str, quarantine_path: str, out_dir: str) -> DataFrame:
    """Validate without dedupe and route rows by the date written in ts.

    Valid rows, unchanged plus ``ingest_date``, go to Parquet ``date=…``
    partitions (replacing the partitions written); rejects are appended as
    raw lines under ``date=…``.  A null ingest date routes to
    ``date=unknown``.  Returns rows per (zone, date) written in this run.
    """
    annotated = add_ingest_date(validate_annotate(records))
    routed = annotated.withColumns(
        {
            "date": F.coalesce(F.col("ingest_date").cast("string"), F.lit(sinks.UNKNOWN_DATE)),
            "zone": F.when(F.col("ok"), F.lit("valid")).otherwise(F.lit("quarantine")),
        }
    )
    with persisted(routed):
        report = _write_report(routed.groupBy("zone", "date").agg(F.count(F.lit(1)).alias("rows")), f"{out_dir}/route_report")
        valid = sinks.loadable(routed.where(F.col("ok"))).drop("zone")
        sinks.sink_parquet_partitioned(valid, valid_path, ["date"], "overwrite")
        sinks.quarantine_by_date(routed.where(~F.col("ok")), quarantine_path, "date")
    return report


def hourly_load(records: DataFrame, out_path: str, quarantine_path: str, report_dir: str, zone: str = TS.DEFAULT_ZONE) -> DataFrame:
    """Dedupe, validate, enrich, and write ``date=…/hour=…`` Parquet partitions.

    Rejected first copies go to ``date=…`` folders of the quarantine.  A rerun
    replaces exactly the partitions it writes, in both.  ``event_date`` and ``event_hour`` stay
    in the files as text.  Writes ``load_report`` (total, deduped, valid and
    partition counts) and returns rows per partition written.
    """
    annotated = count_first_copies(without_rule_inputs(validate_annotate(records, keep_derived=True)))
    with persisted(annotated):
        valid = enrich_datetime(annotated.where(F.col("ok")), zone)
        sinks.quarantine_by_date(add_ingest_date(annotated.where(~F.col("ok"))), quarantine_path, "ingest_date", mode="overwrite")
        report = _write_report(
            valid.groupBy(F.col("event_date").alias("date"), F.col("event_hour").alias("hour")).agg(
                F.count(F.lit(1)).alias("rows")
            ),
            f"{report_dir}/partitions",
        )
        _write_report(
            annotated.agg(
                F.count(F.lit(1)).alias("after_dedupe"),
                F.count_if(F.col("ok")).alias("valid_records"),
                rows_before_dedupe().alias("total_records"),
            ).withColumn("partitions", report.agg(F.count(F.lit(1))).scalar()),
            f"{report_dir}/load_report",
        )
        files = sinks.loadable(valid.drop("copies"))
        sinks.sink_parquet_by_date_hour(files, out_path)
    return report


def backfill_day(records: DataFrame, day: str, out_path: str, report_dir: str, zone: str = TS.DEFAULT_ZONE) -> DataFrame:
    """Re-run the hourly load for one zone date, replacing all of that date's hours.

    Dedupe runs over the whole feed (an earlier copy on another day still
    wins).  The ``date=day`` folder is written in static overwrite mode,
    partitioned by hour, so every hour of that date is replaced (an hour
    that no longer has rows disappears) and other dates are untouched.
    """
    rows = valid_enriched(records, zone).where(F.col("event_date") == F.lit(day))
    files = sinks.loadable(rows)
    with persisted(files):
        report = _write_report(
            files.groupBy(F.col("event_date").alias("date"), F.col("event_hour").alias("hour")).agg(
                F.count(F.lit(1)).alias("rows")
            ),
            f"{report_dir}/backfill_{day}",
        )
        laid = files.withColumn("hour", F.col("event_hour"))
        (
            laid.hint("rebalance", "hour")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("hour")
            .parquet(f"{out_path.rstrip('/')}/date={day}")
        )
    return report


def clean_table_load(records: DataFrame, out_path: str, report_dir: str) -> DataFrame:
    """Type-clean, report nulls and duplicate rows, keep first copies, write Parquet.

    No validation: clicks and bad ids stay.  Null counts and duplicate rows
    are reported before dedupe.  Dedupe keys on the raw event_id, which
    cleaning leaves unchanged, so cleaning never changes which row is kept.
    """
    cleaned = clean_columns(records)
    with persisted(cleaned):
        _write_report(
            null_counts(cleaned, ["event_id", "user_id", "event", "amount", "ts", "event_date", "event_hour"]),
            f"{report_dir}/null_counts",
        )
        _write_report(duplicate_rows(cleaned), f"{report_dir}/duplicate_rows")
        table = dedupe_keep_first(cleaned).select(
            "event_id", "user_id", "event", "amount", "ts", "event_date", "event_hour"
        )
        sinks.sink_parquet(table, out_path)
    return records.sparkSession.read.parquet(out_path)


def daily_export(records: DataFrame, out_path: str, report_dir: str) -> DataFrame:
    """Keep first copies and export ``date=…`` partitions by the written date.

    No validation or cleaning.  Rows whose ts does not parse go to
    ``date=unknown``, so no row is lost.  Returns rows per partition.
    """
    dated = wall_clock_parts(dedupe_keep_first(records)).withColumn(
        "event_date", F.coalesce(F.col("local_date"), F.lit(sinks.UNKNOWN_DATE))
    ).drop("local_date", "local_hour", "local_minute")
    with persisted(dated):
        report = _write_report(
            dated.groupBy(F.col("event_date").alias("date")).agg(F.count(F.lit(1)).alias("rows")),
            f"{report_dir}/export_report",
        )
        sinks.sink_parquet_by_date(sinks.loadable(dated), out_path, "event_date")
    return report


# --------------------------------------------------------------------------
# Reports over a raw feed


def purchase_fields(records: DataFrame) -> DataFrame:
    """What the purchase reports need of a record, with its place in the feed."""
    return records.select("event_id", *feed_order(records), "user_id", "event", "amount")


def purchase_counts_report(records: DataFrame, out_dir: str) -> DataFrame:
    """Feed size, deduped size, deduped exact-purchase total; per-user raw counts.

    The per-user part counts raw exact purchases before dedupe (copies each
    count) and is written to ``purchase_by_user``.
    """
    exact = exact_event("purchase")
    _write_report(
        records.where(exact).groupBy("user_id").agg(F.count(F.lit(1)).alias("purchase_count")),
        f"{out_dir}/purchase_by_user",
    )
    return count_first_copies(purchase_fields(records)).agg(
        rows_before_dedupe().alias("total_records"),
        F.count(F.lit(1)).alias("after_dedupe"),
        sum_or_zero(F.when(exact, amount_value())).alias("purchase_total"),
    )


def purchase_report(records: DataFrame, out_dir: str) -> DataFrame:
    """Feed size, deduped size, and count and total of deduped exact purchases.

    Dedupe first, then filter: a view followed by a purchase with the same id
    drops the purchase.  Per-user sums go to ``purchase_by_user``.
    """
    first = cut_lineage(count_first_copies(purchase_fields(records)))
    purchase = exact_event("purchase")
    _write_report(
        first.where(purchase).groupBy("user_id").agg(F.sum(amount_value()).alias("purchase_total")),
        f"{out_dir}/purchase_by_user",
    )
    return first.agg(
        rows_before_dedupe().alias("total_records"),
        F.count(F.lit(1)).alias("after_dedupe"),
        F.count_if(purchase).alias("purchase_records"),
        sum_or_zero(F.when(purchase, amount_value())).alias("total_purchase"),
    )


AUDIT_SCHEMA = "measure STRING, user_id STRING, event STRING, event_id STRING, value DOUBLE"


def raw_feed_audit(records: DataFrame) -> DataFrame:
    """Audit an unvalidated feed in one long table of measures.

    Measures: ``records``, ``amount_total``, ``purchase_total`` (exact), the
    per-user ``user_amount`` and ``user_purchases``, ``duplicate_copies`` per
    repeated event id, ``distinct_event_ids``, dedupe impact
    (``purchase_total_before``, ``purchase_total_after``) and per-(user,
    event) ``pair_raw_records``, ``pair_deduped_records`` and
    ``pair_raw_amount``.
    """
    # Every measure reads the same few columns, so the feed is scanned and deduplicated once.
    marked = cut_lineage(mark_first_copies(records).select("event_id", "user_id", "event", "amount", "is_first"))
    exact = exact_event("purchase")
    null_s = F.lit(None).cast("string")

    def row(measure, value, user=null_s, event=null_s, event_id=null_s):
        return [F.lit(measure).alias("measure"), user.alias("user_id"), event.alias("event"),
                event_id.alias("event_id"), F.col(value).cast("double").alias("value")]

    totals = marked.agg(
        F.count(F.lit(1)).alias("records"),
        sum_or_zero(amount_value()).alias("amount_total"),
        sum_or_zero(F.when(exact, amount_value())).alias("before"),
        sum_or_zero(F.when(exact & F.col("is_first"), amount_value())).alias("after"),
        F.count_distinct("event_id").alias("distinct_ids"),
        F.max(F.when(F.col("event_id").isNull(), 1).otherwise(0)).alias("has_null_id"),
    )
    def measure(name, value):
        return F.struct(F.lit(name).alias("m"), value.cast("double").alias("v"))

    overall = totals.select(
        F.explode(
            F.array(
                measure("records", F.col("records")),
                measure("amount_total", F.col("amount_total")),
                measure("purchase_total_before", F.col("before")),
                measure("purchase_total_after", F.col("after")),
                measure("distinct_event_ids", F.col("distinct_ids") + F.col("has_null_id")),
            )
        ).alias("x")
    ).select(F.col("x.m").alias("measure"), null_s.alias("user_id"), null_s.alias("event"), null_s.alias("event_id"), F.col("x.v").alias("value"))
    per_user = marked.groupBy("user_id").agg(
        F.sum(amount_value()).alias("amount"), F.count_if(exact).alias("purchases")
    )
    user_amount = per_user.select(*row("user_amount", "amount", user=F.col("user_id")))
    user_purchases = per_user.where(F.col("purchases") > 0).select(*row("user_purchases", "purchases", user=F.col("user_id")))
    dups = marked.groupBy("event_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    dup_rows = dups.select(*row("duplicate_copies", "copies", event_id=F.col("event_id")))
    pairs = marked.groupBy("user_id", "event").agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(F.col("is_first")).alias("deduped"), F.sum(amount_value()).alias("amt")
    )
    pair_rows = [
        pairs.select(*row(name, col, user=F.col("user_id"), event=F.col("event")))
        for name, col in (("pair_raw_records", "raw"), ("pair_deduped_records", "deduped"), ("pair_raw_amount", "amt"))
    ]
    out = overall
    for part in [user_amount, user_purchases, dup_rows, *pair_rows]:
        out = out.unionByName(part)
    return out


# --------------------------------------------------------------------------
# Quality and delivery reports


def file_ingest_report(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Per landing file: lines, blank lines, records, first copies, valid, invalid.

    ``first_copies`` counts the file's records that dedupe over the whole feed
    keeps, so a re-sent event whose first copy lies in an earlier file does
    not count here.  Two grouped aggregates joined on the file name.
    """
    per_file_lines = lines.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(is_blank(F.col("line")), F.lit(False))).alias("blank_lines"),
    )
    annotated = first_copies_judged(records)
    per_file_kept = annotated.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("first_copies"),
        F.count_if(F.col("ok")).alias("valid"),
        F.count_if(~F.col("ok")).alias("invalid"),
    )
    joined = per_file_lines.join(per_file_kept, "file_name", "left")
    return joined.select(
        "file_name",
        "received_at",
        "lines",
        "blank_lines",
        (F.col("lines") - F.col("blank_lines")).alias("records"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("first_copies", "valid", "invalid")],
    )


# Producers named in landing file names, as in ".../0900-web-1a2b.jsonl".
PRODUCER_PATTERN = r"/[0-9]{4}-([A-Za-z0-9]+)-[^/]*$"


def producer_quality(records: DataFrame) -> DataFrame:
    """Per producer and outcome (``valid`` or an error code): first copies.

    The producer is read from the landing file name (``unknown`` when the
    name does not carry one).  Dedupe runs over the whole feed, so a re-sent
    event counts for the producer of its first copy.
    """
    judged = first_copies_judged(records)
    producer = F.coalesce(F.nullif(F.regexp_extract(F.col("file_name"), PRODUCER_PATTERN, 1), F.lit("")), F.lit("unknown"))
    outcome = F.when(F.col("ok"), F.lit("valid")).otherwise(F.col("error_code"))
    return judged.groupBy(producer.alias("producer"), outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))


def csv_validation_summary(csv_records: DataFrame) -> DataFrame:
    """Valid and per-error-code counts of CSV first copies, as for the JSON feed."""
    shaped = csv_records_for_validation(csv_records)
    judged = first_copies_judged(shaped, key="_dedupe_key", order=["file_name", "record_no"])
    return validation_summary(judged)


def error_codes_by_day(records: DataFrame) -> DataFrame:
    """Rejected first copies per ts-prefix date (or ``unknown``) and error code."""
    annotated = add_ingest_date(first_copies_judged(records))
    rejects = annotated.where(~F.col("ok"))
    return rejects.groupBy(
        F.coalesce(F.col("ingest_date").cast("string"), F.lit(sinks.UNKNOWN_DATE)).alias("date"), "error_code"
    ).agg(F.count(F.lit(1)).alias("rejects"))


def valid_enriched(records: DataFrame, zone: str = TS.DEFAULT_ZONE) -> DataFrame:
    """Valid first copies with UTC text and zone date and hour."""
    annotated = first_copies_judged(records, keep_derived=True)
    return enrich_datetime(annotated.where(F.col("ok")), zone)


def daily_user_purchase_totals(records: DataFrame, zone: str = TS.DEFAULT_ZONE) -> DataFrame:
    """Per user and zone date: count and total of valid normalized purchases."""
    rows = valid_enriched(records, zone).where(normalized_event("purchase"))
    return rows.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("purchase_count"), F.sum(amount_value()).alias("purchase_total")
    )


def item_sales_by_day(records: DataFrame, zone: str = TS.DEFAULT_ZONE) -> DataFrame:
    """Per zone date and SKU: orders, units and buyers, from the baskets of valid purchases.

    A basket that lists a SKU twice is one order with both quantities.  An
    absent quantity counts as 0; entries without a SKU do not count.
    """
    basket = F.from_json("line", "items ARRAY<STRUCT<sku: STRING, qty: BIGINT>>")["items"]
    bought = valid_enriched(records, zone).where(normalized_event("purchase")).select("event_date", "event_id", "user_id", F.inline(basket))
    orders = bought.where("sku is not null").groupBy("event_date", "sku", "event_id", "user_id").agg(F.sum(F.coalesce("qty", F.lit(0))).alias("units"))
    return orders.groupBy("event_date", "sku").agg(
        F.count("*").alias("orders"), F.sum("units").alias("units"), F.count_distinct("user_id").alias("buyers")
    )


def hourly_event_counts(records: DataFrame, zone: str = TS.DEFAULT_ZONE) -> DataFrame:
    """Per zone date, hour and normalized event: counts and amount sums."""
    rows = valid_enriched(records, zone)
    return rows.groupBy("event_date", "event_hour", normalize_event(F.col("event")).alias("event")).agg(
        F.count(F.lit(1)).alias("events"), F.sum(amount_value()).alias("amount_total")
    )


def late_row_counts(records: DataFrame, zone: str = TS.DEFAULT_ZONE) -> DataFrame:
    """Per zone event date: valid first copies landing over 1 hour, 1 day, 7 days late."""
    rows = parse_timestamps(valid_enriched(records, zone), "offset", "_instant").withColumn(
        "_lag", F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("_instant"))
    )
    hour = 3600 * 1_000_000
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_lag") > hour).alias("late_1h"),
        F.count_if(F.col("_lag") > 24 * hour).alias("late_1d"),
        F.count_if(F.col("_lag") > 7 * 24 * hour).alias("late_7d"),
    )


def approx_distinct_users_by_date(records: DataFrame, zone: str = TS.DEFAULT_ZONE, rsd: float = 0.01) -> DataFrame:
    """Per zone date: HyperLogLog++ estimate of distinct users and exact event count."""
    rows = valid_enriched(records, zone)
    return rows.groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_distinct_event_ids(records: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null event ids, and the record count."""
    return records.agg(
        F.approx_count_distinct("event_id", rsd).cast("double").alias("ids_estimate"),
        F.count(F.lit(1)).alias("records"),
    )


# --------------------------------------------------------------------------
# Quarantine store and clean table maintenance


def quarantine_compaction(quarantine: DataFrame, out_path: str) -> DataFrame:
    """One copy of each (date, line) pair; rewrites each date partition compacted."""
    pairs = quarantine.groupBy("date", "line").agg(F.count(F.lit(1)).alias("copies"))
    with persisted(pairs):
        compacted = pairs.select("date", F.col("line").alias("value"))
        compacted.hint("rebalance", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "date"
        ).text(out_path)
        report = _write_report(pairs, f"{out_path}_report")
    return report


def quarantine_recheck(quarantine: DataFrame) -> DataFrame:
    """Re-judge each distinct quarantined record with today's rules; moves nothing."""
    distinct = quarantine.select("date", "line").distinct()
    judged = validate_annotate(scan_jsonl(distinct))
    return judged.select("date", "line", "ok", "error_code")


CLEAN_TABLE_COLUMNS = ("event_id", "user_id", "event", "amount", "ts", "event_date", "event_hour", "loaded_at")


def clean_table_upsert(target: DataFrame, records: DataFrame, table_path: str, loaded_at=None, zone: str = TS.DEFAULT_ZONE) -> DataFrame:
    """Merge valid enriched first copies into the clean table; stored rows win.

    ``target`` fills the table at ``table_path`` until that was done in full,
    with the earliest ``loaded_at`` of each event_id.  The merge then adds rows
    only for ids that the table lacks, and writes only to their dates, so
    running it again changes nothing.
    """
    spark = target.sparkSession
    # A finished write leaves this file; a table whose first write was stopped is written again.
    if not path_exists(spark, f"{table_path}/_SUCCESS"):
        stored = dedupe_keep_first(target.select(*CLEAN_TABLE_COLUMNS), key="event_id", order=["loaded_at"])
        dated = stored.withColumn("date", F.coalesce("event_date", F.lit(sinks.UNKNOWN_DATE))).hint("rebalance", "date")
        dated.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(table_path)
    table = spark.read.parquet(table_path).select(*CLEAN_TABLE_COLUMNS)
    stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    incoming = parse_timestamps(valid_enriched(records, zone), "offset", "_instant").select(
        "event_id",
        "user_id",
        "event",
        coerce_number(F.col("amount"), 0.0).alias("amount"),
        F.col("_instant").alias("ts"),
        "event_date",
        "event_hour",
        stamp.alias("loaded_at"),
    )
    added = incoming.join(table.select("event_id"), "event_id", "left_anti")
    sinks.sink_parquet_by_date(added, table_path, "event_date", mode="append")
    return spark.read.parquet(table_path).select(*CLEAN_TABLE_COLUMNS)
