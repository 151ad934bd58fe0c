"""Derived time columns on event records.

Each operator stores the parsed time once (:mod:`landfall.operators.derived`)
and derives its outputs from the stored wall clock and offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import timestamps as T
from landfall.functions.columns import TIME_COLUMNS
from landfall.functions.numbers import coerce_number_fill_nan
from landfall.functions.text import normalize_event
from landfall.operators.derived import fraction, local, offset, with_time_parts


def _drop_added(before: DataFrame, after: DataFrame) -> DataFrame:
    return after.drop(*[c for c in TIME_COLUMNS if c not in before.columns])


def _is_string(df: DataFrame):
    return F.col("ts_is_string") if "ts_is_string" in df.columns else None


def enrich_datetime(records: DataFrame, zone: str = T.DEFAULT_ZONE) -> DataFrame:
    """Add ``event_dt_utc`` (UTC text) and the ``zone`` ``event_date`` and ``event_hour``.

    Meant for validated records; rows whose ``ts`` lacks an offset get nulls.
    """
    parts = with_time_parts(records)
    zoned = parts.withColumn("_zone_clock", T.zone_clock(local(), offset(), zone))
    out = zoned.withColumns(
        {
            "event_dt_utc": T.utc_text(local(), offset(), fraction()),
            "event_date": T.ntz_date_text(F.col("_zone_clock")),
            "event_hour": T.ntz_hour_text(F.col("_zone_clock")),
        }
    ).drop("_zone_clock")
    return _drop_added(records, out)


def zone_local_time(records: DataFrame, zone: str = T.DEFAULT_ZONE, out: str = "local_time") -> DataFrame:
    """Add the wall clock (TIMESTAMP_NTZ) the instant of ``ts`` shows in ``zone``."""
    parts = with_time_parts(records)
    return _drop_added(records, parts.withColumn(out, T.zone_clock(local(), offset(), zone)))


def utc_text(records: DataFrame, out: str = "event_dt_utc") -> DataFrame:
    parts = with_time_parts(records)
    return _drop_added(records, parts.withColumn(out, T.utc_text(local(), offset(), fraction())))


def parse_timestamps(records: DataFrame, mode: str = "offset", out: str = "ts_instant") -> DataFrame:
    """Add the instant of ``ts``.

    ``mode``: ``offset`` (null without an offset), ``lenient`` (UTC without an
    offset) or ``strict`` (fail the job without shape or offset).
    """
    parts = with_time_parts(records)
    if mode == "offset":
        value = T.instant(local(), offset())
    elif mode == "lenient":
        value = T.instant_lenient(local(), offset())
    elif mode == "strict":
        value = T.instant_strict(local(), offset(), F.col("ts"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return _drop_added(records, parts.withColumn(out, value))


def wall_clock_parts(records: DataFrame) -> DataFrame:
    """Add ``local_date``, ``local_hour``, ``local_minute`` as written in ``ts``.

    No zone conversion: the offset is ignored.  Null when ``ts`` does not
    parse leniently.
    """
    parts = with_time_parts(records)
    out = parts.withColumns(
        {
            "local_date": T.written_date(local()),
            "local_hour": T.written_hour(local()),
            "local_minute": T.written_minute(local()),
        }
    )
    return _drop_added(records, out)


def add_ingest_date(records: DataFrame, out: str = "ingest_date") -> DataFrame:
    """Add ``ingest_date``: the ``ts`` prefix as a real calendar date, else null."""
    return records.withColumn(out, T.ingest_date(F.col("ts"), _is_string(records)))


def add_date_prefix(records: DataFrame, out: str = "date_label") -> DataFrame:
    """Add the first ten characters of a string ``ts``, or ``unknown``."""
    return records.withColumn(out, T.date_prefix(F.col("ts"), _is_string(records)))


def local_vs_utc_date(records: DataFrame, zone: str = T.DEFAULT_ZONE) -> DataFrame:
    """Add ``bkk_date`` (date in ``zone``), ``utc_date`` and ``differs``."""
    parts = with_time_parts(records)
    dated = parts.withColumns(
        {
            "bkk_date": T.ntz_date_text(T.zone_clock(local(), offset(), zone)),
            "utc_date": T.ntz_date_text(T.utc_clock(local(), offset())),
        }
    )
    out = dated.withColumn("differs", F.coalesce(F.col("bkk_date") != F.col("utc_date"), F.lit(False)))
    return _drop_added(records, out)


CLEAN_COLUMNS = ("event_id", "user_id", "event", "amount", "ts", "event_date", "event_hour")


def clean_columns(records: DataFrame) -> DataFrame:
    """The clean-table view of records: typed amount and ts, normalized event.

    ``event_id`` and ``user_id`` unchanged; ``event`` normalized; ``amount``
    DOUBLE with junk, missing and NaN as 0; ``ts`` the lenient instant;
    ``event_date`` and ``event_hour`` as written in the record's own offset.
    Feed position columns are kept for dedupe.
    """
    parts = with_time_parts(records)
    return parts.select(
        *[c for c in ("seq", "file_name", "line_no", "received_at") if c in records.columns],
        "event_id",
        "user_id",
        normalize_event(F.col("event")).alias("event"),
        coerce_number_fill_nan(F.col("amount")).alias("amount"),
        T.instant_lenient(local(), offset()).alias("ts"),
        T.written_date(local()).alias("event_date"),
        T.written_hour(local()).alias("event_hour"),
    )
