"""ISO-8601 event times as columns.

Accepted shape: a calendar date ``YYYY-MM-DD`` or ``YYYYMMDD``; optionally
``T`` or one space and a time ``HH``, ``HH:MM``, ``HH:MM:SS`` (or ``HHMM``,
``HHMMSS``) with an optional fraction of 1 to 6 digits after the seconds;
then, after a time, an optional offset ``Z``, ``±HH``, ``±HHMM`` or
``±HH:MM``.  The date and time must exist and the offset must be under 24
hours.

Parsing happens in two steps so that each costly expression runs once per
row: :func:`iso_parts` splits the text with one regular expression into an
array of parts, and :func:`local_from_parts` / :func:`offset_from_parts`
turn the parts into the written wall clock (TIMESTAMP_NTZ, null unless the
value is valid) and its offset (``±HH:MM``, null when none is written).
Everything else derives from those two values.  Operators store them as
columns (see :func:`landfall.operators.derived.with_time_parts`) so Catalyst
keeps them as shared inputs instead of inlining the parse into every use.

All results are independent of ``spark.sql.session.timeZone``: wall clocks
are NTZ values moved between zones with ``convert_timezone`` and rendered
from their fields, never through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Bangkok"

# Date, optional time with optional fraction, and an offset after the time.
# Groups: 1 year, 2 date separator, 3 month, 4 day, 5 hour, 6 time separator,
# 7 minute, 8 second, 9 fraction, 10 offset, 11 offset sign, 12 offset hours,
# 13 offset minutes.
ISO_SHAPE = (
    r"^([0-9]{4})(-?)([0-9]{2})\2([0-9]{2})"
    r"(?:[T ]([0-9]{2})(?:(:?)([0-9]{2})(?:\6([0-9]{2})(?:[.,]([0-9]{1,6}))?)?)?"
    r"(Z|([+-])([0-9]{2})(?::?([0-9]{2}))?)?)?\z"
)
_PARTS = "$1|$3|$4|$5|$7|$8|$9|$10|$11|$12|$13"
# Positions in the parts array.
YEAR, MONTH, DAY, HOUR, MINUTE, SECOND, FRACTION, OFFSET, SIGN, OFF_HOURS, OFF_MINUTES = range(11)


def iso_parts(ts: Column, is_string: Column | None = None) -> Column:
    """ARRAY<STRING> of the written parts, or null when ``ts`` lacks the shape.

    ``is_string`` marks values that were JSON strings; other values (numbers,
    booleans) never have the shape, whatever their text.  Parts that are not
    written are empty strings.
    """
    text_ok = ts.isNotNull() if is_string is None else F.coalesce(is_string, F.lit(False))
    return F.when(text_ok & ts.rlike(ISO_SHAPE), F.split(F.regexp_replace(ts, ISO_SHAPE, _PARTS), r"\|"))


def _part(parts: Column, i: int) -> Column:
    return F.nullif(F.get(parts, i), F.lit(""))


def local_from_parts(parts: Column) -> Column:
    """The written wall clock as TIMESTAMP_NTZ; null unless date, time and offset exist."""
    year = _part(parts, YEAR).cast("int")
    second = F.coalesce(_part(parts, SECOND), F.lit("00"))
    fraction = F.coalesce(_part(parts, FRACTION), F.lit(""))
    seconds = F.concat(second, F.lit("."), F.rpad(fraction, 6, "0")).cast("decimal(8,6)")
    local = F.call_function(
        "try_make_timestamp_ntz",
        year,
        _part(parts, MONTH).cast("int"),
        _part(parts, DAY).cast("int"),
        F.coalesce(_part(parts, HOUR), F.lit("00")).cast("int"),
        F.coalesce(_part(parts, MINUTE), F.lit("00")).cast("int"),
        seconds,
    )
    off_h = _part(parts, OFF_HOURS).cast("int")
    off_m = F.coalesce(_part(parts, OFF_MINUTES), F.lit("00")).cast("int")
    offset_ok = off_h.isNull() | ((off_h <= 23) & (off_m <= 59))
    return F.when((year >= 1) & offset_ok, local)


def offset_from_parts(parts: Column) -> Column:
    """The written offset as ``±HH:MM`` (``Z`` is ``+00:00``), or null when none."""
    offset = _part(parts, OFFSET)
    minutes = F.coalesce(_part(parts, OFF_MINUTES), F.lit("00"))
    return F.when(offset == "Z", F.lit("+00:00")).when(
        offset.isNotNull(), F.concat(_part(parts, SIGN), _part(parts, OFF_HOURS), F.lit(":"), minutes)
    )


def fraction_from_parts(parts: Column) -> Column:
    """Sub-second digits padded to six, or null when none are written."""
    return F.rpad(_part(parts, FRACTION), 6, "0")


def written_date(local: Column) -> Column:
    """``YYYY-MM-DD`` of the written wall clock (no zone conversion)."""
    return ntz_date_text(local)


def written_hour(local: Column) -> Column:
    return ntz_hour_text(local)


def written_minute(local: Column) -> Column:
    """``HH:MM`` of the written wall clock."""
    return F.when(
        local.isNotNull(),
        F.concat(ntz_hour_text(local), F.lit(":"), F.lpad(F.minute(local).cast("string"), 2, "0")),
    )


def instant(local: Column, offset: Column) -> Column:
    """TIMESTAMP of a written wall clock at its offset; null without an offset."""
    utc = utc_clock(local, offset)
    seconds = F.call_function("date_part", F.lit("SECOND"), utc)
    return F.call_function(
        "try_make_timestamp",
        F.year(utc), F.month(utc), F.dayofmonth(utc), F.hour(utc), F.minute(utc), seconds, F.lit("UTC"),
    )


def instant_lenient(local: Column, offset: Column) -> Column:
    """As :func:`instant`, reading a wall clock without offset as UTC."""
    return instant(local, F.coalesce(offset, F.lit("+00:00")))


def instant_strict(local: Column, offset: Column, ts: Column) -> Column:
    """As :func:`instant`, failing the job when ``ts`` is invalid or lacks an offset."""
    return F.when(local.isNotNull() & offset.isNotNull(), instant(local, offset)).otherwise(
        F.raise_error(
            F.concat(
                F.lit("ts is not an ISO-8601 date-time with an offset: "),
                F.coalesce(F.concat(F.lit("'"), ts, F.lit("'")), F.lit("null")),
            )
        ).cast("timestamp")
    )


def zone_clock(local: Column, offset: Column, zone: str = DEFAULT_ZONE) -> Column:
    """The wall clock (TIMESTAMP_NTZ) that the instant shows in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_clock(local, offset))


def utc_clock(local: Column, offset: Column) -> Column:
    """The written wall clock less its offset; null without an offset.

    Spark's own zones end at 18 hours from UTC, written offsets at 23:59, so
    the offset is taken off as an interval.
    """
    minutes = F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 5, 2).cast("int")
    signed = F.when(offset.startswith("-"), -minutes).otherwise(minutes)
    return local - F.make_dt_interval(mins=signed)


def ntz_date_text(ntz: Column) -> Column:
    """``YYYY-MM-DD`` of a TIMESTAMP_NTZ value."""
    return ntz.cast("date").cast("string")


def ntz_hour_text(ntz: Column) -> Column:
    """Two-digit hour of a TIMESTAMP_NTZ value."""
    return F.lpad(F.hour(ntz).cast("string"), 2, "0")


def utc_text(local: Column, offset: Column, fraction: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``; six fraction digits only when non-zero."""
    utc = utc_clock(local, offset)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    whole = F.concat(
        ntz_date_text(utc), F.lit("T"), two(F.hour(utc)), F.lit(":"), two(F.minute(utc)), F.lit(":"), two(F.second(utc))
    )
    frac = F.when(fraction.isNotNull() & (fraction != "000000"), F.concat(F.lit("."), fraction)).otherwise(F.lit(""))
    return F.when(utc.isNotNull(), F.concat(whole, frac, F.lit("+00:00")))


def date_prefix(ts: Column, is_string: Column | None = None) -> Column:
    """First ten characters of a string ``ts``, or ``unknown``."""
    text_ok = ts.isNotNull() if is_string is None else F.coalesce(is_string, F.lit(False))
    return F.when(text_ok & (F.char_length(ts) >= 10), F.substring(ts, 1, 10)).otherwise(F.lit("unknown"))


# A date label in the exact form YYYY-MM-DD.
DATE_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def ingest_date(ts: Column, is_string: Column | None = None) -> Column:
    """DATE of the ``ts`` prefix when it is a real ``YYYY-MM-DD`` date, else null."""
    prefix = date_prefix(ts, is_string)
    year = F.regexp_extract(prefix, DATE_TEXT, 1).cast("int")
    made = F.call_function(
        "try_make_timestamp_ntz",
        year,
        F.regexp_extract(prefix, DATE_TEXT, 2).cast("int"),
        F.regexp_extract(prefix, DATE_TEXT, 3).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    return F.when(prefix.rlike(DATE_TEXT) & (year >= 1), made.cast("date"))


# Convenience forms over a raw text column, for ad-hoc use on small tables.
# Operators use the stored-parts path instead.


def parse_instant(ts: Column, is_string: Column | None = None) -> Column:
    parts = iso_parts(ts, is_string)
    return instant(local_from_parts(parts), offset_from_parts(parts))


def parse_instant_lenient(ts: Column, is_string: Column | None = None) -> Column:
    parts = iso_parts(ts, is_string)
    return instant_lenient(local_from_parts(parts), offset_from_parts(parts))
