"""Add and drop the derived helper columns of :mod:`landfall.functions.columns`.

The time parts are built in two projections: the regex split first, then the
wall clock, offset and fraction from the split.  Each stored value is used by
several later expressions, so Catalyst keeps it as a column rather than
inlining (and repeating) the parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions import timestamps as TS
from landfall.functions.columns import AMOUNT_VALUE, DERIVED_COLUMNS, EVENT_NORM, TS_FRACTION, TS_LOCAL, TS_OFFSET
from landfall.functions.numbers import coerce_number
from landfall.functions.text import normalize_event

_PARTS = "_ts_parts"


def with_time_parts(df: DataFrame, ts: str = "ts", is_string: str = "ts_is_string") -> DataFrame:
    """Add the written wall clock, offset and fraction of ``ts``."""
    if TS_LOCAL in df.columns:
        return df
    flag = F.col(is_string) if is_string in df.columns else None
    split = df.withColumn(_PARTS, TS.iso_parts(F.col(ts), flag))
    parts = F.col(_PARTS)
    return split.withColumns(
        {
            TS_LOCAL: TS.local_from_parts(parts),
            TS_OFFSET: TS.offset_from_parts(parts),
            TS_FRACTION: TS.fraction_from_parts(parts),
        }
    ).drop(_PARTS)


def with_event_parts(df: DataFrame) -> DataFrame:
    """Add the normalized event name and the coerced amount."""
    missing = {}
    if EVENT_NORM not in df.columns:
        missing[EVENT_NORM] = normalize_event(F.col("event"))
    if AMOUNT_VALUE not in df.columns:
        missing[AMOUNT_VALUE] = coerce_number(F.col("amount"), 0.0)
    return df.withColumns(missing) if missing else df


def with_derived(df: DataFrame) -> DataFrame:
    return with_event_parts(with_time_parts(df))


def drop_derived(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in DERIVED_COLUMNS if c in df.columns])


def local() -> F.Column:
    return F.col(TS_LOCAL)


def offset() -> F.Column:
    return F.col(TS_OFFSET)


def fraction() -> F.Column:
    return F.col(TS_FRACTION)
