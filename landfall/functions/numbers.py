"""Number coercion for amount text.

Amounts arrive as JSON numbers (read as their text) or as strings.  A value
is a number when, after trimming white space, it is an optional sign, digits
with an optional fraction (or a fraction alone) and an optional exponent; the
words nan, inf and infinity in any case, optionally signed, are the special
values.  Everything else (``abc``, ``1,234.50``, ``1_000``, blank, null) is not
a number.  The parse itself is Spark's cast to double, which rounds exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.text import strip_white_space

# Decimal number text accepted by the coercion, after trimming.
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
# Special values in any case, matched on the trimmed text.
NAN_TEXT = r"(?i)^[+-]?nan\z"
POS_INF_TEXT = r"(?i)^\+?inf(?:inity)?\z"
NEG_INF_TEXT = r"(?i)^-inf(?:inity)?\z"


def parse_number(col: Column) -> Column:
    """Parse amount text to DOUBLE; null when it is not a number."""
    text = strip_white_space(col)
    return (
        F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
        .when(text.rlike(NAN_TEXT), F.lit(float("nan")))
        .when(text.rlike(POS_INF_TEXT), F.lit(float("inf")))
        .when(text.rlike(NEG_INF_TEXT), F.lit(float("-inf")))
    )


def coerce_number(col: Column, default: float = 0.0) -> Column:
    """Amount as DOUBLE; null, blank and unparseable text give ``default``."""
    return F.coalesce(parse_number(col), F.lit(float(default)))


def coerce_number_fill_nan(col: Column) -> Column:
    """As :func:`coerce_number` with default 0, and NaN also becomes 0."""
    return F.nanvl(coerce_number(col, 0.0), F.lit(0.0))


def cast_number_strict(col: Column, present: Column) -> Column:
    """Amount as DOUBLE, failing the job on anything that is not a number.

    ``present`` tells whether the record has the amount key at all; an absent
    amount is 0.  A present amount that is null, blank or junk raises.
    """
    parsed = parse_number(col)
    return (
        F.when(~present, F.lit(0.0))
        .when(parsed.isNotNull(), parsed)
        .otherwise(
            F.raise_error(
                F.concat(
                    F.lit("amount is not a number: "),
                    F.coalesce(F.concat(F.lit("'"), col, F.lit("'")), F.lit("null")),
                )
            ).cast("double")
        )
    )
