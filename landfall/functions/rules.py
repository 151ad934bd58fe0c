"""Data-quality rules for event records, as ordered column conditions.

A rule is an error code, a failure condition and a message, the last two as
Columns.  :func:`verdict` folds an ordered rule list into one ``CASE WHEN``
chain, so the first failing rule decides the error code.  Every condition is
null-safe: a null condition would skip its branch and pass a bad row.

The rule functions take the columns they judge.  :func:`default_rules` binds
them to a record's text fields and to the derived columns of
:mod:`landfall.functions.columns` (normalized event, coerced amount, written
wall clock and offset), which :func:`landfall.operators.validation.validate_annotate`
computes once per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.columns import AMOUNT_VALUE, EVENT_NORM, TS_LOCAL, TS_OFFSET
from landfall.functions.text import WHITE_SPACE

# Keys every record must have; amount is optional.
REQUIRED_KEYS = ("event_id", "user_id", "event", "ts")
# Event types a record may carry, after trimming and lower-casing.
ALLOWED_EVENTS = ("view", "purchase", "refund")
# Error type reported for every rejected record.
ERROR_TYPE = "RecordValidationError"
# Every error code, in rule order.
ERROR_CODES = (
    "missing_keys",
    "event_empty",
    "event_id_prefix",
    "event_id_number",
    "event_not_allowed",
    "purchase_amount",
    "view_amount",
    "refund_amount",
    "user_id_format",
    "ts_format",
    "ts_no_offset",
)

# event_id after its leading 'e': an integer with optional white space around,
# an optional sign and single underscores between digits.
EVENT_ID_NUMBER = rf"(?U)^e{WHITE_SPACE}*[+-]?\d+(?:_\d+)*{WHITE_SPACE}*\z"
# user_id: a lower-case u and one or more decimal digits, nothing else.
USER_ID = r"(?U)^u\d+\z"


@dataclass(frozen=True)
class Rule:
    """One data-quality rule: ``fails`` is a non-null Boolean Column."""

    code: str
    fails: Column
    message: Column


def _quoted(col: Column) -> Column:
    return F.coalesce(F.concat(F.lit("'"), col, F.lit("'")), F.lit("null"))


def missing_keys(present_keys: Column, required: Sequence[str] = REQUIRED_KEYS) -> Column:
    """Required keys absent from ``present_keys``, in ``required`` order."""
    return F.array_except(F.array(*[F.lit(k) for k in required]), F.coalesce(present_keys, F.array().cast("array<string>")))


def any_key_missing(present_keys: Column, required: Sequence[str] = REQUIRED_KEYS) -> Column:
    """True when a required key is absent; a plain Boolean test per key."""
    present = F.lit(True)
    for k in required:
        present = present & F.coalesce(F.array_contains(present_keys, k), F.lit(False))
    return ~present


def event_empty_fails(event_norm: Column) -> Column:
    """True when the normalized event is null or empty."""
    return F.coalesce(event_norm == "", F.lit(True))


def event_id_code(event_id: Column) -> Column:
    """``event_id_prefix``, ``event_id_number`` or null for a passing id."""
    prefix_ok = F.coalesce(F.substring(event_id, 1, 1) == "e", F.lit(False))
    number_ok = F.coalesce(event_id.rlike(EVENT_ID_NUMBER), F.lit(False))
    return F.when(~prefix_ok, F.lit("event_id_prefix")).when(~number_ok, F.lit("event_id_number"))


def event_domain_fails(event_norm: Column, allowed: Sequence[str] = ALLOWED_EVENTS) -> Column:
    return F.coalesce(~event_norm.isin(*allowed), F.lit(True))


def amount_sign_code(event_norm: Column, amount_value: Column) -> Column:
    """Sign rule: purchase above 0, view equal to 0, refund below 0.

    ``amount_value`` is the coerced amount (junk is 0).  NaN passes for
    purchase and refund and fails for a view.
    """
    e, a = event_norm, amount_value
    return (
        F.when((e == "purchase") & (a <= 0), F.lit("purchase_amount"))
        .when((e == "view") & ((a != 0) | F.isnan(a)), F.lit("view_amount"))
        .when((e == "refund") & ~F.isnan(a) & (a >= 0), F.lit("refund_amount"))
    )


def user_id_fails(user_id: Column) -> Column:
    return F.coalesce(~user_id.rlike(USER_ID), F.lit(True))


def timestamp_code(local: Column, offset: Column) -> Column:
    """``ts_format`` when the time is invalid, ``ts_no_offset`` when it has no offset."""
    return F.when(local.isNull(), F.lit("ts_format")).when(offset.isNull(), F.lit("ts_no_offset"))


def default_rules(
    required: Sequence[str] = REQUIRED_KEYS,
    allowed: Sequence[str] = ALLOWED_EVENTS,
) -> list[Rule]:
    """The event rules in evaluation order, over record and derived columns."""
    c = F.col
    missing = missing_keys(c("present_keys"), required)
    event_id = c("event_id")
    prefix_ok = F.coalesce(F.substring(event_id, 1, 1) == "e", F.lit(False))
    number_ok = F.coalesce(event_id.rlike(EVENT_ID_NUMBER), F.lit(False))
    amount_code = amount_sign_code(c(EVENT_NORM), c(AMOUNT_VALUE))
    got_amount = F.concat(F.lit("; amount is "), _quoted(c("amount")))
    listed = ", ".join(sorted(allowed))
    return [
        Rule(
            "missing_keys",
            any_key_missing(c("present_keys"), required),
            F.concat(F.lit("record lacks "), F.array_join(missing, " and ")),
        ),
        Rule("event_empty", event_empty_fails(c(EVENT_NORM)), F.lit("no event name")),
        Rule(
            "event_id_prefix",
            ~prefix_ok,
            F.concat(F.lit("event_id "), _quoted(event_id), F.lit(" does not begin with a lower-case e")),
        ),
        Rule(
            "event_id_number",
            ~number_ok,
            F.concat(F.lit("event_id "), _quoted(event_id), F.lit(" has no whole number after its e")),
        ),
        Rule(
            "event_not_allowed",
            event_domain_fails(c(EVENT_NORM), allowed),
            F.concat(F.lit("event "), _quoted(c(EVENT_NORM)), F.lit(f" is none of: {listed}")),
        ),
        Rule(
            "purchase_amount",
            F.coalesce(amount_code == "purchase_amount", F.lit(False)),
            F.concat(F.lit("a purchase needs a positive amount"), got_amount),
        ),
        Rule(
            "view_amount",
            F.coalesce(amount_code == "view_amount", F.lit(False)),
            F.concat(F.lit("a view needs a zero amount"), got_amount),
        ),
        Rule(
            "refund_amount",
            F.coalesce(amount_code == "refund_amount", F.lit(False)),
            F.concat(F.lit("a refund needs a negative amount"), got_amount),
        ),
        Rule(
            "user_id_format",
            user_id_fails(c("user_id")),
            F.concat(F.lit("user_id "), _quoted(c("user_id")), F.lit(" is not a lower-case u and digits")),
        ),
        Rule("ts_format", c(TS_LOCAL).isNull(), F.concat(F.lit("unreadable event time: "), _quoted(c("ts")))),
        Rule(
            "ts_no_offset",
            c(TS_OFFSET).isNull(),
            F.concat(F.lit("event time without an offset from UTC: "), _quoted(c("ts"))),
        ),
    ]


def verdict_code(rules: Sequence[Rule]) -> Column:
    """The first failing rule's code, or null when every rule passes."""
    code = None
    for rule in rules:
        code = F.when(rule.fails, F.lit(rule.code)) if code is None else code.when(rule.fails, F.lit(rule.code))
    return F.lit(None).cast("string") if code is None else code


def verdict_message(rules: Sequence[Rule], code: Column) -> Column:
    """The message of the rule named by ``code`` (null when ``code`` is null)."""
    message = None
    for rule in rules:
        hit = code == F.lit(rule.code)
        message = F.when(hit, rule.message) if message is None else message.when(hit, rule.message)
    return F.lit(None).cast("string") if message is None else message
