"""Validation: verdict columns, strict gate, split and summary.

:func:`validate_annotate` adds ``ok``, ``error_code``, ``error_type`` and
``message`` to every record and changes nothing else, so valid rows go on
unmodified and rejects can be written exactly as they came.  ``ok`` is never
null.  Validation does no I/O; quarantine is a separate sink.

The costly inputs of the rules (ISO-8601 parse, normalized event, coerced
amount) are computed once per row as helper columns, the error code in a step
of its own, and ``ok``, ``error_type`` and ``message`` from the code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import DERIVED_COLUMNS
from landfall.functions.rules import ALLOWED_EVENTS, ERROR_TYPE, REQUIRED_KEYS, Rule, default_rules, verdict_code, verdict_message
from landfall.operators.derived import with_derived
from landfall.sources.jsonl import held

VERDICT_COLUMNS = ("ok", "error_code", "error_type", "message")


def validate_annotate(
    records: DataFrame,
    rules: Sequence[Rule] | None = None,
    required: Sequence[str] = REQUIRED_KEYS,
    allowed: Sequence[str] = ALLOWED_EVENTS,
    keep_derived: bool = False,
) -> DataFrame:
    """Add one verdict per record from ordered rules; the first failure wins.

    With ``keep_derived`` the helper columns stay for later time and amount
    functions; otherwise only the verdict columns are added.
    """
    chosen = list(rules) if rules is not None else default_rules(required, allowed)
    added = [c for c in DERIVED_COLUMNS if c not in records.columns]
    # Held, or the chain of rules would be repeated in every filter on ``ok`` and make
    # the generated code of its projection too long for the JVM to compile.
    coded = with_derived(records).withColumn("error_code", held(verdict_code(chosen)))
    code = F.col("error_code")
    judged = coded.withColumns(
        {
            "ok": code.isNull(),
            "error_type": F.when(code.isNotNull(), F.lit(ERROR_TYPE)),
            "message": verdict_message(chosen, code),
        }
    )
    ordered = judged.select(*[c for c in judged.columns if c not in VERDICT_COLUMNS], *VERDICT_COLUMNS)
    return ordered if keep_derived else ordered.drop(*added)


def validate_strict(records: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Pass every record through unchanged, or fail the job on an invalid one.

    The check is a filter that calls ``raise_error`` with the error code and
    message of an invalid row, so no action can finish (and no write commit)
    while an invalid row exists.
    """
    return gate_on_verdict(validate_annotate(records, rules))


def gate_on_verdict(annotated: DataFrame) -> DataFrame:
    """Fail the job on any judged record that is not ok; drop the verdict columns.

    ``annotated`` carries the verdict columns.  When they were computed below
    a shuffle (as by keep-first dedupe), the gate reads them as plain columns.
    """
    gated = annotated.where(
        F.when(
            ~F.col("ok"),
            F.raise_error(F.concat(F.lit("invalid record ["), F.col("error_code"), F.lit("]: "), F.col("message"))),
        ).otherwise(F.lit(True))
    )
    return gated.drop(*VERDICT_COLUMNS)


def split_valid_invalid(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split annotated records into (valid, invalid); together they are the input."""
    return annotated.where(F.col("ok")), annotated.where(~F.col("ok"))


def with_side(annotated: DataFrame, out: str = "side") -> DataFrame:
    """Label each annotated record ``valid`` or ``invalid``."""
    return annotated.withColumn(out, F.when(F.col("ok"), F.lit("valid")).otherwise(F.lit("invalid")))


def validation_summary(annotated: DataFrame) -> DataFrame:
    """One row per outcome that occurs: ``valid`` or the error code, with a count."""
    outcome = F.when(F.col("ok"), F.lit("valid")).otherwise(F.col("error_code"))
    return annotated.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))
