"""Quality rules for documents and for the hosts they come from.

A document is measured on its own first.  Hosts whose documents fail too often
then lose all their documents.  A host with few documents says little about
itself, so its failure rate is drawn toward the rate of all hosts by a beta
prior fitted to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.frames import spare_names

SPACE = " \t\n\x0b\x0c\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def bound_to(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also inside array lambdas."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in ``words``."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    def starts_of_repeats(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bound_to(
            placed,
            lambda p: F.transform(
                F.filter(
                    p,
                    lambda x, i: F.coalesce(F.get(p, i + 1)["h"] == x["h"], F.lit(False))
                    | ((i > 0) & (F.get(p, F.greatest(i - 1, F.lit(0)))["h"] == x["h"])),
                ),
                lambda x: x["i"],
            ),
        )
        return F.sort_array(repeated)

    def counted(windows: Column) -> Column:
        unique = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(unique, F.lit(0).cast("bigint")).otherwise(bound_to(starts_of_repeats(windows), covered))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) < 4, F.lit(0).cast("bigint")).otherwise(bound_to(windows, counted))


def measure_documents(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated_percent: int = 50) -> DataFrame:
    """``docs`` with the measures of each whole text and ``base_failed``.

    Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, and
    replaces input columns of these names.  A null text counts as empty.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    words, lines = spare_names(docs, "words", "lines")
    stripped = F.btrim(body, F.lit(SPACE))
    has_word = lambda line: F.length(F.translate(line, SPACE, "")) > 0
    measures = F.struct(
        F.length(F.translate(body, SPACE, "")).cast("bigint").alias("word_chars"),
        (F.length(body) - F.length(F.translate(body, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        bound_to(
            F.filter(F.split(body, "\n"), has_word),
            lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("bigint"),
        ).alias("n_dup_lines"),
        bound_to(
            F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, SPACES)),
            lambda w: F.struct(F.size(w).cast("bigint").alias("n"), repeated_window_words(w).alias("repeated")),
        ).alias("words"),
    )
    (found,) = spare_names(docs, "found")
    measured = docs.withColumn(found, measures)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return (
        measured.withColumn("n_words", F.col(found)["words"]["n"])
        .withColumn("word_chars", F.col(found)["word_chars"])
        .withColumn("n_symbols", F.col(found)["n_symbols"])
        .withColumn("n_dup_lines", F.col(found)["n_dup_lines"])
        .withColumn("n_repeat_words", F.col(found)["words"]["repeated"])
        .drop(found)
        .withColumn("base_failed", failed)
    )


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Beta distribution fitted by moments to the failure rates of ``hosts``.

    ``hosts`` has ``n`` documents and ``failed`` of them per row.  The spread
    that sampling alone explains is taken off before the fit.
    """
    rate = F.col("failed") / F.col("n")
    row = hosts.agg(
        F.sum("failed").alias("failed"), F.sum("n").alias("n"), F.count("*").alias("hosts"),
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("var"), F.avg(1 / F.col("n")).alias("inverse"),
    ).first()
    if not row["hosts"]:
        return 1.0, 1.0
    mean = (row["failed"] + 0.5) / (row["n"] + 1)
    spread = mean * (1 - mean)
    between = max(row["var"] - spread * row["inverse"], spread / 1000)
    strength = max(spread / between - 1, 1.0)
    return mean * strength, (1 - mean) * strength


def apply_host_rules(measured: DataFrame, host: str, max_rate: float = 0.5) -> DataFrame:
    """``measured`` with ``host_failure_rate`` and ``kept``.

    A document is kept if it passed its own rules and its host's shrunken
    failure rate is at most ``max_rate``.  A document without a host is judged
    by its own rules and has a null rate.  Reads ``base_failed``.
    """
    measured = measured.drop("host_failure_rate", "kept")
    key = F.col(f"`{host}`")
    (name,) = spare_names(measured, "host_key")
    hosts = measured.where(key.isNotNull()).groupBy(key.alias(name)).agg(
        F.count("*").alias("n"), F.count_if("base_failed").alias("failed")
    )
    alpha, beta = beta_prior(hosts)
    rates = hosts.select(name, ((F.col("failed") + alpha) / (F.col("n") + alpha + beta)).alias("host_failure_rate"))
    return (
        measured.join(rates, key == F.col(name), "left")
        .drop(name)
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("host_failure_rate", F.lit(0.0)) <= max_rate))
    )
