"""Removing records from stored tables, safe to stop and run again.

Spark replaces whole partitions.  A stop between dropping an old partition and
placing its new one would lose rows, so what stays is first written to a
journal.  A rerun with the same journal goes on from the last step that was
finished, and does nothing once all are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators.validation import validate_annotate
from landfall.session import path_exists
from landfall.sources import sinks
from landfall.sources.jsonl import EVENT_FIELDS, is_one_object, scan_jsonl

RAW_COLUMNS = ("file_name", "line_no", *EVENT_FIELDS, "present_keys")


def once(spark: SparkSession, path: str, write: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, written now unless an earlier run finished it."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write().write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def read_store(spark: SparkSession, path: str, partitions: Sequence[str]) -> DataFrame:
    """A partitioned table whose partition values stay text."""
    columns = spark.read.parquet(path).schema
    for name in partitions:
        columns[name].dataType = sinks.T.StringType()
    return sinks.read_partitioned(spark, path, columns)


def remove_rows(spark: SparkSession, path: str, partitions: Sequence[str], mark: Callable[[DataFrame], DataFrame], journal: str) -> DataFrame:
    """Remove the rows for which ``mark`` adds a true ``gone`` column.

    Rewrites only the partitions that hold such rows; all other files stay as
    they are.  Returns ``gone`` and ``kept`` rows per partition, as counted
    before the removal.
    """
    marked = lambda: mark(read_store(spark, path, partitions))
    counts = once(spark, f"{journal}/counts", lambda: marked().groupBy(*partitions).agg(F.count_if("gone").alias("gone"), F.count_if(~F.col("gone")).alias("kept")))
    touched = counts.where("gone > 0").select(*partitions)
    kept = once(spark, f"{journal}/kept", lambda: marked().join(touched, list(partitions), "left_semi").where(~F.col("gone")).drop("gone"))

    def replaced() -> DataFrame:
        sinks.sink_parquet_partitioned(kept, path, partitions)
        # A partition of which nothing is left gets an empty file.
        for row in counts.where("gone > 0 and kept = 0").select(*partitions).collect():
            folder = "/".join(f"{name}={row[name]}" for name in partitions)
            kept.drop(*partitions).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")
        return counts.limit(0)

    once(spark, f"{journal}/replaced", replaced)
    return counts


def erase_users(spark: SparkSession, users: Sequence[str], journal: str, hourly: str, clean: str, quarantine: str) -> DataFrame:
    """Erase all records of ``users`` from three stores, given by their paths.

    ``hourly`` and ``clean`` have a ``user_id``; ``quarantine`` holds raw lines.
    Ids compare as exact text, and records without one stay.  Returns records
    ``erased`` and ``remaining`` per store and date.
    """

    def of_users(user: Column) -> Callable[[DataFrame], DataFrame]:
        return lambda rows: rows.withColumn("gone", F.coalesce(user.isin(*users), F.lit(False)))

    in_line = F.from_json("line", "user_id STRING")["user_id"]
    report = None
    for name, path, partitions, user in (
        ("hourly", hourly, ["date", "hour"], F.col("user_id")), ("clean", clean, ["date"], F.col("user_id")), ("quarantine", quarantine, ["date"], in_line)
    ):
        counts = remove_rows(spark, path, partitions, of_users(user), f"{journal}/{name}")
        part = counts.groupBy(F.lit(name).alias("store"), "date").agg(F.sum("gone").alias("erased"), F.sum("kept").alias("remaining"))
        report = part if report is None else report.union(part)
    return report


def release_quarantined(spark: SparkSession, quarantine: str, raw_table: str, journal: str) -> DataFrame:
    """Move records that pass today's rules from the quarantine to the raw table.

    Equal lines are copies of one record, which is added once while all its
    copies leave.  Lines that are invalid or not one JSON object stay.  Returns
    the released lines.  A record's ``file_name`` in the raw table names its
    line by a digest, so a rerun adds only what is missing.
    """

    def valid_lines() -> DataFrame:
        lines = read_store(spark, quarantine, ["date"]).where(is_one_object(F.col("line"))).select("line").distinct()
        return validate_annotate(scan_jsonl(lines)).where("ok").select(
            F.concat(F.lit("quarantine/"), F.sha2("line", 256)).alias("file_name"), F.lit(1).cast("long").alias("line_no"), *EVENT_FIELDS, "present_keys", "line"
        )

    released = once(spark, f"{journal}/released", valid_lines)
    records = released.select(*RAW_COLUMNS)
    if path_exists(spark, raw_table):
        records = records.join(spark.read.schema(records.schema).parquet(raw_table).select("file_name"), "file_name", "left_anti").select(*RAW_COLUMNS)
    records.write.mode("append").parquet(raw_table)
    lines = released.select("line", F.lit(True).alias("gone"))
    remove_rows(spark, quarantine, ["date"], lambda rows: rows.join(lines, "line", "left").withColumn("gone", F.coalesce("gone", F.lit(False))), journal)
    return released.select("line")
