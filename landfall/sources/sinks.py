"""Writers: JSON Lines, CSV, Parquet and partitioned layouts.

Sinks drop the engine's helper columns unless asked to keep them.  Partitioned
writes use dynamic partition overwrite, so a run replaces exactly the
partitions it writes and leaves the others intact.  Before a partitioned
write the rows are rebalanced on the partition columns (an AQE rebalance,
which also splits skewed partitions), so each partition gets few files and no
task holds a hot partition alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.columns import DERIVED_COLUMNS
from landfall.session import stored
from landfall.sources.jsonl import EVENT_FIELDS, extra_fields

# Engine columns that never reach an output file.
HELPER_COLUMNS = ("seq", "present_keys", "ts_is_string", "line", "_rn", *DERIVED_COLUMNS)
# Label of the partition for rows without a usable date.
UNKNOWN_DATE = "unknown"


def drop_helpers(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.drop(*[c for c in HELPER_COLUMNS if c in df.columns and c not in keep])


def loadable(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rows as tables store them: all fields of the record, no helpers, no verdict.

    Fields beyond the event fields, whatever their names, go to the map
    ``extra_fields``.
    """
    if "line" in df.columns:
        df = df.withColumn("extra_fields", extra_fields(F.col("line")))
    return drop_helpers(df, keep).drop("ok", "error_code", "error_type", "message")


def sink_jsonl(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write JSON Lines: UTF-8, non-ASCII unescaped, nulls as explicit ``null``."""
    df.write.mode(mode).option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def sink_jsonl_append(df: DataFrame, path: str) -> None:
    """Append JSON Lines, keeping what the folder held; no duplicate check."""
    sink_jsonl(df, path, mode="append")


def read_jsonl_fields(spark: SparkSession, path: str, fields: Sequence[str] = EVENT_FIELDS) -> DataFrame:
    """Read JSON Lines back with every listed field as text."""
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def csv_field(col: F.Column) -> F.Column:
    """One RFC 4180 field: quoted, with quotes doubled, when it holds a comma,
    quote or line break; null becomes an empty field; white space is kept."""
    text = F.coalesce(col.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text)


def sink_csv(df: DataFrame, path: str, columns: Sequence[str] = EVENT_FIELDS, file_bytes: int = 128 << 20) -> None:
    """Write RFC 4180 CSV with a header line and exactly ``columns``, in order.

    Lines end in CRLF; values are written exactly (a line break inside a
    quoted value stays as it was).  Up to ``file_bytes`` of text go to one file.
    More is spread over as many files as needed, by a random number per row;
    each is one folder ``_file=N`` whose file starts with the header, so every
    file reads on its own.
    """
    spark = df.sparkSession
    existing = set(df.columns)
    values = [(F.col(c) if c in existing else F.lit(None)) for c in columns]
    # Stored once: the text is measured before it is written, and the random numbers stay.
    text = stored(df.select(F.concat_ws(",", *[csv_field(v) for v in values]).alias("value"), F.rand(seed=1).alias("_spread")))
    size = text.agg(F.sum(F.octet_length("value") + 2)).first()[0] or 0
    n = -(-size // file_bytes) or 1
    body = text.select("value", F.floor(F.col("_spread") * n).cast("int").alias("_file"), F.lit(1).alias("_order"))
    header = spark.range(n).select(
        F.lit(",".join(columns)).alias("value"), F.col("id").cast("int").alias("_file"), F.lit(0).alias("_order")
    )
    laid = body.unionByName(header).repartition(n, "_file").sortWithinPartitions("_file", "_order")
    laid.drop("_order").write.mode("overwrite").option("lineSep", "\r\n").partitionBy("_file").text(path)


def sink_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def sink_parquet_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    mode: str = "overwrite",
) -> None:
    """Write Parquet partition folders; overwrite replaces only partitions written."""
    balanced = df.hint("rebalance", *partition_cols)
    (
        balanced.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def sink_parquet_by_date(df: DataFrame, path: str, date_col: str, mode: str = "overwrite") -> None:
    """Write ``date=<date_col>`` partitions; a null date goes to ``date=unknown``."""
    dated = df.withColumn("date", F.coalesce(F.col(date_col).cast("string"), F.lit(UNKNOWN_DATE)))
    sink_parquet_partitioned(dated, path, ["date"], mode)


def sink_parquet_by_date_hour(df: DataFrame, path: str, date_col: str = "event_date", hour_col: str = "event_hour") -> None:
    """Write ``date=…/hour=…`` partitions; the source columns stay in the files."""
    laid = df.withColumns(
        {
            "date": F.coalesce(F.col(date_col), F.lit(UNKNOWN_DATE)),
            "hour": F.coalesce(F.col(hour_col), F.lit(UNKNOWN_DATE)),
        }
    )
    sink_parquet_partitioned(laid, path, ["date", "hour"], "overwrite")


def sink_parquet_batch_date(df: DataFrame, path: str, date_label_col: str = "date_label") -> None:
    """Write the whole batch into one partition named by its first row's date label.

    "First" is the smallest ``seq`` when the frame has it, else the smallest
    (file name, line number).  The label is one scalar aggregate; the rows
    are not gathered anywhere.
    """
    position = F.col("seq") if "seq" in df.columns else F.struct("file_name", "line_no")
    first = df.agg(F.min_by(F.col(date_label_col), position)).scalar()
    sink_parquet_partitioned(drop_helpers(df.withColumn("date", first)).drop(date_label_col), path, ["date"], "overwrite")


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read partitioned Parquet with a given schema, so ``hour=09`` stays text."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def quarantine_lines(rejects: DataFrame, path: str, mode: str = "append", line_col: str = "line") -> None:
    """Write rejected records exactly as they arrived, one raw line each."""
    rejects.select(F.col(line_col).alias("value")).write.mode(mode).text(path)


def quarantine_records(rejects: DataFrame, path: str, mode: str = "append", fields: Sequence[str] = EVENT_FIELDS) -> None:
    """Write rejected typed records (no raw line) as JSON Lines of their fields."""
    sink_jsonl(rejects.select(*fields), path, mode)


def quarantine_by_date(rejects: DataFrame, path: str, date_col: str, line_col: str = "line", mode: str = "append") -> None:
    """Write raw rejected lines under ``date=<date_col>`` (``unknown`` when null).

    Overwriting replaces only the dates written.
    """
    dated = rejects.select(
        F.coalesce(F.col(date_col).cast("string"), F.lit(UNKNOWN_DATE)).alias("date"),
        F.col(line_col).alias("value"),
    )
    dated.hint("rebalance", "date").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("date").text(path)
