"""Table profiles: null counts per column and inferred or declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

PROFILE_COLUMNS = ("stage", "column_name", "data_type", "rows", "columns")


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: the number of nulls (and NaNs for floating columns).

    All counts come from one global aggregate, then an unpivot.
    """
    names = columns or df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    counts = []
    for name in names:
        c = F.col(name)
        missing = c.isNull()
        if isinstance(types[name], (DoubleType, FloatType)):
            missing = missing | F.isnan(c)
        counts.append(F.count_if(missing).alias(name))
    wide = df.agg(*counts)
    return wide.unpivot([], names, "column_name", "nulls")


def declared_profile(df: DataFrame, stage: str) -> DataFrame:
    """One row per column of ``df`` with its declared type and the table's size."""
    spark = df.sparkSession
    fields = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    meta = spark.createDataFrame(fields, "column_name string, data_type string")
    size = df.agg(F.count(F.lit(1))).scalar()
    return meta.select(
        F.lit(stage).alias("stage"),
        "column_name",
        "data_type",
        size.alias("rows"),
        F.lit(len(fields)).cast("long").alias("columns"),
    )


def inferred_json_profile(lines: DataFrame, stage: str, line_col: str = "line") -> DataFrame:
    """Columns and inferred types of JSON object lines.

    Every top-level key found in any record is a column.  Its type merges
    the types of all its values (``schema_of_variant_agg``), so a key holding
    both text and numbers gets the open type ``VARIANT``, never a numeric one.
    Keys and types come from one grouped aggregate over the exploded
    key-value pairs, which combines partially before the shuffle.
    """
    pairs = lines.select(F.explode(F.from_json(F.col(line_col), "MAP<STRING, VARIANT>")).alias("key", "value"))
    per_key = pairs.groupBy("key").agg(F.schema_of_variant_agg("value").alias("data_type"))
    rows = lines.agg(F.count(F.lit(1))).scalar()
    columns = per_key.agg(F.count(F.lit(1))).scalar()
    return per_key.select(
        F.lit(stage).alias("stage"),
        F.col("key").alias("column_name"),
        "data_type",
        rows.alias("rows"),
        columns.alias("columns"),
    )
