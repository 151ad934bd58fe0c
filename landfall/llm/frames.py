"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.session import checkpoint_dir

def spare_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each lengthened until ``df`` has no such column."""
    taken, found = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        found.append(name)
    return found


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the checkpoint folder and read back.

    Readers take only the columns they need, unlike those of a checkpoint.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: Sequence[Sequence], schema: str) -> DataFrame:
    """A table of a few driver-side rows, as a literal inside the plan."""
    names = [field.split()[0] for field in schema.split(", ")]
    literal = F.lit(json.dumps([dict(zip(names, row)) for row in rows]))
    return spark.range(1).select(F.inline(F.from_json(literal, f"array<struct<{schema}>>")))


def random_order(seed: int, *columns: Column) -> Column:
    """A random long that depends only on the seed and the row's content."""
    return F.xxhash64(F.lit(seed), *columns)


def with_positions(
    rows: DataFrame, outline: DataFrame, group: str, order: Column, ties: Sequence[Column], runs: int, position: str
) -> DataFrame:
    """``rows`` with a gapless ``position`` from 0 in every ``group``.

    ``order`` is a random long.  It splits each group into ``runs`` of similar
    size, so that no task sorts a whole group.  ``outline`` has the same rows
    in fewer columns; it is counted to find where each run starts.
    """
    run, first, place = spare_names(rows, "run", "first", "place")
    of_run = F.pmod(F.shiftrightunsigned(order, 20), F.lit(runs))
    sizes = outline.groupBy(group, of_run.alias(run)).count()
    before = Window.partitionBy(group).orderBy(run).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, run, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first))
    within = Window.partitionBy(group, run).orderBy(order, *ties)
    return (
        rows.withColumn(run, of_run)
        .withColumn(place, F.row_number().over(within))
        .join(F.broadcast(starts), [group, run])
        .withColumn(position, F.col(first) + F.col(place) - 1)
        .drop(run, first, place)
    )
