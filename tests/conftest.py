"""Shared fixtures: one local Spark session for the whole test run.

The session deliberately uses a non-UTC time zone, so every time result is
checked to be independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="landfall-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("landfall-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("landfall.output.root", f"{scratch}/out")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="landfall-case-")


def lines_frame(spark, lines, file_name="landing/events/2026-01-11/0900-web-aa.jsonl", received_at="2026-01-11 10:00:00"):
    """A landing-lines table holding ``lines`` as one file, numbered from 1."""
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    from pyspark.sql import functions as F

    return df.withColumn("received_at", F.to_timestamp(F.lit(received_at))).select(
        "file_name", "line_no", "received_at", "line"
    )
