"""Each query with reference SQL returns what DuckDB computes from that SQL.

The tables come from ``$TEST_DATA_DIR``: the ``odd`` copy (nulls, repeated rows
and repeated keys) for every query, and sf0.001 for the flagship path.
"""

from __future__ import annotations

import math

import duckdb
import pytest

from landfall.plans import queries as Q
from landfall.plans.reference_sql import reference_sql
from tests.conftest import data_root

TABLES = ("event_lines", "csv_drops", "processed_events", "quarantine_lines")
SQL = reference_sql()
FLAGSHIP = ("validated_purchase_totals", "validation_summary", "dedupe_keep_first", "scan_jsonl", "hourly_load")


def query_function(name):
    return getattr(Q, f"{name}_query", None) or getattr(Q, name)


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return [c[0] for c in con.description], rows


@pytest.fixture(scope="module")
def utc_spark(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", previous)


def _compare(spark, folder, name):
    cols, want = _duck(folder, SQL[name])
    df = query_function(name)(spark, folder)
    assert df.columns == cols
    assert _rows(df.collect()) == _rows(want)


@pytest.mark.parametrize("name", sorted(SQL))
def test_odd_tables(utc_spark, name):
    _compare(utc_spark, f"{data_root()}/odd", name)


@pytest.mark.parametrize("name", FLAGSHIP)
def test_smallest_scale(utc_spark, name):
    _compare(utc_spark, f"{data_root()}/sf0.001", name)
