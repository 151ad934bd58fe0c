"""Physical plans: no Python evaluation, pruned scans, bounded single-task work."""

from __future__ import annotations

import pytest

from landfall.operators.validation import validate_annotate
from landfall.plans import jobs as J
from landfall.plans import queries as Q
from landfall.sources.jsonl import scan_jsonl
from tests.conftest import data_root, lines_frame
from tests.sample_feed import sample_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scan_reads_only_needed_columns(spark):
    records = Q.feed(spark, f"{data_root()}/sf0.001")
    annotated = J.validate_annotate(J.dedupe_keep_first(records))
    plan = _plan(J.purchase_totals(annotated))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in scan, scan


def test_dedupe_limits_rows_before_the_shuffle(spark):
    records = Q.feed(spark, f"{data_root()}/sf0.001")
    plan = _plan(J.dedupe_keep_first(records))
    assert "WindowGroupLimit" in plan and "Partial" in plan, plan


def test_rules_run_once_however_often_the_verdict_is_read(spark):
    judged = validate_annotate(scan_jsonl(lines_frame(spark, sample_lines())))
    read = judged.where("ok").select("event_id", "ok", "error_code")
    assert read._jdf.queryExecution().optimizedPlan().toString().count(r"^u\d+\z") == 1
    assert read.count() == 8
