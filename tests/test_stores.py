"""Erasure and release of stored records, stopped at any step and run again."""

from __future__ import annotations

import glob
import json
import os

import pytest

from landfall.plans import stores


class Stopped(Exception):
    pass


def stop_after(monkeypatch, steps: int) -> None:
    """Let ``steps`` journal steps finish and stop in the middle of the next one."""
    done, whole = [], stores.once

    def once(spark, path, write):
        if len(done) == steps:
            write()
            raise Stopped
        done.append(path)
        return whole(spark, path, write)

    monkeypatch.setattr(stores, "once", once)


def files(path: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_release_moves_each_record_once(spark, scratch_dir, monkeypatch):
    record = lambda user: json.dumps({"event_id": "e1", "user_id": user, "event": "view", "ts": "2026-01-05T08:00:00+07:00"})
    rows = [(record("u1"), "d1")] * 3 + [(record("u1"), "d2"), (record("u2"), "d2"), (record("uu"), "d2"), (record("uu"), "d2"), ("[]", "d3")]
    spark.createDataFrame(rows, "line string, date string").write.partitionBy("date").parquet(f"{scratch_dir}/store")
    earlier = spark.createDataFrame([("kept", 1)], "file_name string, line_no long")
    earlier.selectExpr("*", *[f"string(null) as {c}" for c in stores.EVENT_FIELDS], "array('ts') as present_keys").write.parquet(f"{scratch_dir}/raw")
    release = lambda journal: stores.release_quarantined(spark, f"{scratch_dir}/store", f"{scratch_dir}/raw", f"{scratch_dir}/{journal}")
    for steps in range(4):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            stop_after(patch, steps)
            release("journal")
    assert release("journal").count() == 2 and release("later").count() == 0
    assert sorted(map(str, (r.user_id for r in spark.read.parquet(f"{scratch_dir}/raw").collect()))) == ["None", "u1", "u2"]
    assert sorted(r.line for r in spark.read.parquet(f"{scratch_dir}/store").collect()) == sorted([record("uu")] * 2 + ["[]"])


def test_journal_is_written_once_and_compressed_well(spark, scratch_dir):
    for size in (3, 5):
        assert stores.once(spark, f"{scratch_dir}/kept", lambda: spark.range(size)).count() == 3
    assert glob.glob(f"{scratch_dir}/kept/*.zstd.parquet")
