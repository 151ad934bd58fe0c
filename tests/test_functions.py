"""Column functions on small hand-built inputs, including odd values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from landfall.functions import numbers as N
from landfall.functions import timestamps as TS
from landfall.functions.text import is_blank, normalize_event


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}").orderBy("i")


def test_coerce_number_values(spark):
    values = ["12.50", " 12.00 ", "1e3", ".5", "5.", "-30.0", "+7", "abc", "1,234.50", "1_000", "", "  ", None,
              "nan", "NaN", "-inf", "Infinity", "0x1p3", "1d", "true", "0.1"]
    got = [r[0] for r in _one_col(spark, values).select(N.coerce_number(F.col("v"), 0.0)).collect()]
    want = [12.5, 12.0, 1000.0, 0.5, 5.0, -30.0, 7.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
            float("nan"), float("nan"), float("-inf"), float("inf"), 0.0, 0.0, 0.0, 0.1]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (math.isnan(g) and math.isnan(w)) or g == w, (g, w)


def test_coerce_number_default_and_fill_nan(spark):
    df = _one_col(spark, ["abc", "nan", "inf", "2"])
    assert [r[0] for r in df.select(N.coerce_number(F.col("v"), -1.0)).collect()][0] == -1.0
    got = [r[0] for r in df.select(N.coerce_number_fill_nan(F.col("v"))).collect()]
    assert got == [0.0, 0.0, float("inf"), 2.0]


def test_normalize_event_unicode_white_space(spark):
    values = ["  Purchase\t", "\nVIEW\r", " refund　", "add to cart", None, "", "\t"]
    got = [r[0] for r in _one_col(spark, values).select(normalize_event(F.col("v"))).collect()]
    assert got == ["purchase", "view", "refund", "add to cart", None, "", ""]
    blank = [r[0] for r in _one_col(spark, ["", " ", "\r", " ", "x", " x "]).select(is_blank(F.col("v"))).collect()]
    assert blank == [True, True, True, True, False, False]


def _parse(spark, values):
    df = _one_col(spark, values).withColumn("parts", TS.iso_parts(F.col("v")))
    df = df.withColumns({"local": TS.local_from_parts(F.col("parts")), "offset": TS.offset_from_parts(F.col("parts")),
                         "frac": TS.fraction_from_parts(F.col("parts"))})
    return df.select(
        "v",
        F.col("local").cast("string").alias("local"),
        "offset",
        TS.utc_text(F.col("local"), F.col("offset"), F.col("frac")).alias("utc"),
        TS.ntz_date_text(TS.zone_clock(F.col("local"), F.col("offset"))).alias("bkk_date"),
        TS.ntz_hour_text(TS.zone_clock(F.col("local"), F.col("offset"))).alias("bkk_hour"),
    ).collect()


def test_iso_shapes_and_offsets(spark):
    rows = {r.v: r for r in _parse(spark, [
        "2026-01-11T09:05:00+07:00", "2025-03-04T18:30:00Z", "2026-01-11 02:05:00+0000", "2026-01-11T09:05:00+07",
        "20260111T090500+0700", "2026-01-11T09:05:05.12+07:00", "2026-01-11T09:05", "2026-01-11",
        "2026-01", "2026-02-30T10:00:00+07:00", "11/01/2026 09:05", "2026-01-11T09:05:00+7", "2026-01-11T24:00:00Z",
        "2026-01-11T09:05:00+24:00", "2026-01-11T09:05:00.1234567Z", "2026-0111T09:05:00Z", "2026-01-11T09:05:00Z\n",
    ])}
    assert rows["2026-01-11T09:05:00+07:00"].utc == "2026-01-11T02:05:00+00:00"
    assert rows["2025-03-04T18:30:00Z"].bkk_date == "2025-03-05" and rows["2025-03-04T18:30:00Z"].bkk_hour == "01"
    assert rows["2026-01-11 02:05:00+0000"].utc == "2026-01-11T02:05:00+00:00"
    assert rows["2026-01-11T09:05:00+07"].offset == "+07:00"
    assert rows["20260111T090500+0700"].utc == "2026-01-11T02:05:00+00:00"
    assert rows["2026-01-11T09:05:05.12+07:00"].utc == "2026-01-11T02:05:05.120000+00:00"
    assert rows["2026-01-11T09:05"].local == "2026-01-11 09:05:00" and rows["2026-01-11T09:05"].offset is None
    assert rows["2026-01-11"].local == "2026-01-11 00:00:00" and rows["2026-01-11"].utc is None
    for bad in ["2026-01", "2026-02-30T10:00:00+07:00", "11/01/2026 09:05", "2026-01-11T09:05:00+7",
                "2026-01-11T24:00:00Z", "2026-01-11T09:05:00+24:00", "2026-01-11T09:05:00.1234567Z",
                "2026-0111T09:05:00Z", "2026-01-11T09:05:00Z\n"]:
        assert rows[bad].local is None, bad


def test_same_instant_in_three_spellings(spark):
    df = _one_col(spark, ["2026-01-11T09:05:00+07:00", "2026-01-11T02:05:00Z", "2026-01-11 02:05:00+0000"])
    got = {r[0] for r in df.select(TS.parse_instant(F.col("v")).cast("long")).collect()}
    assert len(got) == 1


def test_lenient_parse_reads_no_offset_as_utc(spark):
    df = _one_col(spark, ["2026-01-11T09:05:00", "2026-01-11", "2026-01", None])
    got = [r[0] for r in df.select(F.unix_seconds(TS.parse_instant_lenient(F.col("v")))).collect()]
    assert got[0] == 1768122300 and got[1] == 1768089600 and got[2] is None and got[3] is None


def test_date_prefix_and_ingest_date(spark):
    values = ["2026-01-11T23:30:00-05:00", "11/01/2026 09:05", "2026-02-30T10:00:00", "2026-01", None, "20260111T0"]
    df = _one_col(spark, values)
    got = df.select(TS.date_prefix(F.col("v")).alias("p"), TS.ingest_date(F.col("v")).cast("string").alias("d")).collect()
    assert [r.p for r in got] == ["2026-01-11", "11/01/2026", "2026-02-30", "unknown", "unknown", "20260111T0"]
    assert [r.d for r in got] == ["2026-01-11", None, None, None, None, None]
    flagged = spark.createDataFrame([("1767252011", False), ("1767252011", True)], "v string, s boolean")
    assert [r[0] for r in flagged.select(TS.date_prefix(F.col("v"), F.col("s"))).collect()] == ["unknown", "1767252011"]


def test_cast_number_strict_fails_on_junk(spark):
    import pytest

    ok = spark.createDataFrame([("12.5", True), (None, False)], "v string, p boolean")
    assert [r[0] for r in ok.select(N.cast_number_strict(F.col("v"), F.col("p"))).collect()] == [12.5, 0.0]
    bad = spark.createDataFrame([("abc", True)], "v string, p boolean")
    with pytest.raises(Exception, match="amount is not a number"):
        bad.select(N.cast_number_strict(F.col("v"), F.col("p"))).collect()
