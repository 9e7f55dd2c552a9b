"""Clocks: the fixed UTC-5 hour and wall clocks do not depend on the session zone."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from siteseries.functions.clock import ntz_hour_index, ntz_hours_between, ntz_micros, wall_clock
from siteseries.plans import power

from .rows import power as power_rows

CASES = [
    ("2018-07-01T00:30:00-04:00", dt.datetime(2018, 6, 30, 23, 0)),
    ("2021-03-14T01:59:00-05:00", dt.datetime(2021, 3, 14, 1, 0)),
    ("2021-03-14T03:00:00-04:00", dt.datetime(2021, 3, 14, 2, 0)),
    ("2021-11-07T01:30:00-04:00", dt.datetime(2021, 11, 7, 0, 0)),
    ("2021-11-07T01:30:00-05:00", dt.datetime(2021, 11, 7, 1, 0)),
    ("2020-01-01T00:00:00-05:00", dt.datetime(2020, 1, 1, 0, 0)),
    ("2020-02-29T23:10:00-05:00", dt.datetime(2020, 2, 29, 23, 0)),
    ("2020-03-01T04:00:00Z", dt.datetime(2020, 2, 29, 23, 0)),
]


@pytest.mark.parametrize("zone", ["UTC", "America/Toronto", "Asia/Kolkata"])
def test_fixed_offset_hours_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(i, "Z", text, 1.0) for i, (text, _) in enumerate(CASES)]
        rows.append((99, "Z", "2021-03-14T02:30:00", 1.0))  # no offset: dropped
        rows.append((98, "Z", "not a date", 1.0))
        clean = power.build_clean_power(power_rows(spark, rows))
        got = {r["row_id"]: (r["time"], r["MonthDay"], r["Year"]) for r in clean.collect()}
        want = {i: (t, t.strftime("%m-%d"), t.year) for i, (_, t) in enumerate(CASES)}
        assert got == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("zone", ["UTC", "America/Toronto"])
def test_wall_clock_keeps_spring_gap_hour(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("2021-03-14T02:30",), ("2021-02-30T10:00",), ("2021-03-14 02:30",)], "s string")
        got = [r[0] for r in df.select(wall_clock(df.s)).collect()]
        assert got == [dt.datetime(2021, 3, 14, 2, 30), None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("zone", ["UTC", "America/Toronto"])
def test_hour_index_and_hours_between_ignore_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 02:30 on a spring-forward day does not exist on the Toronto civil clock.
        row = spark.sql(
            "SELECT TIMESTAMP_NTZ'2023-03-12 02:30:15.25' AS t, TIMESTAMP_NTZ'2023-03-12 00:00:00' AS a, "
            "TIMESTAMP_NTZ'1969-12-31 22:00:00' AS early"
        ).select(
            ntz_hour_index(F.col("t")).alias("idx"),
            ntz_hour_index(F.col("early")).alias("early_idx"),
            ntz_hours_between(F.col("a"), F.col("t")).alias("fwd"),
            ntz_hours_between(F.col("t"), F.col("a")).alias("back"),
            ntz_micros(F.col("t")).alias("us"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    t = dt.datetime(2023, 3, 12, 2, 30, 15, 250000)
    since = t - dt.datetime(1970, 1, 1)
    assert row.idx == 466274 and row.early_idx == -2
    assert (row.fwd, row.back) == (2, -2)
    assert row.us == since.days * 86_400_000_000 + since.seconds * 1_000_000 + since.microseconds
