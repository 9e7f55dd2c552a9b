"""Daylight-saving duplicate repair and the other repair policies, on built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from siteseries.operators import repair
from siteseries.plans import power

from .rows import power as power_rows
from .rows import utc5


def times(df):
    return {r["row_id"]: r["time"] for r in df.select("row_id", "time").collect()}


def t(text):
    return dt.datetime.fromisoformat(text)


def test_nearest_repair_golden_cases(spark):
    rows = [
        # 2019-11-03: anchor 773 at 23:00, 00:00 missing, two readings at 01:00.
        (1, "Z", utc5("2019-11-02 23:00"), 773.0), (17194, "Z", utc5("2019-11-03 01:00"), 712.0),
        (22988, "Z", utc5("2019-11-03 01:00"), 686.0), (2, "Z", utc5("2019-11-03 02:00"), 700.0),
        # 2020-11-01: the closer reading also has the lower id.
        (3, "Z", utc5("2020-10-31 23:00"), 2459.0), (5475, "Z", utc5("2020-11-01 01:00"), 2212.0),
        (5476, "Z", utc5("2020-11-01 01:00"), 2737.0),
        # The closer reading has the higher id.
        (4, "Z", utc5("2021-11-06 23:00"), 100.0), (10, "Z", utc5("2021-11-07 01:00"), 300.0),
        (11, "Z", utc5("2021-11-07 01:00"), 110.0),
        # 2023-03-12 02:00 twice with 01:00 present: no gap, left alone.
        (5, "Z", utc5("2023-03-12 00:00"), 50.0), (6, "Z", utc5("2023-03-12 01:00"), 51.0),
        (7, "Z", utc5("2023-03-12 02:00"), 52.0), (8, "Z", utc5("2023-03-12 02:00"), 53.0),
    ]
    out = times(power.build_clean_power(power_rows(spark, rows)))
    assert out[17194] == t("2019-11-03 00:00") and out[22988] == t("2019-11-03 01:00")
    assert out[5475] == t("2020-11-01 00:00") and out[5476] == t("2020-11-01 01:00")
    assert out[11] == t("2021-11-07 00:00") and out[10] == t("2021-11-07 01:00")
    assert out[7] == t("2023-03-12 02:00") and out[8] == t("2023-03-12 02:00")


def test_nearest_repair_leaves_unclear_patterns(spark):
    rows = [
        # Equal distances: the lower row id moves.
        (1, "A", utc5("2022-01-01 00:00"), 100.0), (20, "A", utc5("2022-01-01 02:00"), 90.0),
        (21, "A", utc5("2022-01-01 02:00"), 110.0),
        # A NULL candidate: nothing moves.
        (2, "B", utc5("2022-01-01 00:00"), 100.0), (30, "B", utc5("2022-01-01 02:00"), None),
        (31, "B", utc5("2022-01-01 02:00"), 110.0),
        # Three readings in one hour: nothing moves.
        (3, "C", utc5("2022-01-01 00:00"), 100.0), (40, "C", utc5("2022-01-01 02:00"), 1.0),
        (41, "C", utc5("2022-01-01 02:00"), 2.0), (42, "C", utc5("2022-01-01 02:00"), 3.0),
        # No anchor two hours before: nothing moves.
        (50, "D", utc5("2022-01-01 02:00"), 1.0), (51, "D", utc5("2022-01-01 02:00"), 2.0),
        # A NULL anchor: nothing moves.
        (4, "E", utc5("2022-01-01 00:00"), None), (60, "E", utc5("2022-01-01 02:00"), 1.0),
        (61, "E", utc5("2022-01-01 02:00"), 2.0),
    ]
    base = power.base_rows(power_rows(spark, rows))
    out = {r["row_id"]: r["moved"] for r in repair.repair_nearest(base, ["zone"]).collect()}
    assert [k for k, v in out.items() if v] == [20]
    assert len(out) == len(rows)


def test_zones_are_repaired_separately(spark):
    rows = [
        (1, "A", utc5("2022-01-01 00:00"), 100.0), (2, "A", utc5("2022-01-01 02:00"), 90.0),
        (3, "A", utc5("2022-01-01 02:00"), 200.0),
        # Zone B has a reading at 01:00, which must not hide zone A's gap.
        (4, "B", utc5("2022-01-01 01:00"), 5.0),
    ]
    out = times(power.build_clean_power(power_rows(spark, rows)))
    assert out[2] == t("2022-01-01 01:00")


def test_drop_irregular_days_keeps_only_full_days(spark):
    full = [(i, "Z", utc5(f"2022-03-01 {i:02d}:00"), float(i)) for i in range(24)]
    short = [(100 + i, "Z", utc5(f"2022-03-02 {i:02d}:00"), 1.0) for i in range(23)]
    doubled = [(200 + i, "Z", utc5(f"2022-03-03 {i:02d}:00"), 1.0) for i in range(23)]
    doubled += [(300, "Z", utc5("2022-03-03 05:00"), 2.0)]
    clean = power.build_clean_power(power_rows(spark, full + short + doubled))
    kept = {r["row_id"] for r in repair.drop_irregular_days(clean, ["zone"]).collect()}
    assert kept == set(range(24))


def test_reindex_sequential_only_renumbers_complete_runs(spark):
    # 5 readings spanning 5 hours, with a duplicate at 02:00 and 03:00 missing.
    run = [(1, "Z", utc5("2022-05-01 00:00"), 1.0), (2, "Z", utc5("2022-05-01 01:00"), 2.0),
           (3, "Z", utc5("2022-05-01 02:00"), 3.0), (4, "Z", utc5("2022-05-01 02:00"), 4.0),
           (5, "Z", utc5("2022-05-01 04:00"), 5.0)]
    # Another zone whose rows do not fill their span stays unchanged.
    other = [(10, "Y", utc5("2022-05-01 00:00"), 1.0), (11, "Y", utc5("2022-05-01 05:00"), 1.0)]
    clean = power.build_clean_power(power_rows(spark, run + other))
    out = times(repair.reindex_sequential(clean, ["zone", "Year"]))
    assert out[4] == t("2022-05-01 03:00") and out[5] == t("2022-05-01 04:00") and out[3] == t("2022-05-01 02:00")
    assert out[11] == t("2022-05-01 05:00")


def test_dedupe_interpolate_fills_single_gaps_only(spark):
    rows = [(1, "Z", utc5("2022-06-01 00:00"), 10.0), (2, "Z", utc5("2022-06-01 00:00"), 99.0),
            (3, "Z", utc5("2022-06-01 02:00"), 20.0), (4, "Z", utc5("2022-06-01 05:00"), 1.0),
            (5, "Z", utc5("2022-06-01 07:00"), None)]
    clean = power.build_clean_power(power_rows(spark, rows))
    out = repair.dedupe_interpolate(clean, ["zone"])
    got = sorted((r["time"], r["row_id"], r["Wind"], r["filled"]) for r in out.collect())
    assert got == [
        (t("2022-06-01 00:00"), 1, 10.0, False), (t("2022-06-01 01:00"), None, 15.0, True),
        (t("2022-06-01 02:00"), 3, 20.0, False), (t("2022-06-01 05:00"), 4, 1.0, False),
        (t("2022-06-01 06:00"), None, None, True), (t("2022-06-01 07:00"), 5, None, False),
    ]


def test_patches_apply_only_when_they_agree(spark):
    rows = [(1, "Z", utc5("2022-01-01 00:00"), 1.0), (2, "Z", utc5("2022-01-01 01:00"), 2.0)]
    base = power.base_rows(power_rows(spark, rows))
    patches = spark.createDataFrame(
        [(1, t("2022-01-01 05:00"), "moved"), (2, t("2022-01-01 06:00"), None),
         (2, t("2022-01-01 07:00"), None), (99, t("2022-01-01 08:00"), "unknown row")],
        "row_id bigint, new_time timestamp_ntz, note string",
    )
    patched, unknown, conflicts = repair.apply_time_patches(base, patches)
    got = {r["row_id"]: (r["time"], r["patched"]) for r in patched.collect()}
    assert got == {1: (t("2022-01-01 05:00"), True), 2: (t("2022-01-01 01:00"), False)}
    assert [r["row_id"] for r in unknown.collect()] == [99]
    assert [r["row_id"] for r in conflicts.collect()] == [2]
    assert patched.where(F.col("patched")).count() == 1
