"""Property tests over generated hourly series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from siteseries.operators import audit, repair
from siteseries.plans import power, tables

from .rows import power as power_rows

START = dt.datetime(2022, 12, 31, 20, 0)

readings = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 10),
              st.one_of(st.none(), st.integers(0, 5).map(float))),
    min_size=1, max_size=30,
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def build(spark, spec):
    rows = []
    for i, (zone, hour, wind) in enumerate(spec):
        t = START + dt.timedelta(hours=hour)
        rows.append((i, zone, t.strftime("%Y-%m-%dT%H:%M:%S") + "-05:00", wind))
    return power.base_rows(power_rows(spark, rows))


@SETTINGS
@given(spec=readings)
def test_repair_keeps_rows_and_values_and_fills_only_empty_hours(spark, spec):
    base = build(spark, spec)
    before = {r["row_id"]: (r["zone"], r["time"], r["Wind"]) for r in base.collect()}
    after = {r["row_id"]: (r["zone"], r["time"], r["Wind"], r["moved"])
             for r in repair.repair_nearest(base, ["zone"]).collect()}
    assert set(before) == set(after)
    occupied = {(z, t) for z, t, _ in before.values()}
    for rid, (zone, time, wind, moved) in after.items():
        assert (zone, wind) == (before[rid][0], before[rid][2])
        if moved:
            assert time == before[rid][1] - dt.timedelta(hours=1)
            assert (zone, time) not in occupied
        else:
            assert time == before[rid][1]


@SETTINGS
@given(spec=readings)
def test_present_and_missing_hours_partition_the_spine(spark, spec):
    base = build(spark, spec)
    lo, hi = "2022-12-31 20:00", "2023-01-01 06:00"
    missing = {(r["zone"], r["time"]) for r in audit.missing_hours(base, ["zone"], lo, hi).collect()}
    present = {(r["zone"], r["time"]) for r in base.select("zone", "time").collect()}
    zones = {z for z, _ in present}
    spine = {(z, START + dt.timedelta(hours=h)) for z in zones for h in range(11)}
    assert missing | present == spine
    assert not missing & present


@SETTINGS
@given(spec=readings)
def test_training_and_holdout_partition_clean_power(spark, spec):
    base = build(spark, spec)
    clean = power.build_clean_power(power_rows(spark, [
        (r["row_id"], r["zone"], (r["time"] + dt.timedelta(hours=5)).strftime("%Y-%m-%dT%H:%M:%S") + "Z", r["Wind"])
        for r in base.collect()
    ]))
    inside = clean.where(tables.in_holdout(F.col("time")))
    outside = clean.where(~tables.in_holdout(F.col("time")))
    def ids(df):
        return {r["row_id"] for r in df.collect()}

    assert ids(inside) | ids(outside) == ids(clean)
    assert not ids(inside) & ids(outside)
