"""Correlation of sites with zones in blocks, compared with pairs built one by one."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from siteseries.operators import align, correlation


def _expected(speeds, powers):
    """{(label, zone): (pairs, r)} from rows ``(hour, label, speed)`` and ``(hour, zone, power)``."""
    pairs = {}
    for hour, label, x in speeds:
        for at, zone, y in powers:
            if at == hour and x is not None and y is not None:
                pairs.setdefault((label, zone), []).append((x, y))
    out = {}
    for key, rows in pairs.items():
        x, y = np.array(rows).T
        constant = any(len({str(v) for v in side}) == 1 for side in (x, y))
        out[key] = len(rows), None if constant else float(np.corrcoef(x, y)[0, 1])
    return out


def test_correlations_match_pairs_built_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(correlation, "BLOCK", 2)
    rng = np.random.default_rng(5)
    start = dt.datetime(2020, 12, 31)  # the hours lie in two years
    speeds, powers, aligned = [], [], []
    for row, hour in enumerate([*range(48), 7]):  # one hour is aligned twice
        sites = []
        for label in range(1, 6):
            speed = float(rng.normal(20, 5))
            speed = {2: None if hour % 5 == 0 else speed, 3: 12.0, 4: 1e4 + speed * 0.1, 5: speed if hour < 47 else math.nan}.get(label, speed)
            sites.append((label, 0.0, 0.0, speed, 0.0))
            speeds.append((hour, label, speed))
        aligned.append((row, start + dt.timedelta(hours=hour), sites))
    for zone in ("A", "B", "C", "D", None):
        for hour in [*range(47), 7, 9]:  # repeated readings
            value = {"B": 5.0 if hour < 30 else 6.0, "C": None if hour > 0 else 3.0, "D": 4.0}.get(zone, float(rng.normal(100, 9)))
            powers.append((hour, zone, value))
    powers.append((47, "A", 90.0))  # only this zone shares the hour whose speed is NaN
    hours = spark.createDataFrame(aligned, f"ordinal long, time timestamp_ntz, sites array<{align.SITE_STRUCT}>")
    readings = spark.createDataFrame([(start + dt.timedelta(hours=h), z, v) for h, z, v in powers], "time timestamp_ntz, zone string, Wind double")
    got = correlation.site_zone_correlations(
        correlation.site_blocks(hours, "wind_speed_10m", 3), 3, correlation.zone_blocks(readings, "Wind", 3), 3).collect()
    expected = _expected(speeds, powers)
    assert len(got) == len(expected)
    assert {(r.labels, r.zone): (r.pairs, r.r) for r in got} == {
        k: (n, r if r is None else pytest.approx(r, abs=1e-9, nan_ok=True)) for k, (n, r) in expected.items()}
    assert math.isnan(next(r.r for r in got if (r.labels, r.zone) == (5, "A")))


def test_a_group_holds_one_block_of_sites_and_zones(spark):
    hours = [(0, dt.datetime(2021, 1, 1), [(label, 0.0, 0.0, 1.0, 0.0) for label in range(1, 301)])]
    aligned = spark.createDataFrame(hours, f"ordinal long, time timestamp_ntz, sites array<{align.SITE_STRUCT}>")
    blocks = correlation.site_blocks(aligned, "wind_speed_10m", correlation.blocks_for(300)).collect()
    assert sorted(len(b.series) for b in blocks) == [44, 128, 128]
