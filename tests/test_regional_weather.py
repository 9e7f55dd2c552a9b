"""Regional weather against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from siteseries.plans import regional_weather


def test_regions_weigh_sites_in_service_by_capacity(spark):
    old, new = dt.datetime(2019, 5, 1, 12), dt.datetime(2021, 5, 1, 12)
    sites = spark.createDataFrame([
        (1, "North", 10.0, None), (2, "North", 30.0, dt.date(2021, 5, 1)), (3, None, 5.0, None), (4, "South", 0.0, None),
        (5, "South", None, None), (6, "East", 1.0, None), (7, "East", 1.0, None)],
        "labels int, region string, capacity_MW double, first_date date")
    measured = [(1, 4.0, 50.0, 8.0, 350.0), (2, 8.0, None, 16.0, 10.0), (3, None, 1.0, 2.0, 90.0), (4, 1.0, 1.0, 1.0, 1.0),
                (5, 1.0, 1.0, 1.0, 1.0), (6, 1.0, 1.0, 1.0, 350.0), (7, 3.0, 1.0, 1.0, 10.0)]
    aligned = spark.createDataFrame([(0, old, measured), (1, new, measured)], (
        "ordinal long, time timestamp_ntz, sites array<struct<labels: int, temperature_2m: double, relative_humidity_2m: double, "
        "wind_speed_10m: double, wind_direction_10m: double>>"))
    got = {(r.ordinal, r.region): tuple(r)[3:] for r in regional_weather.condense(aligned, sites).collect()}
    assert set(got) == {(o, region) for o in (0, 1) for region in ("North", None, "East")}
    assert got[0, "North"] == pytest.approx((1, 10.0, 4.0, 50.0, 8.0, 350.0))
    assert got[1, "North"][:5] == pytest.approx((2, 40.0, 7.0, 50.0, 14.0)) and 4.9 < got[1, "North"][5] < 5.2
    assert got[1, None] == (1, 5.0, None, 1.0, 2.0, 90.0)
    assert got[1, "East"] == (2, 2.0, 2.0, 1.0, 1.0, 0.0)
    doubled = regional_weather.condense(aligned, sites.withColumn("capacity_MW", sites.capacity_MW * 2))
    for r in doubled.collect():
        assert tuple(r)[5:] == got[r.ordinal, r.region][2:]
        assert r.capacity_MW == 2 * got[r.ordinal, r.region][1]
