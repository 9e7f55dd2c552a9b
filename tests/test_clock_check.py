"""Checking the weather clock against the power clock.

``lag_correlation`` is compared with a brute-force computation over rows the
test builds; the UTC-5 alignment is checked around both clock changes.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from siteseries.operators import align
from siteseries.plans import tables, weather

from .rows import weather as weather_rows

SITES_STRUCT = "array<struct<labels: int, temperature_2m: double, relative_humidity_2m: double, " \
               "wind_speed_10m: double, wind_direction_10m: double>>"


def _t(h: int) -> dt.datetime:
    return dt.datetime(2022, 1, 1) + dt.timedelta(hours=h)


def _brute_force(xs: dict, ys: dict, lags):
    """xs: {(label, hour): [speeds]}, ys: {(zone, hour): [powers]} -> {(label, zone, lag): (pairs, r)}."""
    x = {k: float(np.mean(v)) for k, v in xs.items() if v}
    y = {k: float(np.mean(v)) for k, v in ys.items() if v}
    out = {}
    for (label, h), xv in x.items():
        for (zone, u), yv in y.items():
            lag = u - h
            if lag in lags:
                out.setdefault((label, zone, lag), []).append((xv, yv))
    result = {}
    for key, pairs in out.items():
        a = np.array(pairs)
        constant = len(a) < 2 or a[:, 0].min() == a[:, 0].max() or a[:, 1].min() == a[:, 1].max()
        result[key] = (len(a), None if constant else float(np.corrcoef(a[:, 0], a[:, 1])[0, 1]))
    return result


def test_lag_correlation_matches_brute_force_with_odd_rows(spark):
    rng = np.random.default_rng(7)
    hours = 60
    aligned_rows, xs = [], {}
    for h in range(hours):
        sites = []
        for label in (1, 2):
            speed = None if (label, h) == (2, 5) else float(rng.normal(20, 5))  # a NULL speed
            if label == 2 and h > 40:
                speed = 12.0  # site 2 goes constant late on
            sites.append((label, 0.0, 0.0, speed, 0.0))
            if speed is not None:
                xs.setdefault((label, h), []).append(speed)
        aligned_rows.append((h, _t(h), sites))
    # The same hour aligned twice (two ordinals): its speeds are averaged.
    aligned_rows.append((999, _t(10), [(1, 0.0, 0.0, 50.0, 0.0), (2, 0.0, 0.0, 40.0, 0.0)]))
    xs[(1, 10)].append(50.0)
    xs[(2, 10)].append(40.0)
    aligned = spark.createDataFrame(aligned_rows, f"ordinal bigint, time timestamp_ntz, sites {SITES_STRUCT}")
    power_rows, ys = [], {}
    rid = 0
    for zone in ("A", "B"):
        for h in range(3, hours + 5):
            wind = None if (zone, h) == ("A", 20) else float(rng.normal(100, 30))  # a NULL reading
            power_rows.append((zone, rid, _t(h), wind))
            rid += 1
            if wind is not None:
                ys.setdefault((zone, h), []).append(wind)
    power_rows.append(("A", rid, _t(30), 500.0))  # a repeated hour: averaged with the other reading
    ys[("A", 30)].append(500.0)
    clean = spark.createDataFrame(power_rows, "zone string, row_id bigint, time timestamp_ntz, Wind double")
    got = {(r.labels, r.zone, r.lag): (r.pairs, r.r) for r in tables.lag_correlation(aligned, clean).collect()}
    want = _brute_force(xs, ys, set(tables.CLOCK_CHECK_LAGS))
    assert set(got) == set(want)
    for key, (pairs, r) in want.items():
        assert got[key][0] == pairs, key
        if r is None:
            assert got[key][1] is None, key
        else:
            assert math.isclose(got[key][1], r, rel_tol=1e-9, abs_tol=1e-12), key


def test_lag_correlation_peaks_at_the_shift_between_clocks(spark):
    rng = np.random.default_rng(3)
    speeds = rng.normal(20, 6, 200)
    aligned = spark.createDataFrame(
        [(h, _t(h), [(1, 0.0, 0.0, float(speeds[h]), 0.0)]) for h in range(200)],
        f"ordinal bigint, time timestamp_ntz, sites {SITES_STRUCT}",
    )
    # Power follows the wind two hours later.
    clean = spark.createDataFrame(
        [("Z", h, _t(h + 2), float(3 * speeds[h] + rng.normal(0, 1))) for h in range(200)],
        "zone string, row_id bigint, time timestamp_ntz, Wind double",
    )
    rs = {r.lag: r.r for r in tables.lag_correlation(aligned, clean).collect()}
    assert max(rs, key=rs.get) == 2


def _sites(spark, names):
    return spark.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "name string, labels int")


@pytest.mark.parametrize("zone", ["UTC", "America/Toronto"])
def test_utc5_alignment_moves_daylight_hours_and_resolves_the_repeated_hour(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = []
        for name in ("a", "b"):
            # Summer noon (daylight, moves to 11:00), a winter hour (stays), and the
            # autumn change: 01:00 written twice, first copy daylight.
            rows += [
                (0, "2023-07-01T12:00", 20.0, 50.0, 5.0, 90.0, name),
                (1, "2023-01-15T08:00", -5.0, 60.0, 7.0, 180.0, name),
                (2, "2023-11-05T01:00", 4.0, 70.0, 3.0, 200.0, name),
                (3, "2023-11-05T01:00", 3.0, 71.0, 4.0, 210.0, name),
                (4, "2024-03-10T12:00", 1.0, 1.0, 1.0, 1.0, name),  # 2024 is left out
            ]
        rows.append((5, "2023-08-01T00:00", 1.0, 1.0, 1.0, 1.0, "a"))  # only one site: dropped
        dim = _sites(spark, ["a", "b"])
        aligned = align.align_sites(weather.utc5_alignment_rows(weather_rows(spark, rows), dim),
                                    weather.ALIGN_KEYS, weather.MEASURES)
        got = sorted((r.ordinal, r.time, [s.labels for s in r.sites], r.sites[0].wind_speed_10m)
                     for r in aligned.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [
        (0, dt.datetime(2023, 7, 1, 11, 0), [1, 2], 5.0),
        (1, dt.datetime(2023, 1, 15, 8, 0), [1, 2], 7.0),
        (2, dt.datetime(2023, 11, 5, 0, 0), [1, 2], 3.0),
        (3, dt.datetime(2023, 11, 5, 1, 0), [1, 2], 4.0),
    ]


def test_utc5_training_table_pairs_summer_weather_with_power_one_hour_earlier(spark):
    # Two made-up sites with a summer and a winter hour; power sits on UTC-5.
    rows = []
    for name in ("a", "b"):
        rows += [
            (0, "2022-07-01T12:00", 20.0, 50.0, 5.0, 90.0, name),
            (1, "2022-01-15T08:00", -5.0, 60.0, 7.0, 180.0, name),
        ]
    dim = _sites(spark, ["a", "b"])
    aligned = align.align_sites(weather.utc5_alignment_rows(weather_rows(spark, rows), dim),
                                weather.ALIGN_KEYS, weather.MEASURES)
    clean = spark.createDataFrame(
        [("Z", 1, dt.datetime(2022, 7, 1, 11, 0), 100.0, 2022, "07-01"),
         ("Z", 2, dt.datetime(2022, 7, 1, 12, 0), 999.0, 2022, "07-01"),
         ("Z", 3, dt.datetime(2022, 1, 15, 8, 0), 200.0, 2022, "01-15")],
        "zone string, row_id bigint, time timestamp_ntz, Wind double, Year int, MonthDay string",
    )
    got = sorted((r.time, r.Wind) for r in tables.join_weather_power(aligned, clean).collect())
    assert got == [(dt.datetime(2022, 1, 15, 8, 0), 200.0), (dt.datetime(2022, 7, 1, 11, 0), 100.0)]


def test_utc5_holdout_table_needs_a_policy_and_keeps_to_the_holdout(spark, small_dir):
    with pytest.raises(ValueError):
        tables.testing_table_utc5(spark, small_dir)
    held = tables.testing_table_utc5(spark, small_dir, "drop_irregular_days")
    years = {r.Year for r in held.select("Year").distinct().collect()}
    assert held.count() > 0 and years == {2023}
    assert held.columns == tables.TABLE_COLUMNS


def test_clock_offsets_pick_the_best_lag_and_break_ties_toward_zero(spark):
    lagged = spark.createDataFrame(
        [
            (1, "Z", -1, 10, 0.5), (1, "Z", 0, 10, 0.4), (1, "Z", 2, 10, 0.9),
            (2, "Z", -1, 10, 0.7), (2, "Z", 1, 10, 0.7), (2, "Z", 0, 10, 0.2),  # tie: earlier lag wins
            (3, "Z", 0, 10, None), (3, "Z", 1, 1, None),  # never defined: left out
            (4, "Z", 3, 10, 0.3), (4, "Z", -3, 10, 0.3), (4, "Z", 0, 10, 0.3),  # tie: lag 0 wins
        ],
        "labels int, zone string, lag int, pairs bigint, r double",
    )
    got = {r.labels: (r.best_lag, r.best_r, r.r_at_zero) for r in tables.clock_offsets(lagged).collect()}
    assert got == {1: (2, 0.9, 0.4), 2: (-1, 0.7, 0.2), 4: (0, 0.3, 0.3)}
