"""The completed power series on rows built here."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from siteseries.plans import completion


def test_gaps_are_estimated_about_as_well_as_the_best_line_can(spark):
    rng = np.random.default_rng(3)
    start = dt.datetime(2022, 1, 1)
    hours = [start + dt.timedelta(hours=h) for h in range(3000)]
    speed = rng.uniform(0, 40, 3000)
    wind = 20 + 5 * speed + rng.normal(0, 10, 3000)
    gone = rng.random(3000) < 0.1
    clean = [("A", i, t, float(w)) for i, (t, w) in enumerate(zip(hours, wind)) if not gone[i]]
    clean += [("A", 9000, hours[0], -1.0), ("A", 9001, hours[1], None), ("B", 9002, hours[0], None), ("C", 9003, hours[5], 7.0)]
    speeds = [(t, float(s)) for t, s in zip(hours[:2990], speed)]  # the last hours have no weather
    series, error = completion.complete_series(
        spark.createDataFrame(clean, "zone string, row_id long, time timestamp_ntz, Wind double"),
        spark.createDataFrame(speeds, "time timestamp_ntz, speed double"), "2022-01-01 00:00", "2022-05-05 23:00")
    rows = {(r.zone, r.time): r for r in series.collect()}
    assert len(rows) == series.count() == 3 * 3000
    for (zone, time), r in rows.items():
        i = int((time - start).total_seconds() // 3600)
        if zone == "A":
            expected = None if gone[i] else wind[i]
            assert r.Wind == expected if i else r.Wind in (expected, -1.0)
        assert (r.estimate is None) == (r.Wind is not None or zone == "B")
        assert r.estimate is None or math.isfinite(r.estimate)
    at = [i for i in np.flatnonzero(gone[:2990]) if rows["A", hours[i]].Wind is None]
    line = np.polyval(np.polyfit(speed[at], wind[at], 1), speed[at])
    estimates = np.array([rows["A", hours[i]].estimate for i in at])
    assert np.mean((estimates - wind[at]) ** 2) <= 1.2 * np.mean((line - wind[at]) ** 2)
    errors = {r.zone: r for r in error.collect()}
    assert 9 < errors["A"].root_mean_squared_error < 20 and errors["A"].rows > 200
