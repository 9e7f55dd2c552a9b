"""Replay of the retry rule over logged attempts, and payload decoding."""

from __future__ import annotations

import datetime as dt
import json

from siteseries.sources import responses

from .rows import RESPONSE_SCHEMA

AT = dt.datetime(2025, 1, 2, 9, 0)


def body(n=3, unequal=False, nulls=False):
    times = [f"2024-01-01T{h:02d}:00" for h in range(n)]
    values = [1.5] * n
    if nulls:
        values[1] = None
    hourly = {"time": times, "temperature_2m": values, "relative_humidity_2m": [50.0] * n,
              "wind_speed_10m": [3.0] * (n - 1 if unequal else n), "wind_direction_10m": [90.0] * n}
    return json.dumps({"latitude": 1.0, "hourly": hourly})


def attempts(spark, rows):
    full = []
    for i, (loc, attempt, status, retry, text) in enumerate(rows):
        full.append((i, loc, 1.0, 2.0, "2024-01-01", "2024-01-02", attempt, status, retry, text, AT))
    return spark.createDataFrame(full, RESPONSE_SCHEMA)


def test_triage_outcomes(spark):
    rows = [
        ("a", 1, 429, 5, None), ("a", 2, 200, None, body()),
        ("b", 1, 429, None, None), ("b", 2, 429, 30, None), ("b", 3, 429, 1, None), ("b", 4, 429, 1, None),
        ("b", 5, 429, 1, None), ("b", 6, 200, None, body()),
        ("c", 1, 500, None, None), ("c", 2, 200, None, body()),
        ("d", 1, 429, 7, None), ("d", 1, 200, None, body()), ("d", 2, 503, None, None),
        (None, 1, 200, None, body()),
    ]
    out = {r["location"]: r for r in responses.triage(attempts(spark, rows)).collect()}
    assert (out["a"]["outcome"], out["a"]["attempts"], out["a"]["wait_seconds"]) == ("ok", 2, 5)
    assert (out["b"]["outcome"], out["b"]["attempts"], out["b"]["wait_seconds"]) == ("exhausted", 5, 43)
    assert out["b"]["body"] is None
    assert (out["c"]["outcome"], out["c"]["attempts"], out["c"]["wait_seconds"]) == ("failed", 1, 0)
    # The attempt logged twice counts once, as its first log row (a 429).
    assert (out["d"]["outcome"], out["d"]["attempts"], out["d"]["wait_seconds"]) == ("failed", 2, 7)
    assert out[None]["outcome"] == "ok"


def test_decode_and_quarantine(spark):
    # Made-up response bodies, some deliberately broken for the test.
    rows = [
        ("good", 1, 200, None, body(nulls=True)),
        ("unequal", 1, 200, None, body(unequal=True)),
        ("truncated", 1, 200, None, body()[:40]),
        ("nohourly", 1, 200, None, json.dumps({"latitude": 1.0})),
    ]
    ok = responses.triage(attempts(spark, rows))
    decoded, quarantine = responses.decode_payloads(ok, ["location", "latitude", "longitude"])
    got = sorted((r["location"], r["ordinal"], r["time"], r["temperature_2m"]) for r in decoded.collect())
    assert got == [("good", 0, dt.datetime(2024, 1, 1, 0), 1.5), ("good", 1, dt.datetime(2024, 1, 1, 1), None),
                   ("good", 2, dt.datetime(2024, 1, 1, 2), 1.5)]
    reasons = {r["location"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {"unequal": "arrays of unequal length", "truncated": "not valid JSON",
                       "nohourly": "no hourly member"}
