"""Approximate aggregates checked against exact answers from DuckDB."""

from __future__ import annotations

import bisect

from siteseries.plans import power, reference_sql, weather

from .compare import duckdb_rows


def test_quantiles_are_present_values_within_rank_tolerance(spark, small_dir):
    sql = "WITH " + reference_sql.REPAIRED_CTE + """
    SELECT zone, Year, list(Wind ORDER BY Wind) FROM clean WHERE Wind IS NOT NULL GROUP BY zone, Year"""
    _, rows = duckdb_rows(small_dir, sql)
    exact = {(z, y): vals for z, y, vals in rows}
    got = power.power_quantiles_approx(spark, small_dir).collect()
    assert {(r["zone"], r["Year"]) for r in got} == set(exact)
    for r in got:
        vals = exact[(r["zone"], r["Year"])]
        n = len(vals)
        assert r["readings"] == n
        for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            v = r[col]
            assert v in vals
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v) - 1
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_distinct_hours_within_five_percent(spark, small_dir):
    _, rows = duckdb_rows(small_dir, "SELECT location, count(*), count(DISTINCT time) FROM site_weather GROUP BY 1")
    exact = {loc: (n, d) for loc, n, d in rows}
    got = weather.weather_distinct_hours_approx(spark, small_dir).collect()
    assert {r["location"] for r in got} == set(exact)
    for r in got:
        n, d = exact[r["location"]]
        assert r["rows"] == n
        assert abs(r["approx_hours"] - d) <= 0.05 * d
