"""Audits, samples and overlays of power readings, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from siteseries.operators import audit
from siteseries.plans import power, responses, trends, weather

from .rows import power as readings
from .rows import utc5
from .rows import weather as site_weather

#: One zone with a doubled hour and a missing one, a raw copy, and a zone with a single reading.
ROWS = [
    (1, "A", utc5("2022-03-01 00:00"), 10.0), (2, "A", utc5("2022-03-01 01:00"), 11.0), (3, "A", "2022-03-01T03:00:00-04:00", 12.0),
    (4, "A", utc5("2022-03-01 02:00"), 13.0), (5, "A", utc5("2022-03-01 03:00"), 14.0), (6, "A", utc5("2022-03-01 05:00"), None),
    (7, "A", utc5("2022-03-01 00:00"), 10.0), (8, "B", utc5("2021-12-31 23:00"), 1.0), (9, "B", "no date", 1.0),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("readings"))
    readings(spark, ROWS).write.parquet(f"{folder}/power_readings.parquet")
    return folder


def hour(h: int) -> dt.datetime:
    return dt.datetime(2022, 3, 1, h)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_rows_around_doubled_hours(spark, data_dir):
    got = rows(power.duplicate_context(spark, data_dir), "dup_time", "row_id")
    assert got == sorted([(hour(0), i) for i in (1, 7, 2)] + [(hour(2), i) for i in (1, 7, 2, 3, 4, 5)], key=str)
    assert rows(power.duplicate_context(spark, data_dir, before=0, after=0), "row_id") == [(1,), (3,), (4,), (7,)]


def test_doubled_hours_and_repeated_readings(spark, data_dir):
    assert rows(power.duplicate_members(spark, data_dir), "row_id", "n") == [(1, 2), (3, 2), (4, 2), (7, 2)]
    assert rows(power.duplicate_extras(spark, data_dir), "row_id", "first_row_id") == [(7, 1)]


def test_counts_of_an_hour_range(spark, data_dir):
    got = rows(power.audit_counts(spark, data_dir, "2022-03-01 00:00:00", "2022-03-01 06:00:00"), "zone", "slots", "present_hours", "missing",
               "duplicated_hours", "duplicated_rows")
    assert got[0] == ("A", 7, 5, 2, 2, 4)


def test_missing_hours_of_zones_with_and_without_readings_in_the_range(spark, data_dir):
    got = power.missing_hours(spark, data_dir, "2022-03-01 00:00:00", "2022-03-01 06:00:00")
    assert rows(got, "zone", "time") == [("A", hour(4)), ("A", hour(6)), *(("B", hour(h)) for h in range(7))]
    assert power.missing_hours(spark, data_dir, "2022-03-01 01:00:00", "2022-03-01 00:00:00").count() == 0


def test_missing_hours_beyond_one_bitmap(spark, data_dir):
    base = power.base_rows(spark.read.parquet(f"{data_dir}/power_readings.parquet"))
    got = audit.missing_hours(base, ["zone"], "2016-01-01 00:00:00", "2023-12-31 23:00:00")
    hours = (dt.date(2024, 1, 1) - dt.date(2016, 1, 1)).days * 24
    assert {r.zone: r["count"] for r in got.groupBy("zone").count().collect()} == {"A": hours - 5, "B": hours - 1}
    assert got.distinct().count() == 2 * hours - 6


def test_years_offsets_and_periods(spark, data_dir):
    assert rows(power.rows_per_year(spark, data_dir, [2020, 2021, 2022]), "zone", "Year", "rows") == [
        ("A", 2020, 0), ("A", 2021, 0), ("A", 2022, 7), ("B", 2020, 0), ("B", 2021, 1), ("B", 2022, 0)]
    assert rows(power.distinct_offsets(spark, data_dir), "zone", "offset", "rows") == [
        ("A", "-04:00", 1), ("A", "-05:00", 6), ("B", "-05:00", 1), ("B", None, 1)]
    assert rows(power.distinct_years(spark, data_dir), "zone", "Year") == [("A", 2022), ("B", 2021)]
    assert rows(power.power_period_slice(spark, data_dir, 2021, 4), "row_id") == [(8,)]
    assert power.power_period_slice(spark, data_dir, 2022, 2).count() == 0


def test_samples_never_hold_the_last_reading(spark, tmp_path):
    # 5 readings in 2021, of which 2 in its last quarter, 3 in 2022, and 2020, which is left out
    days = ["2021-01-01", "2021-02-01", "2021-03-01", "2021-10-01", "2021-11-01", "2022-01-01", "2022-01-02", "2022-01-03", "2020-05-05"]
    readings(spark, [(i, "Z", utc5(f"{d} 00:00"), float(i)) for i, d in enumerate(days)]).write.parquet(f"{tmp_path}/power_readings.parquet")
    place = str(tmp_path)
    assert rows(trends.trend_series(spark, place, step=4), "pos", "row_id") == [(0, 8), (4, 3)]
    assert rows(trends.yearly_overlay(spark, place, step=2), "Year", "pos", "row_id", "MonthDay") == [
        (2021, 0, 0, "01-01"), (2021, 2, 2, "03-01"), (2022, 0, 5, "01-01")]
    assert rows(trends.quarterly_overlay(spark, place, step=1), "Year", "Quarter", "row_id") == [
        (2021, 1, 0), (2021, 1, 1), (2021, 4, 3), (2022, 1, 5), (2022, 1, 6)]


def test_requests_and_weather_of_active_sites(spark, tmp_path, monkeypatch):
    listed = spark.createDataFrame([(1, 0, "a", 1.0, 2.0), (1, 1, "b", None, 2.0), (1, 2, "c", 1.0, 2.0), (1, 3, "c", 3.0, 4.0)],
                                   "page_id long, item_pos int, name string, latitude double, longitude double")
    plan, left_out = responses.build_request_plan(listed, "2020-01-01", "2020-01-31")
    assert rows(plan, "location", "latitude", "start_date", "end_date", "timezone") == [("a", 1.0, "2020-01-01", "2020-01-31", "auto")]
    assert rows(left_out, "name", "reason") == [("b", "missing coordinates"), ("c", "repeated name"), ("c", "repeated name")]

    measures = (1.0, 2.0, 3.0, 4.0)
    site_weather(spark, [(0, "2022-01-01T00:00", *measures, n) for n in ("a", "a ", "z")]).write.parquet(f"{tmp_path}/site_weather.parquet")
    sites = spark.createDataFrame([(1, "a"), (2, "gone")], "labels int, name string")
    monkeypatch.setattr(weather.catalog, "active_sites_of", lambda *_: sites)
    assert rows(weather.active_site_weather(spark, str(tmp_path)), "location", "labels") == [("a", 1)]
    assert rows(weather.missing_site_report(spark, str(tmp_path)), "name", "labels") == [("gone", 2)]
