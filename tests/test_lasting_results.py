"""Results stay readable and current whatever runs after them."""

from __future__ import annotations

import datetime as dt

import pytest

from siteseries.plans import catalog, clock_normalisation, power, responses, tables
from siteseries.sources import listing
from siteseries.sources import responses as logged

from . import rows as build
from .rows import PAGES_SCHEMA, RESPONSE_SCHEMA
from .test_catalog import item, marker
from .test_responses import AT, attempts, body


def write_pages(spark, folder, names):
    html = "".join(marker(n, "[1,2]") for n in names) + "".join(item(n, "Type of project: Wind farm") for n in names)
    spark.createDataFrame([(1, "u", html, dt.datetime(2024, 1, 1))], PAGES_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/listing_pages.parquet")


def test_new_pages_give_new_sites(spark, tmp_path):
    write_pages(spark, tmp_path, ["a"])
    first = catalog.active_sites_of(spark, str(tmp_path))
    write_pages(spark, tmp_path, ["a", "b"])
    assert catalog.active_sites_of(spark, str(tmp_path)).count() == 2
    assert first.count() == 1


def test_other_folders_and_policies_leave_results_alone(spark, small_dir, tiny_dir):
    clean = power.clean_power(spark, tiny_dir)
    n = clean.count()
    power.clean_power(spark, small_dir)
    assert clean.count() == n
    dropped = tables.testing_table(spark, tiny_dir, "drop_irregular_days")
    n = dropped.count()
    tables.testing_table(spark, tiny_dir, "dedupe_interpolate")
    assert dropped.count() == n


def test_headings_without_a_project_and_items_without_a_list(spark):
    html = ("<h2>All projects</h2><ul><li>Filter</li></ul><ul>" + item("One", "Region: A")
            + "<li class='project'><h2><span>Two</span></h2></li></ul><ul><li>Contact</li></ul>")
    df = spark.createDataFrame([(1, "u", html, dt.datetime(2024, 1, 1))], PAGES_SCHEMA)
    got = sorted((r.item_pos, r.name, list(r.properties)) for r in listing.listing_items(df).collect())
    assert got == [(0, "One", ["Region: A"]), (1, "Two", [])]


@pytest.mark.parametrize(("text", "good"), [
    (body(), True), (body() + " oops", False), (body()[:-1] + ', "latitude": 2.0}', True), (body() + "," + body(), False), ("{", False),
    (body().replace('"', "'"), False), (body().replace("50.0", "NaN", 1), False), (body().replace("50.0", "-Infinity", 1), False)])
def test_only_one_whole_json_object_decodes(spark, text, good):
    ok = spark.createDataFrame([("a", text)], "location string, body string")
    rows, quarantine = logged.decode_payloads(ok, ["location"])
    assert (rows.count() > 0, quarantine.count()) == (good, 0 if good else 1)


def test_request_seen_only_beyond_the_last_attempt(spark):
    got = logged.triage(attempts(spark, [("a", 6, 200, None, body())])).first()
    assert (got.outcome, got.attempts, got.wait_seconds, got.body) == ("exhausted", 0, 0, None)


def test_ingest_keeps_rows_with_unreadable_times(spark, tmp_path):
    text = body(2).replace("2024-01-01T01:00", "soon")
    spark.createDataFrame([(1, "a", 1.0, 2.0, "2024-01-01", "2024-01-02", 1, 200, None, text, AT)], RESPONSE_SCHEMA).write.parquet(
        f"{tmp_path}/weather_responses.parquet")
    build.weather(spark, [(0, "2024-01-01T00:00", 9.0, 9.0, 9.0, 9.0, "a"), (1, "2024-01-01T05:00", 9.0, 9.0, 9.0, 9.0, "a")]).write.parquet(
        f"{tmp_path}/site_weather.parquet")
    got = sorted((r.time, r.temperature_2m) for r in responses.weather_ingest(spark, str(tmp_path)).collect())
    assert got == [("2024-01-01T00:00", 1.5), ("2024-01-01T05:00", 9.0), ("soon", 1.5)]


def test_two_downloads_of_one_location_have_a_daylight_row_each(spark):
    autumn = "2021-11-07T01:00"
    df = build.weather(spark, [(k, autumn, 1.0, 1.0, 1.0, 1.0, "loc_0") for k in (10, 11, 500, 501)])
    got = {r.ordinal: r.utc_offset for r in clock_normalisation.to_utc5(df).collect()}
    assert got == {10: -4, 11: -5, 500: -4, 501: -5}


def test_year_over_year_change(spark, tmp_path):
    rows = [(1, "z", build.utc5("2021-03-01 00:00"), 10.0), (2, "z", build.utc5("2022-03-01 00:00"), 15.0),
            (3, "z", build.utc5("2022-03-01 01:00"), 25.0), (4, "z", build.utc5("2020-03-01 00:00"), 1.0)]
    build.power(spark, rows).write.parquet(f"{tmp_path}/power_readings.parquet")
    got = sorted((r.month_label, r.mean_wind, r.previous_mean, r.change_pct) for r in power.year_over_year_power(spark, str(tmp_path)).collect())
    assert got == [("Mar'21", 10.0, None, None), ("Mar'22", 20.0, 10.0, 100.0)]
