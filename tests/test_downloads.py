"""Downloaded CSV text to tables, gaps filled from repeated requests, and the forecast."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteseries.plans import backfill, downloads, forecast, tables, weather
from siteseries.sources.sinks import stored_table
from siteseries.sources import csv, csv_text

HEADER = ",time,temperature_2m,relative_humidity_2m,wind_speed_10m,wind_direction_10m,location"


def files(spark, *texts):
    return spark.createDataFrame([(i, f"f{i}.csv", text) for i, text in enumerate(texts)],
                                 "file_id bigint, file_name string, content string")


def test_fields_follow_each_files_own_header(spark):
    # Made-up file text: another column order, an extra column, quotes and CR LF line ends.
    text = ('location,note,wind_direction_10m,time,,temperature_2m,wind_speed_10m,relative_humidity_2m\r\n'
            '"Mont ""A"", east","x, y",90.0,2022-01-01T00:00,7,-1.5,,50\r\n\r\n'
            ' B ,,.5,2022-01-01T01:00,8,+2,3.,51\r\n')
    got = [tuple(r) for r in csv_text.readable(csv_text.weather_lines(files(spark, text))).select(
        "line_no", "location", "ordinal", "time", "temperature_2m", "relative_humidity_2m", "wind_speed_10m",
        "wind_direction_10m").orderBy("line_no").collect()]
    assert got == [(1, 'Mont "A", east', 7, "2022-01-01T00:00", -1.5, 50.0, None, 90.0),
                   (2, " B ", 8, "2022-01-01T01:00", 2.0, 51.0, 3.0, 0.5)]


@pytest.mark.parametrize("line, reason", [
    ("0,2022-01-01T00:00,1,2,3,4,a", None),
    ("0,2022-01-01T00:00,1,2,3,4", "another number of fields than the header"),
    ('0,2022-01-01T00:00,1,2,3,4,"a', "a quote stays open"),
    ('0,2022-01-01T00:00,1,2,3,4,"a""', "a quote stays open"),
    ("0.5,2022-01-01T00:00,1,2,3,4,a", "the row number is not a whole number"),
    (",2022-01-01T00:00,1,2,3,4,a", "the row number is not a whole number"),
    ("0,2022-02-30T00:00,1,2,3,4,a", "not a real time"),
    ("0,2022-01-01 00:00,1,2,3,4,a", "not a real time"),
    ("0,,1,2,3,4,a", "not a real time"),
    ("0,2022-01-01T00:00,1,2,3,4,", "no location"),
    ("0,2022-01-01T00:00,1,calm,3,4,a", "relative_humidity_2m is not a number"),
    ("0,2022-01-01T00:00,1,2,NaN,4,a", "wind_speed_10m is not a number"),
])
def test_reason_of_a_line(spark, line, reason):
    rows = csv_text.weather_lines(files(spark, f"{HEADER}\n{line}\n")).collect()
    assert [(r["line_no"], r["reason"], r["failed"]) for r in rows] == [(1, reason, False)]


def test_reject_report_counts_every_line(spark, tmp_path):
    good = "0,2022-01-01T00:00,1,2,3,4,a"
    weather = files(spark, f"{HEADER}\n{good}\n\n{good}\nshort", HEADER, "", f"{HEADER[:-9]}\n{good}\n{good}",
                    f"{HEADER},time\n{good},x", None)
    power = files(spark, "Wind,Date,zone\n5,no time,Z\n,2022-01-01T00:00:00-05:00,Z\nx,2022-01-01T00:00:00-05:00,Z\n1,,Z\n1,d,")
    weather.write.parquet(f"{tmp_path}/weather_files.parquet")
    power.write.parquet(f"{tmp_path}/power_files.parquet")
    got = {(r["source"], r["file_id"]): (r["good_rows"], r["bad_rows"], r["failed"])
           for r in downloads.csv_reject_report(spark, str(tmp_path)).collect()}
    assert got == {("weather", 0): (2, 1, False), ("weather", 1): (0, 0, False), ("weather", 2): (0, 0, True),
                   ("weather", 3): (0, 2, True), ("weather", 4): (0, 1, True), ("weather", 5): (0, 0, True),
                   ("power", 0): (2, 3, False)}


def test_scan_finds_columns_by_name(spark, tmp_path):
    path = os.path.join(tmp_path, "t.csv")
    with open(path, "w") as out:
        out.write("b,extra,a\n2,x,1\n")
    assert [tuple(r) for r in csv.csv_scan(spark, path, spark.createDataFrame([], "a int, b int").schema).collect()] == [(1, 2)]
    with pytest.raises(ValueError, match="no column c"):
        csv.csv_scan(spark, path, spark.createDataFrame([], "a int, c int").schema)


def test_csv_training_table_is_numbered_in_written_order(spark, small_dir):
    rows = downloads.csv_to_training_table(spark, small_dir)
    got = rows.orderBy("pos").collect()
    assert got and [r["pos"] for r in got] == list(range(len(got)))
    keys = [(r["time"], r["ordinal"], r["zone"]) for r in got]
    assert keys == sorted(keys) and all(r["time"].year != 2023 for r in got)
    written = csv.csv_scan(spark, stored_table(spark, "csv_training_table", small_dir))
    assert written.columns[:3] == ["pos", "ordinal", "time"] and written.columns[-4:] == ["zone", "Wind", "Year", "MonthDay"]
    assert written.count() == len(got)


def site_rows(spark, rows):
    """Rows of ``(ordinal, hour, label, wind speed)``."""
    return spark.createDataFrame([(o, dt.datetime(2022, 1, 1, h), label, 1.0, 2.0, speed, 3.0) for o, h, label, speed in rows],
                                 "ordinal bigint, time timestamp_ntz, labels int, temperature_2m double, "
                                 "relative_humidity_2m double, wind_speed_10m double, wind_direction_10m double")


def test_gaps_take_decoded_measures_that_agree(spark):
    stored = site_rows(spark, [
        (0, 0, 1, 5.0), (0, 0, 2, 6.0),  # complete
        (1, 1, 1, 5.0),                  # site 2 comes back once
        (2, 2, 1, 5.0),                  # site 2 comes back with two different speeds
        (3, 3, 1, 5.0), (9, 3, 2, 6.0),  # site 2 has the hour under another row number
        (4, 4, 2, None),                 # site 1 comes back twice alike; the stored NULL stays
    ])
    decoded = site_rows(spark, [
        (0, 0, 2, 60.0), (0, 1, 2, 7.0), (0, 2, 2, 7.0), (1, 2, 2, None), (0, 3, 2, 7.0),
        (0, 4, 1, None), (5, 4, 1, None), (0, 4, 2, 8.0), (0, 1, 3, 9.0), (0, 5, 1, 9.0)])
    got = {(r["ordinal"], r["time"].hour): ([(s["labels"], s["wind_speed_10m"]) for s in r["sites"]], r["filled"])
           for r in backfill.completed_alignment(stored, decoded).collect()}
    assert got == {(0, 0): ([(1, 5.0), (2, 6.0)], []), (1, 1): ([(1, 5.0), (2, 7.0)], [2]),
                   (4, 4): ([(1, None), (2, None)], [1])}


def test_forecast_is_no_worse_than_a_line_and_ignores_holdout_power(spark):
    def rows(holdout_power):
        speed = (F.col("id") % 40).cast("double")
        curve = spark.range(4000).select(
            F.lit("A").alias("zone"), speed.alias("speed"),
            (speed * speed + F.col("id") % 7).alias("Wind"), (F.col("id") % 5 == 0).alias("holdout"))
        curve = curve.withColumn("Wind", F.when(F.col("holdout"), F.lit(holdout_power)).otherwise(F.col("Wind")))
        rare = spark.createDataFrame([("A", None, 1.0, False), ("B", 3.0, 8.0, False), ("B", 3.0, None, False),
                                      ("B", 9.0, None, True), ("C", 3.0, None, False), ("C", 3.0, 4.0, True)], curve.schema)
        return curve.unionByName(rare)

    got = forecast.fit_and_predict(rows(1.0)).toPandas()
    again = forecast.fit_and_predict(rows(99999.0)).toPandas()
    order = ["zone", "speed", "holdout", "predicted"]
    assert got[order].sort_values(order, ignore_index=True).equals(again[order].sort_values(order, ignore_index=True))
    assert got[got.zone == "C"].predicted.isna().all() and got[got.zone != "C"].predicted.notna().all()
    assert set(got[got.zone == "B"].predicted) == {8.0}
    train = got[(got.zone == "A") & ~got.holdout & got.speed.notna()]
    slope, intercept = np.polyfit(train.speed, train.Wind, 1)
    line = ((train.speed * slope + intercept - train.Wind) ** 2).mean()
    assert ((train.predicted - train.Wind) ** 2).mean() < line / 10


def test_forecast_covers_training_and_holdout_rows(spark, small_dir):
    got = forecast.holdout_forecast(spark, small_dir)
    counts = {r["holdout"]: r["count"] for r in got.groupBy("holdout").count().collect()}
    assert counts.get(False, 0) == tables.training_table(spark, small_dir).count()
    assert counts.get(True, 0) == tables.testing_table_drop_irregular_days(spark, small_dir).count()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_backfill_keeps_every_complete_hour(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    complete = weather.wide_weather(spark, data_dir)
    filled = backfill.weather_backfill(spark, data_dir)
    kept = filled.where(F.size("filled") == 0).select("ordinal", "time", "sites")
    assert complete.exceptAll(kept).count() == 0 and kept.exceptAll(complete).count() == 0
    assert filled.where(F.size("filled") > 0).count() > 0


def test_files_of_a_folder_are_marked_with_their_sites_label(spark, tmp_path, monkeypatch):
    # Made-up files: columns in another order, a quoted comma, a bad line, a lone header, and files of nobody.
    texts = {
        "A b_hourly_weather_2019-2024.csv": f"{HEADER}\r\n0,2022-01-01T00:00,1,2,3,4,x\r\n\r\nshort\r\n1,2022-01-01T01:00,,2,3,4,x",
        "É hourly weather 2019-2024.csv": 'note,location,wind_direction_10m,time,,temperature_2m,wind_speed_10m,relative_humidity_2m\n'
                                          '"k, ""l""",y,9,2022-01-01T00:00,0,5,6,7\n,y,9,2024-01-01T00:00,1,5,6,7\n',
        "É_hourly_weather_2019-2024.csv": f"{HEADER}\n",
        "a b_hourly_weather_2019-2024.csv": f"{HEADER}\n0,2022-01-01T00:00,1,2,3,4,A b\n",
        "Bad_hourly_weather_2019-2024.csv": "time\n2022-01-01T00:00\n",
    }
    folder = tmp_path / "files"
    folder.mkdir()
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    log = spark.createDataFrame([(i, n, dt.datetime(2024, 1, 1 if "_" in n else 2)) for i, n in enumerate(texts)],
                                "file_id long, file_name string, modified_at timestamp")
    sites = spark.createDataFrame([(1, "A b"), (2, "É"), (3, "none"), (4, "A b"), (5, "Bad")], "labels int, name string")
    monkeypatch.setattr(downloads.catalog, "active_sites_of", lambda *_: sites)
    data_dir = str(tmp_path / "data")
    got = {(r.labels, r.line_no): r for r in downloads.labelled_site_files(spark, str(folder), log, data_dir).collect()}
    assert set(got) == {(1, 1), (1, 3), (4, 1), (4, 3), (2, 1), (2, 2)}
    assert got[4, 3].header == ["ordinal", "time", *(f"{n}_4" for n in (*tables.weather.MEASURES, "location"))]
    assert got[4, 3].fields == ["1", "2022-01-01T01:00", None, "2", "3", "4", "x"]
    assert got[2, 1].header[:5] == ["note_2", "location_2", "wind_direction_10m_2", "time", "ordinal"]
    assert got[2, 1].fields[:2] == ['k, "l"', "y"]

    def stored(name):
        return spark.read.parquet(stored_table(spark, name, data_dir))

    assert [tuple(r) for r in stored("sites_without_file").collect()] == [("none", 3)]
    assert sorted((r.file_id, r.line_no, r.failed) for r in stored("labelled_files_set_aside").collect()) == [(0, 2, False), (4, 1, True)]
    merged = stored("labelled_files_merged").collect()
    assert [(r.ordinal, r.time, r.wind_speed_10m_1, r.wind_speed_10m_2, r.wind_speed_10m_4) for r in merged] == [
        (0, dt.datetime(2022, 1, 1), 3.0, 6.0, 3.0)]
    marked = csv.csv_scan(spark, f"{stored_table(spark, 'labelled_files', data_dir)}/labels=2").collect()
    assert [(r.note_2, r.location_2, r.ordinal) for r in marked] == [('k, "l"', "y", 0), (None, "y", 1)]
