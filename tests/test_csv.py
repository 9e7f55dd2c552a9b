"""CSV sources and sinks: pandas-compatible text, per-site files, bad rows, round trips."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from siteseries.operators.columns import drop_columns, marked_names
from siteseries.plans import site_files
from siteseries.sources import csv

WEATHER_FILE_SCHEMA = StructType([
    StructField("ordinal", LongType()),
    StructField("time", StringType()),
    StructField("temperature_2m", DoubleType()),
    StructField("wind_speed_10m", DoubleType()),
    StructField("location", StringType()),
])


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _site_frame(site: str, n: int, nan_at: int | None = None) -> pd.DataFrame:
    frame = pd.DataFrame({
        "time": [f"2023-01-01T{h:02d}:00" for h in range(n)],
        "temperature_2m": [float(h) - 0.5 for h in range(n)],
        "wind_speed_10m": [10.0 + h for h in range(n)],
        "location": [site] * n,
    })
    if nan_at is not None:
        frame.loc[nan_at, "temperature_2m"] = float("nan")
    return frame


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _rows(df, cols):
    return sorted(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def test_site_files_scan_reads_both_name_styles_with_the_index_column(spark):
    folder = _scratch()
    # Made-up sites; one name has an accent and a comma, which the CSV must quote.
    sites = {
        "Rivière-des-Trembles wind farm": ("_", _site_frame("Rivière-des-Trembles wind farm", 5, nan_at=2)),
        "Mont, Nord wind farm": (" ", _site_frame("Mont, Nord wind farm", 3)),
    }
    for name, (sep, frame) in sites.items():
        frame.to_csv(os.path.join(folder, f"{name}{sep}hourly{sep}weather{sep}2019-2024.csv"))
    df = csv.site_files_scan(spark, folder, WEATHER_FILE_SCHEMA)
    assert df.where(F.col("file_site") != F.col("location")).count() == 0
    got = _rows(df, ["file_site", "ordinal", "time", "temperature_2m", "wind_speed_10m"])
    # pandas writes a missing value as an empty field, which reads back as NULL.
    want = sorted(
        (name, i, r.time, None if math.isnan(r.temperature_2m) else r.temperature_2m, r.wind_speed_10m)
        for name, (_, frame) in sites.items() for i, r in enumerate(frame.itertuples())
    )
    assert got == want


def test_csv_scan_names_a_blank_index_header_ordinal(spark):
    folder = _scratch()
    _site_frame("x", 4).to_csv(os.path.join(folder, "x_hourly_weather_2019-2024.csv"))
    df = csv.csv_scan(spark, folder)
    assert df.columns[0] == "ordinal"
    assert [r.ordinal for r in df.orderBy("ordinal").collect()] == [0, 1, 2, 3]


def test_reject_report_counts_good_and_bad_rows_per_file(spark):
    folder = _scratch()
    _site_frame("a", 4).to_csv(os.path.join(folder, "a_hourly_weather_2019-2024.csv"))
    # Deliberately broken rows, made up for the test: a non-numeric measure and a short line.
    with open(os.path.join(folder, "b hourly weather 2019-2024.csv"), "w", encoding="utf-8") as f:
        f.write(",time,temperature_2m,wind_speed_10m,location\n")
        f.write("0,2023-01-01T00:00,1.5,3.0,b\n")
        f.write("1,2023-01-01T01:00,warm,3.0,b\n")
        f.write("2,2023-01-01T02:00\n")
        f.write("3,2023-01-01T03:00,2.5,4.0,b\n")
    report = {r.file_site: (r.good_rows, r.bad_rows) for r in csv.csv_reject_report(spark, folder,
                                                                                  WEATHER_FILE_SCHEMA).collect()}
    assert report == {"a": (4, 0), "b": (2, 2)}
    sums = {r.file_site: r.checksum for r in csv.csv_reject_report(spark, folder, WEATHER_FILE_SCHEMA).collect()}
    good_b = spark.createDataFrame([(0, "2023-01-01T00:00", 1.5, 3.0, "b"), (3, "2023-01-01T03:00", 2.5, 4.0, "b")],
                                   WEATHER_FILE_SCHEMA)
    assert sums["b"] == good_b.select(F.sum(csv.values_checksum(good_b.columns))).first()[0]


def test_site_file_name_and_its_inverse(spark):
    df = spark.createDataFrame([("Baie, Nord",), ("Été wind farm",)], "site string")
    out = df.select(
        csv.site_of_file(csv.site_file_name(F.col("site"))).alias("a"),
        csv.site_of_file(csv.site_file_name(F.col("site"), sep=" ")).alias("b"),
        csv.site_of_file(F.lit("notes.csv")).alias("c"),
    ).collect()
    assert [(r.a, r.b, r.c) for r in out] == [("Baie, Nord", "Baie, Nord", None), ("Été wind farm", "Été wind farm", None)]


def test_csv_sink_round_trip_keeps_text_nulls_and_clock(spark):
    path = os.path.join(_scratch(), "out")
    schema = "id bigint, note string, t timestamp_ntz, v double"
    rows = [
        (1, '  quoted "text", with comma  ', dt.datetime(2023, 3, 12, 2, 30), 1.25),
        (2, "", dt.datetime(2023, 11, 5, 1, 0), float("nan")),
        (3, None, None, None),
        (4, "plain", dt.datetime(2019, 1, 1, 0, 0), -0.0),
    ]
    df = spark.createDataFrame(rows, schema)
    csv.csv_sink(df, path, order_by=["id"])
    back = csv.csv_scan(spark, path, df.schema)
    # As with pandas, an empty string is written as "" but reads back as missing.
    want = df.withColumn("note", F.when(F.col("note") != "", F.col("note")))
    assert _rows(back, df.columns) == _rows(want, df.columns)
    parts = sorted(p for p in os.listdir(path) if p.endswith(".csv"))
    text = "".join(open(os.path.join(path, p), encoding="utf-8").read() for p in parts)
    assert '"  quoted ""text"", with comma  "' in text
    assert "2023-03-12 02:30:00" in text
    frame = pd.concat(pd.read_csv(os.path.join(path, p)) for p in parts)
    assert list(frame["id"]) == [1, 2, 3, 4]
    assert frame["note"].iloc[0] == '  quoted "text", with comma  '


def test_site_partitioned_sink_splits_a_hot_site_and_keeps_every_row(spark):
    path = os.path.join(_scratch(), "sites")
    hot = [(i, f"t{i:05d}", float(i), "hot") for i in range(3000)]
    cold = [(i, f"t{i:05d}", float(i), "cold") for i in range(30)]
    nulls = [(0, "t0", 0.0, None), (0, "t0", 0.0, None)]  # a repeated row with no site
    df = spark.createDataFrame(hot + cold + nulls, "ordinal bigint, time string, v double, location string")
    # Small input would be merged into one task by adaptive execution; keep the
    # shuffle partitions apart so the splitting of the hot site shows.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        csv.site_partitioned_sink(df, path, "location", order_by=["time"], partitions=6)
    finally:
        spark.conf.set(key, before)
    back = csv.csv_scan(spark, path, df.schema)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    folder = os.path.join(path, "location=hot")
    hot_files = sorted(p for p in os.listdir(folder) if p.endswith(".csv"))
    assert len(hot_files) > 1
    # Each file is an ordered run, and the runs do not overlap.
    runs = [pd.read_csv(os.path.join(folder, p))["time"].tolist() for p in hot_files]
    assert all(r == sorted(r) for r in runs)
    assert sorted(t for r in runs for t in r) == [f"t{i:05d}" for i in range(3000)]
    spans = sorted((r[0], r[-1]) for r in runs if r)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_site_weather_csv_check_returns_every_row_unchanged(spark, odd_dir):
    report = site_files.site_weather_csv_check(spark, odd_dir)
    total = spark.read.parquet(os.path.join(odd_dir, "site_weather.parquet")).count()
    rows = report.collect()
    assert sum(r.rows_written for r in rows) == total
    assert all(r.same_values and r.bad_rows == 0 for r in rows)


def test_drop_columns_raises_on_an_absent_name(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert drop_columns(df, ["b"]).columns == ["a", "c"]
    with pytest.raises(KeyError):
        drop_columns(df, ["b", "nope"])


def test_names_are_marked_but_for_the_keys(spark):
    names = F.array(*map(F.lit, ("time", "wind", "wind_1")))
    assert spark.range(1).select(marked_names(names, F.lit(7), F.array(F.lit("time")))).first()[0] == ["time", "wind_7", "wind_1_7"]


def test_checksum_sees_where_a_value_is_missing(spark):
    rows = spark.createDataFrame([(None, 5.0), (5.0, None)], "a double, b double")
    assert rows.select(csv.values_checksum(["a", "b"])).distinct().count() == 2
