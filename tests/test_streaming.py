"""Streaming jobs over power readings split into several files."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from siteseries.streaming import power_stream

from .rows import POWER_SCHEMA, utc5


def write_batches(spark, folder, batches):
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, POWER_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{folder}/power_readings.parquet"
        )


def reading(row_id, hour, wind, received):
    return (row_id, "Z", utc5(f"2022-01-01 {hour:02d}:00"), wind, None, received)


def test_upsert_keeps_the_last_received_reading_and_resumes(spark):
    data = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t0 = dt.datetime(2022, 1, 1, 12, 0)
    write_batches(spark, data, [
        [reading(1, 0, 10.0, t0), reading(2, 1, 20.0, t0)],
        [reading(3, 0, 11.0, t0 + dt.timedelta(days=30)), reading(4, 1, 21.0, None)],
    ])
    first = {(r["time"].hour): (r["row_id"], r["Wind"]) for r in power_stream.power_stream_upsert(spark, data).collect()}
    assert first == {0: (3, 11.0), 1: (2, 20.0)}
    # A restart with one more file: only the new file is read, and a late copy still wins.
    write_batches(spark, data, [[reading(5, 1, 22.0, t0 + dt.timedelta(days=60))]])
    second = {(r["time"].hour): (r["row_id"], r["Wind"]) for r in power_stream.power_stream_upsert(spark, data).collect()}
    assert second == {0: (3, 11.0), 1: (5, 22.0)}
    again = power_stream.power_stream_upsert(spark, data)
    assert again.count() == 2


def latest(spark, data):
    return {r["time"].hour: (r["row_id"], r["Wind"]) for r in power_stream.power_stream_upsert(spark, data).collect()}


def test_a_stream_without_its_checkpoint_loses_no_reading(spark, monkeypatch):
    data = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = dt.datetime(2022, 1, 1, 12, 0)
    write_batches(spark, data, [[reading(1, 0, 10.0, at)]])
    assert latest(spark, data) == {0: (1, 10.0)}
    place = power_stream.table_path
    monkeypatch.setattr(power_stream, "table_path", lambda s, name, d: place(s, name.replace("_streams/", "_streams/new_"), d))
    write_batches(spark, data, [[reading(2, 1, 20.0, at), reading(3, 0, 11.0, at + dt.timedelta(days=1))]])
    assert latest(spark, data) == {0: (3, 11.0), 1: (2, 20.0)}


def test_a_stop_while_a_batch_is_published_loses_no_reading(spark, monkeypatch):
    data = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    at = dt.datetime(2022, 1, 1, 12, 0)
    write_batches(spark, data, [[reading(1, 0, 10.0, at)]])
    assert latest(spark, data) == {0: (1, 10.0)}
    write_batches(spark, data, [[reading(2, 1, 20.0, at)]])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # only publishing writes partitions, so the batch is staged by then
        patch.setattr(DataFrameWriter, "partitionBy", stop)
        with pytest.raises(Exception, match="stopped"):
            power_stream.power_stream_upsert(spark, data)
    assert latest(spark, data) == {0: (1, 10.0), 1: (2, 20.0)}


def test_daily_counts_split_on_time_and_late(spark):
    data = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day_end = dt.datetime(2022, 1, 2, 0, 0)
    write_batches(spark, data, [
        [reading(1, 0, 1.0, day_end + dt.timedelta(days=2)), reading(2, 1, 1.0, day_end)],
        [reading(3, 2, 1.0, day_end + dt.timedelta(days=2, seconds=1)), reading(4, 3, 1.0, None)],
    ])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    out = power_stream.power_stream_daily_counts(spark, data).collect()
    assert [(r["day"], r["readings"], r["late"]) for r in out] == [(dt.date(2022, 1, 1), 2, 2)]
    assert power_stream.classify_lateness(spark.read.parquet(f"{data}/power_readings.parquet")).where(
        F.col("on_time")).count() == 2
