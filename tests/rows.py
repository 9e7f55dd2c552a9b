"""Builders of small input tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

POWER_SCHEMA = "row_id bigint, zone string, Date string, Wind double, Total double, received_at timestamp"
WEATHER_SCHEMA = ("ordinal bigint, time string, temperature_2m double, relative_humidity_2m double, "
                  "wind_speed_10m double, wind_direction_10m double, location string")
RESPONSE_SCHEMA = ("request_id bigint, location string, latitude double, longitude double, start_date string, "
                   "end_date string, attempt int, status int, retry_after int, body string, received_at timestamp")
PAGES_SCHEMA = "page_id bigint, url string, html string, fetched_at timestamp"

RECEIVED = dt.datetime(2024, 1, 1, 0, 0)


def utc5(text: str) -> str:
    """``'2019-11-02 23:00'`` on the UTC-5 clock as a reading's ``Date`` text."""
    return text.replace(" ", "T") + ":00-05:00"


def power(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of ``(row_id, zone, Date, Wind)``."""
    return spark.createDataFrame([(r[0], r[1], r[2], r[3], None, RECEIVED) for r in rows], POWER_SCHEMA)


def weather(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, WEATHER_SCHEMA)
