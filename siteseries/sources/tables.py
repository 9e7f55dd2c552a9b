"""Raw input tables, read from a folder of Parquet files.

Each table lives at ``<data_dir>/<name>.parquet``.  Readers return plain
DataFrames; Catalyst prunes columns and pushes filters into the scan, so
callers select only what they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_PAGES = "listing_pages"
SITE_WEATHER = "site_weather"
WEATHER_RESPONSES = "weather_responses"
POWER_READINGS = "power_readings"
TIME_PATCHES = "time_patches"
WEATHER_REFETCHES = "weather_refetches"
WEATHER_FILES = "weather_files"
POWER_FILES = "power_files"

MEASURES = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "wind_direction_10m"]

SITE_WEATHER_COLUMNS = ["ordinal", "time", *MEASURES, "location"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTING_PAGES)


def site_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SITE_WEATHER)


def weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_RESPONSES)


def power_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POWER_READINGS)


def time_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TIME_PATCHES)


def weather_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_REFETCHES)


def weather_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WEATHER_FILES)


def power_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POWER_FILES)
