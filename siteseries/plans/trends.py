"""Sampled trend series of raw power for plots.

Readings are ordered by their instant (offset applied), ties by ``row_id``,
and every ``step``-th one is kept; like a ``[0:-1:step]`` slice, a group's
last reading never is.  Readings are neither repaired nor deduplicated.
Calendar fields come from the wall clock as written in ``Date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import HOUR_MICROS, month_day, wall_clock_seconds
from ..operators.power import parse_readings
from ..operators.sequence import stride_sample
from ..sources import tables

SKIP_YEARS = [2020]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_readings(tables.power_readings(spark, data_dir), extra=("Date",))
    return parsed.withColumn("wall", wall_clock_seconds(F.col("Date"))).withColumn(
        "_bucket", F.floor(F.unix_micros(F.col("_instant")) / F.lit(HOUR_MICROS))
    )


def _sample(df: DataFrame, step: int, keys: list[str]) -> DataFrame:
    return stride_sample(df, step, keys, ["_instant", "row_id"], F.col("_bucket"))


def trend_series(spark: SparkSession, data_dir: str, step: int = 200) -> DataFrame:
    """Every ``step``-th raw reading per zone in time order."""
    sampled = _sample(_readings(spark, data_dir), step, ["zone"])
    return sampled.select("zone", "pos", "row_id", F.col("wall").alias("time"), "Wind")


def yearly_overlay(spark: SparkSession, data_dir: str, step: int = 400,
                   skip_years: list[int] | None = None) -> DataFrame:
    """Every ``step``-th reading within each zone and wall-clock year, keyed by month-day."""
    skip = SKIP_YEARS if skip_years is None else skip_years
    rows = _readings(spark, data_dir).withColumn("Year", F.year("wall").cast("int"))
    rows = rows.where(F.col("Year").isNotNull() & ~F.col("Year").isin(skip))
    sampled = _sample(rows, step, ["zone", "Year"])
    return sampled.select("zone", "Year", "pos", "row_id", month_day(F.col("wall")).alias("MonthDay"), "Wind")


def quarterly_overlay(spark: SparkSession, data_dir: str, step: int = 200,
                      skip_years: list[int] | None = None) -> DataFrame:
    """Every ``step``-th reading within each zone, year and quarter; the stride restarts each quarter."""
    skip = SKIP_YEARS if skip_years is None else skip_years
    rows = _readings(spark, data_dir).withColumn("Year", F.year("wall").cast("int")).withColumn(
        "Quarter", F.quarter("wall").cast("int")
    )
    rows = rows.where(F.col("Year").isNotNull() & ~F.col("Year").isin(skip))
    sampled = _sample(rows, step, ["zone", "Year", "Quarter"])
    return sampled.select("zone", "Year", "Quarter", "pos", "row_id",
                          month_day(F.col("wall")).alias("MonthDay"), "Wind")
