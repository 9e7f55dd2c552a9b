"""Bringing the stored training table up to date, with a list of the rows that changed.

A late reading can change which of its neighbours are repaired, so the table is
built anew from all inputs and compared with the stored one, row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import tables
from ..sources.sinks import stored_table, write_table, write_version
from . import power, weather
from .backfill import weather_backfill
from .tables import in_holdout, join_weather_power

TABLE = "training_table_refreshed"
CUTOFF = dt.datetime(2022, 7, 1, tzinfo=dt.UTC)


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows ``added`` to and ``removed`` from ``old`` to give ``new``, each as often as its count differs."""
    both = new.withColumn("_n", F.lit(1)).unionByName(old.withColumn("_n", F.lit(-1)))
    counts = both.groupBy(*new.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    change = F.when(F.col("_n") > 0, "added").otherwise("removed")
    return counts.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("_n")))).select(change.alias("change"), *new.columns)


def refresh(updated: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Replace the stored table ``name`` by ``updated`` and return what changed.

    Without a change nothing is published.  Until the new version is complete, readers see the old one.
    """
    spark = updated.sparkSession
    updated = write_version(updated, name)
    stored = spark.read.parquet(stored_table(spark, name, data_dir))
    changes = write_version(table_changes(stored, updated), f"{name}_changes")
    if not changes.isEmpty():
        write_table(updated, name, data_dir)
    return changes


def training_rows(aligned: DataFrame, readings: DataFrame) -> DataFrame:
    return join_weather_power(aligned, power.build_clean_power(readings).where(~in_holdout(F.col("time"))))


def training_table_refresh(spark: SparkSession, data_dir: str, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Training rows that readings received from ``cutoff`` on and repeated weather requests add or remove.

    First writes the table as it stood before (``training_table_refreshed``), then updates it.  Answers to
    repeated requests that cannot be decoded are set aside in ``backfill_quarantine``.
    """
    readings = tables.power_readings(spark, data_dir)
    write_table(training_rows(weather.wide_weather_of(spark, data_dir), readings.where(F.col("received_at") < F.lit(cutoff))), TABLE, data_dir)
    return refresh(training_rows(weather_backfill(spark, data_dir).drop("filled"), readings), TABLE, data_dir)
