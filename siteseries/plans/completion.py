"""Hourly wind power without gaps: the reading where there is one, else an estimate from weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clock import wall_clock
from ..operators.audit import hourly_spine
from ..sources.sinks import write_table, write_version
from . import catalog, power, responses
from .forecast import fit_and_predict
from .weather import labelled_weather

SERIES_LO = "2019-01-01 00:00"
SERIES_HI = "2024-12-31 23:00"


def complete_series(clean: DataFrame, speeds: DataFrame, lo: str = SERIES_LO, hi: str = SERIES_HI) -> tuple[DataFrame, DataFrame]:
    """The series ``zone, time, Wind, estimate`` of every zone in ``clean``, and the model's error per zone.

    ``speeds`` holds the sites' mean wind ``speed`` per ``time``.  Of several readings in an hour the one with the
    lowest ``row_id`` counts.  Errors are those of a model that did not learn from a tenth of the hours,
    chosen by hash, at just these hours; the estimates come from one that learnt from all.
    """
    # rows are dealt first and then sorted, so that a task holds no more than its share of the shuffle
    copies = Window.partitionBy("zone", "time").orderBy(F.col("row_id").asc_nulls_last())
    readings = clean.where(F.col("Wind").isNotNull()).repartition("zone", "time").withColumn(
        "_copy", F.row_number().over(copies)).where("_copy = 1").select("zone", "time", "Wind")
    hours = hourly_spine(clean.select("zone").distinct(), lo, hi)
    rows = write_version(hours.join(readings, ["zone", "time"], "left").join(speeds, "time", "left").withColumn(
        "holdout", F.pmod(F.xxhash64("zone", "time"), F.lit(10)) == 0), "power_hours")
    estimate = F.when(F.col("Wind").isNull(), F.col("predicted"))
    series = fit_and_predict(rows.withColumn("holdout", F.lit(False))).select("zone", "time", "Wind", estimate.alias("estimate"))
    tested = fit_and_predict(rows).where("holdout and Wind is not null and not isnan(Wind)")
    error = F.col("predicted") - F.col("Wind")
    return series, tested.groupBy("zone").agg(
        F.count(error).alias("rows"), F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.sqrt(F.avg(error * error)).alias("root_mean_squared_error"))


def power_series_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's power for every hour of 2019 to 2024, read or estimated from the active sites' wind speed.

    Writes ``power_series`` and ``power_series_error``.
    """
    weather = labelled_weather(responses.weather_ingest(spark, data_dir), catalog.active_sites_of(spark, data_dir))
    known = weather.where(F.abs("wind_speed_10m") < float("inf")).withColumn("time", wall_clock(F.col("time")))
    speeds = known.where("time is not null").groupBy("time").agg(F.avg("wind_speed_10m").alias("speed"))
    series, error = complete_series(power.stored_clean_power(spark, data_dir), speeds)
    write_table(error, "power_series_error", data_dir)
    return write_table(series, "power_series", data_dir)
