"""Site weather condensed to regions, weighted by the wind capacity in service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import iso_dates
from . import catalog, weather


def _mean(value: Column, weight: Column) -> Column:
    return F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))


def _mean_direction(degrees: Column, weight: Column) -> Column:
    """Direction of the weighted sum of unit vectors, in [0, 360); NULL where they cancel out."""
    east, north = F.sum(F.sin(F.radians(degrees)) * weight), F.sum(F.cos(F.radians(degrees)) * weight)
    total = F.sum(F.when(degrees.isNotNull(), weight))
    # rounded, so that a sum a hair below north is 0 and not 360
    return F.when(F.hypot(east, north) > total * 1e-9, F.pmod(F.round(F.degrees(F.atan2(east, north)), 9), F.lit(360.0)))


def condense(aligned: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per row of ``aligned`` (``ordinal, time, sites``) and region with a site in service.

    ``sites`` holds ``labels, region, capacity_MW, first_date``.  A site is in service from its
    first date on, or always if that is unknown, and only with a capacity above 0.
    """
    known = sites.where("capacity_MW > 0").select("labels", "region", F.col("capacity_MW").alias("_mw"), "first_date")
    rows = aligned.select("ordinal", "time", F.inline("sites")).join(known, "labels")
    rows = rows.where(F.col("first_date").isNull() | (F.col("first_date") <= F.to_date("time")))
    mw = F.col("_mw")
    return rows.groupBy("ordinal", "time", "region").agg(
        F.count(F.lit(1)).alias("sites"), F.sum(mw).alias("capacity_MW"),
        *[_mean(F.col(m), mw).alias(m) for m in ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")],
        _mean_direction(F.col("wind_direction_10m"), mw).alias("wind_direction_10m"))


def regional_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """A few weather inputs per region and aligned hour in place of four columns per site."""
    sites = catalog.active_sites_of(spark, data_dir).withColumn("first_date", F.array_min(iso_dates(F.col("commissioning_date"))))
    return condense(weather.wide_weather_of(spark, data_dir), sites)
