"""Forecast of zone wind power from site weather.

Per zone, a straight line from the sites' mean wind speed to power, plus a power curve:
the line's mean error in each band of wind speed that holds enough training rows.  Both
are plain aggregates, so training is two passes over the rows at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import write_table, write_version
from . import power, weather
from .tables import holdout_power, in_holdout

#: Width of a wind speed band in km/h, and the training rows from which its mean error counts.
BAND_KMH = 4
MIN_BAND_ROWS = 100


def mean_wind_speed(sites: Column) -> Column:
    """Mean of the sites' known wind speeds; NULL if none is known."""
    speeds = F.filter(F.transform(sites, lambda s: s["wind_speed_10m"]), lambda v: v.isNotNull() & ~F.isnan(v))
    return F.when(F.size(speeds) > 0, F.aggregate(speeds, F.lit(0.0), lambda a, v: a + v) / F.size(speeds))


def fit_and_predict(rows: DataFrame) -> DataFrame:
    """Add ``predicted`` to ``rows`` (``zone, speed, Wind, holdout``), learnt where ``holdout`` is false.

    Rows without a known wind speed get their zone's mean power.  A zone without any
    training power has no prediction.
    """
    band = F.floor(F.col("speed") / BAND_KMH)
    train = rows.where(~F.col("holdout") & F.col("Wind").isNotNull() & ~F.isnan("Wind"))
    lines = write_version(train.groupBy("zone").agg(
        F.avg("Wind").alias("_mean"), F.regr_slope("Wind", "speed").alias("_slope"),
        F.regr_intercept("Wind", "speed").alias("_intercept"),
        F.avg(F.when(F.col("speed").isNotNull(), F.col("Wind"))).alias("_mean_with_speed")), "forecast_lines")
    # all speeds equal: the best line is flat
    sloped = F.col("_slope").isNotNull() & ~F.isnan("_slope")
    on_line = F.when(F.col("speed").isNull(), F.col("_mean")).when(
        sloped, F.col("_intercept") + F.col("_slope") * F.col("speed")).otherwise(F.col("_mean_with_speed"))
    on_line = F.coalesce(on_line, F.col("_mean"))
    curve = write_version(
        train.where("speed is not null").join(lines, "zone").groupBy("zone", band.alias("_band")).agg(
            F.count(F.lit(1)).alias("_n"), F.avg(F.col("Wind") - on_line).alias("_error"))
        .where(F.col("_n") >= MIN_BAND_ROWS).drop("_n"), "forecast_curve")
    predicted = on_line + F.coalesce("_error", F.lit(0.0))
    return rows.withColumn("_band", band).join(lines, "zone", "left").join(curve, ["zone", "_band"], "left").select(
        *rows.columns, predicted.alias("predicted"))


def holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted power of every training row and every row of the holdout year.

    The holdout's irregular days are left out, as in the holdout table.  Writes
    ``forecast_error``: rows, mean absolute error and root mean squared error per zone.
    """
    clean = write_version(power.clean_power_of(spark, data_dir), "clean_power")
    columns = ["time", "zone", "Wind"]
    readings = clean.where(~in_holdout(F.col("time"))).select(*columns, F.lit(False).alias("holdout")).unionByName(
        holdout_power(clean, "drop_irregular_days").select(*columns, F.lit(True).alias("holdout")))
    hours = weather.wide_weather_of(spark, data_dir).select("ordinal", "time", mean_wind_speed(F.col("sites")).alias("speed"))
    rows = write_version(hours.join(readings, "time"), "forecast_rows")
    forecast = fit_and_predict(rows)
    error = F.col("predicted") - F.col("Wind")
    write_table(forecast.where("holdout").groupBy("zone").agg(
        F.count(error).alias("rows"), F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.sqrt(F.avg(error * error)).alias("root_mean_squared_error")), "forecast_error", data_dir)
    return forecast.select("ordinal", "time", "zone", "holdout", "Wind", "predicted")
