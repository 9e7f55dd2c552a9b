"""Is a year's wind power distributed like that of the other years?

Per zone, year and quarter, the greatest distance between the year's cumulative distribution
and that of the same quarter in all other years (the two-sample Kolmogorov-Smirnov distance).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.sinks import write_version
from . import power


def distribution_distances(rows: DataFrame) -> DataFrame:
    """One row per ``zone, Year, Quarter`` of ``rows`` (which also hold ``Wind``, never NULL or NaN).

    Equal values are counted first.  Ranks are then taken within whole megawatts and moved up by
    the counts of the megawatts below, so no task sorts a whole zone.
    """
    season = ["zone", "Quarter"]
    values = write_version(rows.groupBy(*season, "Year", F.floor("Wind").alias("_mw"), "Wind").agg(
        F.count(F.lit(1)).alias("_n")), "yearly_values")

    def below(n: str, *keys: str):
        return F.sum(n).over(Window.partitionBy(*keys).orderBy("_mw").rangeBetween(Window.unboundedPreceding, Window.currentRow))

    bands = values.groupBy(*season, "Year", "_mw").agg(F.sum("_n").alias("_band"))
    in_band = F.sum("_band").over(Window.partitionBy(*season, "_mw"))
    bands = bands.select(F.struct(*season, "Year", "_mw").alias("_key"), (below("_band", *season, "Year") - F.col("_band")).alias("_own_before"),
                         (below("_band", *season) - in_band).alias("_all_before"))

    years = values.groupBy(*season, "Year").agg(F.sum("_n").alias("readings"), F.sum(F.col("Wind") * F.col("_n")).alias("_sum"))
    others = Window.partitionBy(*season)
    years = years.withColumns({"other_readings": F.sum("readings").over(others) - F.col("readings"),
                               "_other_sum": F.sum("_sum").over(others) - F.col("_sum")})

    band = Window.partitionBy(*season, "_mw")
    up_to = Window.unboundedPreceding, Window.currentRow
    ranked = values.withColumns({
        "_own": F.sum("_n").over(Window.partitionBy(*season, "_mw", "Year").orderBy("Wind").rangeBetween(*up_to)),
        "_all": F.sum("_n").over(band.orderBy("Wind").rangeBetween(*up_to)),
        "_equal": F.sum("_n").over(Window.partitionBy(*season, "_mw", "Wind")),
        "_key": F.struct(*season, "Year", "_mw")}).join(bands, "_key")
    ranked = ranked.select(F.struct(*season, "Year").alias("_key"), "_n", "_equal", (F.col("_own") + F.col("_own_before")).alias("_own"),
                           (F.col("_all") + F.col("_all_before")).alias("_all"))

    # the others' share only rises between two values of the year, so the extremes lie at these values or just below
    def gap(own, everyone):
        return F.abs(own / F.col("readings") - (everyone - own) / F.nullif("other_readings", F.lit(0)))

    at = gap(F.col("_own"), F.col("_all"))
    just_below = gap(F.col("_own") - F.col("_n"), F.col("_all") - F.col("_equal"))
    years = years.withColumn("_key", F.struct(*season, "Year"))
    distance = ranked.join(years.select("_key", "readings", "other_readings"), "_key").groupBy("_key").agg(
        F.max(F.greatest(at, just_below)).alias("distance"))
    return years.join(distance, "_key").select(
        "zone", "Year", "Quarter", "readings", (F.col("_sum") / F.col("readings")).alias("mean_wind"), "other_readings",
        (F.col("_other_sum") / F.nullif("other_readings", F.lit(0))).alias("other_mean"), "distance")


def year_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each year's wind power stands from the other years', per zone and quarter.

    The trend plots leave out 2020 as suspect; a distance like those of the other years speaks against that.
    """
    clean = power.clean_power_of(spark, data_dir).where(F.col("Wind").isNotNull() & ~F.isnan("Wind"))
    return distribution_distances(clean.select("zone", "Year", F.quarter("time").alias("Quarter"), "Wind"))
