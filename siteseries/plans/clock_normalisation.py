"""Weather on the power series' fixed UTC-5 clock.

Downloads are written on a daylight-saving wall clock (Eastern rules: clocks
go forward at 02:00 on the second Sunday of March and back at 02:00 on the
first Sunday of November).  On that clock a spring hour never occurs and the
autumn hour 01:00 is written twice; the earlier copy of a site's file (lower
``ordinal``) is the daylight hour.  Daylight hours move back one hour to reach
UTC-5; standard hours stay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clock import add_hours, calendar_day, wall_clock
from ..sources import tables


def _second_sunday_of_march(year: Column) -> Column:
    return F.next_day(F.make_date(year, F.lit(3), F.lit(7)), "Sun")


def _first_sunday_of_november(year: Column) -> Column:
    return F.next_day(F.make_date(year, F.lit(10), F.lit(31)), "Sun")


def daylight_flags(local: Column) -> tuple[Column, Column]:
    """``(in_daylight, ambiguous)`` for a zone-free local wall-clock hour."""
    day = calendar_day(local)
    hour = F.hour(local)
    start = _second_sunday_of_march(F.year(local))
    end = _first_sunday_of_november(F.year(local))
    after_start = (day > start) | ((day == start) & (hour >= 3))
    before_end = (day < end) | ((day == end) & (hour < 1))
    ambiguous = (day == end) & (hour == 1)
    return after_start & before_end, ambiguous


def to_utc5(weather: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add ``local_time``, ``utc_offset`` (-4 or -5) and ``time`` on the UTC-5 clock.

    Of the repeated autumn hour a download holds two rows in sequence: the one
    followed by the next ordinal is daylight time, the one after it standard.  A row without such a
    partner counts as daylight time.  A location may hold several downloads.
    Columns named in ``keep`` are carried through.
    """
    # Made by a generator, the time is parsed once per row; filters on a plain column would each parse it again.
    parsed = weather.select("*", F.explode(F.array(wall_clock(F.col("time")))).alias("local_time")).where(F.col("local_time").isNotNull())
    daylight, ambiguous = daylight_flags(F.col("local_time"))
    flagged = parsed.withColumn("_dst", daylight).withColumn("_amb", ambiguous)
    # Only the repeated autumn hour (one per site and year) needs its partner; those rows
    # alone are regrouped, and every other row passes straight through without a shuffle.
    copies = Window.partitionBy("location", "local_time").orderBy("ordinal")
    after, before = (F.count("location").over(copies.rangeBetween(step, step)) > 0 for step in (1, -1))
    amb_daylight = flagged.where(F.col("_amb")).withColumn("_daylight", after | ~before)
    plain = flagged.where(~F.col("_amb")).withColumn("_daylight", F.col("_dst"))
    joined = plain.unionByName(amb_daylight)
    is_daylight = F.col("_daylight")
    return joined.select(
        "location", "ordinal", "local_time",
        F.when(is_daylight, F.lit(-4)).otherwise(F.lit(-5)).alias("utc_offset"),
        F.when(is_daylight, add_hours(F.col("local_time"), -1)).otherwise(F.col("local_time")).alias("time"),
        *tables.MEASURES, *keep,
    )


def weather_clock_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site's weather rows with their hour on the fixed UTC-5 clock."""
    return to_utc5(tables.site_weather(spark, data_dir))
