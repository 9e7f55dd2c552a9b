"""Training and holdout tables: aligned site weather next to zone power.

Weather hours (written wall clock) are matched to power hours (fixed UTC-5
clock) by equal timestamps, as the source data defines them.  An hour
duplicated in power gives two rows; a missing hour gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import add_hours, ntz_literal, with_calendar_fields
from ..operators import align, correlation, repair
from ..sources.sinks import write_table
from ..sources.tables import power_readings
from . import power, weather

HOLDOUT_LO = "2023-01-01 00:00:00"
HOLDOUT_HI = "2024-01-01 00:00:00"

POLICIES = ("drop_irregular_days", "reindex_sequential", "dedupe_interpolate")

TABLE_COLUMNS = ["ordinal", "time", "sites", "zone", "Wind", "Year", "MonthDay"]


def in_holdout(ts, lo: str = HOLDOUT_LO, hi: str = HOLDOUT_HI):
    return (ts >= ntz_literal(lo)) & (ts < ntz_literal(hi))


def join_weather_power(aligned: DataFrame, power_rows: DataFrame) -> DataFrame:
    joined = aligned.join(power_rows.select("time", "zone", "Wind", "Year", "MonthDay"), "time", "inner")
    return joined.select(*TABLE_COLUMNS)


def wide_table_columns(labels: list[int]) -> list[Column]:
    """The table's columns with one column per measure and label in place of ``sites``."""
    spread = [F.col("sites")[i][m].alias(f"{m}_{label}") for i, label in enumerate(labels) for m in weather.MEASURES]
    return [F.col("ordinal"), F.col("time"), *spread, *[F.col(c) for c in ("zone", "Wind", "Year", "MonthDay")]]


def write_wide_table(joined: DataFrame, labels: list[int], name: str, data_dir: str) -> DataFrame:
    """Write the table with one column per measure and label; the result has them in ``sites``."""
    stored = write_table(joined.select(*wide_table_columns(labels)), name, data_dir)
    return stored.withColumn("sites", align.gathered_sites(labels, weather.MEASURES)).select(*TABLE_COLUMNS)


def build_training(spark: SparkSession, data_dir: str):
    aligned = weather.wide_weather_of(spark, data_dir)
    clean = power.clean_power_of(spark, data_dir)
    train_power = clean.where(~in_holdout(F.col("time")))
    return join_weather_power(aligned, train_power), train_power


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: wide weather joined to clean power for every hour outside the holdout.

    Writes ``training_power`` (the clean power rows used) and
    ``training_table`` (weather columns spread per site, then power).
    """
    aligned, labels = weather.wide_weather_and_labels(spark, data_dir)
    clean = power.clean_power_of(spark, data_dir)
    # Join the written power rows rather than computing clean power a second time.
    train_power = write_table(clean.where(~in_holdout(F.col("time"))), "training_power", data_dir)
    return write_wide_table(join_weather_power(aligned, train_power), labels, "training_table", data_dir)


def training_table_utc5(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table with weather moved to the power series' UTC-5 clock first.

    ``training_table`` pairs weather on its daylight-saving wall clock with
    power on UTC-5, so summer hours are one hour apart; here both sides are on
    UTC-5.  Same columns and holdout as ``training_table``; writes
    ``training_table_utc5``.
    """
    aligned, labels = weather.utc5_weather_and_labels(spark, data_dir)
    clean = power.clean_power_of(spark, data_dir)
    train_power = write_table(clean.where(~in_holdout(F.col("time"))), "training_power_utc5", data_dir)
    return write_wide_table(join_weather_power(aligned, train_power), labels, "training_table_utc5", data_dir)


def holdout_power(clean: DataFrame, policy: str | None) -> DataFrame:
    """Clean power in the holdout, repaired by the named policy."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {', '.join(POLICIES)}; got {policy!r}")
    rows = clean.where(in_holdout(F.col("time")))
    if policy == "drop_irregular_days":
        fixed = repair.drop_irregular_days(rows, ["zone"])
    elif policy == "reindex_sequential":
        fixed = repair.reindex_sequential(rows, ["zone", "Year"])
    else:
        fixed = repair.dedupe_interpolate(rows, ["zone"])
    fixed = fixed.where(in_holdout(F.col("time")))
    return with_calendar_fields(fixed.select("zone", "row_id", "time", "Wind"))


def testing_table(spark: SparkSession, data_dir: str, policy: str | None = None) -> DataFrame:
    """Wide weather joined to holdout power repaired by ``policy`` (required); writes ``testing_table_<policy>``."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {', '.join(POLICIES)}; got {policy!r}")
    aligned, labels = weather.wide_weather_and_labels(spark, data_dir)
    test_power = holdout_power(power.stored_clean_power(spark, data_dir), policy)
    return write_wide_table(join_weather_power(aligned, test_power), labels, f"testing_table_{policy}", data_dir)


def testing_table_utc5(spark: SparkSession, data_dir: str, policy: str | None = None) -> DataFrame:
    """The holdout table on the UTC-5 weather alignment, power repaired by ``policy`` (required).

    Writes ``testing_table_utc5_<policy>``; columns as ``testing_table``.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {', '.join(POLICIES)}; got {policy!r}")
    aligned, labels = weather.utc5_weather_and_labels(spark, data_dir)
    test_power = holdout_power(power.stored_clean_power(spark, data_dir), policy)
    return write_wide_table(join_weather_power(aligned, test_power), labels, f"testing_table_utc5_{policy}", data_dir)


def testing_table_utc5_drop_irregular_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The UTC-5 holdout table with irregular days removed."""
    return testing_table_utc5(spark, data_dir, "drop_irregular_days")


def testing_table_drop_irregular_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout table with irregular days removed."""
    return testing_table(spark, data_dir, "drop_irregular_days")


def testing_table_reindex_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout table with complete yearly runs renumbered."""
    return testing_table(spark, data_dir, "reindex_sequential")


def testing_table_dedupe_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout table with one reading per hour and single gaps interpolated."""
    return testing_table(spark, data_dir, "dedupe_interpolate")


def wind_speed_power_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each site's wind speed with each zone's power over training rows."""
    aligned, labels = weather.wide_weather_and_labels(spark, data_dir)
    train_power = power.clean_power_of(spark, data_dir).where(~in_holdout(F.col("time")))
    site_blocks = correlation.blocks_for(len(labels))
    zone_blocks = correlation.blocks_for(power_readings(spark, data_dir).select("zone").distinct().count())
    return correlation.site_zone_correlations(
        correlation.site_blocks(aligned, "wind_speed_10m", site_blocks), site_blocks,
        correlation.zone_blocks(train_power, "Wind", zone_blocks), zone_blocks)


#: Hour lags tried when checking the weather clock against the power clock.
CLOCK_CHECK_LAGS = [-3, -2, -1, 0, 1, 2, 3]


def lag_correlation(aligned: DataFrame, clean: DataFrame, lags=CLOCK_CHECK_LAGS) -> DataFrame:
    """Pearson r of each site's wind speed at hour t with each zone's power at hour t + lag.

    Each side is first reduced to one value per key (a site's mean wind speed
    per hour, a zone's mean power per hour), so the join on the hour pairs
    every site with every zone once per hour and lag, however many copies of
    an hour the inputs hold.  The lags are fanned out on the power side,
    which has one row per zone and hour.
    """
    sites = aligned.select("time", F.explode("sites").alias("s")).select(
        "time", F.col("s.labels").alias("labels"), F.col("s.wind_speed_10m").alias("x")
    ).where(F.col("x").isNotNull())
    x = sites.groupBy("labels", "time").agg(F.avg("x").alias("x"))
    y = clean.where(F.col("Wind").isNotNull()).groupBy("zone", "time").agg(F.avg("Wind").alias("y"))
    # Power at hour u with lag L pairs with weather at hour u - L.
    fanned = y.select("zone", "y", "time", F.explode(F.array(*[F.lit(int(l)) for l in lags])).alias("lag"))
    shifted = fanned.select("zone", "y", "lag", add_hours(F.col("time"), -F.col("lag")).alias("time"))
    pairs = x.join(shifted, "time", "inner")
    stats = pairs.groupBy("labels", "zone", "lag").agg(
        F.count(F.lit(1)).alias("pairs"), F.corr("x", "y").alias("_r"),
        F.min("x").alias("_x0"), F.max("x").alias("_x1"), F.min("y").alias("_y0"), F.max("y").alias("_y1"),
    )
    usable = (F.col("pairs") >= 2) & (F.col("_x0") != F.col("_x1")) & (F.col("_y0") != F.col("_y1"))
    return stats.select("labels", "zone", F.col("lag").cast("int").alias("lag"), "pairs",
                        F.when(usable, F.col("_r")).alias("r"))


def weather_power_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock check: site wind speed against zone power at hour lags -3..+3.

    If the weather and power clocks agree, correlation peaks at lag 0; a peak
    at another lag shows how far one clock is shifted against the other.
    Uses every aligned weather hour and every clean power hour.
    """
    aligned = weather.wide_weather_of(spark, data_dir)
    return lag_correlation(aligned, power.clean_power_of(spark, data_dir))


def clock_offsets(lagged: DataFrame) -> DataFrame:
    """Per site and zone: the lag with the highest correlation, its r, and r at lag 0.

    Ties go to the smaller absolute lag, then to the earlier lag, so the
    answer never depends on row order.  Pairs whose correlation is undefined
    at every lag are left out.
    """
    usable = lagged.where(F.col("r").isNotNull())
    rank = F.struct(F.col("r"), -F.abs(F.col("lag")), -F.col("lag"))
    return usable.groupBy("labels", "zone").agg(
        F.max_by(F.col("lag"), rank).alias("best_lag"),
        F.max("r").alias("best_r"),
        F.max(F.when(F.col("lag") == 0, F.col("r"))).alias("r_at_zero"),
    )


def weather_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock check summary: for each site and zone, the hour lag at which wind speed best tracks power.

    ``best_lag`` 0 means the weather and power clocks agree for that pair; a
    consistent non-zero lag across sites points at a clock shift.
    """
    return clock_offsets(weather_power_lag_correlation(spark, data_dir))
