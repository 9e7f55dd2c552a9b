"""Site weather jobs: active-site selection, alignment, audits and exports.

Weather ``time`` is the wall clock written in the download (``yyyy-MM-ddTHH:mm``,
no zone); it is parsed into a zone-free timestamp and never shifted here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clock import calendar_day, ntz_hour_index, ntz_hours_between, ntz_literal, wall_clock
from ..operators import align
from ..operators.sequence import stride_sample
from ..sources import tables
from ..sources.sinks import write_files, write_table
from . import catalog
from .clock_normalisation import to_utc5

MEASURES = tables.MEASURES
ALIGN_KEYS = ["ordinal", "time"]
#: Year left out of the alignment (incomplete in the downloads).
DROP_YEARS = [2024]


def outside_years(ts, years):
    cond = F.lit(True)
    for y in years:
        cond = cond & ((ts < ntz_literal(f"{y}-01-01 00:00:00")) | (ts >= ntz_literal(f"{y + 1}-01-01 00:00:00")))
    return cond


def labelled_weather(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Weather rows of active sites (exact name match), tagged with ``labels``."""
    return weather.join(sites.select(F.col("name").alias("location"), "labels"), "location", "inner")


def alignment_rows(weather: DataFrame, sites: DataFrame, drop_years=DROP_YEARS) -> DataFrame:
    """Active sites' rows with parsed wall-clock ``time``, unparseable and dropped years removed."""
    rows = labelled_weather(weather.select("ordinal", "time", *MEASURES, "location"), sites)
    parsed = rows.withColumn("time", wall_clock(F.col("time")))
    return parsed.where(F.col("time").isNotNull() & outside_years(F.col("time"), drop_years))


def build_wide_weather(weather: DataFrame, sites: DataFrame, drop_years=DROP_YEARS, labels: list[int] | None = None) -> DataFrame:
    """One row per hour that every site with rows has: ``ordinal, time, sites``."""
    rows = alignment_rows(weather, sites, drop_years)
    aligned = align.align_sites(rows, ALIGN_KEYS, MEASURES, labels)
    return aligned.select("ordinal", "time", F.col("sites").cast(f"array<{align.SITE_STRUCT}>"))


def utc5_alignment_rows(weather: DataFrame, sites: DataFrame, drop_years=DROP_YEARS) -> DataFrame:
    """Active sites' rows moved to the UTC-5 clock, dropped years (on that clock) removed."""
    rows = labelled_weather(weather.select("ordinal", "time", *MEASURES, "location"), sites)
    normalised = to_utc5(rows, keep=["labels"])
    return normalised.where(outside_years(F.col("time"), drop_years)).select(
        "ordinal", "time", *MEASURES, "location", "labels"
    )


def wide_weather_of(spark: SparkSession, data_dir: str) -> DataFrame:
    sites = catalog.active_sites_of(spark, data_dir)
    return build_wide_weather(tables.site_weather(spark, data_dir), sites)


def wide_weather_and_labels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[int]]:
    """The aligned weather with the labels of its sites, for tables with columns per site."""
    sites, stored = catalog.active_sites_of(spark, data_dir), tables.site_weather(spark, data_dir)
    labels = labels_with_rows(stored, sites)
    return build_wide_weather(stored, sites, labels=labels), labels


def labels_with_rows(weather: DataFrame, sites: DataFrame) -> list[int]:
    """Labels of the active sites that have rows in the alignment's years."""
    return sorted(r["labels"] for r in alignment_rows(weather, sites).select("labels").distinct().collect())


def utc5_weather_and_labels(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[int]]:
    """The weather aligned on the UTC-5 clock with the labels of its sites."""
    sites, stored = catalog.active_sites_of(spark, data_dir), tables.site_weather(spark, data_dir)
    # No clock change lies near New Year, so both clocks leave the same sites with rows.
    labels = labels_with_rows(stored, sites)
    aligned = align.align_sites(utc5_alignment_rows(stored, sites), ALIGN_KEYS, MEASURES, labels)
    return aligned.select("ordinal", "time", F.col("sites").cast(f"array<{align.SITE_STRUCT}>")), labels


def site_labels(aligned: DataFrame, data_dir: str) -> list[int]:
    """Labels of the aligned sites; if no hour aligns, those of all active sites with rows."""
    labels = align.labels_of(aligned)
    if labels:
        return labels
    spark = aligned.sparkSession
    return labels_with_rows(tables.site_weather(spark, data_dir), catalog.active_sites_of(spark, data_dir))


# ---------------------------------------------------------------- jobs

def wide_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active sites' weather side by side; writes ``wide_weather`` with one column per measure and label."""
    stored = write_table(wide_weather_of(spark, data_dir), "wide_weather_sites", data_dir)
    write_table(align.spread_sites(stored, site_labels(stored, data_dir), MEASURES, ALIGN_KEYS), "wide_weather", data_dir)
    return stored


def site_weather_utc5_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active sites' weather side by side on the power series' UTC-5 clock.

    Downloads are written on a daylight-saving wall clock while power runs on
    UTC-5 all year, so in summer the wall-clock alignment pairs weather with
    power one hour off.  Here every site's rows are first moved to UTC-5
    (daylight hours back one hour, the repeated autumn hour resolved by file
    order), then aligned as ``wide_weather`` is: one row per ``(ordinal,
    time)`` that every site has exactly once.
    """
    return utc5_weather_and_labels(spark, data_dir)[0]


def alignment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours dropped from the wide table and the sites that caused each drop."""
    sites = catalog.active_sites_of(spark, data_dir)
    rows = alignment_rows(tables.site_weather(spark, data_dir), sites)
    return align.alignment_gaps(rows, ALIGN_KEYS, MEASURES)


def active_site_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather rows of active sites, unchanged, plus the site's label."""
    sites = catalog.active_sites_of(spark, data_dir)
    weather = tables.site_weather(spark, data_dir).select(*tables.SITE_WEATHER_COLUMNS)
    return labelled_weather(weather, sites).select(*tables.SITE_WEATHER_COLUMNS, "labels")


def missing_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active sites with no weather rows at all."""
    sites = catalog.active_sites_of(spark, data_dir)
    locations = tables.site_weather(spark, data_dir).select(F.col("location").alias("name")).distinct()
    return sites.join(locations, "name", "left_anti").select("name", "labels")


def weather_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: rows, bad times, NULL measures, repeated copies, out-of-range values, good rows.

    Identical rows are numbered, and all but the first count as repeated.  That takes a sort, which
    may spill, where grouping by whole rows would keep a table of nearly all of them in memory.
    """
    copies = Window.partitionBy(*tables.SITE_WEATHER_COLUMNS).orderBy("ordinal")
    weather = tables.site_weather(spark, data_dir).select(*tables.SITE_WEATHER_COLUMNS, F.row_number().over(copies).alias("copy"))
    null_measure = F.lit(False)
    for m in MEASURES:
        null_measure = null_measure | F.col(m).isNull()
    oor = (
        (F.col("relative_humidity_2m") < 0) | (F.col("relative_humidity_2m") > 100)
        | (F.col("wind_direction_10m") < 0) | (F.col("wind_direction_10m") > 360)
    )
    flagged = weather.select("location", (F.col("copy") > 1).alias("repeated"), wall_clock(F.col("time")).isNull().alias("bad_time"),
                             null_measure.alias("null_measure"), F.coalesce(oor, F.lit(False)).alias("oor"))
    return flagged.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("bad_time").alias("bad_time"),
        F.count_if("null_measure").alias("null_measure_rows"),
        F.count_if("repeated").alias("repeated_rows"),
        F.count_if("oor").alias("out_of_range"),
        F.count_if(~(F.col("repeated") | F.col("bad_time") | F.col("null_measure") | F.col("oor"))).alias("good_rows"),
    )


def weather_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-hours (as written text) that occur more than once, with their ordinals."""
    weather = tables.site_weather(spark, data_dir)
    # a measure is the same in all rows if its extremes are equal and it is NULL in none or in all of them
    same = F.lit(True)
    for m in MEASURES:
        same = same & (F.min(m).eqNullSafe(F.max(m))) & F.count(m).isin(F.lit(0), F.count(F.lit(1)))
    per_ordinal = weather.groupBy("location", "time", "ordinal").agg(F.count(F.lit(1)).alias("n"), same.alias("same"))
    per_key = per_ordinal.groupBy("location", "time").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("ordinals"), F.bool_and("same").alias("same"))
    return per_key.where(F.col("rows") > 1).select(
        "location", "time", "rows", "ordinals", (F.col("same") & (F.col("ordinals") == 1)).alias("identical"))


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily row count, temperature range and mean wind speed per location (copies once)."""
    weather = tables.site_weather(spark, data_dir).select(*tables.SITE_WEATHER_COLUMNS).distinct()
    parsed = weather.withColumn("_t", wall_clock(F.col("time"))).where(F.col("_t").isNotNull())
    return parsed.groupBy("location", calendar_day(F.col("_t")).alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("temperature_2m").alias("min_temp"),
        F.max("temperature_2m").alias("max_temp"),
        F.avg("wind_speed_10m").alias("mean_wind_speed"),
    )


def weather_distinct_hours_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct hours (HyperLogLog++) per location."""
    weather = tables.site_weather(spark, data_dir)
    return weather.groupBy("location").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("time", rsd).cast("long").alias("approx_hours")
    )


def site_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: first and last parsed hour, distinct hours, expected and missing hours."""
    weather = tables.site_weather(spark, data_dir)
    parsed = weather.select("location", wall_clock(F.col("time")).alias("t")).where(F.col("t").isNotNull())
    per_hour = parsed.groupBy("location", "t").agg(F.count(F.lit(1)).alias("_n"))
    cov = per_hour.groupBy("location").agg(
        F.min("t").alias("first_time"), F.max("t").alias("last_time"), F.count(F.lit(1)).alias("distinct_hours")
    )
    expected = (ntz_hours_between(F.col("first_time"), F.col("last_time")) + 1).cast("long")
    return cov.select(
        "location", "first_time", "last_time", "distinct_hours", expected.alias("expected_hours"),
        F.greatest(expected - F.col("distinct_hours"), F.lit(0)).cast("long").alias("missing_hours"),
    )


def weather_trend_series(spark: SparkSession, data_dir: str, step: int = 200) -> DataFrame:
    """Every ``step``-th weather row per location in time order (never a location's last row)."""
    weather = tables.site_weather(spark, data_dir)
    parsed = weather.withColumn("_t", wall_clock(F.col("time"))).where(F.col("_t").isNotNull())
    order = ["_t", "ordinal", "time", *MEASURES]
    sampled = stride_sample(parsed, step, ["location"], order, ntz_hour_index(F.col("_t")))
    return sampled.select("location", "pos", F.col("_t").alias("time"), "ordinal", "temperature_2m", "wind_speed_10m")


def site_weather_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write site weather partitioned by location (one folder per site); rows written per location.

    Tasks take ranges of location and time of about equal size: a large location is
    written by several tasks, and each location gets few files.
    """
    weather = tables.site_weather(spark, data_dir).select(*tables.SITE_WEATHER_COLUMNS)
    ranges = weather.repartitionByRange("location", "time", "ordinal")
    path = write_files(spark, "site_weather_by_location", data_dir, ranges.write.partitionBy("location").parquet)
    written = spark.read.schema(weather.schema).parquet(path)
    return written.groupBy("location").agg(F.count(F.lit(1)).alias("rows")).select(
        F.col("location").cast("string"), "rows"
    )
