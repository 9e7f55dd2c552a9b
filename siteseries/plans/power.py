"""Power series jobs: cleaning, patches, repairs and audits.

The clean series is built from raw readings in four steps: parse ``Date`` as
an instant with its offset, move it to the fixed UTC-5 clock and floor it to
the hour, repair daylight-saving duplicates by the nearest-neighbour rule, and
derive ``Year``/``MonthDay`` from the repaired hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import (
    calendar_day, hours_to_ntz, month_day, ntz_hour_index, wall_clock_seconds,
    with_calendar_fields, year_range,
)
from ..operators import audit, repair
from ..operators.power import parse_readings
from ..operators.sequence import first_rows
from ..sources import tables
from ..sources.sinks import write_table, write_version

#: The study range of the power series, both ends included, on the UTC-5 clock.
STUDY_LO = "2019-01-01 00:00"
STUDY_HI = "2023-12-31 23:00"
STUDY_YEARS = [2019, 2020, 2021, 2022, 2023]

CLEAN_COLUMNS = ["zone", "row_id", "time", "Wind", "Year", "MonthDay"]


# ---------------------------------------------------------------- building blocks

def base_rows(readings: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Parsed readings on the UTC-5 hour clock, before any repair."""
    return parse_readings(readings, extra=extra).drop("_instant")


def build_clean_power(readings: DataFrame) -> DataFrame:
    repaired = repair.repair_nearest(base_rows(readings), ["zone"])
    return with_calendar_fields(repaired).select(*CLEAN_COLUMNS)


def clean_power_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_power(tables.power_readings(spark, data_dir))


def stored_clean_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean power written once, for jobs whose next steps read it several times."""
    return write_version(clean_power_of(spark, data_dir), "clean_power")


# ---------------------------------------------------------------- jobs

def clean_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly power per zone on the UTC-5 clock with duplicates repaired; writes ``clean_power``."""
    return write_table(clean_power_of(spark, data_dir), "clean_power", data_dir)


def patch_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply hand-typed time corrections by row id.

    Writes two reports: ``patch_unknown_rows`` (patches naming row ids that no
    parsed reading has) and ``patch_conflicts`` (row ids whose patches
    disagree); those patches change nothing.
    """
    base = base_rows(tables.power_readings(spark, data_dir))
    patches = tables.time_patches(spark, data_dir).select("row_id", "new_time", "note")
    patched, unknown, conflicts = repair.apply_time_patches(base, patches)
    write_table(unknown, "patch_unknown_rows", data_dir)
    write_table(conflicts, "patch_conflicts", data_dir)
    out = with_calendar_fields(patched)
    return out.select(*CLEAN_COLUMNS, "patched")


def repair_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move one of two readings sharing an hour into the empty hour before it."""
    base = base_rows(tables.power_readings(spark, data_dir))
    return repair.repair_nearest(base, ["zone"]).select("zone", "row_id", "time", "Wind", "moved")


def drop_irregular_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean power without the days that lack exactly one reading per hour."""
    return repair.drop_irregular_days(clean_power_of(spark, data_dir), ["zone"]).select(*CLEAN_COLUMNS)


def reindex_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean power with each complete (zone, Year) run renumbered hour by hour."""
    out = repair.reindex_sequential(stored_clean_power(spark, data_dir), ["zone", "Year"])
    return with_calendar_fields(out.drop("Year", "MonthDay")).select(*CLEAN_COLUMNS)


def dedupe_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reading per hour, single missing hours filled with the neighbours' mean."""
    out = repair.dedupe_interpolate(clean_power_of(spark, data_dir), ["zone"])
    return with_calendar_fields(out).select(*CLEAN_COLUMNS, "filled")


def hourly_spine(spark: SparkSession, data_dir: str, lo: str = STUDY_LO, hi: str = STUDY_HI) -> DataFrame:
    """Every hour of ``[lo, hi]`` for each zone present in the readings."""
    zones = tables.power_readings(spark, data_dir).select("zone").distinct()
    return audit.hourly_spine(zones, lo, hi)


def missing_hours(spark: SparkSession, data_dir: str, lo: str = STUDY_LO, hi: str = STUDY_HI) -> DataFrame:
    """Hours in the study range for which a zone has no parsed reading."""
    base = base_rows(tables.power_readings(spark, data_dir))
    return audit.missing_hours(base, ["zone"], lo, hi).select("zone", "time")


def power_gap_runs(spark: SparkSession, data_dir: str, lo: str = STUDY_LO, hi: str = STUDY_HI) -> DataFrame:
    """Runs of consecutive missing hours per zone, with their lengths."""
    base = base_rows(tables.power_readings(spark, data_dir))
    runs = audit.gap_runs(audit.missing_hours(base, ["zone"], lo, hi), ["zone"])
    return runs.select("zone", "gap_start", "gap_end", "hours")


def audit_counts(spark: SparkSession, data_dir: str, lo: str = STUDY_LO, hi: str = STUDY_HI) -> DataFrame:
    """Per zone: expected slots, present, missing and duplicated hours."""
    base = base_rows(tables.power_readings(spark, data_dir))
    return audit.audit_counts(base, ["zone"], lo, hi).select(
        "zone", "slots", "present_hours", "missing", "duplicated_hours", "duplicated_rows"
    )


def duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings whose zone and hour occur more than once."""
    base = base_rows(tables.power_readings(spark, data_dir))
    return audit.duplicate_members(base, ["zone"]).select("row_id", "zone", "time", "Wind", "n")


def duplicate_context(spark: SparkSession, data_dir: str, before: int = 2, after: int = 1) -> DataFrame:
    """All readings from ``before`` hours before to ``after`` hours after each repeated hour."""
    base = base_rows(tables.power_readings(spark, data_dir))
    return audit.duplicate_context(base, ["zone"], before, after).select(
        "zone", "dup_time", "row_id", "time", "Wind"
    )


def duplicate_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw readings repeating an earlier reading's (zone, Date, Wind) text exactly."""
    raw = tables.power_readings(spark, data_dir).select("row_id", "zone", "Date", "Wind")
    return audit.first_copies(raw, ["zone", "Date", "Wind"]).select(
        "row_id", "zone", "Date", "Wind", "first_row_id"
    )


def rows_per_year(spark: SparkSession, data_dir: str, years: list[int] | None = None) -> DataFrame:
    """Raw readings per zone and listed year (wall-clock year), 0 for absent years."""
    years = list(STUDY_YEARS if years is None else years)
    raw = tables.power_readings(spark, data_dir).select(
        "zone", F.year(wall_clock_seconds(F.col("Date"))).alias("Year")
    ).where(F.col("Year").isNotNull())
    counts = raw.groupBy("zone", "Year").agg(F.count(F.lit(1)).alias("rows"))
    grid = raw.select("zone").distinct().select(
        "zone", F.explode(F.array(*[F.lit(y) for y in years])).alias("Year")
    )
    return grid.join(counts, ["zone", "Year"], "left").select(
        "zone", F.col("Year").cast("int"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def distinct_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years present in each zone's clean power series."""
    return clean_power_of(spark, data_dir).select("zone", "Year").distinct()


def distinct_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC offsets written at the end of ``Date``, with raw row counts."""
    raw = tables.power_readings(spark, data_dir)
    found = F.regexp_extract(F.col("Date"), r"([+-]\d{2}:\d{2}|Z)$", 1)
    return raw.select("zone", F.when(found != "", found).alias("offset")).groupBy(
        "zone", "offset"
    ).agg(F.count(F.lit(1)).alias("rows"))


def power_period_slice(spark: SparkSession, data_dir: str, year: int = 2022,
                       quarter: int | None = None) -> DataFrame:
    """Clean power of one year, or of one quarter of it (half-open range)."""
    lo, hi = year_range(year, quarter)
    clean = clean_power_of(spark, data_dir)
    return clean.where((F.col("time") >= lo) & (F.col("time") < hi)).select(*CLEAN_COLUMNS)


def power_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` clean rows of each zone by time, then row id."""
    clean = clean_power_of(spark, data_dir)
    day = F.floor(ntz_hour_index(F.col("time")) / 24)
    order = [F.col("time").asc_nulls_last(), F.col("row_id")]
    return first_rows(clean, ["zone"], order, n, day).select(*CLEAN_COLUMNS)


def power_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of clean power per zone and year.

    ``percentile_approx`` keeps a bounded sketch per group, so a huge group
    costs no more memory than a small one; ``accuracy`` 10,000 bounds the rank
    error to n/10,000.
    """
    clean = clean_power_of(spark, data_dir).where(F.col("Wind").isNotNull())
    q = F.percentile_approx("Wind", [0.05, 0.5, 0.95], accuracy)
    return clean.groupBy("zone", "Year").agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    ).select(
        "zone", "Year", "readings",
        F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"),
    )


def _hours_in_year(year: int) -> int:
    return (dt.datetime(year + 1, 1, 1) - dt.datetime(year, 1, 1)).days * 24


def power_quality_by_year(spark: SparkSession, data_dir: str, years: list[int] | None = None) -> DataFrame:
    """Per zone and study year: readings, duplicated hours and missing hours."""
    years = list(STUDY_YEARS if years is None else years)
    base = base_rows(tables.power_readings(spark, data_dir)).withColumn("Year", F.year("time"))
    per_hour = base.where(F.col("Year").isin(years)).groupBy("zone", "Year", "time").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_year = per_hour.groupBy("zone", "Year").agg(
        F.sum("n").alias("rows"),
        F.count(F.when(F.col("n") > 1, True)).alias("duplicated_hours"),
        F.count(F.lit(1)).alias("present"),
    )
    year_slots = F.array(*[F.struct(F.lit(y).alias("Year"), F.lit(_hours_in_year(y)).cast("long").alias("slots"))
                           for y in years])
    grid = base.select("zone").distinct().select("zone", F.inline(year_slots))
    joined = grid.join(per_year, ["zone", "Year"], "left")
    return joined.select(
        "zone", F.col("Year").cast("int"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("duplicated_hours", F.lit(0)).cast("long").alias("duplicated_hours"),
        (F.col("slots") - F.coalesce("present", F.lit(0))).cast("long").alias("missing"),
    )


def clock_change_days(years: list[int]) -> list[dt.date]:
    """Second Sunday of March and first Sunday of November of each year."""
    out = []
    for y in years:
        march = dt.date(y, 3, 1)
        first_sunday = march + dt.timedelta(days=(6 - march.weekday()) % 7)
        out.append(first_sunday + dt.timedelta(days=7))
        nov = dt.date(y, 11, 1)
        out.append(nov + dt.timedelta(days=(6 - nov.weekday()) % 7))
    return out


def dst_anomaly_report(spark: SparkSession, data_dir: str, years: list[int] | None = None) -> DataFrame:
    """Gaps and duplicates of each zone's parsed power on clock-change days."""
    years = list(STUDY_YEARS if years is None else years)
    change_days = clock_change_days(years)
    base = base_rows(tables.power_readings(spark, data_dir)).withColumn("day", calendar_day(F.col("time")))
    on_days = base.where(F.col("day").isin(change_days))
    per_hour = on_days.groupBy("zone", "day", "time").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_hour.groupBy("zone", "day").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.col("n") > 1, True)).alias("hours_duplicated"),
    )
    grid = base.select("zone").distinct().select(
        "zone", F.explode(F.array(*[F.lit(d) for d in change_days])).alias("day")
    )
    joined = grid.join(per_day, ["zone", "day"], "left")
    missing = (F.lit(24) - F.coalesce("present", F.lit(0))).cast("long")
    dup = F.coalesce("hours_duplicated", F.lit(0)).cast("long")
    pattern = (
        F.when((missing > 0) & (dup > 0), "gap_and_duplicate")
        .when(missing > 0, "gap").when(dup > 0, "duplicate").otherwise("clean")
    )
    return joined.select("zone", "day", missing.alias("hours_missing"), dup.alias("hours_duplicated"),
                         pattern.alias("pattern"))


def late_reading_report(spark: SparkSession, data_dir: str, threshold_seconds: int = 86_400) -> DataFrame:
    """Readings received more than ``threshold_seconds`` after their instant."""
    parsed = parse_readings(tables.power_readings(spark, data_dir), extra=("Date", "received_at"))
    lag_micros = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("_instant"))
    lag = F.floor(lag_micros / F.lit(1_000_000)).cast("long")
    return parsed.select("row_id", "zone", "Date", "received_at", lag.alias("lag_seconds")).where(
        F.col("lag_seconds") > threshold_seconds
    )


def zone_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum clean power per zone, month and hour of day."""
    clean = clean_power_of(spark, data_dir)
    return clean.groupBy("zone", F.month("time").alias("month"), F.hour("time").alias("hour")).agg(
        F.count("Wind").alias("readings"), F.avg("Wind").alias("mean_wind"), F.max("Wind").alias("max_wind")
    ).select("zone", F.col("month").cast("int"), F.col("hour").cast("int"), "readings", "mean_wind", "max_wind")


def monthly_power_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly energy, extremes and NULL count of clean power per zone."""
    clean = clean_power_of(spark, data_dir)
    month_start = F.make_date(F.year("time"), F.month("time"), F.lit(1))
    return clean.groupBy("zone", month_start.alias("month_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("Wind").alias("energy_mwh"),
        F.min("Wind").alias("min_wind"),
        F.max("Wind").alias("max_wind"),
        F.count(F.when(F.col("Wind").isNull(), True)).alias("null_wind"),
    )


def year_over_year_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's mean wind power per month beside the same month a year earlier, labelled for plots.

    The year 2020 is left out, as in the yearly overlays.
    """
    clean = clean_power_of(spark, data_dir).where(F.year("time") != 2020)
    months = write_version(clean.groupBy("zone", F.make_date(F.year("time"), F.month("time"), F.lit(1)).alias("month_start")).agg(
        F.avg("Wind").alias("mean_wind")), "monthly_power")
    names = F.array(*(F.lit(m) for m in "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()))
    label = F.concat(F.get(names, F.month("month_start") - 1), F.lit("'"),
                     F.lpad((F.year("month_start") % 100).cast("string"), 2, "0"))
    earlier = months.select(F.col("zone").alias("_zone"), F.add_months("month_start", 12).alias("_month"),
                            F.col("mean_wind").alias("previous_mean"))
    joined = months.join(earlier, F.col("zone").eqNullSafe(F.col("_zone")) & (F.col("month_start") == F.col("_month")), "left")
    change = 100 * (F.col("mean_wind") - F.col("previous_mean")) / F.nullif("previous_mean", F.lit(0.0))
    return joined.select("zone", "month_start", label.alias("month_label"), "mean_wind", "previous_mean",
                         change.alias("change_pct"))


__all__ = [
    "STUDY_LO", "STUDY_HI", "STUDY_YEARS", "base_rows", "build_clean_power", "clean_power_of",
    "hours_to_ntz", "month_day",
]
