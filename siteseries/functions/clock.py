"""Clocks and calendar fields.

Three clocks occur in the inputs:

* power readings carry civil time with a UTC offset; the series runs on a
  fixed UTC-5 clock all year (``utc5_hour``), not on civil time;
* weather downloads and trend plots use the wall clock as written, with no
  zone (``wall_clock``);
* receipt times are true instants (Spark ``TIMESTAMP``).

Every expression here is computed from integer fields or epoch arithmetic, so
results never depend on the session time zone.  (``date_trunc``,
``date_format`` and ``timestamp_diff`` on zone-free timestamps can move a
spring-forward hour in a daylight-saving session zone, so they are not used.)
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
#: The power series clock: UTC minus five hours, all year.
UTC5_OFFSET_HOURS = -5

_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:[+-]\d{2}:\d{2}|Z)$"
_WALL_MINUTES = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2})$"
_WALL_SECONDS_PREFIX = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})"


def epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_literal(value: str | _dt.datetime) -> Column:
    """A zone-free timestamp literal, e.g. ``ntz_literal('2023-01-01 00:00')``."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.expr(f"TIMESTAMP_NTZ'{value}'")


def parse_instant(col: Column | str) -> Column:
    """Text with an explicit UTC offset (``...-05:00`` or ``Z``) to an instant.

    Text without an offset, or that does not parse, gives NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    whole_seconds = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    fractional = F.when(c.contains("."), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))
    return F.coalesce(whole_seconds, fractional)


def hour_index(instant: Column, offset_hours: int = UTC5_OFFSET_HOURS) -> Column:
    """Whole hours since 1970-01-01 00:00 on a clock ``offset_hours`` from UTC."""
    shifted = F.unix_micros(instant) + F.lit(offset_hours * HOUR_MICROS)
    return F.floor(shifted / F.lit(HOUR_MICROS)).cast("long")


def hours_to_ntz(hours: Column) -> Column:
    """Zone-free timestamp ``hours`` whole hours after 1970-01-01 00:00."""
    return F.timestamp_add("HOUR", hours, epoch_ntz())


def utc5_hour(instant: Column, offset_hours: int = UTC5_OFFSET_HOURS) -> Column:
    """An instant on the fixed-offset clock, floored to the hour, zone-free."""
    return hours_to_ntz(hour_index(instant, offset_hours))


def fixed_offset_clock(instant: Column, offset_hours: int = UTC5_OFFSET_HOURS) -> Column:
    """An instant on the fixed-offset clock to the microsecond, zone-free."""
    micros = F.unix_micros(instant) + F.lit(offset_hours * HOUR_MICROS)
    return F.timestamp_add("MICROSECOND", micros, epoch_ntz())


def ntz_hour_index(ts: Column) -> Column:
    """Whole hours from 1970-01-01 00:00 to a zone-free timestamp (floored).

    Built from the date and the hour field: ``timestamp_diff`` on zone-free
    timestamps moves a spring-forward hour in a daylight-saving session zone.
    """
    return F.unix_date(ts.cast("date")).cast("long") * F.lit(24) + F.hour(ts).cast("long")


def ntz_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-free timestamp, from its fields."""
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (
        ntz_hour_index(ts) * F.lit(HOUR_MICROS)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def ntz_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` (truncated toward zero), never consulting a zone."""
    diff = ntz_micros(end) - ntz_micros(start)
    return ((diff - diff % F.lit(HOUR_MICROS)) / F.lit(HOUR_MICROS)).cast("long")


def add_hours(ts: Column, hours: int | Column) -> Column:
    h = F.lit(hours) if isinstance(hours, int) else hours
    return F.timestamp_add("HOUR", h, ts)


def wall_clock(col: Column | str) -> Column:
    """Text ``yyyy-MM-ddTHH:mm`` (no zone) to a zone-free timestamp; else NULL.

    The pattern check rejects other layouts; the cast rejects impossible
    dates such as February 30.  A zone-free cast never consults the session
    time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_WALL_MINUTES), c.try_cast("timestamp_ntz"))


def wall_clock_seconds(col: Column | str) -> Column:
    """The wall clock written at the start of ``yyyy-MM-ddTHH:mm:ss...``, offset ignored."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_WALL_SECONDS_PREFIX), F.substring(c, 1, 19).try_cast("timestamp_ntz"))


def format_wall_minutes(ts: Column) -> Column:
    """Zone-free timestamp to text ``yyyy-MM-ddTHH:mm``."""
    def two(c):
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit("-"), two(F.month(ts)), F.lit("-"),
        two(F.dayofmonth(ts)), F.lit("T"), two(F.hour(ts)), F.lit(":"), two(F.minute(ts)),
    )


def month_day(ts: Column) -> Column:
    """``MM-dd`` of a zone-free timestamp."""
    return F.concat(
        F.lpad(F.month(ts).cast("string"), 2, "0"), F.lit("-"),
        F.lpad(F.dayofmonth(ts).cast("string"), 2, "0"),
    )


def calendar_day(ts: Column) -> Column:
    """Calendar date of a zone-free timestamp."""
    return F.make_date(F.year(ts), F.month(ts), F.dayofmonth(ts))


def with_calendar_fields(df, time_col: str = "time", quarter: bool = False):
    """Add ``Year`` and ``MonthDay`` (and ``Quarter``) derived from ``time_col``."""
    ts = F.col(time_col)
    out = df.withColumn("Year", F.year(ts).cast("int")).withColumn("MonthDay", month_day(ts))
    if quarter:
        out = out.withColumn("Quarter", F.quarter(ts).cast("int"))
    return out


def year_range(year: int, quarter: int | None = None) -> tuple[Column, Column]:
    """Half-open ``[lo, hi)`` zone-free bounds of a year or one of its quarters."""
    if quarter is None:
        return ntz_literal(f"{year}-01-01 00:00:00"), ntz_literal(f"{year + 1}-01-01 00:00:00")
    if quarter not in (1, 2, 3, 4):
        raise ValueError(f"quarter must be 1-4, got {quarter!r}")
    start = 3 * (quarter - 1) + 1
    lo = ntz_literal(f"{year}-{start:02d}-01 00:00:00")
    hi = (ntz_literal(f"{year + 1}-01-01 00:00:00") if quarter == 4
          else ntz_literal(f"{year}-{start + 3:02d}-01 00:00:00"))
    return lo, hi
