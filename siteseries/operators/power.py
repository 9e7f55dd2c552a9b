"""Parsing of raw power readings onto the fixed UTC-5 hour clock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import UTC5_OFFSET_HOURS, parse_instant, utc5_hour


def parse_readings(readings: DataFrame, offset_hours: int = UTC5_OFFSET_HOURS,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Readings whose ``Date`` parses as an instant with offset, on the hour clock.

    Output: ``zone, row_id, time, Wind`` plus ``extra`` columns, where ``time``
    is the instant moved to the fixed-offset clock and floored to the hour.
    Unparseable ``Date`` rows are dropped; repeated readings are kept.
    """
    instant = parse_instant(F.col("Date"))
    parsed = readings.select("zone", "row_id", "Wind", *extra, instant.alias("_instant"))
    return (
        parsed.where(F.col("_instant").isNotNull())
        .select("zone", "row_id", utc5_hour(F.col("_instant"), offset_hours).alias("time"),
                "Wind", *extra, "_instant")
    )
