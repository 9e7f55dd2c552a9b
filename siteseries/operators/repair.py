"""Repairs of an hourly series with duplicated and missing hours.

All operators take rows ``keys..., row_id, time, Wind`` where ``time`` is a
zone-free hour, and never change ``Wind`` values.  Neighbouring hours are found
by windows over blocks of hours, so no series is ever gathered into a single
task, and a task sorts its rows rather than keeping a table of all its hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import add_hours, calendar_day, ntz_hour_index, ntz_hours_between
from .sequence import ordered_positions

#: Hours of a series that are sorted together.
BLOCK_HOURS = 720


def apply_time_patches(base: DataFrame, patches: DataFrame):
    """Overwrite ``time`` of rows named by hand-typed patches.

    A row whose ``row_id`` has exactly one distinct ``new_time`` takes it; rows
    whose patches disagree keep their time.  Returns ``(patched, unknown,
    conflicts)``: all base rows with a ``patched`` flag, patches naming row ids
    absent from ``base``, and row ids with disagreeing patches.
    """
    per_id = patches.groupBy("row_id").agg(
        F.countDistinct("new_time").alias("_times"),
        F.min("new_time").alias("_new_time"),
        F.count(F.lit(1)).alias("patch_rows"),
        F.collect_set("new_time").alias("new_times"),
    )
    agreed = per_id.where(F.col("_times") == 1).select("row_id", "_new_time")
    patched = (
        base.join(agreed, "row_id", "left")
        .withColumn("patched", F.col("_new_time").isNotNull())
        .withColumn("time", F.coalesce(F.col("_new_time"), F.col("time")))
        .drop("_new_time")
    )
    known_ids = base.select("row_id").distinct()
    unknown = patches.join(known_ids, "row_id", "left_anti")
    conflicts = per_id.where(F.col("_times") > 1).select("row_id", "patch_rows", "new_times")
    return patched, unknown, conflicts


def _in_blocks(df: DataFrame, keys: Sequence[str], reach: int) -> DataFrame:
    """Rows dealt by key and block of hours, so that one sort puts an hour beside its neighbours.

    Hours within ``reach`` (negative: at the end, positive: at the start) of a block's border are also
    guests of the block next to it; ``_guest`` marks these copies.
    """
    hour = ntz_hour_index(F.col("time"))
    own, place = F.floor(hour / BLOCK_HOURS), F.pmod(hour, F.lit(BLOCK_HOURS))
    near, other = (place >= BLOCK_HOURS + reach, own + 1) if reach < 0 else (place < reach, own - 1)
    stays = F.struct(own.alias("_block"), F.lit(False).alias("_guest"))
    visits = F.struct(other.alias("_block"), F.lit(True).alias("_guest"))
    return df.select("*", F.inline(F.when(near, F.array(stays, visits)).otherwise(F.array(stays)))).repartition(*keys, "_block")


def repair_nearest(df: DataFrame, keys: Sequence[str] = ("zone",)) -> DataFrame:
    """Move one of two readings sharing an hour one hour earlier, by the nearest-neighbour rule; adds ``moved``.

    Where hour ``t`` has exactly two rows with non-NULL ``Wind``, ``t-1h`` has
    none and ``t-2h`` exactly one row with non-NULL ``Wind`` (the anchor), the
    row whose ``Wind`` is closer to the anchor moves to ``t-1h``; equal
    distances move the lower ``row_id``.  Row count and values are kept.
    """
    keys = list(keys)
    # both windows want the same order, so rows are sorted once
    series = Window.partitionBy(*keys, "_block").orderBy("time", "row_id")
    hour = Window.partitionBy(*keys, "_block", "time").orderBy("row_id").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    counted = _in_blocks(df, keys, -2).withColumns({
        "_n": F.count(F.lit(1)).over(hour), "_n_wind": F.count("Wind").over(hour),
        "_lo_id": F.min("row_id").over(hour), "_hi_id": F.max("row_id").over(hour),
        "_lo_wind": F.min_by("Wind", "row_id").over(hour), "_hi_wind": F.max_by("Wind", "row_id").over(hour)})
    # the row before an hour's first row is one back from it, and two back from its second row
    row = F.struct("time", F.col("_n").alias("n"), "Wind")
    placed = counted.withColumns({"_back1": F.lag(row, 1).over(series), "_back2": F.lag(row, 2).over(series)})
    anchor = F.when(F.col("_back1.time") == F.col("time"), F.col("_back2")).otherwise(F.col("_back1"))
    closer_low = F.abs(F.col("_lo_wind") - anchor["Wind"]) <= F.abs(F.col("_hi_wind") - anchor["Wind"])
    moved = (
        (F.col("_n") == 2) & (F.col("_n_wind") == 2) & (anchor["time"] == add_hours(F.col("time"), -2)) & (anchor["n"] == 1)
        & anchor["Wind"].isNotNull() & (F.col("row_id") == F.when(closer_low, F.col("_lo_id")).otherwise(F.col("_hi_id"))))
    for key in keys:
        moved = moved & F.col(key).isNotNull()
    others = [c for c in df.columns if c not in (*keys, "time")]
    return placed.where(~F.col("_guest")).withColumn("moved", F.coalesce(moved, F.lit(False))).select(
        *keys, F.when(F.col("moved"), add_hours(F.col("time"), -1)).otherwise(F.col("time")).alias("time"), *others, "moved")


def drop_irregular_days(df: DataFrame, keys: Sequence[str] = ("zone",)) -> DataFrame:
    """Keep a day's rows only if it has exactly 24 rows in 24 distinct hours."""
    keys = list(keys)
    day = Window.partitionBy(*keys, "_day")
    counted = df.withColumn("_day", calendar_day(F.col("time"))).dropna(subset=[*keys, "_day"]).withColumns({
        "_rows": F.count(F.lit(1)).over(day), "_hours": F.size(F.collect_set("time").over(day))})
    return counted.where((F.col("_rows") == 24) & (F.col("_hours") == 24)).drop("_day", "_rows", "_hours")


def reindex_sequential(df: DataFrame, keys: Sequence[str] = ("zone", "Year")) -> DataFrame:
    """Renumber each group so its n-th row (by time, row_id) sits at first + (n-1) h.

    Only groups whose row count equals the hours from their first to their last
    time inclusive are renumbered; others are unchanged.
    """
    keys = list(keys)
    # blocks of many hours: the table of their row counts stays far smaller than the rows
    block = F.floor(ntz_hour_index(F.col("time")) / BLOCK_HOURS)
    positioned = ordered_positions(df, keys, ["time", "row_id"], block, "_pos", "_n")
    span = df.groupBy(*keys).agg(F.min("time").alias("_first"), F.max("time").alias("_last"))
    span = span.withColumn(
        "_slots", ntz_hours_between(F.col("_first"), F.col("_last")) + 1
    )
    joined = positioned.join(span, keys, "inner")
    renumber = F.col("_n") == F.col("_slots")
    return joined.withColumn(
        "time", F.when(renumber, F.timestamp_add("HOUR", F.col("_pos"), F.col("_first"))).otherwise(F.col("time"))
    ).drop("_pos", "_n", "_first", "_last", "_slots")


def dedupe_interpolate(df: DataFrame, keys: Sequence[str] = ("zone",)) -> DataFrame:
    """One row per hour (lowest ``row_id``); single missing hours get the mean.

    A kept hour ``t`` whose next kept hour is ``t+2h`` gets a new row at
    ``t+1h`` with ``Wind`` the mean of the two (NULL if either is NULL),
    ``row_id`` NULL and ``filled`` true.  Longer gaps and edges stay open.
    """
    keys = list(keys)
    hour = Window.partitionBy(*keys, "_block", "time").orderBy(F.col("row_id").asc_nulls_last())
    series = Window.partitionBy(*keys, "_block").orderBy("time")
    kept = _in_blocks(df.select(*keys, "row_id", "time", "Wind"), keys, 2).withColumn(
        "_copy", F.row_number().over(hour)).where(F.col("_copy") == 1)
    following = kept.withColumn("_next", F.lead(F.struct("time", "Wind")).over(series)).where(~F.col("_guest"))
    here = F.struct("row_id", "time", "Wind", F.lit(False).alias("filled"))
    between = F.struct(
        F.lit(None).cast("long").alias("row_id"), add_hours(F.col("time"), 1).alias("time"),
        ((F.col("Wind") + F.col("_next.Wind")) / 2).alias("Wind"), F.lit(True).alias("filled"))
    single_gap = F.col("_next.time") == add_hours(F.col("time"), 2)
    return following.select(*keys, F.inline(F.when(single_gap, F.array(here, between)).otherwise(F.array(here))))
