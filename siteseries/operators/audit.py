"""Audits of an hourly series: expected grid, gaps, duplicates, context.

Rows are ``keys..., row_id, time, Wind`` with ``time`` a zone-free hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import add_hours, hours_to_ntz, ntz_hour_index
from .sequence import ordered_positions


def hour_bounds(lo: str, hi: str) -> tuple[int, int]:
    """Hour indexes (hours since 1970-01-01 00:00) of two ``YYYY-MM-DD HH:MM`` texts."""
    import datetime as dt

    def idx(text: str) -> int:
        t = dt.datetime.fromisoformat(text)
        return int((t - dt.datetime(1970, 1, 1)).total_seconds() // 3600)

    return idx(lo), idx(hi)


#: Bits of one of Spark's bitmaps.
BITMAP_BITS = 32_768


def hourly_spine(keys_df: DataFrame, lo: str, hi: str, time_col: str = "time") -> DataFrame:
    """Every whole hour of ``[lo, hi]`` (both included) for each row of ``keys_df``.

    The range is first cut into days, which are spread over the cluster, and
    each day is expanded to its hours, so a long range for few keys still
    runs in parallel.  ``hi < lo`` gives no rows.
    """
    lo_h, hi_h = hour_bounds(lo, hi)
    if hi_h < lo_h:
        return keys_df.select("*", hours_to_ntz(F.lit(0)).alias(time_col)).limit(0)
    first_day, last_day = lo_h // 24, hi_h // 24
    days = keys_df.select("*", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("_day"))
    days = days.repartition(F.col("_day"))
    hours = days.select(
        *[c for c in keys_df.columns],
        F.explode(F.sequence(F.greatest(F.col("_day") * 24, F.lit(lo_h)),
                             F.least(F.col("_day") * 24 + 23, F.lit(hi_h)))).alias("_h"),
    )
    return hours.select(*keys_df.columns, hours_to_ntz(F.col("_h")).alias(time_col))


def in_hour_range(time: Column, lo: str, hi: str) -> Column:
    lo_h, hi_h = hour_bounds(lo, hi)
    idx = ntz_hour_index(time)
    return (idx >= lo_h) & (idx <= hi_h) & (time == hours_to_ntz(idx))


def missing_hours(df: DataFrame, keys: Sequence[str], lo: str, hi: str) -> DataFrame:
    """Hours of ``[lo, hi]`` with no row, for each key that has at least one row.

    Hours seen become single bits, so a key's years are a few kilobytes whatever the number of its
    rows, and the missing ones are read off them without a join to a grid of hours.
    """
    keys = list(keys)
    lo_h, hi_h = hour_bounds(lo, hi)
    place = F.when(in_hour_range(F.col("time"), lo, hi), ntz_hour_index(F.col("time")) - lo_h + 1)
    maps = df.select(*keys, place.alias("_place")).groupBy(*keys, F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    seen = maps.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.when(
        F.col("_bucket").isNotNull(), F.struct("_bucket", "_bits")))).alias("_maps"))
    starts = [h for h in range(lo_h, hi_h + 1, BITMAP_BITS)]
    buckets = seen.select(*keys, "_maps", F.explode(F.array(*(F.lit(h).cast("long") for h in starts)).cast("array<bigint>")).alias("_first"))
    bits = F.try_element_at("_maps", F.floor((F.col("_first") - lo_h) / BITMAP_BITS) + 1)

    def absent(hour: Column) -> Column:
        at = hour - F.col("_first")
        byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        return F.col("_bits").isNull() | (byte.bitwiseAND(F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), (at % 8 + 1).cast("int"))) == 0)

    last = F.least(F.col("_first") + (BITMAP_BITS - 1), F.lit(hi_h))
    hours = buckets.withColumn("_bits", bits).select(*keys, F.explode(F.filter(F.sequence(F.col("_first"), last), absent)).alias("_h"))
    return hours.select(*keys, hours_to_ntz(F.col("_h")).alias("time"))


def gap_runs(missing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Maximal runs of consecutive missing hours: ``gap_start, gap_end, hours``."""
    keys = list(keys)
    idx = ntz_hour_index(F.col("time"))
    positioned = ordered_positions(
        missing.withColumn("_h", idx), keys, ["_h"], F.floor(F.col("_h") / 24), "_pos", None
    )
    island = positioned.withColumn("_island", F.col("_h") - F.col("_pos"))
    return island.groupBy(*keys, "_island").agg(
        F.min("time").alias("gap_start"), F.max("time").alias("gap_end"),
        F.count(F.lit(1)).alias("hours"),
    ).drop("_island")


def hour_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys, "time").agg(F.count(F.lit(1)).alias("n"))


def audit_counts(df: DataFrame, keys: Sequence[str], lo: str, hi: str) -> DataFrame:
    """Per key: slots, present and missing hours, duplicated hours and their rows."""
    keys = list(keys)
    lo_h, hi_h = hour_bounds(lo, hi)
    slots = max(hi_h - lo_h + 1, 0)
    in_range = df.where(in_hour_range(F.col("time"), lo, hi))
    per_hour = hour_counts(in_range, keys)
    return per_hour.groupBy(*keys).agg(
        F.lit(slots).cast("long").alias("slots"),
        F.count(F.lit(1)).alias("present_hours"),
        (F.lit(slots) - F.count(F.lit(1))).cast("long").alias("missing"),
        F.count(F.when(F.col("n") > 1, True)).alias("duplicated_hours"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("duplicated_rows"),
    )


def duplicate_members(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose ``(keys, time)`` is shared with another row, with the count ``n``."""
    keys = list(keys)
    repeated = hour_counts(df, keys).where(F.col("n") > 1)
    return df.join(repeated, [*keys, "time"], "inner")


def duplicate_context(df: DataFrame, keys: Sequence[str], before: int = 2, after: int = 1) -> DataFrame:
    """For each repeated hour ``t``, every row of its key in ``[t-before, t+after]``."""
    keys = list(keys)
    repeated = hour_counts(df, keys).where(F.col("n") > 1).select(*keys, F.col("time").alias("dup_time"))
    offsets = repeated.select(
        *keys, "dup_time", F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("_k")
    )
    windows = offsets.select(*keys, "dup_time", add_hours(F.col("dup_time"), F.col("_k")).alias("time"))
    return windows.join(df, [*keys, "time"], "inner")


def first_copies(df: DataFrame, group_cols: Sequence[str], id_col: str = "row_id") -> DataFrame:
    """Rows that repeat an earlier row of their group (NULL equal to NULL).

    Adds ``first_<id_col>``, the group's lowest id; the first row itself is not
    returned.  Groups are reduced to their lowest id with a partial aggregate
    and joined back, so a group with a huge number of copies is never gathered
    into one window partition.
    """
    group_cols = list(group_cols)
    first = (
        df.groupBy(*group_cols)
        .agg(F.min(id_col).alias(f"first_{id_col}"), F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") > 1)
        .drop("_copies")
    )
    left = df.alias("r")
    right = first.alias("f")
    cond = None
    for c in group_cols:
        term = F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(right, cond, "inner")
    out = joined.where(F.col(f"r.{id_col}") > F.col(f"f.first_{id_col}"))
    return out.select(*[F.col(f"r.{c}") for c in df.columns], F.col(f"f.first_{id_col}"))
