"""Alignment of many sites' hourly rows into one row per hour.

Joining site after site (one join per site) makes the plan grow with the
number of sites.  Here alignment is two steps whatever the site count:

1. per ``(ordinal, time, label)``: the number of rows and the measures (by a sort);
2. per ``(ordinal, time)``: how many sites have exactly one row, whether any
   site repeats, and the sites' measures gathered into an array ordered by
   label (at most one entry per site).

An hour is kept only when every site has exactly one row, which is the result
of an inner join chain; a NULL measure does not remove a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SITE_STRUCT = "struct<labels: int, temperature_2m: double, relative_humidity_2m: double, " \
              "wind_speed_10m: double, wind_direction_10m: double>"


def per_site_hours(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Stage 1: row count and measures per ``(keys, labels)``.

    Only the measures of sites with exactly one row are used.  Nearly every row is a group of its
    own, so grouping them would keep a table of all rows; they are sorted instead, after the only
    shuffle that both stages need.
    """
    site = Window.partitionBy(*keys, "labels")
    counted = rows.repartition(*keys).withColumns({
        "n": F.count(F.lit(1)).over(site), "_copy": F.row_number().over(site.orderBy("labels"))})
    return counted.where(F.col("_copy") == 1).select(*keys, "labels", "n", F.struct("labels", *measures).alias("site"))


def hour_summary(per_site: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stage 2: per ``keys``, single and repeated site counts and the sites array."""
    return per_site.groupBy(*keys).agg(
        F.count(F.when(F.col("n") == 1, True)).alias("sites_present"),
        F.count(F.when(F.col("n") > 1, True)).alias("sites_repeated"),
        F.array_sort(F.collect_list(F.when(F.col("n") == 1, F.col("site")))).alias("sites"),
        F.collect_list("labels").alias("_seen_labels"),
    )


def _site_set(rows: DataFrame) -> DataFrame:
    """One row: the labels with rows and their number.  Each task sends only its distinct labels."""
    labels = rows.agg(F.array_sort(F.collect_set("labels")).alias("_all_labels"))
    return labels.select(F.lit(1).alias("_one"), "_all_labels", F.size("_all_labels").alias("_site_count"))


def _with_site_set(summary: DataFrame, rows: DataFrame, labels: Sequence[int] | None = None) -> DataFrame:
    if labels is not None:
        return summary.withColumns({"_all_labels": F.array(*map(F.lit, labels)).cast("array<int>"), "_site_count": F.lit(len(labels))})
    # Attach the one-row site set to every hour: a broadcast of one row.
    return summary.withColumn("_one", F.lit(1)).join(F.broadcast(_site_set(rows)), "_one").drop("_one")


def align_sites(rows: DataFrame, keys: Sequence[str], measures: Sequence[str], labels: Sequence[int] | None = None) -> DataFrame:
    """Hours where every site that has rows has exactly one: ``keys..., sites``.

    ``labels`` are those of the sites that have rows.  Without them they are found inside the
    plan, which reads the rows a second time.
    """
    per_site = per_site_hours(rows, keys, measures)
    summary = _with_site_set(hour_summary(per_site, keys), rows, labels)
    kept = summary.where((F.col("sites_present") == F.col("_site_count")) & (F.col("sites_repeated") == 0))
    return kept.select(*keys, "sites")


def alignment_gaps(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Hours some site has but alignment drops, with the sites that caused it."""
    per_site = per_site_hours(rows, keys, measures)
    summary = _with_site_set(hour_summary(per_site, keys), rows)
    dropped = summary.where(
        (F.col("sites_present") != F.col("_site_count")) | (F.col("sites_repeated") > 0)
    )
    return dropped.select(
        *keys, "sites_present", "sites_repeated",
        F.array_sort(F.array_except(F.col("_all_labels"), F.col("_seen_labels"))).alias("missing_labels"),
    )


def labels_of(aligned: DataFrame) -> list[int]:
    """Site labels of an aligned table, read from one row (every row holds every site)."""
    first = aligned.select(F.transform("sites", lambda s: s["labels"]).alias("l")).limit(1).collect()
    return list(first[0]["l"]) if first else []


def gathered_sites(labels: Sequence[int], measures: Sequence[str]) -> Column:
    """The ``sites`` array from the columns ``<measure>_<label>`` that ``spread_sites`` made."""
    sites = [F.struct(F.lit(label).alias("labels"), *[F.col(f"{m}_{label}").alias(m) for m in measures]) for label in sorted(labels)]
    return F.array(*sites).cast(f"array<{SITE_STRUCT}>").alias("sites")


def spread_sites(aligned: DataFrame, labels: list[int], measures: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Wide form: for each label ascending, one column per measure named ``<measure>_<label>``."""
    cols = [F.col(k) for k in keys]
    for i, label in enumerate(sorted(labels)):
        for m in measures:
            cols.append(F.col("sites")[i][m].alias(f"{m}_{label}"))
    return aligned.select(*cols)
