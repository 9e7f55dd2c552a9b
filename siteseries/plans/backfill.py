"""Repeated weather requests fill the hours that single sites lack.

The alignment drops an hour for every site when one site has no row there.  Days with
such gaps were asked for again; what came back completes them here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import align
from ..sources import responses, tables
from ..sources.sinks import write_table, write_version
from . import catalog, weather
from .weather import ALIGN_KEYS, MEASURES


def agreed_measures(decoded: DataFrame) -> DataFrame:
    """One row per ``labels, time`` whose decoded rows all have the same measures."""
    different = decoded.select("labels", "time", *MEASURES).distinct()
    return different.groupBy("labels", "time").agg(
        F.count(F.lit(1)).alias("_n"), *[F.max(m).alias(m) for m in MEASURES]).where("_n = 1").drop("_n")


def completed_alignment(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """``ordinal, time, sites, filled``: hours that every site has once gaps take decoded measures.

    Both inputs carry ``labels, time`` and the measures.  A stored row is never replaced,
    and a site without any stored row is no site of the alignment.
    """
    gaps = agreed_measures(decoded).join(stored.select("labels", "time").distinct(), ["labels", "time"], "left_anti")
    gaps = gaps.join(stored.select("labels").distinct(), "labels", "left_semi")
    hours = stored.select(*ALIGN_KEYS).join(gaps.select("time").distinct(), "time", "left_semi").distinct()
    columns = [*ALIGN_KEYS, "labels", *MEASURES, "filled"]
    rows = stored.withColumn("filled", F.lit(False)).select(*columns).unionByName(
        hours.join(gaps, "time").withColumn("filled", F.lit(True)).select(*columns))
    aligned = align.align_sites(rows, ALIGN_KEYS, [*MEASURES, "filled"])
    return aligned.select(
        *ALIGN_KEYS,
        F.transform("sites", lambda s: F.struct(*[s[c].alias(c) for c in ("labels", *MEASURES)])).cast(
            f"array<{align.SITE_STRUCT}>").alias("sites"),
        F.transform(F.filter("sites", lambda s: s["filled"]), lambda s: s["labels"]).cast("array<int>").alias("filled"),
    )


def weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aligned site weather with gaps filled from repeated requests.

    Writes ``weather_backfill`` (one column per measure and label) and
    ``backfill_quarantine`` (responses that cannot be decoded, with the reason).
    """
    answered = responses.triage(tables.weather_refetches(spark, data_dir)).where("outcome = 'ok'")
    rows, quarantine = responses.decode_payloads(write_version(answered, "refetched_bodies"), responses.REQUEST_KEY)
    write_table(quarantine, "backfill_quarantine", data_dir)
    sites = catalog.active_sites_of(spark, data_dir)
    decoded = write_version(weather.labelled_weather(rows.where("time is not null"), sites), "refetched_weather")
    stored = weather.alignment_rows(tables.site_weather(spark, data_dir), sites)
    complete = write_table(completed_alignment(stored, decoded), "weather_backfill_sites", data_dir)
    write_table(align.spread_sites(complete, weather.site_labels(complete, data_dir), MEASURES, ALIGN_KEYS), "weather_backfill", data_dir)
    return complete
