"""Weather download jobs: request planning, attempt triage, decoding and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clock import format_wall_minutes
from ..sources import responses, tables
from ..sources.sinks import write_table, write_version
from . import catalog

START_DATE = "2019-01-01"
END_DATE = "2024-12-31"
TIMEZONE = "auto"

PLAN_COLUMNS = ["location", "latitude", "longitude", "start_date", "end_date", "measures", "timezone"]


def build_request_plan(catalog_df: DataFrame, start: str = START_DATE, end: str = END_DATE):
    """``(plan, left_out)``: one request per site with coordinates and a unique name.

    Sites with a NULL coordinate are left out, and so is every row of a name
    that occurs more than once (exact text); ``left_out`` names the reason.
    """
    named = catalog_df.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy("name")))
    reason = (
        F.when(F.col("_copies") > 1, "repeated name")
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "missing coordinates")
    )
    tagged = named.withColumn("reason", reason)
    plan = tagged.where(F.col("reason").isNull()).select(
        F.col("name").alias("location"), "latitude", "longitude",
        F.lit(start).alias("start_date"), F.lit(end).alias("end_date"),
        F.array(*[F.lit(m) for m in responses.MEASURES]).alias("measures"),
        F.lit(TIMEZONE).alias("timezone"),
    )
    left_out = tagged.where(F.col("reason").isNotNull()).select("page_id", "item_pos", "name", "reason")
    return plan, left_out


def triaged(spark: SparkSession, data_dir: str, max_attempts: int = 5) -> DataFrame:
    return responses.triage(tables.weather_responses(spark, data_dir), max_attempts)


def decoded(spark: SparkSession, data_dir: str):
    """``(rows, quarantine)`` of the successful responses, whose bodies are written once for both."""
    ok = write_version(triaged(spark, data_dir).where(F.col("outcome") == "ok"), "answered_requests")
    return responses.decode_payloads(ok, responses.REQUEST_KEY)


# ---------------------------------------------------------------- jobs

def weather_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One request per catalog site; writes ``request_plan_left_out`` with skipped sites."""
    plan, left_out = build_request_plan(catalog.catalog_of(spark, data_dir))
    write_table(left_out, "request_plan_left_out", data_dir)
    return plan


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per logged request, as a five-attempt retry loop decides."""
    return triaged(spark, data_dir)


def response_wait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and wait per UTC day of first receipt and outcome."""
    logged = tables.weather_responses(spark, data_dir)
    first_seen = logged.groupBy(*responses.REQUEST_KEY).agg(F.min("received_at").alias("_first"))
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("_first")) / 86400).cast("int"))
    days = first_seen.select(*responses.REQUEST_KEY, utc_day.alias("day"))
    outcomes = triaged(spark, data_dir)
    cond = None
    for c in responses.REQUEST_KEY:
        term = outcomes[c].eqNullSafe(days[c])
        cond = term if cond is None else cond & term
    joined = outcomes.join(days, cond, "inner")
    return joined.groupBy("day", "outcome").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("wait_seconds").cast("long").alias("wait_seconds")
    )


def weather_payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per site and hour from successful responses; writes ``payload_quarantine``."""
    rows, quarantine = decoded(spark, data_dir)
    write_table(quarantine, "payload_quarantine", data_dir)
    return rows.select("location", "latitude", "longitude", "ordinal", "time", *responses.MEASURES)


def pending_weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned requests whose location has no decoded response row."""
    plan, _ = build_request_plan(catalog.catalog_of(spark, data_dir))
    rows, _ = decoded(spark, data_dir)
    done = rows.select("location").where(F.col("location").isNotNull()).distinct()
    return plan.join(done, "location", "left_anti").select(*PLAN_COLUMNS)


def weather_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored site weather with the hours covered by decoded responses replaced.

    Attempts are triaged, undecodable bodies quarantined
    (``ingest_quarantine``, which also lists requests with unreadable times; their
    rows are added as written), and the merged table written as
    ``site_weather_merged``.  The job reads only its inputs, never its own
    output, so a rerun after a stop rewrites the same table.
    """
    rows, quarantine = decoded(spark, data_dir)
    named = write_version(rows.where(F.col("location").isNotNull()), "decoded_rows")
    unread = named.where(F.col("time").isNull())
    odd_times = unread.select(*responses.REQUEST_KEY).distinct().withColumn("reason", F.lit("a time that cannot be read"))
    write_table(quarantine.unionByName(odd_times), "ingest_quarantine", data_dir)
    fresh = named.where(F.col("time").isNotNull()).withColumn("time", format_wall_minutes(F.col("time")))
    best = fresh.groupBy("location", "time").agg(
        F.max_by(F.struct("ordinal", *responses.MEASURES), F.struct(
            "start_date", "ordinal", "end_date", "latitude", "longitude", *responses.MEASURES)).alias("r")
    )
    new_rows = best.select(
        F.col("r.ordinal").alias("ordinal"), "time", *[F.col(f"r.{m}").alias(m) for m in responses.MEASURES],
        "location",
    )
    stored = tables.site_weather(spark, data_dir).select(*tables.SITE_WEATHER_COLUMNS)
    kept = stored.join(new_rows.select("location", "time"), ["location", "time"], "left_anti").select(*tables.SITE_WEATHER_COLUMNS)
    as_written = unread.withColumn("time", F.col("time_text")).select(*tables.SITE_WEATHER_COLUMNS)
    merged = kept.unionByName(new_rows.select(*tables.SITE_WEATHER_COLUMNS)).unionByName(as_written)
    return write_table(merged, "site_weather_merged", data_dir)
