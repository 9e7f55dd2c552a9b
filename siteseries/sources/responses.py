"""Logged weather API attempts: triage to one outcome per request, and decoding.

A request is identified by ``(location, latitude, longitude, start_date,
end_date)``; an unnamed request has a NULL ``location``, which is a value of
its own.  The retry rule being replayed: status 200 succeeds, 429 waits
``Retry-After`` seconds (10 when absent) and tries again, any other status
stops; at most ``max_attempts`` attempts are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.clock import wall_clock

REQUEST_KEY = ["location", "latitude", "longitude", "start_date", "end_date"]
DEFAULT_RETRY_AFTER = 10
MEASURES = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m", "wind_direction_10m"]
HOURLY_ARRAYS = ["time", *MEASURES]

#: Spark's parser takes more than JSON allows unless told otherwise.
_ONLY_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_PAYLOAD_SCHEMA = (
    "struct<hourly: struct<time: array<string>, temperature_2m: array<double>, "
    "relative_humidity_2m: array<double>, wind_speed_10m: array<double>, wind_direction_10m: array<double>>>"
)


def triage(attempts: DataFrame, max_attempts: int = 5) -> DataFrame:
    """One outcome per request: ``outcome, attempts, wait_seconds, body``.

    Repeated log rows of one attempt count once (lowest ``request_id``) and
    only attempts ``1..max_attempts`` count, so each request reduces to at most
    ``max_attempts`` entries before the decision is taken.  A request with none of
    these is exhausted after 0 attempts.

    The decision moves no bodies; those of successful attempts are fetched afterwards.
    """
    # an attempt beyond the limit does not count, but its request still gets an outcome
    within = F.when((F.col("attempt") >= 1) & (F.col("attempt") <= max_attempts), F.col("attempt"))
    logged = attempts.withColumn("attempt", within)
    counted = logged.groupBy(*REQUEST_KEY, "attempt").agg(
        F.min_by(F.struct("status", "retry_after", "request_id"), "request_id").alias("a"))
    per_request = counted.groupBy(*REQUEST_KEY).agg(
        F.array_sort(F.collect_list(F.when(F.col("attempt").isNotNull(), F.struct(
            F.col("attempt"), F.col("a.status").alias("status"), F.col("a.retry_after").alias("retry_after"),
            F.col("a.request_id").alias("request_id"))))).alias("tries")
    )
    deciding = F.try_element_at(F.filter(F.col("tries"), lambda t: t["status"] != 429), F.lit(1))
    decided = per_request.withColumn("_d", deciding)
    waits = F.filter(
        F.col("tries"),
        lambda t: (t["status"] == 429) & (F.col("_d").isNull() | (t["attempt"] < F.col("_d")["attempt"])),
    )
    wait_seconds = F.aggregate(
        waits, F.lit(0).cast("long"),
        lambda acc, t: acc + F.coalesce(t["retry_after"], F.lit(DEFAULT_RETRY_AFTER)).cast("long"),
    )
    outcome = (
        F.when(F.col("_d").isNull(), "exhausted").when(F.col("_d")["status"] == 200, "ok").otherwise("failed")
    )
    outcomes = decided.select(
        *REQUEST_KEY,
        outcome.alias("outcome"),
        F.when(F.col("_d").isNull(), F.size("tries")).otherwise(F.col("_d")["attempt"]).cast("int").alias("attempts"),
        wait_seconds.alias("wait_seconds"),
        # one struct, in which NULLs compare equal; it differs for every request, so no key is hot
        F.struct(*REQUEST_KEY, F.col("_d")["attempt"].alias("attempt"), F.col("_d")["request_id"].alias("request_id")).alias("_row"),
    )
    bodies = logged.where("status = 200 and attempt is not null").groupBy(
        F.struct(*REQUEST_KEY, "attempt", "request_id").alias("_row")).agg(F.max("body").alias("_body"))
    return outcomes.join(bodies, "_row", "left").select(
        *REQUEST_KEY, "outcome", "attempts", "wait_seconds", F.when(F.col("outcome") == "ok", F.col("_body")).alias("body"))


def _decode_reason(payload: Column, body: Column) -> Column:
    hourly = payload["hourly"]
    reason = F.when(body.isNull(), "no body").when(payload.isNull(), "not valid JSON")
    reason = reason.when(hourly.isNull(), "no hourly member")
    for name in HOURLY_ARRAYS:
        reason = reason.when(hourly[name].isNull(), f"no {name} array")
    sizes = [F.size(hourly[name]) for name in HOURLY_ARRAYS]
    same = F.lit(True)
    for s in sizes[1:]:
        same = same & (s == sizes[0])
    return reason.when(~same, "arrays of unequal length")


def decode_payloads(ok: DataFrame, key_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(rows, quarantine)`` from successful responses.

    ``rows``: one row per array position with ``ordinal`` (0-based), ``time``
    parsed as a zone-free wall clock and the four measures (JSON null as
    NULL).  ``quarantine``: responses that yield nothing, with ``reason``.
    """
    # as the only element of an array, so that text after the object makes the body invalid
    listed = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), f"array<{_PAYLOAD_SCHEMA}>", _ONLY_JSON)
    parsed = ok.withColumn("_l", listed).withColumn(
        "_p", F.when(F.size("_l") == 1, F.get("_l", F.lit(0)))).drop("_l").withColumn(
        "_reason", _decode_reason(F.col("_p"), F.col("body"))
    )
    good = parsed.where(F.col("_reason").isNull())
    h = F.col("_p")["hourly"]
    zipped = F.arrays_zip(*[h[name].alias(name) for name in HOURLY_ARRAYS])
    rows = good.select(*key_cols, F.posexplode(zipped).alias("ordinal", "_v")).select(
        *key_cols,
        F.col("ordinal").cast("long"),
        wall_clock(F.col("_v")["time"]).alias("time"),
        F.col("_v")["time"].alias("time_text"),
        *[F.col("_v")[m].alias(m) for m in MEASURES],
    )
    quarantine = parsed.where(F.col("_reason").isNotNull()).select(*key_cols, F.col("_reason").alias("reason"))
    return rows, quarantine
