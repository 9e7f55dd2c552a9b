"""Row-set comparison between Spark results and DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ["power_readings", "site_weather", "weather_responses", "time_patches", "listing_pages"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if v is None:
        return ("n", "")
    return (type(v).__name__, v)


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df, utc_instants: tuple[str, ...] = ()):
    """Collect ``df``; TIMESTAMP (instant) columns are converted to UTC text first."""
    from pyspark.sql import functions as F

    cols = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "timestamp":
            cols.append(F.date_format(F.to_utc_timestamp(F.col(f.name), df.sparkSession.conf.get(
                "spark.sql.session.timeZone")), "yyyy-MM-dd'T'HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols).collect()


def assert_same_rows(spark_df, data_dir: str, sql: str) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    instant_cols = [i for i, f in enumerate(spark_df.schema.fields) if f.dataType.typeName() == "timestamp"]
    fixed = []
    for row in expected:
        row = list(row)
        for i in instant_cols:
            if row[i] is not None:
                row[i] = row[i].astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
        fixed.append(tuple(row))
    got = normalise(spark_rows(spark_df))
    want = normalise(fixed)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
