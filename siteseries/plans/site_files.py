"""Per-site weather files: the CSV layout downloads are kept in.

Weather arrives as one CSV file per site.  ``export_site_weather_csv`` writes
the stored weather in that layout (one folder per site, pandas-compatible CSV
text, each row's ``ordinal`` kept), and ``site_weather_csv_check`` proves the
layout loses nothing: it writes the folders, reads them back with the same
options and compares, per site, what went out with what came back.

The comparison is one aggregation over the union of both sides: a row count,
a count of rows that fail to parse, and an order-free checksum (the sum of
each row's 64-bit hash, kept as a decimal so it cannot overflow).  No join, no
sort, and no site is handled by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..sources import tables
from ..sources.sinks import write_files
from ..sources.csv import CORRUPT_COLUMN, CSV_OPTIONS, site_partitioned_sink, values_checksum

SITE = "location"
VALUE_COLUMNS = [c for c in tables.SITE_WEATHER_COLUMNS if c != SITE]


def _weather_schema(weather: DataFrame) -> StructType:
    fields = [weather.schema[c] for c in VALUE_COLUMNS]
    return StructType([*fields, StructField(SITE, StringType(), True)])


def export_site_weather_csv(spark: SparkSession, data_dir: str) -> str:
    """Write site weather as CSV, one folder per site in time order; returns the folder written."""
    weather = tables.site_weather(spark, data_dir).select(*tables.SITE_WEATHER_COLUMNS)
    return write_files(spark, "site_weather_csv", data_dir, lambda path: site_partitioned_sink(weather, path, SITE, order_by=["time", "ordinal"]))


def site_weather_csv_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write site weather as per-site CSV folders, read them back, and compare per site.

    Columns: ``location``, ``rows_written``, ``rows_read`` (rows that parsed),
    ``bad_rows`` (rows that did not), and ``same_values``: true when counts
    and checksums agree, i.e. every row came back unchanged.
    """
    weather = tables.site_weather(spark, data_dir).select(*tables.SITE_WEATHER_COLUMNS)
    path = export_site_weather_csv(spark, data_dir)
    schema = _weather_schema(weather)
    read_schema = StructType([*schema.fields, StructField(CORRUPT_COLUMN, StringType(), True)])
    back = (
        spark.read.options(**CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .schema(read_schema)
        .csv(path)
    )
    zero = F.lit(0).cast("decimal(20,0)")
    written = weather.select(
        SITE, F.lit(1).alias("w"), F.lit(0).alias("r"), F.lit(0).alias("bad"),
        values_checksum(VALUE_COLUMNS).alias("wh"), zero.alias("rh"),
    )
    bad = F.col(CORRUPT_COLUMN).isNotNull()
    read = back.select(
        SITE, F.lit(0).alias("w"), F.when(bad, 0).otherwise(1).alias("r"), F.when(bad, 1).otherwise(0).alias("bad"),
        zero.alias("wh"), F.when(bad, zero).otherwise(values_checksum(VALUE_COLUMNS)).alias("rh"),
    )
    per_site = written.unionByName(read).groupBy(SITE).agg(
        F.sum("w").cast("long").alias("rows_written"),
        F.sum("r").cast("long").alias("rows_read"),
        F.sum("bad").cast("long").alias("bad_rows"),
        F.sum("wh").alias("_wh"),
        F.sum("rh").alias("_rh"),
    )
    same = (F.col("rows_written") == F.col("rows_read")) & (F.col("bad_rows") == 0) & (F.col("_wh") == F.col("_rh"))
    return per_site.select(SITE, "rows_written", "rows_read", "bad_rows", same.alias("same_values"))
