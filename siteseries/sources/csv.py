"""CSV sources and sinks.

Exports from the field are CSV: the grid's power history, the listing catalog
and one weather file per site.  These readers and writers use one set of
options that reads and writes the same text pandas does (doubled quotes rather
than backslashes, timestamps with a space, values never trimmed), so a file
written here reads back unchanged, and files written by pandas read here.

The per-site weather files are named ``<site>_hourly_weather_<from>-<to>.csv``
or ``<site> hourly weather <from>-<to>.csv``.  ``site_files_scan`` reads a
whole folder of them in one distributed scan and takes each row's site from
the file it came from; nothing is listed or looped over on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Options shared by reading and writing, chosen to match pandas' CSV text.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ssXXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

#: Name Spark gives a column whose header cell is blank (pandas' unnamed index).
BLANK_HEADER = "_c0"

#: Column holding the raw text of rows that do not fit the schema.
CORRUPT_COLUMN = "_corrupt_record"

#: Per-site weather file names: site, a space or underscore, then the fixed words and a year span.
SITE_FILE_PATTERN = r"^(.*)[_ ]hourly[_ ]weather[_ ][0-9]{4}-[0-9]{4}\.csv$"


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read CSV file(s) with a header row.

    With ``schema`` its columns are found by their header names, in any order, and
    cast to its types; one that the header lacks raises ``ValueError``.  All files under
    ``path`` must share one header (``csv_text`` reads files that do not).  Without a
    schema types are inferred (one extra pass over the data).  A blank first header, which
    pandas writes for its row index, becomes ``ordinal``.  ``multi_line``
    allows quoted line breaks but makes each file one task.  An empty field
    reads as NULL (pandas writes its missing values that way) and ``NaN`` as
    not-a-number; as in pandas, an empty string, written ``""``, also reads
    as NULL.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema is None:
        df = reader.option("inferSchema", "true").csv(path)
        return df.withColumnRenamed(BLANK_HEADER, "ordinal") if df.columns[:1] == [BLANK_HEADER] else df
    header = ["ordinal" if i == 0 and name == BLANK_HEADER else name for i, name in enumerate(reader.csv(path).columns)]
    missing = [name for name in schema.names if name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    stored = StructType([schema[name] if name in schema.names else StructField(name, StringType()) for name in header])
    return reader.schema(stored).csv(path).select(*schema.names)


def source_file_name() -> Column:
    """Base name of the file each row was read from, percent-decoding undone."""
    encoded = F.col("_metadata.file_name")
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def site_of_file(file_name: Column) -> Column:
    """Site name taken from a per-site weather file name; NULL when the name has another form."""
    site = F.regexp_extract(file_name, SITE_FILE_PATTERN, 1)
    return F.when(site != "", site)


def site_file_name(site: Column, years: str = "2019-2024", sep: str = "_") -> Column:
    """Expected file name of a site's weather file (``sep`` is ``_`` or a space)."""
    if sep not in ("_", " "):
        raise ValueError("sep must be '_' or ' '")
    return F.concat(site, F.lit(f"{sep}hourly{sep}weather{sep}{years}.csv"))


def site_files_scan(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Every per-site CSV file in ``folder`` as one long table.

    Adds ``file_name`` and ``file_site`` (the site named by the file).  All
    files are read by one scan, split across tasks like any other input.  They
    must share one header; ``csv_text`` reads files that do not.
    """
    df = csv_scan(spark, f"{folder.rstrip('/')}/*.csv", schema)
    name = source_file_name()
    return df.select("*", name.alias("file_name"), site_of_file(name).alias("file_site"))


def values_checksum(cols: list[str]) -> Column:
    """Per-row hash of ``cols`` as a decimal; summed over rows it is an order-free checksum that cannot overflow.

    The hash passes over NULLs, so which columns are NULL is hashed too.
    """
    return F.xxhash64(*[F.col(c) for c in cols], *[F.col(c).isNull() for c in cols]).cast("decimal(20,0)")


def csv_reject_report(spark: SparkSession, folder: str, schema: StructType,
                      pattern: str = "*.csv") -> DataFrame:
    """Good and bad row counts per CSV file, reading on past bad rows.

    A row is bad when it does not fit ``schema`` (wrong number of fields or a
    value that does not cast).  Bad rows are counted, never dropped silently:
    ``bad_rows`` plus ``good_rows`` is every data row of the file.
    ``checksum`` sums a hash of every good row's values, so two copies of a
    file can be compared without a join.  Every data column is read, which
    also makes Spark parse whole rows when looking for bad ones.
    """
    full = StructType([*schema.fields, StructField(CORRUPT_COLUMN, StringType(), True)])
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .schema(full)
        .csv(f"{folder.rstrip('/')}/{pattern}")
    )
    bad = F.col(CORRUPT_COLUMN).isNotNull()
    rows = df.select(source_file_name().alias("file_name"), bad.alias("_bad"),
                     F.when(~bad, values_checksum(schema.fieldNames())).alias("_h"))
    return rows.groupBy("file_name").agg(
        F.count_if(~F.col("_bad")).alias("good_rows"),
        F.count_if(F.col("_bad")).alias("bad_rows"),
        F.coalesce(F.sum("_h"), F.lit(0).cast("decimal(30,0)")).alias("checksum"),
    ).select("file_name", site_of_file(F.col("file_name")).alias("file_site"), "good_rows", "bad_rows", "checksum")


def csv_sink(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header row.

    ``order_by`` sorts globally (a range shuffle), so the part files read in
    name order give the rows in that order.
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def site_partitioned_sink(df: DataFrame, path: str, site: str = "location", order_by: list[str] | None = None,
                          partitions: int | None = None) -> None:
    """Overwrite ``path`` with one folder of CSV files per site.

    Rows are range-partitioned on ``(site, order_by...)`` (on the site and a
    row hash when no order is given), with boundaries sampled from the data:
    a site holding a large share of the rows is cut into several contiguous
    ranges written by different tasks, small sites share a task, and every
    task gets about the same number of rows.  Each file holds an ordered run
    of one site's rows.  ``partitions`` defaults to the session's shuffle
    partitions.  A NULL site gets Spark's default partition folder and reads
    back as NULL.
    """
    order = [F.col(c) for c in order_by] if order_by else [F.xxhash64(*[F.col(c) for c in df.columns])]
    keys = [F.col(site), *order]
    parts = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    parts = parts.sortWithinPartitions(site, *(order_by or []))
    parts.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy(site).csv(path)
