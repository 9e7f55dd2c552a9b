"""Rows of CSV files that do not share one header, from a folder or from a table that stores a file's text per row.

Downloaded files differ in their headers: columns stand in another order, some have
extra ones, some lack one.  Spark's CSV reader takes one schema for a whole folder, so
here each file's own header says where a column stands.  A line that cannot be read
stays in the result with the reason, and so does every line of a file that fails.

Lines end in LF or CR LF and empty ones do not count.  A field may stand in double
quotes, with inner quotes doubled, and never spans lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import wall_clock
from ..operators.sequence import ordered_positions
from .csv import source_file_name
from .sinks import write_version
from .tables import MEASURES

#: A comma and the field after it: quoted, plain or empty.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_WHOLE = r"\A[+-]?[0-9]+\z"

#: Result column -> header name.  Downloads leave the name of the row number blank.
WEATHER_COLUMNS = {"ordinal": "", "time": "time", **{m: m for m in MEASURES}, "location": "location"}
POWER_COLUMNS = {"zone": "zone", "Date": "Date", "Wind": "Wind"}


def _raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def _quotes_close(raw: Column, line: Column) -> Column:
    """Whether the fields found make up the whole line."""
    return F.char_length(F.array_join(raw, ",")) == F.char_length(line)


def _unquoted(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.char_length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _with_header(files: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add what a file's first line ``_head`` says: its names, where ``columns`` stand, and why the file fails if it does."""
    named = files.withColumn("_raw", _raw_fields(F.col("_head"))).withColumn("header", F.transform("_raw", _unquoted))
    failure = F.when(F.col("_head").isNull(), "no header").when(
        ~_quotes_close(F.col("_raw"), F.col("_head")), "a quote stays open in the header")
    for name in columns.values():
        copies = F.size(F.filter("header", lambda n: n == name))
        failure = failure.when(copies == 0, f"no column '{name}'").when(copies > 1, f"column '{name}' stands twice")
    places = F.struct(*[F.array_position("header", name).cast("int").alias(out) for out, name in columns.items()])
    return named.withColumns({"_failure": failure, "_at": places}).drop("_raw", "_head")


def _with_fields(lines: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Cut each ``line`` (``line_no`` from 1) as the header of its file asks."""
    cut = lines.withColumn("_raw", _raw_fields(F.col("line")))
    reason = F.coalesce(
        F.col("_failure"),
        F.when(~_quotes_close(F.col("_raw"), F.col("line")), "a quote stays open"),
        F.when(F.size("_raw") != F.size("header"), "another number of fields than the header"),
    )
    values = [F.when(F.col("_failure").isNull(), _unquoted(F.get("_raw", F.col("_at")[out] - 1))).alias(out)
              for out in columns]
    return cut.select(
        "file_id", "file_name", F.col("line_no").cast("long"), "line", *values, F.col("_failure").isNotNull().alias("failed"),
        reason.alias("reason"), "header", F.transform("_raw", _unquoted).alias("fields"),
    )


def csv_lines(files: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Every line below the header of ``files`` (``file_id, file_name, content``).

    ``columns`` maps result columns to header names; each must stand in the header once,
    or the file fails.  Output: ``file_id, file_name, line_no`` (from 1), ``line``, the
    columns as text, ``failed`` (of the whole file), ``reason`` (NULL for a readable
    line), and all names of the ``header`` and ``fields`` of the line.  A file without lines below its
    header gives one row with a NULL ``line_no``.
    """
    lines = F.filter(F.split("content", "\r?\n"), lambda line: line != "")
    headed = files.select("file_id", "file_name", lines.alias("_lines")).select(
        "file_id", "file_name", F.get("_lines", F.lit(0)).alias("_head"),
        F.slice("_lines", F.lit(2), F.greatest(F.size("_lines") - 1, F.lit(0))).alias("_body"))
    exploded = _with_header(headed, columns).select("*", F.posexplode_outer("_body").alias("_pos", "line")).withColumn(
        "line_no", F.col("_pos") + 1)
    return _with_fields(exploded, columns)


def folder_lines(spark: SparkSession, folder: str, files: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """The same for CSV files that lie in ``folder``; ``files`` lists their ``file_id`` and ``file_name`` (unique).

    The files are read line by line, so a large one is split over tasks like any other text, and each line
    then finds the header of its file.  A listed file that is empty or not there has no header.
    """
    scanned = spark.read.option("lineSep", "\n").text(f"{folder.rstrip('/')}/*.csv").select(
        source_file_name().alias("file_name"), F.regexp_replace("value", "\r$", "").alias("line"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"))
    # written, so that both uses see the same places
    lines = write_version(scanned.where("line <> ''"), "folder_lines")
    lines = ordered_positions(lines, ["file_name"], ["place"], F.col("block"), "line_no", size_col=None).select("file_name", "line_no", "line")
    heads = files.join(lines.where("line_no = 0").select("file_name", F.col("line").alias("_head")), "file_name", "left")
    return _with_fields(_with_header(heads, columns).join(lines.where("line_no > 0"), "file_name", "left"), columns)


def _number(name: str) -> Column:
    """A decimal number; an empty field is NULL."""
    return F.when(F.col(name) != "", F.col(name).try_cast("double")).alias(name)


def _bad_number(name: str) -> Column:
    return F.when((F.col(name) != "") & ~F.col(name).rlike(_DECIMAL), f"{name} is not a number")


def weather_lines(files: DataFrame) -> DataFrame:
    """Lines of hourly site weather, typed; ``time`` stays text as in the stored weather."""
    return typed_weather(csv_lines(files, WEATHER_COLUMNS)).drop("header", "fields")


def typed_weather(rows: DataFrame) -> DataFrame:
    """Lines cut by ``WEATHER_COLUMNS`` with their values' types, or the reason why a line has none."""
    ordinal = F.when(F.col("ordinal").rlike(_WHOLE), F.col("ordinal").try_cast("long"))
    real_time = (F.char_length("time") == 16) & wall_clock("time").isNotNull()
    reason = F.when(F.col("line").isNotNull(), F.coalesce(
        F.when(ordinal.isNull(), "the row number is not a whole number"),
        F.when(~real_time, "not a real time"),
        F.when(F.col("location") == "", "no location"),
        *[_bad_number(m) for m in MEASURES],
    ))
    return rows.select("file_id", "file_name", "line_no", "line", ordinal.alias("ordinal"), "time",
                       *[_number(m) for m in MEASURES], "location", "failed",
                       F.coalesce("reason", reason).alias("reason"), "header", "fields")


def power_lines(files: DataFrame) -> DataFrame:
    """Lines of zone power, typed; ``Date`` stays text, and one that is no time is still a reading."""
    rows = csv_lines(files, POWER_COLUMNS)
    reason = F.coalesce(F.when(F.col("zone") == "", "no zone"), F.when(F.col("Date") == "", "no date"), _bad_number("Wind"))
    return rows.select("file_id", "file_name", "line_no", "line", "zone", "Date", _number("Wind"), "failed",
                       F.coalesce("reason", reason).alias("reason"))


def readable(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("reason").isNull() & F.col("line_no").isNotNull())


def set_aside(lines: DataFrame) -> DataFrame:
    """Lines and files that did not load, with the reason."""
    return lines.where(F.col("reason").isNotNull()).select("file_id", "file_name", "line_no", "line", "failed", "reason")


def write_csv_per_key(lines: DataFrame, key: str, path: str) -> None:
    """Write ``header`` and ``fields`` as one CSV file per value of ``key``, in the order of ``line_no``.

    Every key may have columns of its own, which Spark's CSV writer does not allow.  A file is written by one
    task, so a key should hold no more lines than a single file can.
    """
    def text(values: str) -> Column:
        quoted = F.transform(values, lambda v: F.when(v.rlike('[",]'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')))
                             .otherwise(F.coalesce(v, F.lit(""))))
        return F.array_join(quoted, ",").alias("value")

    heads = lines.groupBy(key).agg(F.first("header").alias("header")).select(key, F.lit(0).cast("long").alias("line_no"), text("header"))
    rows = heads.unionByName(lines.select(key, "line_no", text("fields")))
    rows.repartition(key).sortWithinPartitions(key, "line_no").select(key, "value").write.partitionBy(key).text(path)
