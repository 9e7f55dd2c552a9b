"""Jobs that start from downloaded CSV files of site weather and zone power."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import ntz_hour_index, wall_clock
from ..operators import align
from ..operators.columns import drop_columns, marked_names
from ..operators.sequence import ordered_positions
from ..sources import csv_text, tables
from ..sources.csv import csv_sink, site_file_name
from ..sources.sinks import write_files, write_table, write_version
from . import catalog, power, weather
from .tables import TABLE_COLUMNS, in_holdout, wide_table_columns


def site_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sites' weather files as one long table.

    Writes ``site_files_weather`` (the table) and ``site_files_set_aside`` (lines and files
    that did not load, with the reason).
    """
    lines = write_version(csv_text.weather_lines(tables.weather_files(spark, data_dir)), "weather_file_lines")
    write_table(csv_text.set_aside(lines), "site_files_set_aside", data_dir)
    loaded = csv_text.readable(lines).select("file_id", "line_no", *tables.SITE_WEATHER_COLUMNS)
    return write_table(loaded, "site_files_weather", data_dir)


def site_file_choice(sites: DataFrame, files: DataFrame) -> DataFrame:
    """Each site's file: ``labels, name, file_id, file_name``, the last two NULL if it has none.

    A file belongs to the site whose name it starts with, exactly, in either style of file name.  Of several the
    latest ``modified_at`` stands, then the greatest ``file_id``.
    """
    names = sites.select("labels", "name", F.explode(F.array(site_file_name(F.col("name")), site_file_name(F.col("name"), sep=" "))).alias("file_name"))
    latest = F.max_by(F.struct("file_id", "file_name"), F.struct("modified_at", "file_id")).alias("file")
    found = names.join(files, "file_name").groupBy("labels").agg(latest)
    return sites.select("labels", "name").join(found, "labels", "left").select("labels", "name", "file.*")


def labelled_site_files(spark: SparkSession, folder: str, files: DataFrame, data_dir: str) -> DataFrame:
    """The weather files of all active sites in ``folder``, each column marked with its site's label.

    ``files`` is the log of the downloads: ``file_id, file_name, modified_at``, names unique.  Gives one row per
    label and readable line, with the marked ``header`` and the line's ``fields`` as text.  Writes

    - ``labelled_files``: one marked CSV file per label;
    - ``labelled_files_merged``: the rows that all of them have, by row number and time, without the dropped years and locations;
    - ``labelled_files_set_aside``: lines and files that did not load, with the reason;
    - ``sites_without_file``: active sites for which there is none.
    """
    choice = write_version(site_file_choice(catalog.active_sites_of(spark, data_dir), files), "site_file_choice")
    write_table(choice.where("file_id is null").select("name", "labels"), "sites_without_file", data_dir)
    used = choice.where("file_id is not null")
    lines = write_version(csv_text.typed_weather(csv_text.folder_lines(
        spark, folder, used.select("file_id", "file_name").distinct(), csv_text.WEATHER_COLUMNS)), "site_file_lines")
    write_table(csv_text.set_aside(lines), "labelled_files_set_aside", data_dir)

    rows = csv_text.readable(lines).join(used.select("labels", "file_id"), "file_id")
    names = marked_names(F.col("header"), F.col("labels"), F.array(F.lit(""), F.lit("time")))
    marked = rows.select(
        "labels", "file_id", "line_no", F.transform(names, lambda n: F.when(n == "", "ordinal").otherwise(n)).alias("header"),
        F.transform("fields", lambda f: F.nullif(f, F.lit(""))).alias("fields"))
    stored = write_version(marked, "marked_lines")
    write_files(spark, "labelled_files", data_dir, lambda path: csv_text.write_csv_per_key(stored, "labels", path))

    hours = drop_columns(rows.select("labels", *tables.SITE_WEATHER_COLUMNS), ["location"]).withColumn("time", wall_clock("time"))
    hours = hours.where(weather.outside_years(F.col("time"), weather.DROP_YEARS))
    labels = sorted(r["labels"] for r in hours.select("labels").distinct().collect())  # as many as there are sites
    merged = align.align_sites(hours, weather.ALIGN_KEYS, weather.MEASURES, labels)
    write_table(align.spread_sites(merged, labels, weather.MEASURES, weather.ALIGN_KEYS), "labelled_files_merged", data_dir)
    return stored


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per downloaded file: lines that load, lines that do not, and whether the whole file fails."""
    def checked(source: str, lines: DataFrame) -> DataFrame:
        return lines.select(F.lit(source).alias("source"), "file_id", "file_name", "line_no", "failed", "reason")

    lines = checked("weather", csv_text.weather_lines(tables.weather_files(spark, data_dir))).unionByName(
        checked("power", csv_text.power_lines(tables.power_files(spark, data_dir))))
    below_header = F.col("line_no").isNotNull()
    return lines.groupBy("source", "file_id", "file_name").agg(
        F.count_if(below_header & F.col("reason").isNull()).alias("good_rows"),
        F.count_if(below_header & F.col("reason").isNotNull()).alias("bad_rows"),
        F.bool_or("failed").alias("failed"),
    )


def csv_to_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table made from the downloaded files alone, numbered in time order.

    Writes ``csv_training_table`` (CSV in that order, weather columns spread per site) and
    ``csv_set_aside`` (lines and files that did not load, with the reason).
    """
    weather_lines = write_version(csv_text.weather_lines(tables.weather_files(spark, data_dir)), "weather_file_lines")
    power_lines = write_version(csv_text.power_lines(tables.power_files(spark, data_dir)), "power_file_lines")
    write_table(
        csv_text.set_aside(weather_lines).withColumn("source", F.lit("weather")).unionByName(
            csv_text.set_aside(power_lines).withColumn("source", F.lit("power"))),
        "csv_set_aside", data_dir)

    sites = catalog.active_sites_of(spark, data_dir)
    site_rows = csv_text.readable(weather_lines)
    # a reading is known by its file and line, in that order
    readings = csv_text.readable(power_lines).withColumn("row_id", F.struct("file_id", "line_no"))
    clean = power.build_clean_power(readings).where(~in_holdout(F.col("time")))
    joined = weather.build_wide_weather(site_rows, sites).join(clean, "time")
    numbered = ordered_positions(joined, [], ["time", "ordinal", "zone", "row_id"], ntz_hour_index(F.col("time")),
                                 size_col=None)
    stored = write_table(numbered.select("pos", *TABLE_COLUMNS), "csv_training_table_sites", data_dir)
    labels = align.labels_of(stored) or weather.labels_with_rows(site_rows, sites)
    wide = stored.select("pos", *wide_table_columns(labels))
    write_files(spark, "csv_training_table", data_dir, lambda path: csv_sink(wide, path, ["pos"]))
    return stored
