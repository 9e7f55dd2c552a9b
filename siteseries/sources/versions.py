"""Tables in versions: readers see the old one until the new one is complete.

A table's folder holds one folder per version.  A version is published by an empty file of
its name in ``_published``, created after everything else is written; the greatest name there is
the current version.  Creating a file is a single step in every store, so a writer that stops
half-way leaves the old version in place, and readers that have begun keep their files.

Versions that this process wrote itself are removed once two newer ones are published.  Those of
earlier runs stay; ``superseded`` lists them for whoever cleans the store.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import SparkSession

#: Versions to keep: the current one, and the one that readers may still hold.
KEPT = 2

_written: dict[str, list[str]] = defaultdict(list)


def _files(spark: SparkSession, path: str):
    """The path and its file system, as the cluster resolves it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def published(spark: SparkSession, table: str) -> list[str]:
    """Names of the published versions of ``table``, oldest first."""
    place, files = _files(spark, f"{table}/_published")
    return sorted(f.getPath().getName() for f in files.listStatus(place)) if files.exists(place) else []


def current(spark: SparkSession, table: str) -> str:
    """Folder of the current version; ``FileNotFoundError`` if nothing was published yet."""
    names = published(spark, table)
    if not names:
        raise FileNotFoundError(f"{table} has no published version")
    return f"{table}/{names[-1]}"


def publish(spark: SparkSession, table: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then make it the current version of ``table``; returns the folder."""
    last = published(spark, table)[-1:]
    name = f"{int(last[0].partition('-')[0]) + 1 if last else 1:010d}-{uuid.uuid4().hex[:12]}"
    write(f"{table}/{name}")
    place, files = _files(spark, f"{table}/_published/{name}")
    files.create(place, False).close()
    _written[table].append(name)
    while len(_written[table]) > KEPT:
        old = _written[table].pop(0)
        for path in (f"{table}/_published/{old}", f"{table}/{old}"):
            place, files = _files(spark, path)
            files.delete(place, True)
    return f"{table}/{name}"


def superseded(spark: SparkSession, table: str) -> list[str]:
    """Folders of ``table`` that are neither current nor the one before: older versions, and those never published."""
    place, files = _files(spark, table)
    if not files.exists(place):
        return []
    folders = {f.getPath().getName() for f in files.listStatus(place)} - {"_published"}
    names = published(spark, table)
    going_on = {n for n in folders if names and n > names[-1]}  # may still be written
    return sorted(f"{table}/{n}" for n in folders - set(names[-KEPT:]) - going_on)
