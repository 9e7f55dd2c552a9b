"""Table writers.

``write_table`` publishes a new version of a Parquet table and hands back a DataFrame that
reads it, which cuts the lineage: later stages restart from the written files
rather than recomputing the plan after a lost executor.  Readers of the version before are not disturbed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path, tables_root
from . import versions


def write_files(spark: SparkSession, name: str, data_dir: str, write: Callable[[str], None]) -> str:
    """Publish what ``write(folder)`` writes as the table ``name`` of ``data_dir``; returns the folder."""
    return versions.publish(spark, table_path(spark, name, data_dir), write)


def stored_table(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder that holds the current version of a table."""
    return versions.current(spark, table_path(spark, name, data_dir))


def write_table(df: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Replace the table ``name`` of ``data_dir`` and read it back."""
    path = write_files(df.sparkSession, name, data_dir, df.write.parquet)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_version(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own and read it back.

    No later run replaces the files, and Spark learns the table's true size, from
    which it decides whether to broadcast it.
    """
    path = f"{tables_root(df.sparkSession)}/versions/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)
