"""Session settings and the shared output folder.

Jobs that own a table write it under ``<root>/<data folder key>/<name>``.  The root is read from
the session, first match wins:

1. ``siteseries.tables.dir``;
2. ``spark.checkpoint.dir`` (the cluster's shared checkpoint folder), plus
   ``/tables``;
3. the ``SparkContext`` checkpoint folder, plus ``/tables``;
4. ``spark.sql.warehouse.dir``, plus ``/siteseries``.

All of these name storage every executor can reach on a cluster; nothing here
creates or falls back to a machine-local folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

TABLES_CONF = "siteseries.tables.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

#: Settings the jobs are designed for.  AQE re-plans joins from runtime sizes,
#: splits skewed join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs rely on (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def tables_root(spark: SparkSession) -> str:
    """Folder under which jobs write the tables they own."""
    root = spark.conf.get(TABLES_CONF, None)
    if root:
        return root.rstrip("/")
    checkpoint = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/tables"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/siteseries"


def table_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a job keeps table ``name`` made from ``data_dir``; other data folders have their own."""
    source = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{tables_root(spark)}/{source}/{name}"
