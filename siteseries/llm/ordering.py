"""Places in one order over a whole table, numbered by many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import write_once


def numbered(rows: DataFrame, *order: Column, name: str = "ordered") -> DataFrame:
    """``rows`` with ``position``, 1 for the first in ``order``.

    Rows are dealt to ranges of about equal size, numbered within their range, and moved
    on by the rows of the ranges before.  Rows that ``order`` does not tell apart get
    different positions and lie in one range, so end it with a column that does.
    """
    ranges = write_once(rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), name)
    before = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select("_range", (
        F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return (ranges.withColumn("_place", place).join(before, "_range")
            .withColumn("position", (F.col("_before") + F.col("_place")).cast("long")).drop("_range", "_before", "_place"))
