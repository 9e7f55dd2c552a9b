"""Shared-storage helpers: intermediate tables that outlive a lost executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import tables_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, in the folder that all executors share."""
    return f"{tables_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark would use, for readers other than Spark."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    address = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return address.replace("file:/", "file:///", 1) if address.startswith("file:/") and not address.startswith("file://") else address


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return a read of it.

    This cuts the lineage, so a lost executor costs a re-read and not a rerun,
    and it gives Spark the table's true size, from which it picks join strategies.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bits of a filter; at most 16 MB, whatever it is made from.
FILTER_BITS = 1 << 27


def may_be_in(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows whose ``column`` is in that column of ``wanted``, and few others, without moving the rest.

    Values are marked in a bitmap of fixed size, which every task gets.  The more values, the more other
    rows pass, up to all of them.  Rows with NULL are left out.
    """
    def place(value: str):
        return F.pmod(F.xxhash64(value), F.lit(FILTER_BITS)) + 1

    marks = wanted.select(place(column).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("_marks"))
    bit = F.bitmap_bit_position(place(column)).cast("int")
    byte = F.conv(F.hex(F.substring("_marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.element_at(F.array(*(F.lit(1 << i) for i in range(8))), bit % 8 + 1)) > 0
    found = rows.where(F.col(column).isNotNull()).withColumn("_bucket", F.bitmap_bucket_number(place(column)))
    return found.join(F.broadcast(marks), "_bucket").where(marked).drop("_bucket", "_marks")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
