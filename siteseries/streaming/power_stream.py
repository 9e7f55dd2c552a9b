"""Power readings read as a stream.

Both jobs run with ``Trigger.AvailableNow``: they process every file present
when started, in as many micro-batches as needed, then stop.  Progress lives
in a checkpoint under the shared tables folder, keyed by the source
table, so a stopped run resumes where it left off and a finished run started
again finds nothing new.

``power_stream_upsert`` merges each batch into a table partitioned by month:
a batch touches only the months it has readings for, the touched months are
read, merged with the batch (greatest ``received_at`` wins, then greatest
``row_id``), written to a staging table (so the target is never read while it
is being replaced) and written back with dynamic partition overwrite.  The merge is idempotent, so a batch replayed after a
failure leaves the same table.  Staging folders belong to one stream: a stream that has lost its checkpoint
counts its batches from 0 again, and must not find the folders of the one before it.

``power_stream_daily_counts`` keeps one running count per zone and UTC-5 day
in streaming state; a reading counts if it was received at most two days after
the end of its day, later ones are counted as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import calendar_day
from ..operators.power import parse_readings
from ..session import table_path
from ..sources import tables
from ..sources.sinks import stored_table, write_table

LATE_AFTER_SECONDS = 172_800
UPSERT_COLUMNS = ["zone", "time", "row_id", "Wind", "received_at"]


def _source_path(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return data_dir.rstrip("/"), f"{name}.parquet"
    return path, None


def read_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream a table folder (or a single-file table) of ``data_dir``; by default all waiting files at once."""
    schema = tables.read_table(spark, data_dir, name).schema
    path, glob = _source_path(spark, data_dir, name)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def _winners(df: DataFrame) -> DataFrame:
    best = F.max(F.struct(F.col("received_at"), F.col("row_id"), F.col("Wind")))
    return df.groupBy("zone", "time", "month").agg(best.alias("w")).select(
        "zone", "time", F.col("w.row_id").alias("row_id"), F.col("w.Wind").alias("Wind"),
        F.col("w.received_at").alias("received_at"), "month",
    )


def _is_complete(spark: SparkSession, folder: str) -> bool:
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def merge_batch(target: str):
    """A ``foreachBatch`` function that upserts a batch into ``target`` by zone and hour.

    The merged months are written to a folder of the batch first and published from
    there.  A batch that is replayed after a stop publishes its complete folder again
    and never rebuilds from half-replaced months.
    """

    def publish(spark: SparkSession, staging: str) -> None:
        spark.read.parquet(staging).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("month").parquet(target)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        staging = f"{target}__staging/{stream}/{batch_id}"
        if _is_complete(spark, staging):  # a stop came while this batch was being published
            publish(spark, staging)
            return
        rows = parse_readings(batch, extra=("received_at",)).withColumn(
            "month", F.concat(F.year("time").cast("string"), F.lit("-"), F.lpad(F.month("time").cast("string"), 2, "0"))
        )
        fresh = _winners(rows)
        months = [r["month"] for r in fresh.select("month").distinct().collect()]
        if not months:
            return
        try:
            existing = spark.read.parquet(target).where(F.col("month").isin(months))
            merged = _winners(existing.select(*UPSERT_COLUMNS, "month").unionByName(fresh))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            merged = fresh
        merged.write.mode("overwrite").parquet(staging)
        publish(spark, staging)

    return merge


def power_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-received reading per zone and hour, maintained by a streaming merge."""
    key = "power_latest"
    target = table_path(spark, key, data_dir)
    stream = read_stream(spark, data_dir, tables.POWER_READINGS)
    query = (
        stream.writeStream.foreachBatch(merge_batch(target))
        .option("checkpointLocation", table_path(spark, f"_streams/{key}", data_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(target).select(*UPSERT_COLUMNS)


def classify_lateness(readings: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Parsed readings with ``day`` (UTC-5 date) and ``on_time``.

    A reading is on time when received at most ``late_after_seconds`` after
    the end of its day, the day's end being read as a UTC instant; a NULL
    receipt time is late.
    """
    rows = parse_readings(readings, extra=("received_at",)).withColumn("day", calendar_day(F.col("time")))
    day_end_micros = (F.unix_date(F.col("day")).cast("long") + 1) * F.lit(86_400_000_000)
    deadline = day_end_micros + F.lit(late_after_seconds * 1_000_000)
    on_time = F.coalesce(F.unix_micros(F.col("received_at")) <= deadline, F.lit(False))
    return rows.withColumn("on_time", on_time)


def power_stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per zone and UTC-5 day, on time and late, from a streaming aggregation."""
    key = "power_daily_counts"
    stream = classify_lateness(read_stream(spark, data_dir, tables.POWER_READINGS))
    counts = stream.groupBy("zone", "day").agg(
        F.count(F.when(F.col("on_time"), True)).alias("readings"),
        F.count(F.when(~F.col("on_time"), True)).alias("late"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, key, data_dir)

    query = (
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", table_path(spark, f"_streams/{key}", data_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(stored_table(spark, key, data_dir)).select("zone", "day", "readings", "late")
