"""Streaming ingestion and monitoring of landed registry file lines.

Landed lines arrive as Parquet files of (line_id, file_name, line_no, loaded_at, line) in a
folder.  Two continuous jobs read them:

* :func:`start_line_ingestion` loads well-formed lines into one table per dataset and sets
  malformed lines aside with their reason.  A line id is processed once: ids that earlier
  batches have stored in the status table are dropped, so the stream keeps no state of its own.
  Each micro-batch writes its own ``batch=<id>`` partition with dynamic overwrite, so a batch
  replayed after a failure replaces its own output instead of adding to it.  Progress lives in
  the checkpoint folder.
* :func:`start_volume_monitor` keeps hourly line and byte counts per dataset, updating a window
  whenever late lines arrive (no watermark: the state is one small row per dataset and hour).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cnpjflow.sources.landed import FILE_PREFIX, classify_lines, layout_rows

RAW_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("loaded_at", T.TimestampType(), False),
    T.StructField("line", T.BinaryType(), False),
])

STATUS_COLUMNS = ["line_id", "file_name", "dataset", "status", "reason"]


def read_line_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Landed lines in the Parquet files of folder ``source`` (optionally only names matching
    ``file_glob``) as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition of one micro-batch, in place of an earlier try at it."""
    (
        df.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def ingest_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Route the new lines of one micro-batch: status for all, dataset rows, quarantine."""
    lines = batch.dropDuplicates(["line_id"])
    if batch_id:
        known = batch.sparkSession.read.schema("line_id long, batch long").parquet(f"{target}/status")
        lines = lines.join(known.where(F.col("batch") < batch_id), "line_id", "left_anti")
    classified = classify_lines(lines).persist()
    try:
        write_batch_partition(
            classified.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason"),
            f"{target}/quarantine", batch_id,
        )
        clean = classified.where(F.col("reason").isNull())
        for prefix, name in FILE_PREFIX.items():
            write_batch_partition(layout_rows(clean, prefix), f"{target}/{name}", batch_id)
        # Last, as Spark drops stored rows that were derived from a folder once it is written to.
        status = classified.select(
            "line_id", "file_name", "dataset",
            F.when(F.col("reason").isNull(), "loaded").otherwise("quarantined").alias("status"),
            "reason",
        )
        write_batch_partition(status, f"{target}/status", batch_id)
    finally:
        classified.unpersist()


def start_line_ingestion(spark: SparkSession, source: str, target: str, checkpoint: str,
                         file_glob: str | None = None, available_now: bool = True,
                         files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingestion stream from folder ``source`` into tables under ``target``."""
    lines = read_line_stream(spark, source, file_glob, files_per_trigger)
    writer = (
        lines.writeStream.foreachBatch(lambda df, bid: ingest_batch(df, bid, target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_line_status(spark: SparkSession, target: str) -> DataFrame:
    """One row per ingested line id with its status and reason."""
    schema = "line_id long, file_name string, dataset string, status string, reason string, batch long"
    return spark.read.schema(schema).parquet(f"{target}/status").select(*STATUS_COLUMNS)


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Lines and bytes per dataset and one-hour arrival window (works on streams and tables)."""
    return (
        lines.withColumn("dataset", F.regexp_extract("file_name", r"/([^0-9]*)", 1))
        .groupBy("dataset", F.window("loaded_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line")).alias("bytes"))
        .select("dataset", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "lines", "bytes")
    )


def start_volume_monitor(spark: SparkSession, source: str, target: str, checkpoint: str,
                         file_glob: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the hourly-volume stream; every batch's updated windows land in ``batch=<id>``."""
    counts = hourly_volume(read_line_stream(spark, source, file_glob))
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch_partition(df, target, bid))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_volume(spark: SparkSession, target: str) -> DataFrame:
    """Latest value of every (dataset, window): the row of the greatest batch that updated it."""
    updates = spark.read.parquet(target)
    latest = updates.groupBy("dataset", "window_start").agg(
        F.max(F.struct("batch", "window_end", "lines", "bytes")).alias("v")
    )
    return latest.select("dataset", "window_start", F.col("v.window_end").alias("window_end"),
                         F.col("v.lines").alias("lines"), F.col("v.bytes").alias("bytes"))
