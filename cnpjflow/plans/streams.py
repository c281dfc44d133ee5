"""Streaming jobs run to completion over the data available now.

Each job starts a Structured Streaming query with an ``availableNow`` trigger (process what has
landed, in micro-batches, then stop) and returns the table the stream maintains, read back.
The same queries run continuously with a processing-time trigger (``available_now=False``).
Checkpoints and outputs go under ``target`` (default: a new folder under the session's shared
checkpoint root); rerunning with the same ``target`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cnpjflow.operators.history import CurrentTable
from cnpjflow.plans.common import NEWEST, output_root
from cnpjflow.sources.registry import read_table
from cnpjflow.streaming import landing as LS
from cnpjflow.streaming import registry as RS


def _source(spark: SparkSession, tables: str, name: str) -> tuple[str, str | None]:
    """Where to stream a table from: its own folder when it is a folder of part files, else
    the tables folder restricted to the table's single file."""
    path = f"{tables.rstrip('/')}/{name}.parquet"
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path, None
    return tables, f"{name}.parquet"


def stream_raw_line_ingestion(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Ingest landed lines exactly once: dataset tables, quarantine and per-line status."""
    root = output_root(spark, target, "line_stream")
    source, glob = _source(spark, tables, "raw_lines")
    q = LS.start_line_ingestion(spark, source, f"{root}/tables", f"{root}/_checkpoint", glob)
    q.awaitTermination()
    return LS.read_line_status(spark, f"{root}/tables")


def landing_volume_by_hour(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Lines and bytes per dataset and arrival hour, updated as lines arrive."""
    root = output_root(spark, target, "volume_stream")
    source, glob = _source(spark, tables, "raw_lines")
    q = LS.start_volume_monitor(spark, source, f"{root}/volume", f"{root}/_checkpoint", glob)
    q.awaitTermination()
    return LS.read_volume(spark, f"{root}/volume")


def stream_current_establishments(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Current establishment table upserted from a stream of release rows."""
    root = output_root(spark, target, "current_stream")
    source, glob = _source(spark, tables, "estabelecimentos")
    q = RS.start_current_upserts(spark, source, f"{root}/current", f"{root}/_checkpoint", glob)
    q.awaitTermination()
    table = CurrentTable(spark, f"{root}/current")
    table.compact()
    return table.read()


def stream_segment_leads(spark: SparkSession, tables: str, target: str | None = None,
                         release: str = NEWEST) -> DataFrame:
    """Default-segment leads emitted as establishment rows arrive."""
    root = output_root(spark, target, "leads_stream")
    source, glob = _source(spark, tables, "estabelecimentos")
    q = RS.start_segment_leads(
        spark, source, read_table(spark, tables, "empresas"), read_table(spark, tables, "socios"),
        f"{root}/leads", f"{root}/_checkpoint", release, glob,
    )
    q.awaitTermination()
    return RS.read_leads(spark, f"{root}/leads")
