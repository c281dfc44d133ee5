"""Streaming jobs over establishment release rows.

* :func:`start_current_upserts` keeps a stored current-establishment table up to date: each
  micro-batch is merged by key into :class:`cnpjflow.operators.history.CurrentTable` under the
  batch's id (a replayed batch is recognised, a half-written merge is redone).  Once the
  pending batches reach a share of the base's size, they are folded into a new base, so the
  table is rewritten in proportion to what arrives.
* :func:`start_segment_leads` emits default-segment leads as establishment rows arrive, joined
  to static company and partner tables, of which only the companies in the batch are shuffled.
  Each batch replaces its own partition, so a restart neither loses nor repeats leads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cnpjflow.layouts import ESTABELECIMENTOS, RELEASE_COL, schema_of
from cnpjflow.operators.history import CurrentTable
from cnpjflow.operators.leads import LEAD_COLUMNS, build_leads
from cnpjflow.operators.prospects import DEFAULT_SEGMENT, Segment, join_prospects
from cnpjflow.operators.segments import segment_establishments
from cnpjflow.sources.registry import Registry
from cnpjflow.streaming.landing import write_batch_partition

EST_SCHEMA = schema_of(ESTABELECIMENTOS + [RELEASE_COL])


def read_establishment_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Establishment rows in the Parquet files of folder ``source`` (optionally only names
    matching ``file_glob``) as a stream."""
    reader = spark.readStream.schema(EST_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def start_current_upserts(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                          file_glob: str | None = None, available_now: bool = True,
                          compact_share: float = 0.5, files_per_trigger: int | None = None) -> StreamingQuery:
    """Start merging streamed establishment rows into the current table at ``table_root``."""
    table = CurrentTable(spark, table_root)
    rows = read_establishment_stream(spark, source, file_glob, files_per_trigger)

    def upsert(df: DataFrame, batch_id: int) -> None:
        table.merge(df, f"stream-{batch_id:012d}")
        if table.pending_share() >= compact_share:
            table.compact()

    writer = (
        rows.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def write_lead_batch(batch: DataFrame, batch_id: int, empresas: DataFrame, socios: DataFrame, target: str,
                     release: str = "2026-12", segment: Segment = DEFAULT_SEGMENT) -> None:
    """Write the leads of one micro-batch of establishment rows to its partition of ``target``."""
    keep = F.col(RELEASE_COL) == release
    est = segment_establishments(Registry(empresas, batch.where(keep), socios), segment).persist()
    try:
        # Counting stores the segment's few rows, whose size then tells Spark to broadcast them
        # rather than shuffle the whole tables of companies and partners.
        if est.count():
            roots = est.select("cnpj_basico").distinct()
            companies, partners = (df.where(keep).join(roots, "cnpj_basico", "left_semi") for df in (empresas, socios))
            leads = build_leads(join_prospects(Registry(companies, est, partners), est, release), segment)
        else:
            leads = batch.sparkSession.createDataFrame([], ", ".join(f"{c} string" for c in LEAD_COLUMNS))
        write_batch_partition(leads, target, batch_id)
    finally:
        est.unpersist()


def start_segment_leads(spark: SparkSession, source: str, empresas: DataFrame, socios: DataFrame,
                        target: str, checkpoint: str, release: str = "2026-12",
                        file_glob: str | None = None, available_now: bool = True,
                        files_per_trigger: int | None = None) -> StreamingQuery:
    """Start appending the segment's leads for streamed establishment rows to ``target``."""
    rows = read_establishment_stream(spark, source, file_glob, files_per_trigger)
    writer = (
        rows.writeStream.foreachBatch(lambda df, bid: write_lead_batch(df, bid, empresas, socios, target, release))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_leads(spark: SparkSession, target: str) -> DataFrame:
    """All leads emitted so far."""
    schema = ", ".join(f"{c} string" for c in [*LEAD_COLUMNS, "batch"])
    return spark.read.schema(schema).parquet(target).select(*LEAD_COLUMNS)
