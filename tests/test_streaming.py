"""Streaming jobs: results equal the batch jobs, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import glob
import os
import shutil

from cnpjflow.operators.history import CurrentTable
from cnpjflow.plans import history, pipeline, streams
from cnpjflow.sources.registry import read_table
from cnpjflow.streaming import landing, registry
from cnpjflow.streaming.registry import read_establishment_stream


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_current_stream_matches_batch_and_restarts(spark, small, workdir):
    first = _rows(streams.stream_current_establishments(spark, small, workdir))
    assert first == _rows(history.current_registry_snapshot(spark, small))
    again = _rows(streams.stream_current_establishments(spark, small, workdir))
    assert again == first


def test_current_stream_in_several_batches(spark, small, workdir):
    # Split the establishments into three files of different releases, newest first, and
    # stream them one file per batch: late older releases must not replace newer rows.
    est = spark.read.parquet(f"{small}/estabelecimentos.parquet")
    src = f"{workdir}/src"
    for i, month in enumerate(["2026-12", "2026-10", "2026-11"]):
        est.where(f"ref_month = '{month}'").coalesce(1).write.parquet(f"{src}/part{i}")
        shutil.copy(next(p for p in glob.glob(f"{src}/part{i}/*.parquet")), f"{src}/f{i}.parquet")
    rows = read_establishment_stream(spark, src, "f*.parquet", files_per_trigger=1)
    table = CurrentTable(spark, f"{workdir}/current")
    q = (rows.writeStream.foreachBatch(lambda df, bid: table.merge(df, f"stream-{bid}"))
         .option("checkpointLocation", f"{workdir}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    assert len(table.applied()) == 3
    assert _rows(table.read()) == _rows(history.current_registry_snapshot(spark, small))


def test_segment_lead_stream_restarts_without_repeats(spark, small, workdir):
    first = _rows(streams.stream_segment_leads(spark, small, workdir))
    assert first == _rows(pipeline.build_leads(spark, small, f"{workdir}/batch"))
    again = _rows(streams.stream_segment_leads(spark, small, workdir))
    assert again == first


def test_streams_read_tables_stored_as_folders(spark, small, workdir):
    # The same tables written by Spark as folders of part files.
    tables = f"{workdir}/tables"
    for name in ("empresas", "estabelecimentos", "socios", "raw_lines"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{tables}/{name}.parquet")
    leads = _rows(streams.stream_segment_leads(spark, tables, f"{workdir}/out"))
    assert leads == _rows(pipeline.build_leads(spark, small, f"{workdir}/batch"))
    status = streams.stream_raw_line_ingestion(spark, tables, f"{workdir}/lines")
    assert status.count() == spark.read.parquet(f"{small}/raw_lines.parquet").select("line_id").distinct().count()


def _arrive(df, src, name):
    """Let rows arrive in the folder ``src`` as one file."""
    df.coalesce(1).write.parquet(f"{src}-{name}")
    os.makedirs(src, exist_ok=True)
    shutil.copy(next(p for p in glob.glob(f"{src}-{name}/*.parquet")), f"{src}/{name}.parquet")


def test_line_stream_stopped_between_batches(spark, small, workdir):
    lines = spark.read.parquet(f"{small}/raw_lines.parquet")
    src, out = f"{workdir}/src", f"{workdir}/out"

    def run():
        landing.start_line_ingestion(spark, src, out, f"{workdir}/ckpt", files_per_trigger=1).awaitTermination()
        return landing.read_line_status(spark, out)

    _arrive(lines.where("false"), src, "a")
    assert run().count() == 0
    later = lines.where("line_id % 2 = 0")
    _arrive(later, src, "b")
    assert run().count() == later.select("line_id").distinct().count()
    # After the stop, new lines arrive together with those that were already loaded.
    _arrive(lines, src, "c")
    status = run()
    assert status.count() == status.select("line_id").distinct().count() == lines.select("line_id").distinct().count()
    # A batch that is tried again replaces what it had written.
    before = _rows(status)
    landing.ingest_batch(later, 1, out)
    assert _rows(landing.read_line_status(spark, out)) == before


def test_lead_stream_stopped_between_batches(spark, small, workdir):
    est = spark.read.parquet(f"{small}/estabelecimentos.parquet")
    src, out = f"{workdir}/src", f"{workdir}/out"
    tables = [read_table(spark, small, name) for name in ("empresas", "socios")]
    odd = "pmod(hash(cnpj_basico, cnpj_ordem), 2) = 1"
    for name, part in (("a", est.where(odd)), ("b", est.where(f"NOT {odd}")), ("c", est.where("false"))):
        _arrive(part, src, name)
        registry.start_segment_leads(spark, src, *tables, out, f"{workdir}/ckpt").awaitTermination()
    assert _rows(registry.read_leads(spark, out)) == _rows(pipeline.build_leads(spark, small, f"{workdir}/batch"))


def test_lead_batch_tried_again_replaces_its_leads(spark, small, workdir):
    est, *tables = (read_table(spark, small, name) for name in ("estabelecimentos", "empresas", "socios"))
    registry.write_lead_batch(est, 0, *tables, f"{workdir}/out")
    registry.write_lead_batch(est, 0, *tables, f"{workdir}/out")
    assert registry.read_leads(spark, f"{workdir}/out").count() == pipeline.build_leads(spark, small, f"{workdir}/batch").count()


def test_current_stream_compacts_in_proportion(spark, small, workdir):
    est = spark.read.parquet(f"{small}/estabelecimentos.parquet")
    src, table = f"{workdir}/src", CurrentTable(spark, f"{workdir}/current")
    versions = []
    for name, part in (("a", est), ("b", est.limit(20)), ("c", est.where("ref_month = '2026-12'"))):
        _arrive(part, src, name)
        registry.start_current_upserts(spark, src, table.root, f"{workdir}/ckpt").awaitTermination()
        versions.append(table.version())
    assert versions == [1, 1, 2]
    assert _rows(table.read()) == _rows(history.current_registry_snapshot(spark, small))
