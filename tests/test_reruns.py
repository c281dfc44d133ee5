"""Reruns replace what they own: with fewer rows, and with none."""

from __future__ import annotations

import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from cnpjflow.operators.releases import all_release_changes, release_changes
from cnpjflow.plans import landing, pipeline, releases
from cnpjflow.plans.common import NEWEST
from cnpjflow.sources import sinks


def _tables(spark, source: str, folder: str, keep) -> str:
    """A copy of the registry tables in which only the establishments that match ``keep`` are left."""
    for name in ("empresas", "estabelecimentos", "socios", "municipios"):
        df = spark.read.parquet(f"{source}/{name}.parquet")
        (df.where(keep) if name == "estabelecimentos" else df).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_reruns_leave_no_old_rows(spark, small, workdir):
    newest = F.col("ref_month") == NEWEST
    some = _tables(spark, small, f"{workdir}/some", ~newest | (F.col("cnae_fisc_prin") < "5"))
    none = _tables(spark, small, f"{workdir}/none", ~newest)
    target = f"{workdir}/out"

    def run(tables):
        by_release = pipeline.prospects_by_release(spark, tables, target, releases=[NEWEST])
        months = dict(by_release.groupBy("dat_ref_carga").count().collect())
        snapshot = pipeline.snapshot_registry_month(spark, tables, target).count()
        pipeline.leads_by_city_activity(spark, tables, target)
        folders = {d for _, names, _ in os.walk(f"{target}/leads") for d in names if d.startswith("cnae_")}
        return months, snapshot, folders

    sinks.write_partition(pipeline.build_prospects(spark, small), f"{target}/prospects", "dat_ref_carga", "2000-01")
    full, few, empty = run(small), run(some), run(none)
    assert full[0][NEWEST] > few[0][NEWEST] > 0 and NEWEST not in empty[0]
    assert full[0]["2000-01"] == few[0]["2000-01"] == empty[0]["2000-01"] == full[0][NEWEST]
    assert full[1] > few[1] > 0 and empty[1] == 0
    assert full[2] > few[2] and not empty[2]


def test_large_segments_are_written_by_several_tasks(spark, workdir):
    df = spark.range(1000).select(F.when(F.col("id") < 900, "big").alias("city"), F.lit("0111").alias("code"), "id")
    sinks.write_segments(df, f"{workdir}/s", ["city", "code"], rows_per_task=100)
    back = sinks.read_partitioned(df.schema, spark, f"{workdir}/s", ["city", "code"])
    assert back.select("id").distinct().count() == 1000 and back.where("city = 'big'").count() == 900
    assert len([f for f in os.listdir(f"{workdir}/s/city=big/code=0111") if f.endswith(".parquet")]) > 1


def test_backfill_equals_one_run_over_all_lines(spark, small, workdir):
    raw = spark.read.parquet(f"{small}/raw_lines.parquet")
    last = raw.where("file_name LIKE '%Estabelecimentos%'").agg(F.max("loaded_at").cast("string")).first()[0]
    rows = landing.backfill_late_landings(spark, small, workdir, late_from=last).collect()
    stored = pipeline.read_release_prospects(spark, f"{workdir}/prospects")
    pipeline.store_release_prospects(landing.landed_registry(raw), f"{workdir}/once", [r.ref_month for r in rows])
    once = pipeline.read_release_prospects(spark, f"{workdir}/once")
    assert stored.exceptAll(once).isEmpty() and once.exceptAll(stored).isEmpty()
    assert {r.ref_month: r.prospects_after for r in rows if r.prospects_after} == dict(
        once.groupBy("dat_ref_carga").count().collect())
    assert any(r.late_lines for r in rows)
    assert all(r.prospects_before == r.prospects_after for r in rows if not r.late_lines)


def test_change_feed_redoes_one_release(spark, small, workdir):
    feed = releases.registry_change_feed(spark, small, workdir)
    before = feed.groupBy("ref_month", "change").count().collect()
    again = releases.registry_change_feed(spark, small, workdir, releases=[NEWEST])
    assert sorted(before) == sorted(again.groupBy("ref_month", "change").count().collect())


def test_the_feed_of_all_releases_equals_release_by_release(spark, small, data_root):
    for tables in (small, f"{data_root}/odd"):
        monthly = spark.read.parquet(f"{tables}/monthly_registry.parquet")
        known = sorted(r[0] for r in monthly.select("ref_month").distinct().collect())
        found = {month: [] for month in known}
        for r in all_release_changes(monthly, known).collect():
            found[r.ref_month].append(tuple(r)[1:])
        for before, month in list(zip(known, known[1:]))[-3:]:
            wanted = release_changes(monthly, before, month).collect()
            assert sorted(wanted, key=str) == sorted((Row(*wanted[0].__fields__)(*r) for r in found[month]), key=str)


def test_the_stored_feed_rebuilds_every_release(spark, small, workdir):
    """Applied in order to the first release, the feed gives all later ones."""
    monthly = spark.read.parquet(f"{small}/monthly_registry.parquet")
    releases.registry_change_feed(spark, small, workdir)
    feed = spark.read.parquet(f"{workdir}/feed")
    values = [c for c in monthly.columns if c not in ("cnpj_basico", "cnpj_ordem", "record_id", "ref_month")]
    rows = {}
    for r in sorted(monthly.collect(), key=lambda r: r.record_id):
        rows.setdefault(r.ref_month, {})[r.cnpj_basico, r.cnpj_ordem] = tuple(r[c] for c in values)
    known = sorted(rows)
    table = dict(rows[known[0]])
    for month in known[1:]:
        for r in feed.where(F.col("ref_month") == month).collect():
            if r.change == "removed":
                del table[r.cnpj_basico, r.cnpj_ordem]
            else:
                table[r.cnpj_basico, r.cnpj_ordem] = tuple(r[c] for c in values)
        assert table == rows[month]
