"""Delimited-file reading, snapshots, exports and the stored current table."""

from __future__ import annotations

import os

import pytest

from cnpjflow.layouts import ESTABELECIMENTOS
from cnpjflow.operators.history import CurrentTable, apply_release
from cnpjflow.plans.pipeline import build_leads, run_pipeline
from cnpjflow.sources import sinks
from cnpjflow.sources.delimited import load_registry_files, read_delimited
from cnpjflow.sources.registry import Registry, load_registry

# Invented file lines covering quoting, escapes and ragged rows.
LINES = ['"01";"JOÃO";""', '"02";"A;B";', '"03";"X ""Y"" Z";"k"', '"04";"END\\";"k"', '"05";"short"',
         '"06";"a";"b";"extra"']


def _write(path, lines, encoding="latin-1"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write("\n".join(lines) + "\n")


def test_csv_reader_defaults_and_escape(spark, workdir):
    path = f"{workdir}/f/part.csv"
    _write(path, LINES)
    rows = {r.a: (r.b, r.c) for r in read_delimited(spark, path, ["a", "b", "c"]).collect()}
    assert rows["01"] == ("JOÃO", None)
    assert rows["02"] == ("A;B", None)
    assert rows["03"] == ('"X ""Y"" Z"', "k")
    assert rows["05"] == ("short", None)
    assert rows["06"] == ("a", "b")
    escaped = {r.a: (r.b, r.c) for r in read_delimited(spark, path, ["a", "b", "c"], escape='"').collect()}
    assert escaped["03"] == ('X "Y" Z', "k")
    assert escaped["04"] == ("END\\", "k")


def test_registry_folders(spark, workdir):
    _write(f"{workdir}/reg/Empresas/e1.csv", ['"00000001";"PADARIA";"2062";"49";"1000,00";"01";""'])
    _write(f"{workdir}/reg/Estabelecimentos/x.csv", ['"00000001";"0001";"10"'])
    _write(f"{workdir}/reg/Socios/s.csv", ['"00000001";"2";"ANA"'])
    reg = load_registry_files(spark, f"{workdir}/reg")
    assert reg.empresas.first().capital_social == "1000,00"
    est = reg.estabelecimentos.first()
    assert est.cnpj_dv == "10" and est.email is None
    assert reg.socios.first().nom_socio == "ANA"


def test_snapshot_replaces_only_its_month(spark, workdir):
    df = spark.createDataFrame([("a",), ("b",)], "v string")
    path = f"{workdir}/snap"
    sinks.write_snapshot(df, path, "2026-11")
    sinks.write_snapshot(df, path, "2026-12")
    again = sinks.write_snapshot(df.limit(1), path, "2026-12")
    assert again.count() == 1
    months = {r.data_atualizacao: r["count"] for r in spark.read.parquet(path).groupBy("data_atualizacao").count().collect()}
    assert months == {"2026-11": 2, "2026-12": 1}


def test_partition_values_keep_leading_zeros(spark, workdir):
    df = spark.createDataFrame([("x", "0111301")], "v string, code string")
    sinks.write_segments(df, f"{workdir}/p", ["code"])
    back = sinks.read_partitioned(df.schema, spark, f"{workdir}/p", "code")
    assert back.first().code == "0111301"


def _est_rows(spark, rows):
    full = []
    for key, ordem, situ, month in rows:
        d = dict.fromkeys(ESTABELECIMENTOS)
        d.update(cnpj_basico=key, cnpj_ordem=ordem, situ_cad=situ)
        full.append(tuple(d[c] for c in ESTABELECIMENTOS) + (month,))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in ESTABELECIMENTOS + ["ref_month"]))


def test_current_table_merges_in_any_order(spark, workdir):
    est = _est_rows(spark, [("00000001", "0001", "02", "2026-10"), ("00000001", "0001", "08", "2026-12"),
                            ("00000002", "0001", "02", "2026-11"), ("00000003", "0001", "03", "2026-10"),
                            ("00000003", "0001", "04", "2026-10")])
    table = CurrentTable(spark, f"{workdir}/current")
    for month in ("2026-12", "2026-10", "2026-11", "2026-10"):
        apply_release(table, est, month)
    got = {(r.cnpj_basico, r.situ_cad, r.ref_month) for r in table.read().collect()}
    assert got == {("00000001", "08", "2026-12"), ("00000002", "02", "2026-11"), ("00000003", "04", "2026-10")}
    assert table.applied() == ["release-2026-12", "release-2026-10", "release-2026-11"]


def test_current_table_redoes_a_half_written_merge(spark, workdir):
    est = _est_rows(spark, [("00000001", "0001", "02", "2026-11"), ("00000002", "0001", "08", "2026-12"),
                            ("00000001", "0001", "08", "2026-12")])
    table = CurrentTable(spark, f"{workdir}/current")
    apply_release(table, est, "2026-11")
    # A stop after the delta files of a release but before its marker, and after a base
    # version's files but before its pointer: both are redone, nothing is doubled.
    est.where("ref_month = '2026-12'").write.parquet(f"{workdir}/current/deltas/batch=release-2026-12")
    est.write.parquet(f"{workdir}/current/base/v=2")
    apply_release(table, est, "2026-12")
    got = {(r.cnpj_basico, r.situ_cad) for r in table.read().collect()}
    assert got == {("00000001", "08"), ("00000002", "08")}
    assert table.version() == 2
    assert table.applied() == ["release-2026-11", "release-2026-12"]


def test_current_table_reads_pending_batches(spark, workdir):
    est = _est_rows(spark, [("00000001", "0001", "02", "2026-11"), ("00000001", "0001", "08", "2026-12"),
                            ("00000003", "0001", "02", "2026-10")])
    table = CurrentTable(spark, f"{workdir}/current")
    table.merge(est.where("ref_month = '2026-12'"), "b1")
    table.compact()
    table.merge(est.where("ref_month <> '2026-12'"), "b2")
    table.merge(est.where("ref_month <> '2026-12'"), "b2")
    got = {(r.cnpj_basico, r.situ_cad) for r in table.read().collect()}
    assert got == {("00000001", "08"), ("00000003", "02")}
    assert table.version() == 1


def test_conform_layout(spark):
    from cnpjflow.layouts import conform_layout

    df = spark.createDataFrame([("1", "x", 7)], "_c0 string, _c1 string, _c2 int")
    out = conform_layout(df, ["a", "b", "c"])
    assert out.columns == ["a", "b", "c"] and out.first().c == "7"
    renamed = conform_layout(df, {"_c1": "name", "_c0": "id"})
    assert renamed.columns == ["name", "id"]
    import pytest
    with pytest.raises(ValueError):
        conform_layout(df, {"missing": "m"})


def test_run_pipeline_from_csv_folders(spark, workdir):
    from cnpjflow.plans.pipeline import run_pipeline

    # Invented registry lines in the published file format.
    _write(f"{workdir}/src/Empresas/K3241.EMPRECSV", ['"00000001";"PET SÃO JOÃO LTDA";"2062";"49";"1000,00";"01";""',
                                                     '"00000002";"MARIA D\'ÁVILA 123";"2135";"50";"0,00";"01";""'])
    est = [["00000001", "0001", "10", "1", "CÃO - GATO LTDA", "02"] + [""] * 5 + ["9609207"] + [""] * 7
           + ["SP", "7107"] + [""] * 6 + ["a@example.com", "", ""],
           ["00000002", "0001", "20", "1", "", "02"] + [""] * 5 + ["9609207"] + [""] * 7
           + ["SP", "7107"] + [""] * 6 + ["b@example.com", "", ""]]
    _write(f"{workdir}/src/Estabelecimentos/e.csv", [";".join(f'"{v}"' for v in row) for row in est])
    _write(f"{workdir}/src/Socios/s.csv", ['"00000001";"2";"JOSÉ DA SILVA";"***456789**";"49";"20200101";"";"";"";"";"5"'])
    leads = run_pipeline(spark, f"{workdir}/src", f"{workdir}/out", as_of="2026-12-05", snapshots=True)
    got = sorted((r.CNPJ_COMPLETO, r.first_name, r.company_name) for r in leads.collect())
    assert got == [("00000001/0001-10", "JOSE", "CÃO  GATO"), ("00000002/0001-20", "MARIA", "MARIA D AVILA")]
    assert {r.dat_ref_carga for r in spark.read.parquet(f"{workdir}/out/prospects").collect()} == {"2026-12"}
    assert spark.read.parquet(f"{workdir}/out/snapshots/socios").first().data_atualizacao == "2026-12"


def test_text_jobs(spark):
    from cnpjflow.functions import text as X

    # Invented names.
    df = spark.createDataFrame([("CÃO - GATO LTDA", "RAZAO", "JOSÉ SILVA", "00000001", "0001", None)],
                               "nom_fantasia string, razao_soc string, nom_socio string, cnpj_basico string, "
                               "cnpj_ordem string, cnpj_dv string")
    out = X.shorten_company_name(X.derive_company_name(df)).first()
    assert out.company_name == "CÃO  GATO"
    assert X.derive_first_name(X.normalize_names(df, ["nom_socio"])).first().first_name == "JOSE"
    assert X.assemble_cnpj(df).first().cnpj_completo is None
    assert X.stamp_load_month(df, "m", "2026-12-31").first().m == "2026-12"


@pytest.mark.parametrize("snapshots", [False, True])
def test_a_run_parses_every_file_once(spark, small, workdir, monkeypatch, snapshots):
    registry, parsed = load_registry(spark, small, "2026-12"), spark.sparkContext.accumulator(0)

    def counted(df):
        def pass_on(batches):
            for batch in batches:
                parsed.add(batch.num_rows)
                yield batch

        return df.select(*[c for c in df.columns if c != "ref_month"]).mapInArrow(pass_on, df.drop("ref_month").schema)

    files = Registry(counted(registry.empresas), counted(registry.estabelecimentos), counted(registry.socios))
    monkeypatch.setattr("cnpjflow.sources.delimited.load_registry_files", lambda *args, **options: files)
    leads = run_pipeline(spark, "unread", workdir, as_of="2026-12", snapshots=snapshots)
    assert leads.count() == build_leads(spark, small).count() > 0
    assert parsed.value == sum(df.count() for df in (registry.empresas, registry.estabelecimentos, registry.socios))
