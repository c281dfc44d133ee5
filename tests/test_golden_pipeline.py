"""A hand-made registry that exercises every rule of the prospects and leads pipeline."""

from __future__ import annotations

import os

from cnpjflow.layouts import EMPRESAS, ESTABELECIMENTOS, SOCIOS, schema_of
from cnpjflow.operators.joins import measure_grids
from cnpjflow.operators.leads import build_leads
from cnpjflow.operators.prospects import build_prospects
from cnpjflow.plans.pipeline import registry_to_leads_run
from cnpjflow.sources.registry import Registry

# Invented companies, partners and establishments; no real registry data.
COMPANIES = [
    ("00000001", "PET SÃO JOÃO LTDA"),
    ("00000002", "MARIA D'ÁVILA 123"),
    ("00000003", "123"),
    ("00000004", None),
    ("00000005", "SEM FILIAL LTDA"),
]
PARTNERS = [("00000001", "JOSÉ DA SILVA"), ("00000001", "ANA-LÚCIA SOUZA"), ("00000005", "RUI LIMA")]
ESTABLISHMENTS = [
    # basico, ordem, dv, fantasia, situ, uf, municipio, cnae, email
    ("00000001", "0001", "10", "CÃO - GATO LTDA", "02", "SP", "7107", "9609207", "a@example.com"),
    ("00000002", "0001", "20", None, "02", "SP", "7107", "9609207", "b@example.com"),
    ("00000003", "0001", "30", "X", "02", "SP", "7107", "9609207", "c@example.com"),
    ("00000004", "0001", "40", None, "02", "SP", "7107", "9609207", "d@example.com"),
    ("00000004", "0002", None, "AU-AU", "02", "SP", "7107", "9609207", "sem-email"),
    ("00000002", "0002", "21", None, "08", "SP", "7107", "9609207", "e@example.com"),
    ("00000002", "0003", "22", None, "02", "RJ", "7107", "9609207", "f@example.com"),
    ("00000002", "0004", "23", None, "02", "SP", "7107", "9609207", None),
    ("00000002", "0005", "24", None, "02", "SP", "6291", "9609207", "g@example.com"),
    ("00000002", "0006", "25", None, "02", "SP", "7107", "0111301", "h@example.com"),
    ("00000009", "0001", "90", None, "02", "SP", "7107", "9609207", "i@example.com"),
]

EXPECTED_LEADS = sorted([
    ("00000001/0001-10", "JOSE", "a@example.com", "CÃO  GATO"),
    ("00000001/0001-10", "ANA", "a@example.com", "CÃO  GATO"),
    ("00000002/0001-20", "MARIA", "b@example.com", "MARIA D AVILA"),
    ("00000003/0001-30", "", "c@example.com", "  "),
    ("00000004/0001-40", None, "d@example.com", None),
    (None, None, "sem-email", "AUAU  "),
], key=str)


def _registry(spark) -> Registry:
    def frame(layout, rows):
        full = []
        for r in rows:
            d = dict.fromkeys(layout)
            d.update(r)
            full.append(tuple(d[c] for c in layout) + ("2026-12",))
        return spark.createDataFrame(full, schema_of(layout + ["ref_month"]))

    emp = frame(EMPRESAS, [{"cnpj_basico": b, "razao_soc": n} for b, n in COMPANIES])
    soc = frame(SOCIOS, [{"cnpj_basico": b, "id_socio": "2", "nom_socio": n} for b, n in PARTNERS])
    keys = ["cnpj_basico", "cnpj_ordem", "cnpj_dv", "nom_fantasia", "situ_cad", "uf", "municipio",
            "cnae_fisc_prin", "email"]
    est = frame(ESTABELECIMENTOS, [dict(zip(keys, r)) for r in ESTABLISHMENTS])
    return Registry(emp, est, soc)


def _leads(df):
    return sorted(((r.CNPJ_COMPLETO, r.first_name, r.email, r.company_name) for r in df.collect()), key=str)


def test_prospects_and_leads(spark):
    reg = _registry(spark)
    prospects = build_prospects(reg, load_month="2026-12")
    assert prospects.count() == 9
    names = {r.cnpj_basico: r.razao_soc for r in prospects.collect()}
    assert names["00000002"] == "MARIA D AVILA    "
    assert names["00000004"] == ""
    no_partner = prospects.where("cnpj_basico = '00000002'").first()
    assert no_partner.id_socio is None and no_partner.nom_socio == ""
    leads = build_leads(prospects)
    assert _leads(leads) == EXPECTED_LEADS
    assert {r.country for r in leads.collect()} == {"Brazil"}
    assert {r.location for r in leads.collect()} == {"Sao Paulo, Sao Paulo, Brazil"}


def test_spread_joins_give_the_same_rows(spark):
    reg = _registry(spark)
    plain = build_prospects(reg)
    spread = build_prospects(reg, hot=measure_grids(reg.estabelecimentos, "cnpj_basico", 1, reg.socios))
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, spread.collect()), key=str)


def test_whole_run_writes_files_and_reruns(spark, workdir):
    reg = _registry(spark)
    tables = os.path.join(workdir, "tables")
    for name, df in (("empresas", reg.empresas), ("estabelecimentos", reg.estabelecimentos),
                     ("socios", reg.socios)):
        df.coalesce(1).write.parquet(f"{tables}/{name}.parquet")
    target = os.path.join(workdir, "out")
    first = _leads(registry_to_leads_run(spark, tables, target, snapshots=True))
    second = _leads(registry_to_leads_run(spark, tables, target, snapshots=True))
    assert first == second == EXPECTED_LEADS
    csvs = [f for f in os.listdir(f"{target}/leads") if f.endswith(".csv")]
    assert len(csvs) == 1
    with open(f"{target}/leads/{csvs[0]}", encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "CNPJ_COMPLETO,first name,email,country,company name,location"
    assert len(lines) == 1 + len(EXPECTED_LEADS)
    snap = spark.read.parquet(f"{target}/snapshots/estabelecimentos")
    assert snap.count() == len(ESTABLISHMENTS)


def test_secondary_activity_matching(spark):
    from cnpjflow.operators.segments import leads_including_secondary

    reg = _registry(spark)
    secs = {"0001": " 9609207 ,4789004", "0002": "96092070", "0003": "1111111,9609207", "0004": None,
            "0005": ",,9609207"}
    rows = []
    for ordem, sec in secs.items():
        d = dict.fromkeys(ESTABELECIMENTOS)
        d.update(cnpj_basico="00000003", cnpj_ordem=ordem, cnpj_dv="00", situ_cad="02", uf="SP",
                 municipio="7107", cnae_fisc_prin="4711302", cnae_fisc_sec=sec, email=f"{ordem}@example.com")
        rows.append(tuple(d[c] for c in ESTABELECIMENTOS) + ("2026-12",))
    est = spark.createDataFrame(rows, schema_of(ESTABELECIMENTOS + ["ref_month"]))
    got = sorted((r.email, r.match) for r in leads_including_secondary(Registry(reg.empresas, est, reg.socios)).collect())
    assert got == [("0001@example.com", "secondary"), ("0003@example.com", "secondary"),
                   ("0005@example.com", "secondary")]
