"""Erased people stay erased in partner rows, prospects and leads.  All names and tax ids are made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cnpjflow.operators import privacy as PR
from cnpjflow.plans.privacy import erase_people
from cnpjflow.sources.registry import Registry, load_registry

REQUEST = "name string, tax_id string"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_who_is_recognised(spark, workdir):
    ids = ["***123456**", "987.123.456-00", "98712345600", "***12345**", "***12345x**", "", None]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(ids)], "i int, x string")
    assert [r[0] for r in df.orderBy("i").select(PR.middle_digits("x")).collect()] == ["123456"] * 3 + [None] * 4
    asked = spark.createDataFrame([(" José  da silva", ids[1]), ("JOSE DA SILVA", ids[0]), ("", ids[0]), (None, ids[0]), ("ANA", None)], REQUEST)
    known = PR.remember_requests(asked, f"{workdir}/requests")
    assert known.count() == 1 and "SILVA" not in known.first()[0]
    assert PR.remember_requests(asked, f"{workdir}/requests").count() == 1


def test_requests_reach_everything_built_and_later_releases(spark, small, workdir):
    target = f"{workdir}/kept"
    whole = load_registry(spark, small)
    earlier = Registry(*[df.where("ref_month < '2026-12'") for df in (whole.empresas, whole.estabelecimentos, whole.socios)])
    # Everybody with a lead in the newest release asks to be forgotten before it arrives.
    shops = whole.estabelecimentos.where("ref_month = '2026-12' AND situ_cad = '02' AND uf = 'SP' AND municipio = '7107'")
    partners = whole.socios.where("id_socio = '2'").join(shops.select("cnpj_basico").distinct(), "cnpj_basico", "left_semi")
    asked = partners.select(F.col("nom_socio").alias("name"), F.col("cnpj_cpf_socio").alias("tax_id"))
    people = {r[0] for r in asked.select(PR.person_digest("name", "tax_id")).collect()} - {None}
    assert people

    def named(df):
        rows = df.select(F.when(F.col("id_socio") == "2", PR.person_digest("nom_socio", "cnpj_cpf_socio")),
                         PR.person_digest("nom_representante", "repr_legal")).collect()
        return {p for r in rows for p in r} & people

    first = erase_people(earlier, target, asked)
    assert not named(first) and first.count() == earlier.socios.count()
    nobody = spark.createDataFrame([], REQUEST)
    both = erase_people(whole.release("2026-12"), target, nobody)
    assert named(whole.socios) and not named(both) and both.count() == whole.socios.count()

    kept = ["cnpj_basico", "id_socio", "qualif_socio", "dat_entr_sociedade", "pais", "qualif_repr_legal", "ref_month"]
    assert _rows(both.select(*kept)) == _rows(whole.socios.select(*kept))
    prospects = spark.read.parquet(f"{target}/prospects").where("id_socio = '2' AND municipio = '7107'")
    erasable = partners.where(PR.person_digest("nom_socio", "cnpj_cpf_socio").isNotNull()).select("cnpj_basico").distinct()
    unasked = partners.where(PR.person_digest("nom_socio", "cnpj_cpf_socio").isNull()).select("cnpj_basico").distinct()
    assert prospects.join(erasable, "cnpj_basico", "left_semi").join(unasked, "cnpj_basico", "left_anti").where(
        "dat_ref_carga = '2026-12' AND nom_socio != ''").count() == 0

    # The stored partner rows may be erased again in place, which changes nothing.
    before = _rows(both)
    again = erase_people(Registry(whole.empresas, whole.estabelecimentos, both), target, asked)
    assert _rows(again) == before
