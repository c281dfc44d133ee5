"""Entity resolution: links follow the stated evidence and clusters are transitive."""

from __future__ import annotations

from cnpjflow.layouts import EMPRESAS, ESTABELECIMENTOS, SOCIOS, schema_of
from cnpjflow.operators.resolution import company_entities, partner_identities

TWINS = ("12345678909", "32145678964")


def _frame(spark, layout, rows):
    out = []
    for r in rows:
        d = dict.fromkeys(layout)
        d.update(r)
        out.append(tuple(d[c] for c in layout) + ("2026-12",))
    return spark.createDataFrame(out, schema_of(layout + ["ref_month"]))


def test_company_entities(spark):
    # Invented companies: 1 and 2 share a name (up to accents/case) and an email; 3 shares the
    # name with 2 and a phone; 4 shares the email but not the name; 5..16 share name and email.
    emp = _frame(spark, EMPRESAS, [
        dict(cnpj_basico="00000001", razao_soc="PADARIA SÃO JOSÉ LTDA"),
        dict(cnpj_basico="00000002", razao_soc="padaria sao jose"),
        dict(cnpj_basico="00000003", razao_soc="PADARIA SAO JOSE ME"),
        dict(cnpj_basico="00000004", razao_soc="OUTRA EMPRESA"),
        *[dict(cnpj_basico=f"{i:08d}", razao_soc="ESCRITORIO CLIENTE") for i in range(5, 17)],
    ])
    est = _frame(spark, ESTABELECIMENTOS, [
        dict(cnpj_basico="00000001", cnpj_ordem="0001", email="loja@example.com"),
        dict(cnpj_basico="00000002", cnpj_ordem="0001", email=" LOJA@example.com", dd1="11", telefone1="30001000"),
        dict(cnpj_basico="00000003", cnpj_ordem="0001", dd1="11", telefone1="3000-1000"),
        dict(cnpj_basico="00000004", cnpj_ordem="0001", email="loja@example.com"),
        *[dict(cnpj_basico=f"{i:08d}", cnpj_ordem="0001", email="contab@example.com") for i in range(5, 17)],
    ])
    got = {r.cnpj_basico: (r.entity_id, r.entity_size) for r in company_entities(emp, est).collect()}
    assert got == {k: ("00000001", 3) for k in ("00000001", "00000002", "00000003")} | {
        f"{i:08d}": ("00000005", 12) for i in range(5, 17)
    }


def test_partner_identities(spark):
    # Invented partners: one person seen masked, in lower case and with a full id.
    soc = _frame(spark, SOCIOS, [
        dict(cnpj_basico="00000001", id_socio="2", nom_socio="JOSÉ  DA SILVA", cnpj_cpf_socio="***456789**"),
        dict(cnpj_basico="00000002", id_socio="2", nom_socio="jose da silva", cnpj_cpf_socio="***456789**"),
        dict(cnpj_basico="00000003", id_socio="2", nom_socio="JOSE DA SILVA", cnpj_cpf_socio="123.456.789-09"),
        dict(cnpj_basico="00000004", id_socio="2", nom_socio="JOSE DA SILVA", cnpj_cpf_socio="***111111**"),
        dict(cnpj_basico="00000005", id_socio="1", nom_socio="HOLDING", cnpj_cpf_socio="00000001000199"),
    ])
    rows = partner_identities(soc).collect()
    assert len(rows) == 4
    by_root = {r.cnpj_basico: r for r in rows}
    ids = {by_root[k].person_id for k in ("00000001", "00000002", "00000003")}
    assert len(ids) == 1 and by_root["00000004"].person_id not in ids
    assert by_root["00000001"].person_cpf == "12345678909"
    assert by_root["00000001"].companies == 3


def test_entity_resolution_salted(spark, small):
    from cnpjflow.plans.analytics import company_entity_resolution

    plain = sorted(map(tuple, company_entity_resolution(spark, small).collect()))
    assert plain == sorted(map(tuple, company_entity_resolution(spark, small, skew_rows=5).collect()))


def test_partner_identities_on_registry(spark, medium):
    from collections import defaultdict

    from cnpjflow.plans.analytics import partner_identity_resolution

    rows = partner_identity_resolution(spark, medium).collect()
    keys = defaultdict(set)
    roots = defaultdict(set)
    for r in rows:
        if r.person_id is not None:
            keys[r.person_id].add((r.person_name, r.id_digits))
            roots[r.person_id].add(r.cnpj_basico)
    assert keys and all(len(v) == 1 for v in keys.values())
    for r in rows:
        if r.person_id is not None:
            assert r.companies == len(roots[r.person_id])


def test_placeholder_ids_join_nobody_and_full_ids_tell_namesakes_apart(spark):
    # Invented people; the two full ids are valid and share their middle six digits.
    rows = [("00000001", "ANA LIMA", "00000000000"), ("00000002", "ANA LIMA", "00000000000"),
            ("00000003", "RUI REIS", TWINS[0]), ("00000004", "RUI REIS", TWINS[1]),
            ("00000005", "RUI REIS", f"***{TWINS[0][3:9]}**"), ("00000006", "RUI REIS", TWINS[0])]
    socios = spark.createDataFrame(
        [(r, "2", n, d, "2026-12") for r, n, d in rows],
        "cnpj_basico string, id_socio string, nom_socio string, cnpj_cpf_socio string, ref_month string")
    got = {r.cnpj_basico: r for r in partner_identities(socios).collect()}
    assert len(got) == 6 and got["00000001"].person_id is None and got["00000002"].person_id is None
    assert got["00000003"].person_id == got["00000006"].person_id and got["00000003"].companies == 2
    assert len({got[k].person_id for k in ("00000003", "00000004", "00000005")}) == 3
