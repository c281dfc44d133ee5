"""Random trial groups of contacts."""

from __future__ import annotations

from collections import Counter, defaultdict

from cnpjflow.plans.pipeline import outreach_sample


def _contacts(spark, tables):
    companies = {r[0] for r in spark.read.parquet(f"{tables}/empresas.parquet").where("ref_month = '2026-12'").select("cnpj_basico").collect()}
    found = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/estabelecimentos.parquet").where("ref_month = '2026-12' AND situ_cad = '02' AND uf = 'SP'").collect():
        email = (r.email or "").lower().strip(" ")
        if email and r.cnpj_basico in companies:
            found[r.municipio].add(email)
    return found


def test_every_city_gives_its_number_of_different_contacts(spark, medium):
    contacts = _contacts(spark, medium)
    drawn = defaultdict(list)
    for r in outreach_sample(spark, medium, per_city=5).collect():
        assert r.city_contacts == len(contacts[r.municipio])
        drawn[r.municipio].append(r.email_norm)
    assert {c: len(v) for c, v in drawn.items()} == {c: min(5, len(v)) for c, v in contacts.items()}
    assert all(len(set(v)) == len(v) and set(v) <= contacts[c] for c, v in drawn.items())


def test_draws_are_fair_and_depend_on_the_seed_alone(spark, small):
    draw = lambda seed: sorted(tuple(r)[:2] for r in outreach_sample(spark, small, per_city=10, seed=seed).collect() if r.municipio == "7107")
    assert draw(1) == draw(1) != draw(2)
    times = Counter(email for seed in range(12) for _, email in draw(seed))
    everyone = len(_contacts(spark, small)["7107"])
    assert len(times) > 0.6 * min(everyone, 120) and max(times.values()) < 12
