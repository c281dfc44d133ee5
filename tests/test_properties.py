"""Property tests over many generated values per DataFrame."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from cnpjflow.functions import quality as Q
from cnpjflow.functions import text as X
from cnpjflow.layouts import EMPRESAS, ESTABELECIMENTOS, SOCIOS, schema_of
from cnpjflow.operators.prospects import build_prospects
from cnpjflow.sources.registry import Registry


def _cpf(nine: list[int]) -> str:
    def check(ds):
        n = len(ds) + 1
        return sum(d * (n - i) for i, d in enumerate(ds)) * 10 % 11 % 10
    d10 = check(nine)
    d11 = check(nine + [d10])
    return "".join(map(str, nine + [d10, d11]))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), min_size=9, max_size=9), min_size=20, max_size=60))
def test_generated_cpfs_validate(spark, batch):
    ids = [_cpf(n) for n in batch]
    masked = [f"{i[:3]}.{i[3:6]}.{i[6:9]}-{i[9:]}" for i in ids]
    df = spark.createDataFrame([(v,) for v in ids + masked], "v string")
    rows = Q.validate_cpf(df, "v").collect()
    for r in rows:
        digits = "".join(c for c in r.v if c.isdigit())
        expected = "repeated_digits" if len(set(digits)) == 1 else "valid"
        assert r.v_status == expected
        assert r.v_clean == (digits if expected == "valid" else None)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="aáàâãçéêíóôõúüAÁÃÇÉÍÓÚ ßÆxyz-1", max_size=12), min_size=5, max_size=30))
def test_folding_is_idempotent_and_ascii(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = X.fold_accents(df, ["v"])
    twice = X.fold_accents(once, ["v"])
    a = [r.v for r in once.collect()]
    assert a == [r.v for r in twice.collect()]
    assert all(v.isascii() for v in a)


def _frame(spark, layout, rows):
    out = []
    for r in rows:
        d = dict.fromkeys(layout)
        d.update(r)
        out.append(tuple(d[c] for c in layout) + ("2026-12",))
    return spark.createDataFrame(out, schema_of(layout + ["ref_month"]))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.integers(0, 3)), min_size=1, max_size=8))
def test_partner_fan_out(spark, shape):
    # Invented companies: company i has e establishments and p partners.
    rnd = random.Random(len(shape))
    emp, est, soc, expected = [], [], [], 0
    for i, (e, p) in enumerate(shape):
        root = f"{i:08d}"
        emp.append(dict(cnpj_basico=root, razao_soc=f"EMPRESA {i}"))
        est += [dict(cnpj_basico=root, cnpj_ordem=f"{j:04d}", situ_cad="02", uf="SP") for j in range(e)]
        soc += [dict(cnpj_basico=root, id_socio="2", nom_socio=rnd.choice(["ANA", None, ""])) for _ in range(p)]
        expected += e * max(p, 1)
    reg = Registry(_frame(spark, EMPRESAS, emp), _frame(spark, ESTABELECIMENTOS, est) if est else
                   _frame(spark, ESTABELECIMENTOS, [dict(cnpj_basico="99999999", situ_cad="08")]),
                   _frame(spark, SOCIOS, soc) if soc else _frame(spark, SOCIOS, [dict(cnpj_basico="99999999")]))
    assert build_prospects(reg).count() == expected
