"""Approximate jobs stay inside their stated error bounds against exact DuckDB answers."""

from __future__ import annotations

import pytest

from cnpjflow.plans import analytics, history
from oracle import duck_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_companies_by_city(spark, tables):
    got = {r.municipio: r.companies_approx for r in analytics.approx_distinct_companies_by_city(spark, tables).collect()}
    _, rows = duck_rows(tables, "SELECT municipio, count(DISTINCT cnpj_basico) FROM estabelecimentos "
                                "WHERE situ_cad = '02' GROUP BY municipio")
    want = dict(rows)
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_distinct_profile(spark, tables):
    got = {(r.table_name, r.column_name): (r.rows, r.distinct_approx)
           for r in history.approx_distinct_profile(spark, tables).collect()}
    assert len(got) == 7 + 1 + 30 + 1 + 11 + 1
    for table in ("empresas", "estabelecimentos", "socios"):
        cols, _ = duck_rows(tables, f"SELECT * FROM {table} LIMIT 0")
        exprs = ", ".join(f"count(DISTINCT {c})" for c in cols)
        _, rows = duck_rows(tables, f"SELECT count(*), {exprs} FROM {table}")
        total, *distinct = rows[0]
        for c, d in zip(cols, distinct):
            n, approx = got[(table, c)]
            assert n == total
            assert abs(approx - d) <= 0.05 * d, (table, c, approx, d)


def test_capital_quantiles(spark, tables):
    got = {r.porte_empresa: r for r in analytics.capital_quantiles_by_size(spark, tables).collect()}
    _, rows = duck_rows(tables, """
        SELECT porte_empresa, TRY_CAST(replace(trim(capital_social, ' '), ',', '.') AS DOUBLE) AS v
        FROM (SELECT DISTINCT * FROM empresas WHERE ref_month = '2026-12')
        WHERE regexp_matches(trim(capital_social, ' '), '^[0-9]+(,[0-9]{1,2})?$')""")
    groups: dict = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k].companies == n
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = vals[max(0, int((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, int((q + 0.01) * n) + 1)]
            assert lo <= getattr(got[k], field) <= hi, (k, q)


def test_heavy_email_domains(spark, tables):
    got = {r.domain: r.rows_approx for r in analytics.approx_top_email_domains(spark, tables).collect()}
    _, rows = duck_rows(tables, """
        SELECT d, count(*) FROM (SELECT trim(lower(email), ' ') AS e,
               CASE WHEN position('@' IN trim(lower(email), ' ')) > 0
                    THEN reverse(split_part(reverse(trim(lower(email), ' ')), '@', 1)) END AS d
        FROM estabelecimentos) WHERE d IS NOT NULL AND d <> '' GROUP BY d""")
    counts = dict(rows)
    total = sum(counts.values())
    for d, c in counts.items():
        if c > 0.01 * total:
            assert d in got
    for d, est in got.items():
        assert counts[d] > 0.005 * total
        assert abs(est - counts[d]) <= 0.005 * total
