"""Customer lists: misspelt names against a comparison of all pairs, and rankings on invented traits."""

from __future__ import annotations

import random

import pytest

from cnpjflow.operators.lookalikes import number_rows, rank_lookalikes
from cnpjflow.operators.matching import _keys, match_customers

BUSINESS = ("cnpj_basico string, cnpj_ordem string, uf string, municipio string, cnae_fisc_prin string, nat_jurid string, "
            "porte_empresa string, id_matriz_filial string, dat_ini_ativ string, capital_social string")


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_misspelt_names_like_all_pairs(spark, edits):
    # Invented names of few letters, so that many are near each other; some are short, empty or unknown.
    rnd = random.Random(edits)
    name = lambda: "".join(rnd.choice("AB C") for _ in range(rnd.choice([0, 1, 3, 5, 6, 8, 9, 12])))
    city = lambda: rnd.choice(["1", "2", None])
    customers = [(i, name(), city()) for i in range(150)] + [(900, None, "1"), (901, "ABABAB", "3")]
    businesses = [(name(), city(), f"{i:08d}") for i in range(250)] + [(None, "1", "x")]
    expected = set()
    for c, n, m in customers:
        near = [(_distance(n, b), k) for b, t, k in businesses if n is not None and b is not None and m is not None and t == m]
        best = min((d for d, _ in near), default=edits + 1)
        expected |= {(c, n, m, k, d) for d, k in near if d == best} if best <= edits else {(c, n, m, None, None)}
    found = match_customers(spark.createDataFrame(customers, "customer_id long, name string, municipio string"),
                            spark.createDataFrame(businesses, "name string, municipio string, cnpj_basico string"), edits)
    rows = [tuple(r) for r in found.select("customer_id", "name", "municipio", "cnpj_basico", "distance").collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_a_misspelt_name_is_looked_up_in_few_places(spark):
    # An invented name without repeated letters, so that no two places look alike.
    row = spark.sql("SELECT '1' AS municipio, 'ABCDEFGHIJKLMNOPQRST' AS name").select(_keys(2, True).alias("found"), _keys(2, False).alias("known")).first()
    assert len(row.found) <= 46 and len(row.known) == 6


def _businesses(n):
    # Invented businesses; every trait is drawn at random.
    rnd = random.Random(3)
    return [(f"{i:08d}", "0001", rnd.choice(["SP", "RJ", "MG"]), str(rnd.randrange(40)), rnd.choice(["9609207", "4711301", "5611201", None]),
             "2062", rnd.choice(["01", "03", None]), "1", rnd.choice(["20100101", "0", None]), rnd.choice(["1000,00", "", None])) for i in range(n)]


def test_hidden_customers_come_first(spark):
    rows = _businesses(4000)
    likely = [r[0] for r in rows if r[2] == "SP" and r[4] == "9609207"]
    known = spark.createDataFrame([(k, "0001") for k in likely[::2]], "cnpj_basico string, cnpj_ordem string")
    ranked = sorted(rank_lookalikes(spark.createDataFrame(rows, BUSINESS), known).collect())
    assert [r["rank"] for r in ranked] == list(range(1, 4001 - len(likely[::2])))
    hidden = set(likely[1::2])
    assert sum(r.cnpj_basico in hidden for r in ranked[:len(hidden)]) > 0.9 * len(hidden)


def test_no_customers_and_no_businesses(spark):
    none = spark.createDataFrame([], "cnpj_basico string, cnpj_ordem string")
    ranked = sorted(tuple(r) for r in rank_lookalikes(spark.createDataFrame(_businesses(5), BUSINESS), none).collect())
    assert ranked == [(i + 1, f"{i:08d}", "0001", 0.0) for i in range(5)]
    assert rank_lookalikes(spark.createDataFrame([], BUSINESS), none).collect() == []


def test_numbers_follow_the_order_over_many_parts(spark):
    df = spark.range(0, 5000, 1, 13).selectExpr("id * 7919 % 5003 AS v")
    rows = sorted(number_rows(df, ["v"], "n").collect())
    assert [r.n for r in rows] == list(range(1, 5001)) and [r.v for r in rows] == sorted(r.v for r in rows)
