"""Ownership graph jobs against brute-force graph searches on small invented graphs."""

from __future__ import annotations

import random
from collections import defaultdict, deque

from cnpjflow.layouts import SOCIOS, schema_of
from cnpjflow.operators import graph
from cnpjflow.operators.graph import connected_components, corporate_groups, ownership_rings, ultimate_parents, with_sizes


def _socios(spark, edges, noise=()):
    rows = []
    for child, parent in edges:
        row = dict.fromkeys(SOCIOS)
        row.update(cnpj_basico=child, id_socio="1", cnpj_cpf_socio=parent + "000199")
        rows.append(tuple(row[c] for c in SOCIOS) + ("2026-12",))
    for r in noise:
        row = dict.fromkeys(SOCIOS)
        row.update(r)
        rows.append(tuple(row[c] for c in SOCIOS) + ("2026-12",))
    return spark.createDataFrame(rows, schema_of(SOCIOS + ["ref_month"]))


# Invented ownership links: a chain, a diamond, a cycle, a self link and a repeat.
EDGES = [("00000002", "00000001"), ("00000003", "00000002"), ("00000004", "00000003"),
         ("00000005", "00000001"), ("00000006", "00000005"), ("00000006", "00000002"),
         ("00000010", "00000011"), ("00000011", "00000010"), ("00000012", "00000011"),
         ("00000020", "00000020"), ("00000030", "00000031"), ("00000030", "00000031")]
NOISE = [dict(cnpj_basico="00000040", id_socio="1", cnpj_cpf_socio="1234"),
         dict(cnpj_basico="00000041", id_socio="2", cnpj_cpf_socio="00000042000199")]


def _brute_components(edges):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    out = {}
    for start in adj:
        if start in out:
            continue
        seen, todo = {start}, [start]
        while todo:
            for n in adj[todo.pop()]:
                if n not in seen:
                    seen.add(n)
                    todo.append(n)
        for n in seen:
            out[n] = (min(seen), len(seen))
    return out


def _brute_parents(edges):
    up = defaultdict(set)
    for c, p in edges:
        if c != p:
            up[c].add(p)
    children = set(up)
    tops = {p for ps in up.values() for p in ps} - children
    out = {}
    for start in children:
        dist, todo = {}, deque([(p, 1) for p in up[start]])
        while todo:
            node, d = todo.popleft()
            if node in dist:
                continue
            dist[node] = d
            todo.extend((p, d + 1) for p in up.get(node, ()))
        for node, d in dist.items():
            if node in tops:
                out[(start, node)] = d
    return out


def test_corporate_groups(spark):
    got = {r.cnpj_basico: (r.group_id, r.group_size) for r in corporate_groups(_socios(spark, EDGES, NOISE)).collect()}
    assert got == _brute_components(EDGES)


def test_ultimate_parents(spark):
    got = {(r.cnpj_basico, r.ultimate_parent): r.depth for r in ultimate_parents(_socios(spark, EDGES, NOISE)).collect()}
    assert got == _brute_parents(EDGES)
    assert got[("00000004", "00000001")] == 3
    assert not any(k[0] in ("00000010", "00000011") for k in got)


def test_long_chain_components(spark):
    chain = [(f"{i:08d}", f"{i + 1:08d}") for i in range(1, 40)]
    df = spark.createDataFrame(chain, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert set(got.values()) == {"00000001"}
    assert len(got) == 40


def test_chain_in_random_order_takes_few_rounds(spark, monkeypatch, capsys):
    """Neither the rounds nor the size that Spark expects of the result grow with the chain's length."""
    saved, save = [], graph._save
    monkeypatch.setattr(graph, "_save", lambda *args: saved.append(save(*args)) or saved[-1])
    nodes = random.Random(1).sample(range(300), 300)
    found = connected_components(spark.createDataFrame(list(zip(nodes, nodes[1:])), "src long, dst long"))
    assert sorted(map(tuple, found.collect())) == [(n, 0) for n in range(300)]
    assert len(saved) < 20
    found.explain("cost")
    plan = capsys.readouterr().out
    assert "sizeInBytes" in plan and "EiB" not in plan


def test_sizes_of_giant_components(spark):
    # Invented components of 1, 2 and 500 nodes; the last is spread over ten tasks' worth of cells.
    nodes = [(f"{c}{i}", c) for c, n in (("a", 1), ("b", 2), ("c", 500)) for i in range(n)]
    found = with_sizes(spark.createDataFrame(nodes, "node string, component string"), "n", rows_per_task=50)
    assert sorted(map(tuple, found.collect())) == sorted((v, c, {"a": 1, "b": 2, "c": 500}[c]) for v, c in nodes)


def _brute_rings(edges):
    """Companies that reach each other, found by following links from each of them."""
    up = defaultdict(set)
    for child, parent in edges:
        up[child].add(parent)

    def reached(start):
        seen, todo = set(), [start]
        while todo:
            for n in up[todo.pop()] - seen:
                seen.add(n)
                todo.append(n)
        return seen

    reach = {n: reached(n) for n in {n for e in edges for n in e}}
    rings = {n: {m for m in reach[n] if n in reach[m]} for n in reach}
    return sorted((n, min(ring), len(ring)) for n, ring in rings.items() if len(ring) > 1)


def test_rings_equal_a_search_from_every_company(spark):
    """Invented links: rings that touch, rings on the way between others, chains into and out of rings."""
    name = "{:08d}".format
    rng = random.Random(4)
    edges = {(name(i), name((i + 1) % 9)) for i in range(9)} | {(name(20 + i), name(20 + (i + 1) % 3)) for i in range(3)}
    edges |= {(name(5), name(20)), (name(21), name(40)), (name(40), name(41)), (name(41), name(60)), (name(60), name(61)), (name(61), name(60)), (name(70), name(3))}
    edges |= {(name(100 + rng.randrange(60)), name(100 + rng.randrange(60))) for _ in range(75)}
    edges = sorted(e for e in edges if e[0] != e[1])
    found = ownership_rings(spark.createDataFrame(edges, "child string, parent string"))
    assert sorted(map(tuple, found.collect())) == _brute_rings(edges)


def test_no_links_and_no_rings(spark):
    for edges in ([], [("1", "2"), ("2", "3")]):
        assert ownership_rings(spark.createDataFrame(edges, "child string, parent string")).collect() == []
