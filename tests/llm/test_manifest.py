"""Merkle proofs against trees built one row at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cnpjflow.llm import manifest

H = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def grow(digests):
    """The root of a list of digests, and for each of them the siblings on the way up."""
    paths, level, at = [[] for _ in digests], list(digests), list(range(len(digests)))
    while len(level) > 1:
        for i, a in enumerate(at):
            run = a - a % 8
            paths[i] += [x for j, x in enumerate(level[run : run + 8], run) if j != a]
            at[i] = a // 8
        level = [H(level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0], paths


def brute_force(rows):
    """(id, leaf) -> subroot, root, digest of all siblings, for rows of (id, group, text)."""
    write = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    order = lambda v: (v is not None, v.encode() if isinstance(v, str) else v)
    groups = {}
    for i, group, text in rows:
        groups.setdefault(group, []).append((order(i), H([write(i), write(group), write(text)]), i))
    names = sorted(groups, key=order)
    trees = {g: grow([leaf for _, leaf, _ in sorted(groups[g], key=lambda r: r[:2])]) for g in names}
    root, tops = grow([trees[g][0] for g in names])
    return sorted((str(i), leaf, trees[g][0], root, H(path + top)) for g, top in zip(names, tops)
                  for (_, leaf, i), path in zip(sorted(groups[g], key=lambda r: r[:2]), trees[g][1]))


def proved(spark, rows, size):
    table = spark.createDataFrame(rows, "id long, kind string, text string")
    table = table.select("*", manifest.digest("id", "kind", "text").alias("leaf"), F.lit("old").alias("root"), F.lit(7).alias("tree"))
    return manifest.prove_rows(table, "kind", "id", size=size)


@pytest.mark.parametrize("size", [8, 64, manifest.PARTITION])
def test_proofs_equal_a_tree_built_row_by_row(spark, size):
    """Groups of 700, 65, 8 and 1 rows, ids and names missing, repeated rows, one long text; all made up."""
    rows = [(i * 3, "big", f"text {i}") for i in range(700)] + [(i, "é", None) for i in range(65)] + [(i, None, "") for i in range(8)]
    rows += [(None, "big", "x"), (3, "big", "again"), (3, "big", "again"), (9, "lone", "y" * 3_000_000)] + [(i, f"g{i:02}", "z") for i in range(70)]
    found = proved(spark, rows, size)
    assert found.columns == ["id", "kind", "text", "leaf", "tree", "subroot", "root", "proof"]
    kept = found.select(F.col("id").cast("string"), "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")), manifest.fold(F.col("leaf"), F.col("proof")))
    kept = [tuple(r) for r in kept.collect()]
    assert sorted((str(r[0]), *r[1:5]) for r in kept) == brute_force(rows)
    assert all(r[5] == r[3] for r in kept)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    found = proved(spark, [(i, "a" if i % 3 else "b", f"Text {i}") for i in range(40)], 8)
    changed = manifest.digest("id", "kind", F.lower("text"))
    assert found.where(manifest.fold(changed, F.col("proof")) == F.col("root")).count() == 0


def test_one_row_and_no_row(spark):
    only = proved(spark, [(1, "a", "b")], 8).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert proved(spark, [], 8).count() == 0


def test_fields_cannot_run_into_each_other(spark):
    a, b = spark.range(1).select(manifest.digest(F.lit("a"), F.lit("1:b")), manifest.digest(F.lit("a1:b"), F.lit(None))).first()
    assert a != b
