"""Secrets and mixes against plain Python, on small tables with odd rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from cnpjflow.llm import mixing, secrets


def secret_texts():
    """Texts put together at random from pieces of made-up credentials."""
    rng = random.Random(5)
    pieces = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", '"', "'", " ", ": ", "=", ":=", "AKIA", "AKIAABCDEFGHIJKLMN", "0123456789abcdef", "abcdef", "é", "\n",
              "ghp_" + "a1" * 18, "xoxb-1234567890-ab", "-----BEGIN RSA PRIVATE KEY-----", "plain words", "😀"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 14))) for _ in range(400)]
    return [*texts, *texts[:3], None, "", "x" * 300_000 + " token=abcdefghijkl " + "y" * 3_000_000 + " 0123456789abcdef"]


def test_secrets_equal_a_search_of_every_text_with_every_pattern(spark):
    texts = secret_texts()
    table = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id int, text string, secrets string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in secrets.find_secrets(table).select("doc_id", "secrets").collect()}
    assert len(found) == len(texts) and found[len(texts) - 1] == [("assign", 300_001, 300_019), ("hex", 3_300_021, 3_300_037)]
    for i, text in enumerate(texts):
        spans = [
            (m.start(), rank, m.end()) for rank, rule in enumerate(secrets.RULES) for m in re.finditer(rule.pattern, text or "")
            if len(m[rule.group]) >= rule.least
        ]
        assert found[i] == [(secrets.RULES[k].kind, a, b) for a, k, b in sorted(spans)]
    assert secrets.find_secrets(table.limit(0)).collect() == []


def shares(sizes: dict, weights: tuple, most: float) -> dict:
    """Targets found by giving what is left to the sources that are still below their limit, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight, targets, left = {s: weights[i % len(weights)] for i, s in enumerate(order)}, {}, sum(sizes.values())
    while free := [s for s in order if s not in targets]:
        level = left / sum(weight[s] for s in free)
        full = [s for s in free if weight[s] * level > most * sizes[s]]
        for s in full or free:
            targets[s] = most * sizes[s] if full else weight[s] * level
        left -= sum(targets[s] for s in full)
    return targets


@pytest.mark.parametrize("most", [3.0, 2.5, 1.25])
def test_targets_and_copies_follow_the_weights(spark, most):
    rng = random.Random(7)
    names = ["a"] * 60 + ["b"] * 5 + ["c"] * 10 + ["d", None, None] * 8
    rows = [(i, "w " * rng.randrange(1, 40), rng.choice(names), "other") for i in range(3000)] + [(5000, None, "a", "other"), (5001, " \n", "zero", "other"), (None, "w", "a", "other")]
    rows += rows[:5]
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    table = spark.createDataFrame(rows, "doc_id int, text string, source string, target string")
    wanted, mixed = shares(sizes, (1, 2, 3), most), mixing.mix_sources(table, most=most).cache()
    assert mixed.count() == len(rows)
    for r in mixed.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect():
        assert r.size == sizes[r.source] and r.target == pytest.approx(wanted[r.source])
        assert abs(r.taken - r.target) <= 0.03 * r.target and r.most <= -(-most // 1)
    assert mixing.mix_sources(table.limit(0)).collect() == []
