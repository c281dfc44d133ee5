"""Nearest neighbours against a comparison with all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cnpjflow.llm import neighbours


def test_recall_order_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 300)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 15)
    rng = np.random.default_rng(2)
    points = rng.normal(size=(900, 16)) * rng.uniform(0.5, 2, size=(900, 1))
    points[10:40] = points[9]  # ties
    rows = [(i, x.tolist()) for i, x in enumerate(points)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [None] * 16), (1004, [float("nan")] * 16), (1005, [float("inf")] * 16)]
    vectors = neighbours.usable(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=10).collect()
    answers = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        answers.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert len(answers) == 45 and all(len(x) == 10 for x in answers.values())
    hits = 0
    for query, got in answers.items():
        scores = points @ points[query]
        assert np.allclose([s for _, s in got], scores[[i for i, _ in got]])
        assert got == sorted(got, key=lambda x: (-x[1], x[0])) and query not in dict(got)
        scores[query] = -np.inf
        hits += len(set(dict(got)) & set(np.lexsort((np.arange(900), -scores))[:10].tolist()))
    assert hits >= 0.9 * 450


def test_blocks_stay_small_and_every_pair_meets_once(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 200)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 100)
    vectors = spark.range(2000).selectExpr("id AS vec_id", "array(1D) AS vector")
    own, asked = neighbours.pair_blocks(vectors, vectors.where("vec_id % 2 = 0"))
    for table, most in ((own, 300), (asked, 150)):
        assert max(r["count"] for r in table.groupBy("block", "query_block").count().collect()) <= most
    met = own.select("block", "query_block", "vec_id").join(asked.select("block", "query_block", F.col("vec_id").alias("query")), ["block", "query_block"])
    assert met.count() == met.select("vec_id", "query").distinct().count() == 2000 * 1000


def test_fewer_vectors_than_asked_for(spark):
    vectors = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0])], "vec_id long, vector array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id = 1")).collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 0.0)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
