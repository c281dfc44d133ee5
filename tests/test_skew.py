"""Joins of heavy keys, spread over a grid of cells: sizes, unchanged rows and even tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from cnpjflow.operators.joins import CELL, count_joining, grid_join, grid_join_last, measure_grids


def _pairs(spark, counts: dict[str, int], value: str):
    return spark.createDataFrame([(k, i) for k, n in counts.items() for i in range(n)], f"k string, {value} int")


def test_grids_follow_the_size_of_the_result(spark):
    left = _pairs(spark, {"few_many": 2, "many_few": 3000, "square": 100, "alone": 700, "cold": 5}, "v")
    right = _pairs(spark, {"few_many": 3000, "many_few": 2, "square": 100, "cold": 5, "unmatched": 9000}, "w")
    grids = {r[0]: (r[1], r[2]) for r in measure_grids(left, "k", 500, right).collect()}
    assert grids == {"few_many": (1, 12), "many_few": (12, 1), "square": (4, 5), "alone": (2, 1)}


def test_spread_joins_keep_all_rows(spark):
    left = _pairs(spark, {"a": 3, "b": 40, "c": 30, "d": 2, "e": 1}, "v").unionByName(
        spark.createDataFrame([(None, 1), ("a", 1)], "k string, v int"))
    names = spark.createDataFrame([(k, k.upper()) for k in "abcd"] + [("a", "A")], "k string, name string")
    right = _pairs(spark, {"a": 90, "b": 2, "d": 1}, "w").unionByName(spark.createDataFrame([("a", 5)], "k string, w int"))
    grids = measure_grids(left, "k", 10, right)
    assert grids.count() == 3
    plain = left.join(names, "k").join(right, "k", "left").select("k", "v", "name", "w")
    spread = grid_join_last(grid_join(left, names, "k", "inner", grids), right, "k", grids).select("k", "v", "name", "w")
    assert sorted(map(tuple, spread.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)


def test_few_left_rows_with_many_right_rows_reach_several_tasks(spark):
    left, right = _pairs(spark, {"a": 3}, "v"), _pairs(spark, {"a": 4000}, "w")
    grids = measure_grids(left, "k", 1000, right)
    placed = grid_join(left, spark.createDataFrame([("a", "A")], "k string, name string"), "k", "inner", grids)
    assert placed.select(CELL).distinct().count() == 12
    joined = grid_join_last(placed, right, "k", grids)
    assert joined.count() == 12000
    assert joined.agg(F.count_distinct("v", "w")).first()[0] == 12000


def test_only_rows_that_can_join_are_counted(spark, small, workdir, capsys):
    partners = spark.read.parquet(f"{small}/socios.parquet")
    partners.select("cnpj_basico").distinct().limit(10).write.parquet(f"{workdir}/keys")
    counts = count_joining(partners, "cnpj_basico", spark.read.parquet(f"{workdir}/keys"))
    assert counts.count() == 10
    counts.explain()
    plan = capsys.readouterr().out
    first_shuffle, joined = plan.rindex("Exchange hashpartitioning"), plan.index("LeftSemi")
    assert "BroadcastHashJoin" in plan and first_shuffle < joined  # joined in the scan's stage, before any shuffle
