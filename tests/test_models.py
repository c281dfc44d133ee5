"""Learned jobs: held-out accuracy, well-formed probabilities, one score per key."""

from __future__ import annotations

import random

from pyspark.sql import Observation
from pyspark.sql import functions as F

from cnpjflow.operators.learning import predict_activity
from cnpjflow.plans import analytics


def _accuracy(df, division_filter="^[0-9]{2}$"):
    test = df.where((F.col("split") == "test") & F.col("division").rlike(division_filter)).collect()
    return sum(r.division == r.predicted_division for r in test) / len(test), test


def test_learns_activity_words(spark):
    # Invented names: one activity word per division plus random filler words.
    rnd = random.Random(7)
    words = {"10": "PADARIA", "47": "MERCADO", "49": "TRANSPORTES", "56": "RESTAURANTE", "96": "PETSHOP"}
    filler = ["NOVA", "SAO", "BOA", "SUL", "CENTRAL", "REAL", "BRASIL"]
    rows = []
    for i in range(3000):
        div = rnd.choice(sorted(words))
        name = f"{rnd.choice(filler)} {words[div]} {rnd.choice(filler)}"
        rows.append((f"{i:08d}", "0001", name, f"{rnd.choice(filler)} LTDA", div + "01234"))
    df = spark.createDataFrame(rows, "cnpj_basico string, cnpj_ordem string, nom_fantasia string, "
                                     "razao_soc string, cnae_fisc_prin string")
    accuracy, test = _accuracy(predict_activity(df))
    assert len(test) > 300
    assert accuracy > 0.95


def test_registry_predictions_are_well_formed(spark, medium):
    df = analytics.activity_from_trade_name(spark, medium).persist()
    assert df.select("cnpj_basico", "cnpj_ordem").distinct().count() == df.count()
    assert all(0.0 <= r.confidence <= 1.0 for r in df.select("confidence").collect())
    accuracy, test = _accuracy(df)
    train = df.where(F.col("split") == "train").groupBy("division").count().collect()
    majority = max(train, key=lambda r: r["count"])["division"]
    baseline = sum(r.division == majority for r in test) / len(test)
    # The registry's invented names carry little activity signal: the model must not do worse
    # than always answering the most common division by more than sampling noise.
    assert accuracy >= baseline - 0.03


def test_closure_risk_scores_active_newest_rows(spark, small):
    rows = analytics.closure_risk_score(spark, small).collect()
    assert rows
    assert all(0.0 <= r.closure_probability <= 1.0 for r in rows)
    assert len({(r.cnpj_basico, r.cnpj_ordem) for r in rows}) == len(rows)


def test_scores_after_an_observed_query(spark, small):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    assert analytics.closure_risk_score(spark, small).collect()


def test_salting_does_not_change_models(spark, small):
    plain = {(r.cnpj_basico, r.cnpj_ordem): r.predicted_division
             for r in analytics.activity_from_trade_name(spark, small).collect()}
    salted = {(r.cnpj_basico, r.cnpj_ordem): r.predicted_division
              for r in analytics.activity_from_trade_name(spark, small, skew_rows=5).collect()}
    assert plain == salted
    a = {(r.cnpj_basico, r.cnpj_ordem): r.closure_probability for r in analytics.closure_risk_score(spark, small).collect()}
    b = {(r.cnpj_basico, r.cnpj_ordem): r.closure_probability
         for r in analytics.closure_risk_score(spark, small, skew_rows=5).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-6 for k in a)
