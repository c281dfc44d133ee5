"""Businesses ranked by their likeness to present customers.

A logistic regression learns what sets known customers apart from all other businesses.  Some of
these would be customers too; they lower every score alike and leave the order as it is.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnpjflow.functions import rules as R
from cnpjflow.operators.history import EST_KEY
from cnpjflow.operators.learning import stored_model
from cnpjflow.session import scratch_path
from cnpjflow.sources import sinks

TRAITS = ["uf", "municipio", "cnae_fisc_prin", "division", "nat_jurid", "porte_empresa", "id_matriz_filial", "opened", "capital"]


def business_traits(businesses: DataFrame) -> DataFrame:
    """Key and traits of each business: place, activity, legal form, size, age and capital in steps."""
    return businesses.select(
        *EST_KEY, "uf", "municipio", "cnae_fisc_prin", F.substring("cnae_fisc_prin", 1, 2).alias("division"),
        "nat_jurid", "porte_empresa", "id_matriz_filial",
        (F.floor(F.year(F.expr(R.real_date("dat_ini_ativ"))) / 5)).cast("string").alias("opened"),
        F.floor(F.log10(F.expr(R.capital_value("capital_social")).cast("double") + 1)).cast("string").alias("capital"),
    )


def number_rows(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3 and so on in ``order``, without bringing them into one task.

    The sorted rows are stored with their places inside their sorted parts; each part then starts
    where those before it end.  There is one start per part, so that table is small."""
    placed = df.orderBy(*order).withColumn("__place", F.monotonically_increasing_id())
    stored = sinks.store_table(placed, scratch_path(df.sparkSession, "sorted")).withColumn("__part", F.shiftright("__place", 33))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows")).select(
        "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    number = F.col("__start") + F.col("__place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return stored.join(F.broadcast(starts), "__part").select(number.alias(name), *df.columns)


def rank_lookalikes(businesses: DataFrame, customers: DataFrame, num_features: int = 1 << 16) -> DataFrame:
    """Rank, key and score (0 to 1) of all ``businesses`` that are not among the ``customers`` (keys).

    Without known customers every score is 0."""
    known = customers.select(*EST_KEY, F.lit(1.0).alias("label")).distinct()
    rows = business_traits(businesses).join(known, EST_KEY, "left").fillna(0.0, "label")
    rows = sinks.store_table(rows, scratch_path(businesses.sparkSession, "traits"))
    total, positive = rows.agg(F.count(F.lit(1)), F.sum("label")).first()
    others = rows.where("label = 0")
    if not positive or positive == total:
        scored = others.select(*EST_KEY, F.lit(0.0).alias("score"))
    else:  # both sides weigh the same, however few the customers are
        weight = F.when(F.col("label") == 1, total / (2 * positive)).otherwise(total / (2 * (total - positive)))
        hasher = FeatureHasher(inputCols=TRAITS, outputCol="features", numFeatures=num_features)
        regression = LogisticRegression(weightCol="weight", regParam=1e-3, standardization=False, maxIter=50)
        model = stored_model(Pipeline(stages=[hasher, regression]).fit(rows.withColumn("weight", weight)), rows.sparkSession)
        scored = model.transform(others).select(*EST_KEY, vector_to_array("probability")[1].alias("score"))
    return number_rows(scored, [F.desc("score"), *EST_KEY])
