"""Learned models over the registry, trained and applied with Spark ML.

* Activity division (first two digits of the main activity code) predicted from the words of
  the trade and legal names: hashed term counts and multinomial naive Bayes.  Training is one
  distributed aggregation of term counts per class, so it scales with the registry and needs
  no driver-side data beyond the model (classes x hashed features).
* Closure risk: the chance that an active establishment leaves the active status by the next
  release, learned by logistic regression from consecutive past releases and applied to the
  newest one.

Train and test rows are split by a hash of the establishment key, so the split is stable
across runs and executor retries.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjflow.functions import rules as R
from cnpjflow.layouts import EMPRESAS, ESTABELECIMENTOS, RELEASE_COL
from cnpjflow.operators.history import latest_versions
from cnpjflow.operators.joins import grid_join
from cnpjflow.session import scratch_path

_EST_KEY = ["cnpj_basico", "cnpj_ordem"]


def _holdout(test_share: float) -> F.Column:
    # By company: its branches share a legal name, which must not be in both parts.
    bucket = F.pmod(F.xxhash64("cnpj_basico"), F.lit(1000))
    return F.when(bucket < int(test_share * 1000), "test").otherwise("train")


def stored_model(model: PipelineModel, spark: SparkSession) -> PipelineModel:
    """The fitted model, stored and read back.

    A regression fresh from training holds on to its training table and the session.  Scoring sends
    both to the executors, which fails once the session has observed any other query."""
    path = scratch_path(spark, "model")
    model.save(path)
    return PipelineModel.load(path)


def name_words(*cols: str) -> F.Column:
    """Lower-case ASCII words of the given name columns (accents folded, other characters split)."""
    text = F.concat_ws(" ", *[F.expr(R.fold_accents(c)) for c in cols])
    words = F.split(F.regexp_replace(F.lower(text), "[^a-z]", " "), " ")
    return F.filter(words, lambda w: F.length(w) > 1)


def activity_from_names(current: DataFrame, empresas: DataFrame, test_share: float = 0.2,
                        num_features: int = 1 << 16, hot: DataFrame | None = None) -> DataFrame:
    """Predicted activity division for every current establishment, with a held-out split.

    Columns: cnpj_basico, cnpj_ordem, division (actual, NULL when unknown), predicted_division,
    confidence (posterior of the prediction), split ('train' or 'test').  Accuracy on the
    'test' rows measures how well names predict activities.
    """
    names = latest_versions(empresas, ["cnpj_basico"], EMPRESAS, "razao_soc").select("cnpj_basico", "razao_soc")
    rows = grid_join(current.select(*_EST_KEY, "nom_fantasia", "cnae_fisc_prin"), names, "cnpj_basico", "left", hot)
    return predict_activity(rows, test_share, num_features)


def predict_activity(establishments: DataFrame, test_share: float = 0.2, num_features: int = 1 << 16) -> DataFrame:
    """Train on the 'train' share of ``establishments`` (key, nom_fantasia, razao_soc,
    cnae_fisc_prin) and predict the division of every row."""
    rows = establishments.select(
        *_EST_KEY, "nom_fantasia", "razao_soc", F.substring("cnae_fisc_prin", 1, 2).alias("division")
    ).withColumn("words", name_words("nom_fantasia", "razao_soc")).withColumn("split", _holdout(test_share))
    # Fitting the label index and the model, then scoring, each read the rows: keep them once.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    labelled = rows.where(F.col("division").rlike("^[0-9]{2}$"))
    train = labelled.where(F.col("split") == "train")

    indexer = StringIndexer(inputCol="division", outputCol="label").fit(train)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)
    model = Pipeline(stages=[tf, nb]).fit(indexer.transform(train))

    labels = F.array(*[F.lit(lab) for lab in indexer.labels])
    return model.transform(rows).select(
        *_EST_KEY,
        "division",
        F.element_at(labels, F.col("prediction").cast("int") + 1).alias("predicted_division"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "split",
    )


def release_features(est: DataFrame, empresas: DataFrame, socios: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Numeric features of every (establishment, release), computed for all releases at once.

    Each input is read once: establishments and companies are reduced to one row per key and
    release (greatest row), partners and branches are counted per root and release, and the
    pieces are joined on (root, release).  Roots in ``hot`` (large chains) are spread over
    several tasks for these joins."""
    key_release = [*_EST_KEY, RELEASE_COL]
    e = latest_versions(est, key_release, [c for c in ESTABELECIMENTOS if c not in _EST_KEY], "email").select(
        *_EST_KEY, "situ_cad", "dat_ini_ativ", "email", "dd1", "id_matriz_filial", RELEASE_COL
    )
    company = latest_versions(empresas, ["cnpj_basico", RELEASE_COL], [c for c in EMPRESAS if c != "cnpj_basico"], "porte_empresa").select(
        "cnpj_basico", RELEASE_COL, F.expr(R.capital_value("capital_social")).cast("double").alias("capital"),
        "porte_empresa", "nat_jurid",
    )
    partners = socios.groupBy("cnpj_basico", RELEASE_COL).agg(F.count(F.lit(1)).alias("partners"))
    branches = e.groupBy("cnpj_basico", RELEASE_COL).agg(F.count(F.lit(1)).alias("branches"))
    opened = F.expr(R.real_date("dat_ini_ativ"))
    as_of = F.to_date(F.concat(F.col(RELEASE_COL), F.lit("-01")))
    on = ["cnpj_basico", RELEASE_COL]
    return (
        grid_join(
            grid_join(grid_join(e, company, "cnpj_basico", "left", hot, [RELEASE_COL]),
                        partners, "cnpj_basico", "left", hot, [RELEASE_COL]),
            branches, "cnpj_basico", "left", hot, [RELEASE_COL],
        )
        .select(
            *_EST_KEY, RELEASE_COL, "situ_cad",
            F.coalesce(F.datediff(as_of, opened) / 365.25, F.lit(0.0)).alias("age_years"),
            F.log1p(F.coalesce("capital", F.lit(0.0))).alias("log_capital"),
            F.coalesce("partners", F.lit(0)).cast("double").alias("partners"),
            F.log1p(F.coalesce("branches", F.lit(1))).alias("log_branches"),
            F.when(F.expr(R.email_valid("email")), 1.0).otherwise(0.0).alias("has_email"),
            F.when(F.expr(R.area_code_state("dd1")).isNotNull(), 1.0).otherwise(0.0).alias("has_phone"),
            F.when(F.col("id_matriz_filial") == "1", 1.0).otherwise(0.0).alias("head_office"),
            F.when(F.col("porte_empresa") == "01", 1.0).otherwise(0.0).alias("micro"),
            F.when(F.col("nat_jurid") == "2135", 1.0).otherwise(0.0).alias("individual"),
        )
    )


FEATURES = ["age_years", "log_capital", "partners", "log_branches", "has_email", "has_phone",
            "head_office", "micro", "individual"]


def closure_risk(estabelecimentos: DataFrame, empresas: DataFrame, socios: DataFrame,
                 releases: list[str], hot: DataFrame | None = None) -> DataFrame:
    """Closure probability for each active establishment of the newest of ``releases``.

    Training pairs: an establishment active ('02') in release r and present in the release
    after r; label 1 when its status there is '08' (closed).  Columns: cnpj_basico,
    cnpj_ordem, closure_probability.
    """
    releases = sorted(releases)
    newest = releases[-1]
    feats = release_features(estabelecimentos, empresas, socios, hot).persist(StorageLevel.MEMORY_AND_DISK)
    following = F.create_map(*[F.lit(x) for pair in zip(releases[:-1], releases[1:]) for x in pair])
    before = feats.where(F.col("situ_cad") == "02").withColumn("__next", F.try_element_at(following, F.col(RELEASE_COL)))
    after = feats.select(*_EST_KEY, F.col(RELEASE_COL).alias("__next"),
                         F.when(F.trim("situ_cad") == "08", 1.0).otherwise(0.0).alias("label"))
    training = before.join(after, [*_EST_KEY, "__next"]).persist(StorageLevel.MEMORY_AND_DISK)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=1000, regParam=0.01,
                            standardization=True)
    model = stored_model(Pipeline(stages=[assembler, lr]).fit(training), training.sparkSession)
    training.unpersist()
    current = feats.where((F.col(RELEASE_COL) == newest) & (F.col("situ_cad") == "02"))
    return model.transform(current).select(
        *_EST_KEY, vector_to_array("probability")[1].alias("closure_probability")
    )
