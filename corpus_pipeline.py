"""Turn raw documents into a tokenised training corpus, one stage after the other.

Every stage takes what the one before it kept, and its result is written as Parquet before the next
one reads it, so that a lost executor never costs more than the running stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cnpjflow.llm import bpe, language, mixing, overlap, secrets
from cnpjflow.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or far from every language; fill in missing languages."""
    docs = docs.select(*COLUMNS)
    found = language.identify_languages(docs, language.learn_languages(docs))
    return found.where("language.accepted").withColumn("lang", F.coalesce("lang", "language.lang")).select(*COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word sequences, keep the one with the smallest id."""
    docs = docs.select(*COLUMNS)
    groups = overlap.link_documents(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first")).distinct()
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("source", "lang")
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi")
    return kept.withColumn("again", F.row_number().over(same)).where("again = 1").select(*COLUMNS)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of every credential."""
    return secrets.redact_secrets(secrets.find_secrets(docs.select(*COLUMNS))).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its weight in the corpus."""
    return mixing.repeat_documents(mixing.mix_sources(docs.select(*COLUMNS))).select(*COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text; `exact` tells whether its ids decode to the same text."""
    known = bpe.Tokenizer.read(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    done = bpe.encode(docs.select("doc_id", "lang", "source", "text"), known, decoded="decoded")
    return done.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                       (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("secret removal", hide_secrets),
    ("source mixing", mix_by_weight),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
