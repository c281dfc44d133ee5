"""Whole jobs over the stored text tables: (spark, tables folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjflow.llm import bpe, chat, language, mixing, neighbours, overlap, passages, repeats, scoring, secrets


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")


def fold(parts: int) -> Column:
    """A fixed fold of each document, 0 to parts - 1, that depends on its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """What a mix of the sources by weight takes of every document, in words."""
    docs = documents(spark, tables).select("doc_id", "source", mixing.word_count("text").alias("words"))
    mixed = mixing.mix_sources(docs, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def scan_documents_for_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: counts by kind, and where they lie."""
    found = secrets.find_secrets(documents(spark, tables).select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def conversation_training_text(turns: DataFrame) -> DataFrame:
    """Format a table of turns (conv_id, turn, role, text) and return digests of what is read back."""
    records = turns.select("conv_id", "turn", F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias("record"))
    return chat.conversation_digests(chat.format_turns(chat.canonical_turns(records)))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, tables)
    model = language.learn_languages(docs.where(fold(4) != 2))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.accepted").alias("accepted"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document when each passage of 100 bytes stays only where it comes first."""
    found = repeats.remove_repeats(documents(spark, tables))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences."""
    return overlap.link_documents(documents(spark, tables), width=4, threshold=85)


def encode_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    `tokenizer` is a tokenizer file; by default, the 50k byte-level one in the folder TOKENIZER_DIR.
    """
    known = bpe.Tokenizer.read(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = bpe.encode(documents(spark, tables).select("doc_id", "text"), known).drop("text")
    hashed = encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return bpe.decode(hashed, known).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Log-probability of every document under a model that six of seven documents train."""
    found = scoring.score_texts(documents(spark, tables), fold(7) != 2)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = neighbours.usable(spark.read.parquet(f"{tables.rstrip('/')}/embeddings.parquet"))
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def documents_without_earlier_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document when each passage of 50 words stays only in the first document that has it."""
    found = passages.remove_passages(documents(spark, tables))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
