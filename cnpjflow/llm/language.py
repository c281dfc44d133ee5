"""Tell a text's language by the nearest of several centroids per language.

A text becomes a vector of its letters' trigrams (hashed bytes of the lower-cased text), weighted by
TF-IDF and of length 1.  The labelled texts of every language are clustered, and a new text takes the
language of the centroid with the highest cosine.  `accepted` is false for texts whose cosine is far
below what that language's own texts of that length reach, which pieces of the labelled texts tell;
whether such texts go is the caller's decision.  Texts too short for a trigram are accepted.

Of equally near centroids, the first counts.  Texts may be of any length, and repeated rows get the same answer.  An
empty table gives an empty result.  Other columns stay, but for one named `language`, which is replaced.

Null texts and texts without a letter are `und` with score 0, and not accepted.  Without any labelled
text there is no language to be far from: all texts are `und` with score 0, and those with a letter are
accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnpjflow.llm.blocks import blocks, text_bytes
from cnpjflow.llm.secrets import schema_with

#: Length of the vectors.
WIDTH = 4096
#: Most labelled texts a language is learned from: those with the lowest hashed ids.
SAMPLE = 600
#: Lengths with a limit of their own: texts of 1, 2 to 3, 4 to 7 trigrams and so on; the last also has all longer ones.
LENGTHS = 12
#: Letters of UTF-8 stay; every other byte is a blank.
LETTERS = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122)), np.arange(256), 32).astype(np.uint32)


def trigram_counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed letter trigrams, a row for each text."""
    data, ends = text_bytes(pc.utf8_lower(column))
    codes = LETTERS[data]
    rows = np.repeat(np.arange(len(column)), np.diff(ends))
    codes = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    at = (codes * np.uint32(2654435761)) >> np.uint32(20)
    # Trigrams across two texts, and those of blanks only at their start, say nothing.
    good = (rows[:-2] == rows[2:]) & (codes >> 8 != 0x2020)
    return np.bincount(rows[:-2][good] * WIDTH + at[good], minlength=len(column) * WIDTH).reshape(-1, WIDTH).astype(np.float32)


@dataclass
class LanguageModel:
    """Centroids with their languages, the trigrams' weights, and for each centroid and length the cosine below which a text is strange."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.weights
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def length_class(counts: np.ndarray) -> np.ndarray:
    """Which of LENGTHS each text belongs to, by its number of trigrams."""
    return np.minimum(np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int), LENGTHS - 1)


def limits(texts: list[str], centres: np.ndarray, model: LanguageModel) -> np.ndarray:
    """For each length, a third of the cosine that all but 1 % of a language's own pieces reach."""
    cosines, lengths = [], []
    for size in 3 << np.arange(LENGTHS):
        pieces = [t[max(0, len(t) - size) // 2 :][:size] for t in texts]
        for batch in blocks([pa.RecordBatch.from_arrays([pa.array(pieces, pa.string())], ["text"])]):
            counts = trigram_counts(batch.column(0))
            some = counts.any(axis=1)
            cosines.append((model.vectors(counts[some]) @ centres.T).max(axis=1))
            lengths.append(length_class(counts[some]))
    cosine, length, least = np.concatenate(cosines), np.concatenate(lengths), np.zeros(LENGTHS)
    for k in range(LENGTHS):
        own = cosine[length == k]
        least[k] = np.percentile(own, 1) / 3 if len(own) else least[k - 1] if k else 0
    return least


def fit(texts: pa.Array, langs: list[str], clusters: int = 4, rounds: int = 8) -> LanguageModel:
    """Learn centroids from labelled texts by clustering each language's vectors on the sphere."""
    counts = np.concatenate([trigram_counts(b.column(0)) for b in blocks([pa.RecordBatch.from_arrays([texts], ["text"])])])
    model = LanguageModel([], np.empty((0, WIDTH), np.float32), np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1, np.empty(0))
    vectors, names = model.vectors(counts), np.array(langs)
    centroids, least = [], []
    for lang in sorted(set(langs)):
        own = vectors[names == lang]
        centres = own[:: max(1, len(own) // clusters)][:clusters]
        for _ in range(rounds):
            nearest = (own @ centres.T).argmax(axis=1)
            centres = np.stack([own[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
            centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
        centroids.append(centres)
        model.languages += [lang] * len(centres)
        least += [limits([t for t, name in zip(texts.to_pylist(), langs) if name == lang], centres, model)] * len(centres)
    model.centroids, model.least = np.concatenate(centroids), np.array(least)
    return model


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit on at most `sample` texts of each language in `lang` (null or blank ones are left out)."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    chosen = labelled.select("doc_id", "lang").withColumn("rank", rank).where(F.col("rank") <= sample).select("doc_id", "lang")
    rows = labelled.join(chosen, ["doc_id", "lang"], "left_semi").sort("lang", "doc_id").select("text", "lang").toArrow()
    if not rows.num_rows:
        return LanguageModel([], np.empty((0, WIDTH), np.float32), np.ones(WIDTH, np.float32), np.empty(0))
    return fit(rows["text"].combine_chunks(), rows["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `language`: struct of lang, score (cosine, 0 to 1) and accepted."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = batch.column(batch.schema.get_field_index("text"))
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model.languages:
                counts = trigram_counts(texts)
                cosines = model.vectors(counts) @ model.centroids.T
                best = cosines.argmax(axis=1)
                near = (cosines.max(axis=1) >= model.least[best, length_class(counts)]) | ~counts.any(axis=1)
                score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(float)
                found = [(model.languages[b], float(s), bool(fits)) if ok else ("und", 0.0, False)
                         for b, s, ok, fits in zip(best, score, lettered, near)]
            else:
                found = [("und", 0.0, bool(ok)) for ok in lettered]
            rows = pa.array([dict(zip(("lang", "score", "accepted"), x)) for x in found], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, rows], [*batch.schema.names, "language"])

    docs = docs.drop("language")
    return docs.mapInArrow(predict, schema_with(docs, "language", "struct<lang:string,score:double,accepted:boolean>"))
