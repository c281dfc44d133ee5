"""Text scores against frequencies counted word by word, and the model's probabilities and use."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cnpjflow.llm import scoring

WORDS = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def corpus():
    """Made-up texts in which each word tells the next; some null, blank, long, repeated or with rare words."""
    rng = random.Random(2)
    follow = {f"w{i}": [f"w{(i * 7 + k) % 40}" for k in (1, 2)] for i in range(40)}

    def text(n):
        words = ["w0"]
        while len(words) < n:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    rows = [(i, text(rng.randint(1, 90))) for i in range(700)]
    return rows + [(800, None), (801, ""), (802, " \n"), (803, text(30_000)), (804, "É Only-Here ONLY-HERE é"), (805, rows[3][1]), (805, rows[3][1]), (None, "W1 w2\tw3")]


def test_counts_and_base_scores_equal_counting_by_word(spark):
    rows = corpus()
    learned = lambda i: i is None or i % 5 != 2
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, block int, learned string")
    found = scoring.score_texts(docs, F.coalesce(F.col("doc_id") % 5 != 2, F.lit(True))).collect()
    tokens = lambda text: re.findall(WORDS, lower(text)) + [None]
    counts = Counter(t for i, text in rows if learned(i) for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    wanted = [(i, learned(i), len(tokens(t)), sum(counts[x] > 0 for x in tokens(t)), n, sum(math.log10((counts[x] + 1) / (n * 1 + 1 + v)) for x in tokens(t))) for i, t in rows]
    order = lambda r: (r[0] is not None, r[0] or 0, r[2])
    for got, want in zip(sorted((tuple(r) for r in found), key=order), sorted(wanted, key=order), strict=True):
        assert got[:5] == want[:5] and got[5] == pytest.approx(want[5])
    held_out = [r for r in found if not r.learned]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)  # nearer to 0 by a fifth


def test_probabilities_after_a_context_sum_to_one():
    counts = np.arange(1, 400)[::-1] ** 2
    vocabulary = scoring.Vocabulary(np.arange(10, 10 + len(counts), dtype=np.uint64), counts, 5000)
    model, rng = scoring.Model(vocabulary), np.random.default_rng(1)
    seen = {k: np.zeros((len(v), 1), np.float32) for k, v in model.parts.items()}
    size = len(vocabulary.frequency)
    for _ in range(20):
        model.learn(*rng.integers(0, size, (3, 500)), seen, rng)
    for one, two in ((0, 0), (3, 399), (200, 7)):
        every = model.log_probabilities(np.full(size, one), np.full(size, two), np.arange(size))
        assert np.exp(every).sum() == pytest.approx(1, abs=1e-4)


def test_an_empty_table(spark):
    assert scoring.score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).collect() == []
