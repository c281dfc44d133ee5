"""Removal of passages that earlier documents have, against a search over all passages."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from cnpjflow.llm import passages, shared


def brute_force(rows, width):
    """(number of words, spans, kept text) of every row, by comparing lists of words."""
    cut = [(float("-inf") if i is None else i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, words in cut:
        for at in range(len(words) - width + 1):
            passage = tuple(words[at : at + width])
            first[passage] = min(i, first.get(passage, i))
    out = []
    for i, words in cut:
        gone = [False] * len(words)
        for at in range(len(words) - width + 1):
            if first[tuple(words[at : at + width])] < i:
                gone[at : at + width] = [True] * width
        out.append((len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return sorted(out)


def found(spark, rows, width):
    docs = spark.createDataFrame([(i, t, 0, "other") for i, t in rows], "doc_id long, text string, block int, kept string")
    return sorted((r.n_words, sum(s.stop - s.start for s in r.removed), r.kept) for r in passages.remove_passages(docs, width).collect())


@pytest.mark.parametrize("width", [50, 7])
def test_every_repeated_passage_goes_and_no_other(spark, monkeypatch, width):
    """Made-up texts: passages at any offset, copies, repeats within a text, one passage in most texts, odd rows."""
    monkeypatch.setattr(shared, "BLOCK_TEXT", 6000)
    monkeypatch.setattr(shared, "BUCKET_VALUES", 300)
    rng = random.Random(width)
    text = lambda n: " ".join("".join(rng.choice("abcßé\0") for _ in range(rng.randint(1, 11))) for _ in range(n))
    common = [text(width + n) for n in (-1, 0, 1, 30, 90)]
    rows = [(i * 2, "\n".join(rng.choice([text(rng.randint(0, 70)), rng.choice(common), common[4][9:]]) for _ in range(rng.randint(1, 6)))) for i in range(90)]
    rows += [(i, f"{text(3)}\t{common[3]}  {text(2)}") for i in range(301, 420, 2)]
    rows += [(1, None), (3, ""), (5, " \n\t"), (7, rows[4][1]), (7, rows[4][1]), (9, "w " * 400), (11, "w " * 300), (None, rows[8][1]), (-4, "x" * 9000 + " " + common[2])]
    assert found(spark, rows, width) == brute_force(rows, width)


def test_an_empty_table_and_a_long_text(spark):
    assert found(spark, [], 50) == []
    long = " ".join(str(n) for n in range(700_000))  # made up: about 5 MB
    assert [r[:2] for r in found(spark, [(1, long), (2, "a " + long)], 50)] == [(700_000, 0), (700_001, 700_000)]


def test_words_that_a_polynomial_hash_confuses_differ():
    """Two long words, made up of a and b, whose polynomial hashes modulo 2**64 are equal whatever the base."""
    signs = [bin(n).count("1") % 2 for n in range(2048)]
    data = np.frombuffer(b"".join(bytes(97 + (s ^ other) for s in signs[:size]) for size in (2048, 512) for other in (0, 1)), np.uint8)
    stops = np.cumsum([2048, 2048, 512, 512])
    assert len(set(passages.word_values(data, np.r_[0, stops[:-1]], stops).tolist())) == 4
