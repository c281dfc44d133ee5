"""Token ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os
import random
import struct

import pytest
from tokenizers import Tokenizer as Library

from cnpjflow.llm import bpe

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def odd_texts():
    """Texts made up for the test: every kind of blank, sign and script, in random order."""
    rng = random.Random(11)
    parts = ["'s", "'re", "'", "'LL", "'ll", "''t", " ", "  ", "\n", "\t", "\r\n", " ", "　", " ", "\x1c", "\x85", "don't", "we've", "é", "é", "Straße",
             "日本語", "٣٤", "½", "x²", "aaaaaaa", "!!!!!", "...", "🙂👩‍👩‍👧", "<|endoftext|>", "<|endoftext", "|>", "1234567", "_", "the", "The", "\0", "​", "﻿", "ing", "नमस्ते"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(1500)]
    return [None, "", " ", "a", "<|endoftext|>", "z" * 5000, *texts, *texts[:5]]


@pytest.mark.parametrize("words", [None, [], [b"", b" the", b" them", b" then", b"'", b"\xc3\xa9"]])
def test_same_ids_as_the_library_and_back(spark, words):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, text string").withColumnRenamed("n", "doc_id")
    known = bpe.Tokenizer.read(FILE)
    found = sorted(bpe.decode(bpe.encode(docs, known, words, decoded="at_once"), known).collect(), key=lambda r: r.doc_id)
    library = Library.from_file(FILE)
    for row, text in zip(found, texts, strict=True):
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(row.ids) // 4}I", row.ids)) == wanted, text
        assert row.at_once == row.decoded == library.decode(wanted, skip_special_tokens=False) == (text or "")


def test_transducer_numbers_words_in_order():
    words = sorted({b"tap", b"taps", b"top", b"tops", b"", b"stop"})
    t = bpe.Transducer.compile(words)
    import numpy as np

    asked = [*words, b"ta", b"topss", b"x"]
    sizes = np.array([len(w) for w in asked])
    found = t.numbers(np.frombuffer(b"".join(asked), np.uint8), np.cumsum(sizes) - sizes, sizes)
    assert found.tolist() == [0, 1, 2, 3, 4, 5, -1, -1, -1]
    assert len(t.final) < 10  # starts and ends are shared


def test_long_words_stay_out_of_the_lexicon(spark):
    texts = ["z" * 5000 + " short"] * 5 + ["y" * bpe.LONGEST_WORD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert sorted(bpe.frequent_words(docs)) == [b" short", b"y" * bpe.LONGEST_WORD]


def test_no_documents(spark):
    known = bpe.Tokenizer.read(FILE)
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), known).count() == 0
