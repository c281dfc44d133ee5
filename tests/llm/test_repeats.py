"""Removal of repeated passages against a search over all strings."""

from __future__ import annotations

import random

from cnpjflow.llm.repeats import bucket_of_block, remove_repeats


def brute_force(rows, width=100):
    """Spans of bytes covered by a string that started earlier, by row in order of doc_id."""
    seen, out = set(), []
    for _, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if data[i : i + width] in seen:
                gone[i : i + width] = b"\1" * width
            seen.add(data[i : i + width])
        out.append((len(data), bytes(b for b, g in zip(data, gone) if not g)))
    return out


def passages():
    """Texts made up for the test: shared passages, copies, runs of one letter, accents, no text."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    common = [text(40) for _ in range(5)]
    rows = [(i, " ".join(rng.choice([text(rng.randint(0, 60)), rng.choice(common), common[0][7:150]]) for _ in range(rng.randint(1, 6)))) for i in range(0, 240, 3)]
    return rows + [(1, None), (2, ""), (4, "x" * 700), (5, "x" * 99), (7, "x" * 100), (8, rows[3][1]), (8, rows[4][1]), (500, rows[3][1]), (None, rows[5][1])]


def test_every_repeated_byte_goes_and_no_other(spark, monkeypatch):
    from cnpjflow.llm import shared

    monkeypatch.setattr(shared, "BLOCK_TEXT", 4000)
    monkeypatch.setattr(shared, "BUCKET_VALUES", 500)
    rows = passages()
    docs = spark.createDataFrame([(i, t, 0, "kept") for i, t in rows], "doc_id long, text string, block int, kept string")
    found = sorted(remove_repeats(docs).collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    wanted = brute_force(rows)
    assert sorted((r.n_bytes, bytes(r.kept)) for r in found) == sorted(wanted)
    for r in found:
        assert r.n_bytes - len(r.kept) == sum(s.stop - s.start for s in r.removed)
        assert all(a.stop < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_settled_spans_are_spread_over_all_buckets():
    assert [bucket_of_block(block, 2) for block in range(6)] == [0, 1, 2, 3, 0, 1]
    assert bucket_of_block(5, 0) == 0
