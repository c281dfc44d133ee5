"""Groups of overlapping documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from cnpjflow.llm import overlap, shared


def sets_of(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def brute_force(rows, width, threshold):
    sets = [sets_of(t, width) for _, t in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted((doc, len(sets[i]), least[root(i)]) for i, (doc, _) in enumerate(rows))


def near_copies():
    """Texts made up for the test: chains of edits, a common passage, copies, short and blank ones."""
    rng = random.Random(3)
    text = lambda n: [rng.choice("an The of eat Über tea tin nut 7 x").strip() + str(rng.randint(0, 300)) for _ in range(n)]
    common, rows = text(60), []
    for _ in range(12):
        now = text(rng.choice([5, 12, 40, 120])) + common * (rng.random() < 0.4)
        for _ in range(rng.randint(1, 14)):
            rows.append(" ".join(now))
            now = now.copy() if rng.random() < 0.5 else rows[-1].split()
            for _ in range(rng.randint(0, 3)):
                now[rng.randrange(len(now))] = rng.choice(["new", "word"]) + str(rng.randint(0, 9))
    rows += [" ".join(common + text(k)) for k in range(1, 9)]
    rows += ["one two", "ONE\ttwo", "one", "two one", "", None, " \n", "", "É a b c d", "é a b c d"]
    rng.shuffle(rows)
    return [(i * 7 - 3, t) for i, t in enumerate(rows)]


@pytest.mark.parametrize(("width", "threshold"), [(4, 85), (5, 80), (1, 60)])
def test_same_groups_as_all_pairs(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(shared, "BLOCK_TEXT", 6000)
    monkeypatch.setattr(shared, "BUCKET_VALUES", 500)
    monkeypatch.setattr(overlap, "BLOCK_SETS", 7)
    monkeypatch.setattr(overlap, "FRAGMENT", 16)
    rows = near_copies()
    found = overlap.link_documents(spark.createDataFrame(rows, "doc_id long, text string"), width, threshold)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, width, threshold)


def test_no_documents(spark):
    assert overlap.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
