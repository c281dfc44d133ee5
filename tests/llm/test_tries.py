"""The prefix tree of conversations against one that is built from lists of turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from cnpjflow.llm.tries import prefix_nodes


def brute_force(rows, others=()):
    """One tuple per node, found by listing every beginning of every conversation."""
    order = lambda v: (v is not None, v)
    talks = {c: [] for c in others}
    for conv, turn, role, text in sorted(rows, key=lambda r: (order(r[0]), order(r[1]))):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members.setdefault(tuple(said[:depth]), []).append(conv)
    first = {node: min(convs, key=order) for node, convs in members.items()}
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)

    def below(node):
        """Leaves and savings of a subtree."""
        parts = [below(child) for child in children.get(node, [])]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        return (sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts))

    out = []
    for node, convs in members.items():
        ends = ",".join("" if c is None else str(c) for c in sorted((c for c in convs if len(talks[c]) == len(node)), key=order))
        out.append((first[node], len(node), first[node[:-1]] if node else None, len(convs), len(children.get(node, [])), *below(node), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, others=(), **options):
    turns = spark.createDataFrame([(*r, "other", 1) for r in rows], "conv_id long, turn long, role string, text string, path string, depth int")
    more = spark.createDataFrame([(c,) for c in others], "conv_id long") if others else None
    return sorted((tuple(r)[1:] for r in prefix_nodes(turns, more, **options).select(
        "path", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256").collect()), key=str)


def talks():
    """Made-up conversations: shared beginnings, many copies of one, one very long, missing turns, roles, texts and ids."""
    rng = random.Random(3)
    rows = []
    for conv in range(0, 500, 2):
        said = [(("user", "assistant")[i % 2], rng.choice("abc") * (i + 1)) for i in range(rng.randint(1, 6))]
        said = [("system", "hello")] * 9 + said if conv % 3 else said
        rows += [(conv, turn, *s) for turn, s in enumerate(said)]
    rows += [(conv, turn, "user", "same") for conv in range(10_000, 10_300) for turn in range(3)]
    rows += [(7, None, "user", None), (7, 1, None, ""), (9, 1, "user", ""), (None, 1, "system", "hello"), (11, 3, "user", "x"), (11, 3, "user", "x")]
    return rows + [(13, turn, "user", "é" * (turn % 5)) for turn in range(600)]


@pytest.mark.parametrize("capacity", [10, 1500, 1 << 16])
def test_nodes_equal_a_list_of_all_beginnings(spark, capacity):
    assert found(spark, talks(), (1, 2, 3), capacity=capacity) == brute_force(talks(), (1, 2, 3))


def test_no_conversations_and_one_without_turns(spark):
    assert found(spark, []) == []
    assert found(spark, [], (5,)) == brute_force([], (5,))
