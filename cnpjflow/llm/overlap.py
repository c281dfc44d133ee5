"""Group documents whose word n-grams overlap: an exact Jaccard join by vertical partitions.

A document's set holds its distinct n-grams of words.  Documents with equal sets form a class, and
only one set per class takes part.  The join goes in three steps, none of which loses a link:

* A set can only reach the threshold if that share of it occurs in other sets, so all n-grams are
  looked up once and most documents drop out.
* N-grams get one global order, rare ones first.  Two sets that link share one of the first few
  n-grams that each could miss; families are the documents connected that way.
* The order is cut into fragments.  Within a family, each fragment's overlaps are counted on their own,
  as a product of small tables, and summed per pair; the rest is skipped once all pairs of a block
  differ too much.  Large families are compared in blocks of bounded size.  A block returns no pairs,
  only the links that connect its documents, at most one for each.

Null, empty and blank texts have an empty set and link with nothing.  Texts of fewer words than an
n-gram have the whole sequence as their one element.  Repeated ids and texts are kept row by row.
Texts may be of any length.  An empty table gives an empty result.  Only doc_id and text are read.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjflow.llm.blocks import BASE, LOWER, Rolling, mix, text_bytes, words
from cnpjflow.llm.shared import ASKED, answer_shared, answer_totals, answered, ask, bucket_bits, in_blocks, ordered, text_size
from cnpjflow.operators.graph import connected_components
from cnpjflow.session import checkpoint_root

#: Sets that one task compares with as many others.
BLOCK_SETS = 1000
#: N-grams in a fragment, and sets whose pairs are counted at a time.
FRAGMENT = 1024


def ngram_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct n-grams as hashes in ascending order."""
    data, ends = text_bytes(column)
    rolling, low = Rolling(), LOWER[data]
    starts, stops, bounds = words(data, ends)
    hashes = rolling.ranges(rolling.sums(low), starts, stops)
    wide = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for j in range(width if len(wide) else 0):
        wide = wide * np.uint64(BASE) + hashes[j : j + len(wide)]
    wide = mix(wide)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            out.append(np.unique(wide[a : b - width + 1]))
        elif b > a:
            whole = np.zeros(1, np.uint64)
            for h in hashes[a:b]:
                whole = whole * np.uint64(BASE) + h
            out.append(mix(whole + np.uint64(b - a)))
        else:
            out.append(hashes[:0])
    return out


def packed(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tobytes() for x in sets], pa.binary())


def union(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All values of a block's sets: distinct, where each stands among them, and in how many sets."""
    return np.unique(np.concatenate(sets or [np.empty(0, np.uint64)]), return_inverse=True, return_counts=True)


def links(sets: list[np.ndarray], sizes: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Which sets of `left` link with which of `right`, both given by position.

    `sizes` also count n-grams that no other set has and that `sets` therefore lack.
    """
    values, at, counts = union(sets)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    cuts = np.searchsorted(at, np.arange(0, len(values) + FRAGMENT, FRAGMENT))
    found = []
    for top in range(0, len(left), FRAGMENT):
        rows = left[top : top + FRAGMENT]
        common = np.zeros((len(rows), len(right)), np.float32)
        missed = (sizes - np.array([len(x) for x in sets])).astype(np.float32)
        most = (100 - threshold) / (100 + threshold) * (sizes[rows][:, None] + sizes[right]) + 0.01
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            table = np.zeros((len(sets), FRAGMENT), np.float32)
            table[owner[a:b], at[a:b] - k * FRAGMENT] = 1
            common += table[rows] @ table[right].T
            missed += table.sum(axis=1)
            if (missed[rows][:, None] + missed[right] - 2 * common > most).all():
                break
        else:
            x, y = np.nonzero(100 * common >= threshold * (sizes[rows][:, None] + sizes[right] - common))
            found.append((rows[x], right[y]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (left[:0], left[:0])


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For n nodes, the smallest one that each reaches by links."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        for x in (a, b, label[a], label[b]):
            np.minimum.at(new, x, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_documents(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles (size of its set), component_id (smallest doc_id it reaches).

    Documents link when `threshold` percent of their joint n-grams of `width` words are common.
    """
    checkpoint_root(docs.sparkSession)
    size = text_size(docs)
    bits = bucket_bits(size / 7)  # a word and its blank take seven bytes or so
    texts = in_blocks(docs, size).groupBy("block")

    def sign(key: tuple, table: pa.Table) -> pa.Table:
        rows = ordered(table)
        sets = ngram_sets(rows["text"], width)
        keys = [int.from_bytes(hashlib.blake2b(x.tobytes(), digest_size=8).digest(), "little", signed=True) for x in sets]
        return pa.table({
            "block": pa.array([key[0].as_py()] * len(sets), pa.int32()), "row": pa.array(range(len(sets)), pa.int32()),
            "doc_id": rows["doc_id"], "n_shingles": pa.array([len(x) for x in sets], pa.int64()), "node": pa.array(keys, pa.int64()),
        })

    signed = texts.applyInArrow(sign, "block int, row int, doc_id long, n_shingles long, node long").checkpoint()
    classes = signed.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"), F.min(F.struct("block", "row")).alias("at"))
    chosen = classes.select("at.block", "at.row", "node")

    def chosen_sets(table: pa.Table, picks: pa.Table) -> tuple[list[int], list[np.ndarray]]:
        picks = picks.filter(picks["row"].is_valid()).sort_by("row")
        return picks["node"].to_pylist(), ngram_sets(ordered(table)["text"].take(picks["row"].combine_chunks()), width)

    def look_up(key: tuple, table: pa.Table, picks: pa.Table) -> pa.Table:
        values, _, _ = union(chosen_sets(table, picks)[1])
        return ask(key[0].as_py(), values, bits)

    def keep_shared(key: tuple, table: pa.Table, picks: pa.Table) -> pa.Table:
        """Sets of which enough occurs elsewhere, without the n-grams that don't."""
        nodes, sets = chosen_sets(table, picks)
        values, at, counts = union(sets)
        shared = (answered(picks.filter(picks["answers"].is_valid()), values, bits) | (counts > 1))[at]
        parts = np.split(shared, np.cumsum([len(x) for x in sets])[:-1]) if sets else []
        left = [(n, len(x), x[s]) for n, x, s in zip(nodes, sets, parts) if 100 * s.sum() >= threshold * len(x)]
        return pa.table({
            "block": pa.array([key[0].as_py()] * len(left), pa.int32()), "node": pa.array([x[0] for x in left], pa.int64()),
            "size": pa.array([x[1] for x in left], pa.int64()), "ngrams": packed([x[2] for x in left]),
        })

    asked = texts.cogroup(chosen.groupBy("block")).applyInArrow(look_up, ASKED)
    told = chosen.unionByName(answer_shared(asked), allowMissingColumns=True)
    near = texts.cogroup(told.groupBy("block")).applyInArrow(keep_shared, "block int, node long, size long, ngrams binary").checkpoint()

    def read(table: pa.Table) -> list[np.ndarray]:
        return [np.frombuffer(x, np.uint64) for x in table["ngrams"].to_pylist()]

    def count(key: tuple, table: pa.Table) -> pa.Table:
        values, _, counts = union(read(table))
        return ask(key[0].as_py(), values, bits, counts)

    def rare_first(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        """The n-grams of each set that come first in the global order, one of which any link shares."""
        sets = read(table)
        values, at, _ = union(sets)
        often = np.split(answered(answers, values, bits, marks=False)[at], np.cumsum([len(x) for x in sets])[:-1]) if sets else []
        firsts = []
        for n, x, f in zip(table["size"].to_pylist(), sets, often):
            may_miss = n - -(-threshold * n // 100)
            first = np.lexsort((x, f))[: may_miss + 1 - (n - len(x))]
            firsts.append(x[first[f[first] > 1]])
        nodes = np.repeat(table["node"].to_numpy(), [len(x) for x in firsts])
        return pa.table({"node": pa.array(nodes, pa.int64()), "ngram": pa.array(np.concatenate(firsts or [np.empty(0, np.uint64)]).view(np.int64))})

    near_blocks = near.groupBy("block")
    counted = answer_totals(near_blocks.applyInArrow(count, ASKED))
    firsts = near_blocks.cogroup(counted.groupBy("block")).applyInArrow(rare_first, "node long, ngram long").checkpoint()
    # A frequent n-gram's sets are tied to one hub in each part, and those hubs to one another, so
    # that no task gets more than about the square root of all rows for one n-gram.
    spread = firsts.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(math.isqrt(firsts.count()) + 1)))
    hubs = spread.groupBy("ngram", "part").agg(F.min("node").alias("hub"))
    tops = hubs.groupBy("ngram").agg(F.min("hub").alias("top"))
    tied = spread.join(hubs, ["ngram", "part"]).select("node", "hub")
    edges = tied.union(hubs.join(tops, "ngram").select("hub", "top")).where("node != hub").distinct()
    families = connected_components(edges, "node", "hub").withColumnRenamed("component", "family").checkpoint()
    buckets = families.count() // BLOCK_SETS + 1
    parts = families.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("parts"))

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        """Connect the sets of whole families, or of two parts of a large one."""
        part, other = key[2].as_py(), key[3].as_py()
        table = table.sort_by([("family", "ascending"), ("node", "ascending")])
        sets, nodes = read(table), table["node"].to_numpy()
        sizes, family, own = (table[c].to_numpy() for c in ("size", "family", "own"))
        starts = np.flatnonzero(np.r_[True, family[1:] != family[:-1]])
        found = []
        for a, b in zip(starts, [*starts[1:], len(sets)]):
            left, right = np.flatnonzero(own[a:b] == part), np.flatnonzero(own[a:b] == other)
            x, y = links(sets[a:b], sizes[a:b], left, right, threshold)
            root = smallest_linked(b - a, x, y)
            found.append((nodes[a:b], nodes[a:b][root]))
        node, root = (np.concatenate(x) for x in zip(*found))
        return pa.table({"node": node[node != root], "root": root[node != root]})

    large = F.col("parts") > 1
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    members = (
        near.join(families.join(parts, "family"), "node")
        .select("family", "node", "size", "ngrams", large.alias("large"), own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
        .withColumns({"bucket": F.when(F.col("large"), F.col("family")).otherwise(F.pmod(F.xxhash64("family"), F.lit(buckets))),
                      "part": F.least("own", "with"), "other": F.greatest("own", "with")})
    )
    found = members.groupBy("large", "bucket", "part", "other").applyInArrow(compare, "node long, root long")
    roots = connected_components(found, "node", "root").withColumnRenamed("component", "root")

    labelled = classes.select("node", "first").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    of_node = labelled.join(smallest, "root").select("node", "component_id")
    empty = F.col("n_shingles") == 0
    return signed.withColumn("node", F.when(~empty, F.col("node"))).join(of_node, "node", "left").select(
        "doc_id", "n_shingles", F.when(empty, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
