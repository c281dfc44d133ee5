"""Nearest neighbours by inner product with a forest of hash prefixes.

Every tree writes each vector as a long string of bits, the sides of random hyperplanes on which it
lies, and keeps the strings in a sorted array.  A query descends in each tree to the strings that
share its longest prefix.  Then all trees ascend together, one bit at a time, each taking in the
strings that share the shorter prefix, until enough candidates are found; these are compared exactly.

Vectors lie in blocks of bounded size, and so do queries.  Every block of vectors meets every block of
queries in a task of its own, and a query's best of all blocks are merged.  Largest inner products equal largest cosines once each vector gets one more
component that brings all of them to the same length; queries get a 0 there.

Vectors that are null, empty or zero, or that hold null or non-finite components, take no part, nor do
those whose length differs from the query's.  Ties go to the smaller id; repeated ids are kept.
An empty table gives an empty result.  Other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block, and queries in a block, on average.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192
#: Trees, and bits of their strings.
TREES, BITS = 48, 16
#: Share of a block that a query is compared with.
SHARE = 0.6


def usable(vectors: DataFrame, name: str = "embedding") -> DataFrame:
    """Rows whose vector can be compared, with components in double precision."""
    value = F.col(name).cast("array<double>")
    good = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    return vectors.where(F.coalesce(good, F.lit(False))).select("vec_id", value.alias("vector"))


class Forest:
    """Sorted arrays of hash strings over one block of vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 7) -> None:
        self.planes = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, TREES * BITS))
        lengths = (vectors**2).sum(axis=1)
        extra = np.sqrt(np.maximum(lengths.max() - lengths, 0))
        strings = self.strings(np.c_[vectors, extra])
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """One row per tree, with a string of BITS for each vector."""
        sides = (vectors @ self.planes > 0).reshape(len(vectors), TREES, BITS)
        return (sides @ (1 << np.arange(BITS)[::-1])).T

    def candidates(self, queries: np.ndarray, least: int) -> np.ndarray:
        """For each query (rows), which vectors it is compared with: at least `least`, if there are."""
        strings = self.strings(np.c_[queries, np.zeros(len(queries))])
        found = np.zeros((len(queries), self.order.shape[1]), bool)
        open_ = np.arange(len(queries))
        for free in range(BITS + 1):
            low = strings[:, open_] >> free << free
            for tree in range(TREES):
                a = np.searchsorted(self.sorted[tree], low[tree])
                b = np.searchsorted(self.sorted[tree], low[tree] + (1 << free))
                for query, x, y in zip(open_[b > a], a[b > a], b[b > a]):
                    found[query, self.order[tree, x:y]] = True
            open_ = open_[found[open_].sum(axis=1) < least]
            if not len(open_):
                break
        return found


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, in order of query, score and id."""
    order = np.lexsort((ids, -scores, query))
    starts = np.flatnonzero(np.r_[True, np.diff(query[order]) != 0]) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


def pair_blocks(vectors: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with `block` and `query_block`, a copy of each row for every block of the other table."""
    blocks, parts = (max(1, round(t.count() / n)) for t, n in ((vectors, BLOCK_VECTORS), (queries, BLOCK_QUERIES)))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    return (vectors.withColumn("block", dealt(blocks)).withColumn("query_block", every(parts)),
            queries.withColumn("query_block", dealt(parts)).withColumn("block", every(blocks)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = SHARE) -> DataFrame:
    """For each query, its k nearest vectors: query_id, rank (from 1), vec_id and score.

    Both tables hold vec_id and vector, as `usable` returns them.  A query isn't its own neighbour.
    """
    own_blocks, asked_blocks = (t.groupBy("block", "query_block") for t in pair_blocks(vectors, queries))

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        ids, vectors = own["vec_id"].to_numpy(), own["vector"].to_pylist()
        wanted, points = asked["vec_id"].to_numpy(), asked["vector"].to_pylist()
        rows: list[tuple] = []
        for size in {len(x) for x in points} & {len(x) for x in vectors}:
            here, there = (np.array([i for i, x in enumerate(v) if len(x) == size]) for v in (vectors, points))
            x, q = np.array([vectors[i] for i in here]), np.array([points[i] for i in there])
            forest = Forest(x)
            for top in range(0, len(q), 256):
                part = q[top : top + 256]
                asker = wanted[there[top : top + len(part)]]
                good = forest.candidates(part, int(share * len(x)) + k + 1) & (asker[:, None] != ids[here])
                table = np.where(good, part @ x.T, -np.inf)
                # Only what reaches a query's k-th highest score is put in order.
                least = np.partition(table, -k, axis=1)[:, -k] if k < len(x) else np.full(len(part), -np.inf)
                which, what = np.nonzero(good & (table >= least[:, None]))
                scores, found = table[which, what], ids[here[what]]
                keep = best(which, found, scores, k)
                cut = np.flatnonzero(np.diff(which[keep])) + 1
                rows += [(int(asker[which[i[0]]]), found[i], scores[i]) for i in np.split(keep, cut) if len(i)]
        return pa.table({
            "query_id": pa.array([r[0] for r in rows], pa.int64()), "ids": pa.array([r[1] for r in rows], pa.list_(pa.int64())),
            "scores": pa.array([r[2] for r in rows], pa.list_(pa.float64())),
        })

    found = own_blocks.cogroup(asked_blocks).applyInArrow(search, "query_id long, ids array<long>, scores array<double>")
    each = found.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("x")).select("query_id", F.col("x.ids").alias("vec_id"), F.col("x.scores").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
