"""Merkle trees over a table: one root per group of rows, one for the table, and a proof for every row.

Each row has a digest, its leaf.  The leaves of a group ascend by key, and every FANOUT consecutive nodes
have the SHA-256 of their digests as parent, until one node is left.  The groups' roots, in order of their
names, form the tree above them in the same way.  All digests are lower-case hex text.

A tree is cut into partitions of PARTITION leaves, which are aligned, so that each holds whole subtrees:

1. Every partition reduces its leaves to one digest.
2. Butterfly exchange: round by round, partitions meet in groups of FANOUT whose subtrees are neighbours
   and tell each other the digests of these.  In round r, partition b meets those whose number differs
   from its own in the r-th digit only (to base FANOUT).  Each of them works out the common parent itself,
   so every partition learns the upper proof of its leaves on the way up and nothing is handed down.
   At the end of a tree, where numbers are missing, partitions of the last subtree also stand in for them.
3. Every partition works out the lower proofs of its leaves and adds the upper one.

Rounds move one short row per partition.  A partition holds at most PARTITION leaves whatever the size of
its group.  Only keys, groups and digests are read, so long texts cost nothing once `digest` is taken.

Null keys come first, and so does the group null.  Rows with equal keys come in order of their digest.
An empty table has no proofs.  A single row is its own root, with an empty proof.  Further columns pass
through; those named like a column of the result are replaced.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cnpjflow.session import scratch_path

FANOUT = 8
#: Leaves in a partition: a power of FANOUT.
PARTITION = FANOUT**4

#: What is hashed before and after a node's own digest, level by level.
PROOF = "array<struct<before string, after string>>"


def digest(*values: Column | str) -> Column:
    """A row's leaf: every value as `length:text`, or `-` for null, so that no two rows read alike."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; it is the tree's only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def parent(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def reduce_leaves(digests: list[str], levels: int) -> list[list[str]]:
    """All levels above the leaves, lowest first."""
    out = [digests]
    for _ in range(levels):
        out.append([parent(out[-1][i : i + FANOUT]) for i in range(0, len(out[-1]), FANOUT)])
    return out


def levels_within(leaves: int, size: int) -> int:
    """Levels that a partition reduces by itself: all of a small tree, or up to one node of a larger one."""
    height, width = 0, 1
    while width < min(leaves, size):
        height, width = height + 1, width * FANOUT
    return height


def number_leaves(rows: DataFrame, tree: str, key: str, leaf: str, size: int) -> DataFrame:
    """Store the rows as `row` with their tree, leaf, place in it from 0, and the tree's number of leaves.

    The table is sorted once.  Stored row numbers ascend with the sort order, so a row's place is its
    distance from the first row of its tree in its task, plus the rows of the tree in earlier tasks.
    """
    spark, path = rows.sparkSession, scratch_path(rows.sparkSession, "leaves")
    named = rows.select(F.col(tree).alias("tree"), F.col(key).alias("key"), F.col(leaf).alias("leaf"), F.struct(*rows.columns).alias("row"))
    ordered = named.repartitionByRange("tree", "key", "leaf").sortWithinPartitions("tree", "key", "leaf")
    ordered.select("tree", "leaf", "row", F.monotonically_increasing_id().alias("number")).write.parquet(path)
    stored = spark.read.parquet(path).withColumn("task", F.shiftright("number", 33))
    pieces = stored.groupBy("tree", "task").agg(F.min("number").alias("first"), F.count("*").alias("rows"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(F.col("tree").alias("its_tree"), F.col("task").alias("its_task"), F.sum("rows").over(whole).alias("leaves"),
                           (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    same = stored["tree"].eqNullSafe(pieces["its_tree"]) & (stored["task"] == pieces["its_task"])
    return stored.join(pieces, same).select("tree", "leaf", "row", (F.col("number") + F.col("shift")).alias("place"), "leaves",
                                            F.floor((F.col("number") + F.col("shift")) / size).alias("part"))


def partition_roots(leaves: DataFrame, size: int) -> DataFrame:
    """One digest per partition, with the number of partitions in its tree."""

    def reduce(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("place", "ascending")]))
        top = reduce_leaves(table["leaf"].to_pylist(), levels_within(table["leaves"][0].as_py(), size))[-1]
        return table.slice(0, 1).select(["tree", "part", "leaves"]).append_column("root", pa.array(top, pa.string()))

    kind = leaves.schema["tree"].dataType.simpleString()
    roots = leaves.select("tree", "part", "leaves", "place", "leaf").groupBy("tree", "part").applyInArrow(reduce, f"tree {kind}, part long, leaves long, root string")
    return roots.select("tree", "part", F.ceil(F.col("leaves") / size).alias("parts"), "root", F.array().cast(PROOF).alias("proof"))


def exchange(parts: DataFrame, most: int) -> DataFrame:
    """Swap roots in rounds until every partition knows its tree's root and the proof up to it.

    `most` is the largest number of partitions in a tree; it sets the number of rounds.
    """
    width = 1  # partitions below one node
    while width < most:
        node, nodes = F.floor(F.col("part") / width), F.ceil(F.col("parts") / width)
        present = F.least(F.lit(width), F.col("parts") - node * width)  # partitions below this node
        seats = F.when(nodes > 1, F.sequence(F.col("part") % width, F.lit(width - 1), present)).otherwise(F.array(F.col("part") % width))
        seated = parts.select("*", node.alias("node"), nodes.alias("nodes"), F.explode(seats).alias("seat"))
        met = Window.partitionBy("tree", F.floor(F.col("node") / FANOUT), "seat")
        heard = seated.withColumn("heard", F.sort_array(F.collect_list(F.struct("node", "root")).over(met))).where(F.col("seat") == F.col("part") % width)
        told = lambda which: F.array_join(F.transform(F.filter("heard", which), lambda x: x["root"]), "")
        step = F.struct(told(lambda x: x["node"] < F.col("node")).alias("before"), told(lambda x: x["node"] > F.col("node")).alias("after"))
        parts = heard.select("tree", "part", "parts", F.when(F.col("nodes") > 1, F.sha2(told(lambda x: F.lit(True)), 256)).otherwise(F.col("root")).alias("root"),
                             F.when(F.col("nodes") > 1, F.concat("proof", F.array(step))).otherwise(F.col("proof")).alias("proof"))
        width *= FANOUT
    return parts


def climb(leaves: DataFrame, size: int) -> DataFrame:
    """Every partition with its tree's root and the proof from the partition's root to it."""
    largest = leaves.agg(F.max("leaves")).first()[0] or 0
    return exchange(partition_roots(leaves, size), -(-largest // size))


def prove_leaves(leaves: DataFrame, parts: DataFrame, size: int) -> DataFrame:
    """`row` of every leaf with the columns of its partition and its whole proof."""
    passed = [f for f in parts.schema if f.name not in ("tree", "part", "parts", "proof")]

    def prove(table: pa.Table, part: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("place", "ascending")]))
        tree = reduce_leaves(table["leaf"].to_pylist(), levels_within(table["leaves"][0].as_py(), size))
        upper, proofs = part["proof"][0].as_py(), []
        for i in range(len(table)):
            steps = []
            for level in tree[:-1]:
                run = i - i % FANOUT
                steps.append({"before": "".join(level[run:i]), "after": "".join(level[i + 1 : run + FANOUT])})
                i //= FANOUT
            proofs.append(steps + upper)
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        out = pa.table({"row": table["row"], "proof": pa.array(proofs, kind)})
        for field in passed:
            out = out.append_column(field.name, pa.array(part[field.name].to_pylist() * len(table), pa.string()))
        return out

    schema = ", ".join([f"row {leaves.schema['row'].dataType.simpleString()}", f"proof {PROOF}"] + [f"{f.name} string" for f in passed])
    return leaves.groupBy("tree", "part").cogroup(parts.groupBy("tree", "part")).applyInArrow(prove, schema)


def prove_rows(rows: DataFrame, group: str, key: str, leaf: str = "leaf", size: int = PARTITION) -> DataFrame:
    """The rows with their group's root (subroot), the table's root, and their proof up to that.

    Pass only the columns that are wanted back: all of them are sorted along with the leaves.
    `size` is the number of leaves in a partition, a power of FANOUT; it has no effect on the result.
    """
    leaves = number_leaves(rows, group, key, leaf, size)
    parts = climb(leaves, size).withColumnRenamed("root", "subroot")
    groups = number_leaves(parts.where("part = 0").select(F.lit(0).alias("all"), "tree", "subroot"), "all", "tree", "subroot", size)
    tops = prove_leaves(groups, climb(groups, size), size).select(F.col("row.tree").alias("its_tree"), "root", F.col("proof").alias("top"))
    parts = parts.join(tops, parts["tree"].eqNullSafe(tops["its_tree"])).select("tree", "part", "parts", "subroot", "root", F.concat("proof", "top").alias("proof"))
    kept = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    return prove_leaves(leaves, parts, size).select(*[F.col("row")[c].alias(c) for c in kept], "subroot", "root", "proof")
