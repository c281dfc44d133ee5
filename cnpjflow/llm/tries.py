"""The prefix tree of conversations: which beginnings they share, and what sharing them would save.

A node is a distinct sequence of first turns; all conversations that start so are its members.  The root has
no turns.  The tree is built as a burst trie:

* Each turn has an id, hashed from its role and text, and a conversation is the string of its turns' ids.
  Equal conversations become one entry, with their number and smallest id, before anything is grouped.
* At first, all entries lie in one container under the root.  A container with more turns than `capacity`
  bursts: its entries share some first turns and then part, and each next turn becomes the head of a container
  of its own.  The turns shared by all are skipped in one step, so bursts follow the branches of the tree, not
  its depth.  Entries that end where the others part stay behind.
* The containers left are dealt into shards, where they are sorted and swept into nodes, each with the
  totals of its subtree.  The lowest containers come first.  What they hold reaches the container that they
  burst from as a single entry, so no task ever sees more than its containers' turns.

Rows of a conversation come in order of turn (null first), ties in order of the turn's id.  A null role or
text counts as empty.  A null conv_id is a conversation of its own, the smallest, with the empty text as number.
Repeated rows are repeated turns.  A table without rows has no nodes.  Other columns are not read.
The ids of one conversation's turns (16 bytes each) travel in one row.
"""

from __future__ import annotations

import hashlib
import itertools
import os
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from cnpjflow.session import scratch_path

#: Bytes of a turn's id.
TURN = 16
#: Turns that a container holds before it bursts.
CAPACITY = 1 << 16
#: Conversation ids in one piece of the list that is hashed.
ID_RANGE = 4096

#: A sequence of turns with the totals of what lies below it: other conversations, or a container's nodes.
#: `places` lists the containers it has been in, by the depth of their uppermost node and the smallest
#: conversation of the node above that.
PLACES = "array<struct<top int, parent long>>"
ENTRY = f"path binary, sizes array<int>, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, places {PLACES}"
#: A node; the uppermost ones of containers also say what lies above them.
NODE = f"path binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, above binary, sizes array<int>, places {PLACES}"
TOTALS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (its turns' ids) and sizes (its texts' code points) of every conversation."""
    text = F.coalesce("text", F.lit(""))
    spoken = F.concat(F.octet_length(F.coalesce("role", F.lit(""))).cast("string"), F.lit(":"), F.coalesce("role", F.lit("")), text)
    turn = F.struct("turn", F.substring(F.unhex(F.sha2(spoken, 256)), 1, TURN).alias("id"), F.length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType).alias("said")))
    said = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    ids = F.unhex(F.array_join(F.transform("said", lambda t: F.hex(t["id"])), ""))
    return said.select("conv_id", ids.alias("path"), F.col("said.size").alias("sizes"))


def distinct_entries(paths: DataFrame) -> DataFrame:
    """One entry per distinct sequence, with the digest of its conversations' ids.

    Ids are joined range by range, and a sequence's ranges then stream through its digest in order.
    """
    number = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    pieces = paths.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("conv_id", number.alias("number")))), lambda x: x["number"]), ",").alias("ids"),
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        last = None
        for row in (row for batch in batches for row in batch.to_pylist()):
            if last and last["path"] == row["path"]:
                last["n_convs"] += row["n_convs"]
                last["hash"].update(b"," + row["ids"].encode())
                continue
            if last:
                yield last | {"ends_sha256": last["hash"].hexdigest()}
            last = row | {"hash": hashlib.sha256(row["ids"].encode()), "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "places": [{"top": 0, "parent": None}]}
        if last:
            yield last | {"ends_sha256": last["hash"].hexdigest()}

    return stream(pieces.repartition("path").sortWithinPartitions("path", "range"), digest, ENTRY)


def stream(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """Run a generator over the sorted rows of every partition, with a bounded number of them in memory."""
    kinds = rows.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = work(batches)
        while some := list(itertools.islice(made, 10_000)):
            yield pa.RecordBatch.from_pylist(some, kinds)

    return rows.mapInArrow(run, schema)


@F.pandas_udf(IntegerType())
def shared_turns(first: pd.Series, last: pd.Series) -> pd.Series:
    """How many turns all paths between two paths have in common."""
    return pd.Series([len(os.path.commonprefix([a, b])) // TURN for a, b in zip(first, last)], dtype="int32")


def smaller(a: int | None, b: int | None) -> int | None:
    """The smaller id, null being the smallest."""
    return None if a is None or b is None else min(a, b)


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Nodes of containers whose entries come in order of their paths."""
    path: list[dict] = []  # open nodes, from the container's uppermost one down

    def add(node: dict, part: dict) -> None:
        node["conv_id"] = smaller(node["conv_id"], part["conv_id"]) if node["n_convs"] else part["conv_id"]
        for total in TOTALS:
            node[total] += part[total]

    def close() -> Iterator[dict]:
        node = path.pop()
        node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        for child in node.pop("children"):
            yield child | {"parent_conv_id": node["conv_id"]}
        if path:
            add(path[-1], node | {"n_children": 1})
            path[-1]["children"].append(node)
        else:
            yield node

    before = b""
    for row in (row for batch in batches for row in batch.to_pylist()):
        top, depth = row["places"][-1]["top"], len(row["path"]) // TURN
        common = len(os.path.commonprefix([before, row["path"]])) // TURN
        while path and (path[-1]["depth"] > common or common < top):
            yield from close()
        for d in range(path[-1]["depth"] + 1 if path else top, depth + 1):
            node = {"path": row["path"][: d * TURN], "depth": d, "size": row["sizes"][d - 1] if d else 0, "ends_sha256": NO_ENDS, "children": []}
            if d == top > 0:
                node |= {"above": row["path"][: (d - 1) * TURN], "sizes": row["sizes"][: d - 1], "places": row["places"][:-1], "parent_conv_id": row["places"][-1]["parent"]}
            path.append(node | dict.fromkeys(TOTALS, 0) | {"conv_id": None})
        add(path[-1], row)
        path[-1]["ends_sha256"] = row["ends_sha256"] or path[-1]["ends_sha256"]
        before = row["path"]
    while path:
        yield from close()


def container() -> Column:
    """What an entry shares with the rest of its container: the path of the uppermost node."""
    return F.expr(f"substring(path, 1, {TURN} * element_at(places, -1).top)")


def store(rows: DataFrame) -> DataFrame:
    path = scratch_path(rows.sparkSession, "trie")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def burst(entries: DataFrame, capacity: int) -> list[DataFrame]:
    """Deal entries into containers: first those that stay in the one under the root, then those of each burst."""
    entries, levels = store(entries), []
    while True:
        held = entries.withColumn("container", container())
        sizes = held.groupBy("container").agg(
            F.count("*").alias("entries"), F.sum(F.size("sizes")).alias("turns"), F.min("path").alias("least"), F.max("path").alias("most"),
            F.min(F.struct("conv_id"))["conv_id"].alias("parent"),
        )
        full = store(sizes.where((F.col("entries") > 1) & (F.col("turns") > capacity)).select("container", "parent", shared_turns("least", "most").alias("shared")))
        if full.isEmpty():
            return levels + [entries]
        held = held.join(full, "container", "left")
        leaves = F.coalesce(F.size("sizes") > F.col("shared"), F.lit(False))
        levels.append(held.where(~leaves).select(*entries.columns))
        next_place = F.struct((F.col("shared") + 1).alias("top"), "parent")
        moved = held.where(leaves).withColumn("places", F.concat("places", F.array(next_place)).cast(PLACES))
        entries = store(moved.select(*entries.columns))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, capacity: int = CAPACITY) -> DataFrame:
    """All nodes of the tree: path (the ids of the turns), depth, conv_id (smallest member), parent_conv_id,
    n_convs (members), n_children, n_leaves (of the subtree), saved_tokens (of the subtree: each text's code
    points times the members beyond the first), ends_sha256 (of the numbers of the conversations that end here).

    `conversations` may name further conversations, which have no turns.
    """
    found, sent = [], None
    for entries in reversed(burst(distinct_entries(turn_paths(turns, conversations)), capacity)):
        held = entries if sent is None else entries.unionByName(sent)
        nodes = store(stream(held.repartition(container()).sortWithinPartitions("path"), sweep, NODE))
        found.append(nodes)
        sent = nodes.where("above is not null").groupBy(F.col("above").alias("path")).agg(
            F.first("sizes").alias("sizes"), F.min(F.struct("conv_id"))["conv_id"].alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count("*").alias("n_children"),
            F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"), F.lit(None).cast("string").alias("ends_sha256"), F.first("places").alias("places"),
        )
    return reduce(DataFrame.unionByName, found).drop("above", "sizes", "places")
