"""Ownership graph of the registry: company partners that are themselves registry companies.

A partner row with kind '1' (a company) and a 14-digit id links the partner company (its first
eight digits, the root) to the company it holds shares in.  The jobs below iterate joins and
aggregations until a fixpoint.  Every iteration's state is stored as a table in the session's
shared checkpoint folder, which cuts the lineage (plans stay small) and lets a lost executor's
work be recovered from storage instead of recomputing all earlier iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjflow.functions import rules as R
from cnpjflow.operators.joins import grid_join, measure_grids
from cnpjflow.session import scratch_path

#: Nodes of one component that a single task handles.
COMPONENT_ROWS = 1_000_000


def ownership_edges(socios: DataFrame) -> DataFrame:
    """Distinct (child, parent) root pairs from company partners; self links dropped."""
    doc = F.col("cnpj_cpf_socio")
    return (
        socios.where((F.col("id_socio") == "1") & (F.length(doc) == 14) & ~doc.rlike("[^0-9]"))
        .select(F.col("cnpj_basico").alias("child"), F.substring(doc, 1, 8).alias("parent"))
        .where(F.col("child") != F.col("parent"))
        .distinct()
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def _save(df: DataFrame, path: str | None = None) -> DataFrame:
    """Store ``df`` in a new folder, or in place of what ``path`` holds, and read it back.

    Spark takes the size of a stored table from its files.  A checkpoint would keep the size guessed
    for its plan, the product of all joined tables; in a loop that number doubles its digits every
    round, until it fills the driver's memory.  Values are written plainly, so that tables are not
    taken for smaller than they are when Spark decides what to broadcast.
    """
    path = path or scratch_path(df.sparkSession, "graph")
    df.write.mode("overwrite").options(**{"compression": "none", "parquet.enable.dictionary": "false"}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _two_places(spark: SparkSession) -> Iterator[str]:
    """Two new folders in turn: a round's state replaces the one before the last, which nothing reads any more."""
    return cycle([scratch_path(spark, "graph"), scratch_path(spark, "graph")])


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Connected components of an undirected graph: (node, component = smallest node id).

    Min-label propagation with pointer jumping: each round a node takes the smallest label
    among itself and its neighbours, then the label of its label.  A node that changes its label
    also offers the new one to the node it was labelled with, which hands it on to all others of
    that label.  Labels only decrease and stay inside the component, and at the fixpoint every edge
    joins equal labels, so each component carries its smallest node.  The number of rounds grows
    with the logarithm of the component's diameter rather than the diameter itself, in whatever
    order the nodes are numbered.

    In a giant component most nodes come to carry one label.  The join on labels has one row per
    label on its other side and nothing after it that needs the rows together, so adaptive
    execution splits such a label over several tasks.
    """
    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).unionByName(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b"))
    ).distinct()
    both, places = _save(both), _two_places(edges.sparkSession)
    first = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("label"))
    state = _save(first.select(F.col("a").alias("node"), F.col("a").alias("old"), "label"), next(places))
    while True:
        labels = state.select("node", "label")
        offers = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label").unionByName(
            state.where("label != old").select(F.col("old").alias("node"), "label")
        )
        stepped = labels.join(offers.groupBy("node").agg(F.min("label").alias("offered")), "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "offered").alias("label")
        )
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        # The previous label travels with the new one, so convergence is a filter on the saved
        # state rather than another join.
        state = _save(stepped.join(hop, "label", "left").select("node", "old", F.least("label", "label2").alias("label")), next(places))
        if state.where("label != old").isEmpty():
            return state.select("node", F.col("label").alias("component"))


def with_sizes(components: DataFrame, size: str, rows_per_task: int = COMPONENT_ROWS) -> DataFrame:
    """Add the number of nodes of each component; giant components are spread over several tasks."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias(size))
    grids = measure_grids(components, "component", rows_per_task)
    return grid_join(components, sizes, "component", "inner", grids).select("node", "component", size)


def corporate_groups(socios: DataFrame) -> DataFrame:
    """Economic groups: every root linked by ownership, its group id (smallest root) and size."""
    comps = connected_components(ownership_edges(socios), "child", "parent")
    return with_sizes(comps, "group_size").select(
        F.col("node").alias("cnpj_basico"), F.col("component").alias("group_id"), "group_size"
    )


def _pass_down(first: DataFrame, edges: DataFrame) -> DataFrame:
    """Hand owners down from each company to the companies it owns, shortest way first.

    ``first`` holds distinct (company, owner) pairs at depth 1.  A pair is added only the first
    time it is reached, so depths are shortest and cycles end the search.  Each level is saved
    once, and only pairs that belong to the result are ever stored."""
    level = _save(first.withColumn("depth", F.lit(1)))
    levels = [level]
    while True:
        reached = _union(levels)
        level = _save(
            level.join(edges, F.col("company") == F.col("parent"))
            .select(F.col("child").alias("company"), "owner").distinct()
            .join(reached.select("company", "owner"), ["company", "owner"], "left_anti")
            .withColumn("depth", F.lit(len(levels) + 1))
        )
        if level.isEmpty():
            return reached
        levels.append(level)


def ultimate_parents(socios: DataFrame) -> DataFrame:
    """(company, top-level owner, shortest number of ownership links) for every owned company.

    The search starts at the owners that nobody owns, so companies in or below a cycle without
    such an owner are never visited."""
    edges = _save(ownership_edges(socios))
    tops = edges.join(edges.select(F.col("child").alias("parent")), "parent", "left_anti")
    found = _pass_down(tops.select(F.col("child").alias("company"), F.col("parent").alias("owner")), edges)
    return found.select(F.col("company").alias("cnpj_basico"), F.col("owner").alias("ultimate_parent"), "depth")


def beneficial_owners(socios: DataFrame) -> DataFrame:
    """People behind each company: its own partners and those of the companies that own it.

    A person is a normalised name with the published id (which may be missing).  ``depth`` is 1
    for a direct partner, plus one for each company in between on the shortest way."""
    name = F.trim(F.regexp_replace(F.upper(F.expr(R.fold_accents("nom_socio"))), " +", " "))
    people = socios.where(F.col("id_socio").isin("2", "3")).select(
        F.col("cnpj_basico").alias("company"),
        F.struct(name.alias("owner_name"), F.col("cnpj_cpf_socio").alias("owner_doc")).alias("owner"),
    ).where("owner.owner_name != ''").distinct()
    found = _pass_down(people, _save(ownership_edges(socios)))
    return found.select(F.col("company").alias("cnpj_basico"), "owner.owner_name", "owner.owner_doc", "depth")


def _trim(edges: DataFrame) -> DataFrame:
    """Drop links that cannot lie on a ring: those whose owner nobody owns or whose company owns none."""
    links, places = edges.count(), _two_places(edges.sparkSession)
    while links:
        owned, owners = edges.select(F.col("child").alias("parent")).distinct(), edges.select(F.col("parent").alias("child")).distinct()
        edges = _save(edges.join(owned, "parent", "left_semi").join(owners, "child", "left_semi").select("child", "parent"), next(places))
        before, links = links, edges.count()
        if links == before:
            break
    return edges


def _least_below(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest company from which each company is reached by going from owned to owner."""
    nodes = edges.select(F.explode(F.array("child", "parent")).alias("node")).distinct()
    places = _two_places(edges.sparkSession)
    labels = _save(nodes.withColumn("label", F.col("node")), next(places))
    while True:
        handed = edges.join(labels, edges["child"] == labels["node"]).groupBy("parent").agg(F.min("label").alias("handed"))
        stepped = _save(labels.join(handed, F.col("node") == F.col("parent"), "left").select(
            "node", F.col("label").alias("old"), F.least("label", "handed").alias("label")), next(places))
        labels = stepped.select("node", "label")
        if stepped.where("label != old").isEmpty():
            return labels


def ownership_rings(edges: DataFrame) -> DataFrame:
    """Companies that own each other in a ring: (cnpj_basico, ring_id = smallest root, ring_size).

    ``edges`` holds distinct (child, parent) roots without self links.  These are the strongly connected
    components, found by searching forwards and backwards: every company takes the smallest one from
    which it is reached as its label, and those that reach that one in turn form its ring.  They are taken
    out and the rest is searched again.  Links that lead only into or out of rings are dropped
    first, so the search stays with the few companies on or between rings."""
    edges, rings = _trim(_save(edges.select("child", "parent"))), []
    while not edges.isEmpty():
        labels = _least_below(edges)
        inside = _save(
            edges.join(labels.select(F.col("node").alias("child"), "label"), "child")
            .join(labels.select(F.col("node").alias("parent"), "label"), ["parent", "label"])
        )
        level = labels.where("node = label")
        levels = [level]
        while not level.isEmpty():
            back = inside.join(level.withColumnRenamed("node", "parent"), ["parent", "label"]).select(F.col("child").alias("node"), "label").distinct()
            level = _save(back.join(_union(levels), ["node", "label"], "left_anti"))
            levels.append(level)
        ring = _save(_union(levels))
        rings.append(ring)
        edges = _trim(_save(edges.join(ring.select(F.col("node").alias("child")), "child", "left_anti")
                            .join(ring.select(F.col("node").alias("parent")), "parent", "left_anti")))
    found = _union(rings) if rings else edges.select(F.col("child").alias("node"), F.col("parent").alias("label"))
    sized = with_sizes(found.withColumnRenamed("label", "component"), "ring_size")
    return sized.where("ring_size > 1").select(F.col("node").alias("cnpj_basico"), F.col("component").alias("ring_id"), "ring_size")
