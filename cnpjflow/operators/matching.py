"""Businesses whose trade name is a few typing errors away from a given name, in the same city.

An exact edit-distance join without comparing all names of a city.  A registry name is cut into
``edits + 2`` pieces of nearly equal length.  Each error spoils one piece at most, so any name within
reach holds two of them unchanged, moved by no more than the errors before them.  Both sides list
hashes of such pairs of pieces, meet on them, and only those that meet are compared letter by letter.
Equal names of a city are compared once, however many businesses or customers bear them.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cnpjflow.functions import rules as R


def matching_name(x: str) -> Column:
    """Name in ASCII capitals and digits, words separated by single spaces; '' for NULL."""
    return F.trim(F.regexp_replace(F.upper(F.expr(R.fold_accents(R.ident(x)))), "[^A-Z0-9]+", " "))


def _pair_hash(length: Column, i: Column, j: Column, move_i: Column, move_j: Column, pieces: int) -> Column:
    """Hash of pieces ``i`` and ``j`` of a registry name of ``length`` letters, as found in ``name``."""
    def piece(n: Column, move: Column) -> Column:
        start, end = F.floor(n * length / pieces), F.floor((n + 1) * length / pieces)
        return F.substr("name", (start + move + 1).cast("int"), (end - start).cast("int"))

    return F.xxhash64("municipio", length.cast("int"), i, j, piece(i, move_i), piece(j, move_j))


def _places(edits: int, moves: bool) -> Column:
    """All (i, j, move_i, move_j, longer): the first two unchanged pieces, how far each may have moved and how
    much longer the misspelt name is.  Without ``moves``, the pieces' places in the registry name itself.

    All pieces before ``i`` and between ``i`` and ``j`` hold an error then, and only pieces with errors move what follows."""
    last = edits + 1
    places = []
    for i, j in combinations(range(edits + 2), 2):
        for a, b, c in product(range(-edits, edits + 1) if moves else [0], repeat=3):
            spoilt = (i, j - i - 1, 0)
            possible = (i or not a) and (j > i + 1 or not b) and (j < last or not c)
            if possible and sum(max(n, abs(x)) for n, x in zip(spoilt, (a, b, c))) <= edits:
                places.append((i, j, a, a + b, a + b + c))
    names = ("i", "j", "move_i", "move_j", "longer")
    return F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(names, p)]) for p in places])


def _keys(edits: int, moves: bool) -> Column:
    return F.array_distinct(F.transform(_places(edits, moves), lambda p: _pair_hash(
        F.length("name") - p.longer, p.i, p.j, p.move_i, p.move_j, edits + 2)))


def near_names(wanted: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of different (municipio, name) of ``wanted`` with a ``known_name`` of that city and their
    ``distance``: the fewest insertions, deletions and replacements of letters, at most ``edits``."""
    a = wanted.where("municipio IS NOT NULL AND name IS NOT NULL").select("municipio", "name").distinct()
    b = known.where("municipio IS NOT NULL AND name IS NOT NULL").select("municipio", "name").distinct()
    left = a.withColumn("key", F.explode(_keys(edits, True)))
    right = b.select(F.col("municipio").alias("city"), F.col("name").alias("known_name"), F.explode(_keys(edits, False)).alias("key"))
    return (
        left.join(right, "key").where(F.col("municipio") == F.col("city"))
        .select("municipio", "name", "known_name", F.levenshtein("name", "known_name", edits).alias("distance"))
        .where("distance >= 0").distinct()
    )


def match_customers(customers: DataFrame, businesses: DataFrame, edits: int = 2) -> DataFrame:
    """Businesses nearest in name to each customer (customer_id, name, municipio), all ties kept.

    ``businesses`` has ``name`` and ``municipio``; its other columns are returned, NULL for customers
    without a match.  Names are compared as given (see :func:`matching_name`); an unknown city
    matches none."""
    nearest = Window.partitionBy("municipio", "name")
    pairs = near_names(customers, businesses, edits).withColumn("least", F.min("distance").over(nearest)).where("distance = least").drop("least")
    found = businesses.withColumnRenamed("name", "known_name").join(pairs, ["municipio", "known_name"]).drop("known_name")
    return customers.select("customer_id", "name", "municipio").join(found, ["municipio", "name"], "left")
