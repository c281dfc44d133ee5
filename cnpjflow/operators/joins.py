"""Skew-safe equi-joins on a key where a few values may hold a large share of the rows.

A company root can have thousands of establishments (a chain) and thousands of partners, and the
join returns every combination.  A plain join sends all rows of one root to one task.  Here the
size of each root's *result* is measured first, and the result of a heavy root is cut into a grid
of cells: its left rows are divided over the rows of the grid, its right rows over the columns,
and each side is copied along the other direction.  Every combination meets in exactly one cell.
All other roots have the single cell 0, so each input is still shuffled once.

The grid sizes are a table of heavy roots, joined to the inputs as a column.  It is stored first,
so that Spark knows its true size when it decides whether to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnpjflow.session import scratch_path

CELL = "__cell"
ROWS, COLUMNS = "__grid_rows", "__grid_columns"


def count_joining(right: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Rows (``r``) of each key in ``right`` that is among ``keys``."""
    return right.select(key).join(keys.select(key), key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("r"))


def measure_grids(left: DataFrame, key: str, rows_per_task: int, right: DataFrame | None = None) -> DataFrame:
    """Grid sizes (key, rows, columns) of the keys whose joined rows exceed ``rows_per_task``.

    Without ``right``, the other side is taken to have about one row per key, and only the left
    rows are divided.  The table holds at most one row per ``rows_per_task`` joined rows.

    The counts of the left keys are stored first.  If they are few, Spark sends them to the scan of
    ``right``, so that only rows which can join are counted there.
    """
    counts = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("l"))
    if right is None:
        counts = counts.withColumn("r", F.lit(0.0))
    else:
        counts = _store(counts, "left_keys")
        counts = counts.join(count_joining(right, key, counts), key, "left").fillna(0.0, "r")
    cells = F.ceil(F.col("l") * F.greatest("r", F.lit(1.0)) / rows_per_task)
    # Near-square pieces copy the fewest rows.
    columns = F.when(F.col("r") > 0, F.least("cells", F.ceil(F.sqrt(F.col("cells") * F.col("r") / F.col("l"))))).otherwise(1)
    grids = (
        counts.withColumn("cells", cells).where("cells > 1").withColumn(COLUMNS, columns.cast("int"))
        .select(key, F.ceil(F.col("cells") / F.col(COLUMNS)).cast("int").alias(ROWS), COLUMNS)
    )
    return _store(grids, "join_grids")


def _store(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _place(df: DataFrame, key: str, grids: DataFrame, cells: Column) -> DataFrame:
    """One copy of each row for every cell in ``cells`` (cell 0 for keys without a grid)."""
    placed = df.join(grids, key, "left")
    return placed.withColumn(CELL, F.explode(F.when(F.col(ROWS).isNull(), F.array(F.lit(0))).otherwise(cells)))


def _part(df: DataFrame, parts: str) -> Column:
    """The share of its key that a row belongs to, which depends on its values alone."""
    return F.pmod(F.xxhash64(*df.columns), F.col(parts)).cast("int")


def grid_join(left: DataFrame, right: DataFrame, key: str, how: str, grids: DataFrame | None,
              also: list[str] | None = None) -> DataFrame:
    """``left.join(right, [key, *also], how)`` (inner or left), heavy keys spread by their ``grids``.

    ``right`` is copied to every cell.  A ``left`` that an earlier join has placed keeps its
    cells, so that chained joins share one partitioning.
    """
    on = [key, *(also or [])]
    if grids is None:
        return left.join(right, on, how)
    if CELL not in left.columns:
        first = _part(left, ROWS) * F.col(COLUMNS)
        left = _place(left, key, grids, F.sequence(first, first + F.col(COLUMNS) - 1)).drop(ROWS)
    everywhere = F.sequence(F.lit(0), F.col(ROWS) * F.col(COLUMNS) - 1)
    return left.join(_place(right, key, grids, everywhere).drop(ROWS, COLUMNS), [*on, CELL], how)


def grid_join_last(left: DataFrame, right: DataFrame, key: str, grids: DataFrame | None) -> DataFrame:
    """Left join of placed rows with the side whose rows are divided over the grid's columns.

    A left row has a copy in every column of its grid.  Keys with several columns do have right
    rows, so a copy that meets none of them is dropped rather than kept as unmatched.
    """
    if grids is None:
        return left.join(right, key, "left")
    column = _part(right, COLUMNS)
    down = F.sequence(column, column + (F.col(ROWS) - 1) * F.col(COLUMNS), F.col(COLUMNS))
    placed = _place(right, key, grids, down).drop(ROWS, COLUMNS).withColumn("__met", F.lit(True))
    joined = left.join(placed, [key, CELL], "left")
    return joined.where(F.col("__met").isNotNull() | F.col(COLUMNS).isNull() | (F.col(COLUMNS) == 1)).drop("__met", COLUMNS, CELL)
