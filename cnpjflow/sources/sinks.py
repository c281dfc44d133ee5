"""Writers: monthly snapshots, stored tables, CSV exports.

Every writer replaces what it owns (a folder or one partition of it) so a rerun, or a rerun
after a stop part-way, leaves the same output and never a mix of old and new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the stored table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Replace the folder ``column=value`` of the partitioned table at ``path`` with ``df``.

    Other partitions stay as they are.  Without rows the partition ends up empty, so that nothing
    of an earlier run is left in it."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def write_partitions(df: DataFrame, path: str, column: str, values: list[str]) -> None:
    """Replace the folders of all ``values`` of ``column`` in one pass over ``df``, which has no others.

    Other partitions stay as they are.  Those without rows end up empty."""
    if not values:
        return
    rows = Observation()
    df = df.observe(rows, *[F.count(F.when(F.col(column) == v, 1)).alias(str(i)) for i, v in enumerate(values)])
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
    for i, value in enumerate(values):
        if not rows.get[str(i)]:
            write_partition(df.sparkSession.createDataFrame([], df.schema), path, column, value)


def write_segments(df: DataFrame, path: str, cols: list[str], rows_per_task: int = 1_000_000) -> None:
    """Replace the table at ``path`` with ``df``, one folder per value of ``cols``.

    Each folder is written by one task, or by several where it holds more than ``rows_per_task``
    rows.  The shuffle's width is given explicitly, because adaptive execution would otherwise
    coalesce a small result into a single task that writes thousands of folders in turn."""
    large = df.groupBy(*[F.col(c).alias(f"__{c}") for c in cols]).agg(F.count(F.lit(1)).alias("__rows"))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in cols]
    file = F.pmod(F.xxhash64(*df.columns), F.ceil(F.col("__rows") / rows_per_task))
    spread = df.join(large.where(F.col("__rows") > rows_per_task), same, "left").select(
        *df.columns, F.coalesce(file, F.lit(0)).alias("__file"))
    width = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        spread.repartition(width, *cols, "__file").drop("__file")
        .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*cols).parquet(path)
    )


def read_partitioned(df_schema: T.StructType, spark, path: str, partition_cols: str | list[str],
                     value: str | None = None) -> DataFrame:
    """Read a table written by :func:`write_partition` or :func:`write_segments` with its partition columns as strings
    (never type-inferred: codes such as 0111301 keep their zeros), in ``df_schema``'s column
    order; ``value`` selects one partition of a single partition column."""
    cols = [partition_cols] if isinstance(partition_cols, str) else list(partition_cols)
    schema = T.StructType([f for f in df_schema.fields if f.name not in cols]
                          + [T.StructField(c, T.StringType(), True) for c in cols])
    out = spark.read.schema(schema).parquet(path).select(*df_schema.fieldNames())
    return out if value is None else out.where(F.col(cols[0]) == value)


def write_snapshot(df: DataFrame, path: str, month: str, column: str = "data_atualizacao") -> DataFrame:
    """Store ``df`` stamped with load month ``month`` as the partition ``column=month``.

    Other months already stored stay untouched; a rerun replaces the month.  Returns the stored
    month read back."""
    write_partition(df, path, column, month)
    stamped = df.withColumn(column, F.lit(month))
    return read_partitioned(stamped.schema, df.sparkSession, path, column, month)


def export_csv(df: DataFrame, path: str, files: int = 1, labels: dict[str, str] | None = None) -> None:
    """Overwrite ``path`` with ``files`` comma-separated files with a header line.

    ``labels`` renames columns for the header only.  The rows are shuffled into ``files``
    partitions just before the write, so everything upstream stays parallel.
    """
    out = df
    for src, dst in (labels or {}).items():
        out = out.withColumnRenamed(src, dst)
    out.repartition(files).write.mode("overwrite").option("header", True).csv(path)
