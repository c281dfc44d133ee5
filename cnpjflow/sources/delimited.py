"""Registry files read directly with Spark's CSV reader.

The registry's files are headerless, ``;``-separated and ISO-8859-1.  Each dataset sits in its
own folder (``Empresas/``, ``Estabelecimentos/``, ``Socios/``).  The reader's defaults are kept
(short rows padded with NULL, long rows cut); extra reader options pass through, for instance
``escape='"'`` to undouble quotes inside quoted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cnpjflow.layouts import EMPRESAS, ESTABELECIMENTOS, SOCIOS, schema_of
from cnpjflow.sources.registry import Registry


def read_delimited(spark: SparkSession, path: str, layout: list[str], sep: str = ";",
                   encoding: str = "ISO-8859-1", **options: str) -> DataFrame:
    """Headerless delimited files at ``path`` (a file, folder or glob) in a positional layout."""
    return (
        spark.read.schema(schema_of(layout))
        .options(**options)
        .csv(path, sep=sep, encoding=encoding, header=False)
    )


def load_registry_files(spark: SparkSession, root: str, **options: str) -> Registry:
    """The three datasets from ``root/Empresas``, ``root/Estabelecimentos`` and ``root/Socios``."""
    root = root.rstrip("/")
    return Registry(
        read_delimited(spark, f"{root}/Empresas/*", EMPRESAS, **options),
        read_delimited(spark, f"{root}/Estabelecimentos/*", ESTABELECIMENTOS, **options),
        read_delimited(spark, f"{root}/Socios/*", SOCIOS, **options),
    )
