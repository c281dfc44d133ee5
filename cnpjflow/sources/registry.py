"""The registry tables as stored Parquet: companies, establishments, partners, municipalities.

Every registry row carries ``ref_month``, the monthly release it came from.  Restricting to a
release is a plain filter, so Spark pushes it into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjflow.layouts import RELEASE_COL

TABLES = ("empresas", "estabelecimentos", "socios", "municipios", "raw_lines")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Registry:
    """The three registry datasets, optionally restricted to one release."""

    empresas: DataFrame
    estabelecimentos: DataFrame
    socios: DataFrame

    def release(self, month: str | None) -> "Registry":
        """Only the rows of release ``month`` (all rows when ``month`` is None)."""
        if month is None:
            return self
        keep = F.col(RELEASE_COL) == F.lit(month)
        return Registry(self.empresas.where(keep), self.estabelecimentos.where(keep), self.socios.where(keep))


def load_registry(spark: SparkSession, root: str, release: str | None = None) -> Registry:
    """Companies, establishments and partners from ``root``, optionally one release only."""
    reg = Registry(
        read_table(spark, root, "empresas"),
        read_table(spark, root, "estabelecimentos"),
        read_table(spark, root, "socios"),
    )
    return reg.release(release)


def read_municipios(spark: SparkSession, root: str) -> DataFrame:
    """Municipality lookup: codigo, nome, uf (one row per code, fixed size)."""
    return read_table(spark, root, "municipios").select("codigo", "nome", "uf")
