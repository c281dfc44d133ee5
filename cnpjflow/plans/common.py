"""Helpers shared by the jobs: output folders and skew detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cnpjflow.operators.joins import measure_grids
from cnpjflow.session import scratch_path

# A company root with more joined rows than this is spread over several tasks.
SKEW_ROWS = 1_000_000

NEWEST = "2026-12"
PREVIOUS = "2026-11"


def output_root(spark: SparkSession, target: str | None, name: str) -> str:
    """``target`` when given, else a new folder for this run under the shared checkpoint root."""
    return target.rstrip("/") if target else scratch_path(spark, name)


def hot_roots(establishments: DataFrame, skew_rows: int | None, partners: DataFrame | None = None,
              key: str = "cnpj_basico") -> DataFrame | None:
    """How to spread company roots with more than ``skew_rows`` rows after the join with
    ``partners`` over several tasks (None when disabled)."""
    if not skew_rows:
        return None
    return measure_grids(establishments, key, skew_rows, partners)
