"""Release-history and data-quality jobs over all monthly releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cnpjflow.layouts import ESTABELECIMENTOS, RELEASE_COL
from cnpjflow.operators import analytics as AN
from cnpjflow.operators import history as H
from cnpjflow.operators import profiling as PR
from cnpjflow.plans import duck
from cnpjflow.plans.common import NEWEST, PREVIOUS, output_root
from cnpjflow.sources.registry import load_registry, read_table


def current_registry_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """One current row per establishment key across all releases."""
    return H.current_establishments(read_table(spark, tables, "estabelecimentos"))


def apply_monthly_release(spark: SparkSession, tables: str, target: str | None = None,
                          releases: list[str] | None = None) -> DataFrame:
    """Merge each release into a stored current table, oldest first; returns the stored table.

    The releases present in the data are listed with one small aggregation (distinct release
    months).  Each merge is idempotent and recorded, so rerunning the job, or resuming it after
    a stop, skips what was already merged and finishes the rest."""
    est = read_table(spark, tables, "estabelecimentos")
    if releases is None:
        releases = sorted(r[0] for r in est.select(RELEASE_COL).distinct().collect())
    table = H.CurrentTable(spark, output_root(spark, target, "current_table"))
    for month in releases:
        H.apply_release(table, est, month, compact=False)
    table.compact()
    return table.read()


def release_status_changes(spark: SparkSession, tables: str, previous: str = PREVIOUS,
                           newest: str = NEWEST) -> DataFrame:
    """Establishments whose status changed between two releases."""
    return H.status_changes(read_table(spark, tables, "estabelecimentos"), previous, newest)


def active_by_release_and_state(spark: SparkSession, tables: str) -> DataFrame:
    """Active establishments and companies per release and state."""
    return PR.active_by_release_and_state(read_table(spark, tables, "estabelecimentos"))


def duplicate_registry_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Keys repeated within one release, exact repeats versus conflicting versions."""
    reg = load_registry(spark, tables)
    return PR.duplicate_registry_rows(reg.empresas, reg.estabelecimentos)


def registry_orphans(spark: SparkSession, tables: str) -> DataFrame:
    """Establishments and partners without a company; companies without an establishment."""
    reg = load_registry(spark, tables)
    return PR.registry_orphans(reg.empresas, reg.estabelecimentos, reg.socios)


def head_office_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Companies whose current establishments hold no or several head offices."""
    current = H.current_establishments(read_table(spark, tables, "estabelecimentos"), "id_matriz_filial")
    return AN.head_office_consistency(current)


def column_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """NULL, blank and distinct counts per release and establishment column."""
    return PR.column_null_profile(read_table(spark, tables, "estabelecimentos"))


def approx_distinct_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct counts of every column of the three datasets."""
    reg = load_registry(spark, tables)
    return PR.approx_distinct_profile(
        {"empresas": reg.empresas, "estabelecimentos": reg.estabelecimentos, "socios": reg.socios}
    )


__all__ = [
    "active_by_release_and_state", "apply_monthly_release", "approx_distinct_profile", "column_null_profile",
    "current_registry_snapshot", "duplicate_registry_rows", "head_office_consistency", "registry_orphans",
    "release_status_changes",
]


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views) that the tests compare jobs with.

CURRENT_SNAPSHOT_SQL = f"SELECT * FROM {duck.CURRENT_EST}"

_RELEASE_ROW = f"""(SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem, ref_month ORDER BY {duck.EST_ORDER}) AS __rn
    FROM estabelecimentos) WHERE __rn = 1)"""

STATUS_CHANGES_SQL = f"""SELECT o.cnpj_basico, o.cnpj_ordem, o.situ_cad AS situ_cad_before, n.situ_cad AS situ_cad_after,
       n.dat_sit_cad AS dat_sit_cad_after,
       CASE WHEN n.situ_cad IS NOT DISTINCT FROM '02' THEN 'activated'
            WHEN o.situ_cad IS NOT DISTINCT FROM '02' THEN 'deactivated' ELSE 'other' END AS change
FROM {_RELEASE_ROW} o JOIN {_RELEASE_ROW} n ON o.cnpj_basico = n.cnpj_basico AND o.cnpj_ordem = n.cnpj_ordem
WHERE o.ref_month = '2026-11' AND n.ref_month = '2026-12' AND o.situ_cad IS DISTINCT FROM n.situ_cad"""

ACTIVE_BY_RELEASE_SQL = f"""WITH k(key, code) AS (VALUES {duck.state_values()})
SELECT e.ref_month, k.code AS state, count(DISTINCT (e.cnpj_basico, e.cnpj_ordem)) AS active_establishments,
       count(DISTINCT e.cnpj_basico) AS active_companies
FROM estabelecimentos e LEFT JOIN k ON k.key = lower({duck.fold('e.uf')})
WHERE e.situ_cad = '02' GROUP BY ALL"""

DUPLICATES_SQL = """SELECT 'empresas' AS table_name, cnpj_basico AS row_key, ref_month, count(*) AS row_count,
       count(DISTINCT e) AS distinct_rows
FROM empresas e GROUP BY cnpj_basico, ref_month HAVING count(*) > 1
UNION ALL
SELECT 'estabelecimentos', cnpj_basico || '/' || cnpj_ordem, ref_month, count(*), count(DISTINCT e)
FROM estabelecimentos e GROUP BY cnpj_basico || '/' || cnpj_ordem, ref_month HAVING count(*) > 1"""

ORPHANS_SQL = """SELECT 'estabelecimentos' AS table_name, cnpj_basico, count(*) AS rows FROM estabelecimentos
WHERE cnpj_basico NOT IN (SELECT cnpj_basico FROM empresas) GROUP BY cnpj_basico
UNION ALL
SELECT 'socios', cnpj_basico, count(*) FROM socios
WHERE cnpj_basico NOT IN (SELECT cnpj_basico FROM empresas) GROUP BY cnpj_basico
UNION ALL
SELECT 'empresas', cnpj_basico, count(*) FROM empresas
WHERE cnpj_basico NOT IN (SELECT cnpj_basico FROM estabelecimentos) GROUP BY cnpj_basico"""

HEAD_OFFICE_SQL = f"""SELECT cnpj_basico, count(*) AS establishments,
       count(*) FILTER (WHERE id_matriz_filial = '1') AS head_offices
FROM {duck.CURRENT_EST} GROUP BY cnpj_basico HAVING count(*) FILTER (WHERE id_matriz_filial = '1') <> 1"""

_LONG = "\nUNION ALL\n".join(
    f"SELECT ref_month, '{c}' AS column_name, {c} AS value FROM estabelecimentos" for c in ESTABELECIMENTOS)

NULL_PROFILE_SQL = f"""SELECT ref_month, column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NOT NULL AND trim(value, ' ') = '') AS blanks,
       count(DISTINCT value) AS distinct_values, max(length(value))::INTEGER AS max_length
FROM ({_LONG}) GROUP BY ALL"""
