"""Jobs over the monthly registry: what changed between complete releases, and whom it concerns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjflow.layouts import RELEASE_COL
from cnpjflow.operators import publishing as PB
from cnpjflow.operators import releases as RL
from cnpjflow.operators.leads import EXPORT_LABELS
from cnpjflow.operators.prospects import DEFAULT_SEGMENT, Segment
from cnpjflow.plans.common import NEWEST, output_root
from cnpjflow.sources import sinks
from cnpjflow.sources.registry import read_table


def _monthly(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "monthly_registry")


def _releases(monthly: DataFrame) -> list[str]:
    """All releases in order (one value per month)."""
    return sorted(r[0] for r in monthly.select(RELEASE_COL).distinct().collect())


def lead_suppression_list(spark: SparkSession, tables: str, target: str | None = None, newest: str = NEWEST,
                          segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Emails that earlier releases' exports have reached.  The newest release's leads without them
    are exported as one CSV file with a header (replacing the folder)."""
    root = output_root(spark, target, "suppression")
    leads = RL.contactable_leads(_monthly(spark, tables), segment)
    suppressed = sinks.store_table(RL.suppression_list(leads, newest), f"{root}/suppressed")
    sinks.export_csv(RL.unsuppressed_leads(leads, suppressed, newest, segment), f"{root}/leads_csv", labels=EXPORT_LABELS)
    return suppressed


def registry_change_feed(spark: SparkSession, tables: str, target: str | None = None,
                         releases: list[str] | None = None) -> DataFrame:
    """Added, changed and removed establishments of each release against the one before it.

    The feed is stored by release with the new values.  ``releases`` names those to redo, each from the
    two releases it compares; by default, all but the first are written in one pass over the table."""
    path = f"{output_root(spark, target, 'change_feed')}/feed"
    monthly = _monthly(spark, tables)
    known = _releases(monthly)
    if releases is None and len(known) > 1:
        sinks.write_partitions(RL.all_release_changes(monthly, known), path, RELEASE_COL, known[1:])
    for previous, month in zip(known, known[1:]):
        if month in (releases or []):
            sinks.write_partition(RL.release_changes(monthly, previous, month), path, RELEASE_COL, month)
    stored = T.StructType().add(RELEASE_COL, "string").add("cnpj_basico", "string").add("cnpj_ordem", "string").add(
        "change", "string").add("changed_columns", T.ArrayType(T.StringType()))
    return sinks.read_partitioned(stored, spark, path, RELEASE_COL)


def publish_releases(monthly: DataFrame, target: str | None = None, releases: list[str] | None = None,
                     least_percent: int = 95) -> DataFrame:
    """Check the releases in ``monthly`` one after another and publish the sound ones.

    Returns the verdict on each release; :func:`cnpjflow.operators.publishing.read_published` reads
    what is published under ``target``.  ``releases`` names those that arrive, by default all."""
    spark = monthly.sparkSession
    store = output_root(spark, target, "published")
    for month in sorted(_releases(monthly) if releases is None else releases):
        PB.publish_release(monthly.where(F.col(RELEASE_COL) == month), month, store, least_percent)
    return PB.release_verdicts(spark, store)


def establishment_history(spark: SparkSession, tables: str) -> DataFrame:
    """Periods of unchanged status, activity and place of every establishment."""
    monthly = _monthly(spark, tables)
    return RL.unchanged_periods(monthly, _releases(monthly))


def branch_openings_by_chain(spark: SparkSession, tables: str, earlier: str = "2026-09", later: str = NEWEST) -> DataFrame:
    """New branches of each company between two releases, and the cities they take it into."""
    return RL.new_branches(_monthly(spark, tables), earlier, later)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views) that the tests compare jobs with.

SUPPRESSION_SQL = """WITH l AS (
  SELECT DISTINCT record_id, ref_month, trim(lower(email), ' ') AS email_norm FROM monthly_registry
  WHERE situ_cad = '02' AND uf = 'SP' AND municipio = '7107' AND cnae_fisc_prin = '9609207')
SELECT email_norm, min(ref_month) FILTER (ref_month < '2026-12') AS first_release,
       max(ref_month) FILTER (ref_month < '2026-12') AS last_release,
       count(*) FILTER (ref_month = '2026-12') AS suppressed_leads
FROM l WHERE email_norm <> '' GROUP BY 1 HAVING count(*) FILTER (ref_month < '2026-12') > 0"""

_LATEST = """(SELECT * FROM monthly_registry
  QUALIFY row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem, ref_month ORDER BY record_id DESC) = 1)"""

_COMPARED = ["capital_social", "cnae_fisc_prin", "cnpj_dv", "dat_ini_ativ", "dat_sit_cad", "email", "id_matriz_filial",
             "motv_situ_cad", "municipio", "nat_jurid", "nom_fantasia", "porte_empresa", "razao_soc", "situ_cad", "uf"]

CHANGE_FEED_SQL = f"""WITH r AS {_LATEST},
m AS (SELECT ref_month AS month, lag(ref_month) OVER (ORDER BY ref_month) AS prev
      FROM (SELECT DISTINCT ref_month FROM monthly_registry)),
n AS (SELECT m.month, r.* FROM m JOIN r ON r.ref_month = m.month WHERE m.prev IS NOT NULL),
o AS (SELECT m.month, r.* FROM m JOIN r ON r.ref_month = m.prev),
f AS (SELECT coalesce(n.month, o.month) AS ref_month, coalesce(n.cnpj_basico, o.cnpj_basico) AS cnpj_basico,
        coalesce(n.cnpj_ordem, o.cnpj_ordem) AS cnpj_ordem, n.month IS NULL AS gone, o.month IS NULL AS fresh,
        list_filter([{", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in _COMPARED)}],
                    lambda x: x IS NOT NULL) AS cols
      FROM n FULL JOIN o ON n.month = o.month AND n.cnpj_basico = o.cnpj_basico AND n.cnpj_ordem = o.cnpj_ordem)
SELECT ref_month, cnpj_basico, cnpj_ordem,
       CASE WHEN fresh THEN 'added' WHEN gone THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN fresh OR gone THEN [] ELSE cols END AS changed_columns
FROM f WHERE fresh OR gone OR len(cols) > 0"""

HISTORY_SQL = f"""WITH r AS (
  SELECT *, dense_rank() OVER (ORDER BY ref_month) AS n FROM {_LATEST}),
g AS (SELECT *, n - row_number() OVER (
        PARTITION BY cnpj_basico, cnpj_ordem, situ_cad, cnae_fisc_prin, uf, municipio ORDER BY n) AS island FROM r)
SELECT cnpj_basico, cnpj_ordem, min(ref_month) AS first_release, max(ref_month) AS last_release,
       situ_cad, cnae_fisc_prin, uf, municipio,
       max(ref_month) = (SELECT max(ref_month) FROM monthly_registry) AS is_current
FROM g GROUP BY cnpj_basico, cnpj_ordem, situ_cad, cnae_fisc_prin, uf, municipio, island"""

BRANCH_OPENINGS_SQL = """WITH p AS (
  SELECT DISTINCT cnpj_basico, cnpj_ordem, municipio FROM monthly_registry WHERE ref_month = '2026-09' AND situ_cad = '02'),
n AS (SELECT DISTINCT cnpj_basico, cnpj_ordem, municipio FROM monthly_registry WHERE ref_month = '2026-12' AND situ_cad = '02'),
o AS (SELECT * FROM n WHERE NOT EXISTS (SELECT 1 FROM monthly_registry m WHERE m.ref_month <= '2026-09'
        AND m.cnpj_basico = n.cnpj_basico AND m.cnpj_ordem = n.cnpj_ordem)),
c AS (SELECT cnpj_basico, count(DISTINCT cnpj_ordem) AS new_branches,
        count(DISTINCT municipio) FILTER (NOT EXISTS (
          SELECT 1 FROM p WHERE p.cnpj_basico = o.cnpj_basico AND p.municipio = o.municipio)) AS new_cities
      FROM o GROUP BY 1)
SELECT cnpj_basico, b.n AS branches_before, a.n AS branches_after, new_branches, new_cities
FROM c JOIN (SELECT cnpj_basico, count(DISTINCT cnpj_ordem) AS n FROM p GROUP BY 1) b USING (cnpj_basico)
JOIN (SELECT cnpj_basico, count(DISTINCT cnpj_ordem) AS n FROM n GROUP BY 1) a USING (cnpj_basico)"""
