"""The prospects-and-leads pipeline and its segment variants, as whole jobs.

Every job takes the Spark session and the folder holding the registry tables (Parquet files
``empresas``, ``estabelecimentos``, ``socios``, ``municipios``, ``raw_lines``), and returns a
DataFrame.  Jobs that store or export data write under ``target`` (a new folder under the
session's checkpoint root when not given) and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjflow.layouts import RELEASE_COL, schema_of
from cnpjflow.operators import leads as L
from cnpjflow.operators import prospects as P
from cnpjflow.operators import segments as S
from cnpjflow.plans import duck
from cnpjflow.plans.common import NEWEST, PREVIOUS, SKEW_ROWS, hot_roots, output_root
from cnpjflow.session import scratch_path
from cnpjflow.sources import sinks
from cnpjflow.sources.registry import Registry, load_registry, read_municipios, read_table


def _prospects(registry: Registry, segment: P.Segment, load_month: str, skew_rows: int | None,
               extra: list[str] | None = None) -> DataFrame:
    active = P.filter_active(registry.estabelecimentos, segment)
    return P.join_prospects(registry, active, load_month, extra, hot_roots(active, skew_rows, registry.socios))


def build_prospects(spark: SparkSession, tables: str, target: str | None = None, release: str = NEWEST,
                    load_month: str = NEWEST, segment: P.Segment = P.DEFAULT_SEGMENT,
                    skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """Store the prospects table of one release as Parquet (replacing it) and return it."""
    registry = load_registry(spark, tables, release)
    path = f"{output_root(spark, target, 'prospects')}/prospects"
    return sinks.store_table(_prospects(registry, segment, load_month, skew_rows), path)


def build_leads(spark: SparkSession, tables: str, target: str | None = None, release: str = NEWEST,
                load_month: str = NEWEST, segment: P.Segment = P.DEFAULT_SEGMENT,
                skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """Leads of the segment, exported as one CSV file with a header (replacing the folder).

    Only the segment's establishments are joined: the city and activity filters are applied
    before the joins, which gives the same rows as filtering the full prospects table."""
    root = output_root(spark, target, "leads")
    registry = load_registry(spark, tables, release)
    est = S.segment_establishments(registry, segment)
    leads = L.build_leads(P.join_prospects(registry, est, load_month, hot=hot_roots(est, skew_rows, registry.socios)), segment)
    stored = sinks.store_table(leads, f"{root}/leads_table")
    sinks.export_csv(stored, f"{root}/leads_csv", labels=L.EXPORT_LABELS)
    return stored


def registry_to_leads_run(spark: SparkSession, tables: str, target: str | None = None, release: str = NEWEST,
                          load_month: str = NEWEST, segment: P.Segment = P.DEFAULT_SEGMENT,
                          snapshots: bool = False, skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """The whole run: registry -> (snapshots) -> stored prospects -> exported leads.

    Reruns are safe: each output is replaced as a whole, and the leads are read from the
    stored prospects, never from a half-written table."""
    root = output_root(spark, target, "run")
    registry = load_registry(spark, tables, release)
    if snapshots:
        for name, df in (("empresas", registry.empresas), ("estabelecimentos", registry.estabelecimentos),
                         ("socios", registry.socios)):
            sinks.write_snapshot(df, f"{root}/snapshots/{name}", load_month)
    prospects = sinks.store_table(_prospects(registry, segment, load_month, skew_rows), f"{root}/prospects")
    leads = L.build_leads(prospects, segment)
    sinks.export_csv(leads, f"{root}/leads", labels=L.EXPORT_LABELS)
    return leads


def stage_joins(registry: Registry, segment: P.Segment) -> tuple[DataFrame, Registry]:
    """The segment's active establishments, and the registry, for datasets that are parsed from text.

    Establishments and partners are needed twice, to measure the joins and for the joins themselves.
    What these read is stored once under the session's checkpoint root, so that no file is parsed again."""
    root = scratch_path(registry.socios.sparkSession, "staged")
    active = sinks.store_table(P.filter_active(registry.estabelecimentos, segment).select(*P.EST_COLUMNS), f"{root}/active")
    partners = sinks.store_table(registry.socios.select("cnpj_basico", "id_socio", "nom_socio"), f"{root}/socios")
    return active, Registry(registry.empresas, active, partners)


def run_pipeline(spark: SparkSession, source: str, target: str, segment: P.Segment = P.DEFAULT_SEGMENT,
                 as_of: str | None = None, snapshots: bool = False, skew_rows: int | None = SKEW_ROWS,
                 **reader_options: str) -> DataFrame:
    """The whole run from registry CSV folders (``source/Empresas``, ``Estabelecimentos``,
    ``Socios``; headerless, ``;``-separated, ISO-8859-1) to stored prospects and exported leads.

    ``as_of`` is the load month (``yyyy-MM``; today when None).  Files carry no release column,
    so every row read belongs to the run's release."""
    from cnpjflow.sources.delimited import load_registry_files

    month = as_of[:7] if as_of else spark.range(1).select(F.date_format(F.current_date(), "yyyy-MM")).first()[0]
    registry = load_registry_files(spark, source, **reader_options)
    if snapshots:  # the joins then read the snapshots
        registry = Registry(*[sinks.write_snapshot(df, f"{target}/snapshots/{name}", month) for name, df in (
            ("empresas", registry.empresas), ("estabelecimentos", registry.estabelecimentos), ("socios", registry.socios))])
        active = P.filter_active(registry.estabelecimentos, segment)
    else:
        active, registry = stage_joins(registry, segment)
    prospects = P.join_prospects(registry, active, month, hot=hot_roots(active, skew_rows, registry.socios))
    stored = sinks.store_table(prospects, f"{target}/prospects")
    leads = L.build_leads(stored, segment)
    sinks.export_csv(leads, f"{target}/leads", labels=L.EXPORT_LABELS)
    return leads


def snapshot_registry_month(spark: SparkSession, tables: str, target: str | None = None,
                            month: str = NEWEST) -> DataFrame:
    """Monthly Parquet snapshots of the three datasets, partitioned by load month.

    Only the month's partition is replaced on rerun.  Returns the establishment snapshot."""
    root = output_root(spark, target, "snapshots")
    registry = load_registry(spark, tables, month)
    out = None
    for name, df in (("empresas", registry.empresas), ("socios", registry.socios),
                     ("estabelecimentos", registry.estabelecimentos)):
        out = sinks.write_snapshot(df, f"{root}/{name}", month)
    return out


def store_release_prospects(registry: Registry, path: str, releases: list[str],
                            segment: P.Segment = P.DEFAULT_SEGMENT, skew_rows: int | None = SKEW_ROWS) -> None:
    """Replace the prospects of the named releases in the table at ``path``; leave all others.

    All releases are joined in one pass over the tables, each with its own companies and partners.
    A release that now has no prospects ends up empty."""
    keep = F.col(RELEASE_COL).isin(releases)
    keyed = P.key_by_release(Registry(registry.empresas.where(keep), registry.estabelecimentos.where(keep), registry.socios.where(keep)))
    active = P.filter_active(keyed.estabelecimentos, segment)
    hot = hot_roots(active, skew_rows, keyed.socios, "release_root")
    sinks.write_partitions(P.join_release_prospects(keyed, active, hot), path, "dat_ref_carga", releases)


def read_release_prospects(spark: SparkSession, path: str) -> DataFrame:
    """The prospects that :func:`store_release_prospects` keeps at ``path``."""
    return sinks.read_partitioned(schema_of(P.PROSPECT_COLUMNS), spark, path, "dat_ref_carga")


def prospects_by_release(spark: SparkSession, tables: str, target: str | None = None,
                         segment: P.Segment = P.DEFAULT_SEGMENT, skew_rows: int | None = SKEW_ROWS,
                         releases: list[str] | None = None) -> DataFrame:
    """Prospects of every release side by side, partitioned by load month (= release).

    ``releases`` names the releases to rebuild; by default, all that have establishments."""
    path = f"{output_root(spark, target, 'prospects_by_release')}/prospects"
    registry = load_registry(spark, tables)
    if releases is None:
        releases = sorted(r[0] for r in registry.estabelecimentos.select(RELEASE_COL).distinct().collect())
    store_release_prospects(registry, path, releases, segment, skew_rows)
    return read_release_prospects(spark, path)


def export_segment_leads(spark: SparkSession, tables: str, target: str | None = None, release: str = NEWEST,
                         segment: P.Segment = P.Segment(activities=("9609207", "4789004")),
                         skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """Leads of a multi-activity segment; one CSV file with a header per activity."""
    root = output_root(spark, target, "segment_leads")
    registry = load_registry(spark, tables, release)
    est = S.segment_establishments(registry, segment)
    leads = sinks.store_table(S.export_segment_leads(registry, segment, hot_roots(est, skew_rows, registry.socios)),
                              f"{root}/leads_table")
    (
        leads.repartition("cnae_fisc_prin")
        .withColumnsRenamed(L.EXPORT_LABELS)
        .write.mode("overwrite").option("header", True)
        .partitionBy("cnae_fisc_prin")
        .csv(f"{root}/leads_csv")
    )
    return leads


def leads_by_city_activity(spark: SparkSession, tables: str, target: str | None = None, release: str = NEWEST,
                           segment: P.Segment = P.DEFAULT_SEGMENT, skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """Leads for every city and main activity of the segment's states, one folder per segment.

    The leads are stored once as a flat table, from which the segment folders are written and
    which is returned, so the job never lists thousands of folders that it just wrote.  A rerun
    replaces all segments, including those that no longer have leads."""
    root = output_root(spark, target, "leads_by_segment")
    registry = load_registry(spark, tables, release)
    est = P.filter_active(registry.estabelecimentos, segment).where(F.col("email").isNotNull())
    leads = S.leads_by_city_activity(registry, read_municipios(spark, tables), segment, hot_roots(est, skew_rows, registry.socios))
    leads = sinks.store_table(leads, f"{root}/leads_table")
    sinks.write_segments(leads, f"{root}/leads", ["municipio", "cnae_fisc_prin"])
    return leads


def segment_lead_counts(spark: SparkSession, tables: str, release: str = NEWEST,
                        segment: P.Segment = P.DEFAULT_SEGMENT, skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """Prospect rows, lead rows, distinct emails and establishments per (city, activity)."""
    registry = load_registry(spark, tables, release)
    return S.segment_lead_counts(_prospects(registry, segment, release, skew_rows))


def leads_including_secondary_activity(spark: SparkSession, tables: str, release: str = NEWEST,
                                       segment: P.Segment = P.DEFAULT_SEGMENT,
                                       skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """Segment leads matched on the main or on a secondary activity."""
    registry = load_registry(spark, tables, release)
    est = S.segment_establishments(registry, segment, main_only=False)
    return S.leads_including_secondary(registry, segment, hot_roots(est, skew_rows, registry.socios))


def _segment_leads(spark: SparkSession, tables: str, release: str, segment: P.Segment,
                   skew_rows: int | None) -> DataFrame:
    registry = load_registry(spark, tables, release)
    est = S.segment_establishments(registry, segment)
    return L.build_leads(P.join_prospects(registry, est, release, hot=hot_roots(est, skew_rows, registry.socios)), segment)


def distinct_lead_contacts(spark: SparkSession, tables: str, release: str = NEWEST,
                           segment: P.Segment = P.DEFAULT_SEGMENT, skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """One outreach row per establishment and normalised email, with the partner first names."""
    return S.distinct_lead_contacts(_segment_leads(spark, tables, release, segment, skew_rows))


def new_leads_since_previous_release(spark: SparkSession, tables: str, newest: str = NEWEST,
                                     previous: str = PREVIOUS, segment: P.Segment = P.DEFAULT_SEGMENT,
                                     skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """(full tax id, email) pairs in the newest release's leads but not in the previous one's."""
    return S.new_leads(_segment_leads(spark, tables, newest, segment, skew_rows),
                       _segment_leads(spark, tables, previous, segment, skew_rows))


def segment_leads_without_shared_emails(spark: SparkSession, tables: str, release: str = NEWEST,
                                        segment: P.Segment = P.DEFAULT_SEGMENT, min_companies: int = 10,
                                        skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """Segment leads without office emails (emails used by ``min_companies`` or more company
    roots across all releases), so outreach reaches the business rather than its accountant."""
    from cnpjflow.operators.analytics import shared_contact_emails

    shared = shared_contact_emails(read_table(spark, tables, "estabelecimentos"), min_companies)
    return S.without_shared_emails(_segment_leads(spark, tables, release, segment, skew_rows), shared)


def outreach_sample(spark: SparkSession, tables: str, release: str = NEWEST, segment: P.Segment = P.DEFAULT_SEGMENT,
                    per_city: int = 50, seed: int = 1) -> DataFrame:
    """A random trial group of up to ``per_city`` contacts in every city of the segment's states."""
    return S.outreach_sample(load_registry(spark, tables, release), segment, per_city, seed)


def enriched_prospects(spark: SparkSession, tables: str, release: str = NEWEST, load_month: str = NEWEST,
                       segment: P.Segment = P.DEFAULT_SEGMENT, skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """Prospects with the first phone, email and phone quality, and the city name."""
    registry = load_registry(spark, tables, release)
    hot = hot_roots(P.filter_active(registry.estabelecimentos, segment), skew_rows, registry.socios)
    return S.enriched_prospects(registry, read_municipios(spark, tables), segment, load_month, hot)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views) that the tests compare jobs with.

PROSPECTS_SQL = duck.prospects()

LEADS_SQL = duck.leads()

SNAPSHOT_MONTH_SQL = "SELECT *, ref_month AS data_atualizacao FROM estabelecimentos WHERE ref_month = '2026-12'"

PROSPECTS_BY_RELEASE_SQL = duck.prospects(by_release=True)

SEGMENT_LEADS_SQL = f"""SELECT {duck.lead_columns()}, p.cnae_fisc_prin FROM ({duck.prospects()}) p
WHERE p.email IS NOT NULL AND p.municipio = '7107' AND p.cnae_fisc_prin IN ('9609207', '4789004')"""

LEADS_BY_CITY_ACTIVITY_SQL = f"""SELECT p.municipio, p.cnae_fisc_prin,
       {duck.lead_columns("m.nome || ', ' || m.uf || ', Brazil'")}
FROM ({duck.prospects()}) p LEFT JOIN municipios m ON m.codigo = p.municipio
WHERE p.email IS NOT NULL"""

SEGMENT_LEAD_COUNTS_SQL = f"""SELECT municipio, cnae_fisc_prin, count(*) AS prospect_rows,
       count(email) AS lead_rows, count(DISTINCT email) AS distinct_emails,
       count(DISTINCT (cnpj_basico, cnpj_completo)) AS establishments
FROM ({duck.prospects()}) GROUP BY ALL"""

LEADS_WITH_SECONDARY_SQL = f"""SELECT {duck.lead_columns()},
       CASE WHEN p.cnae_fisc_prin = '9609207' THEN 'main' ELSE 'secondary' END AS match
FROM ({duck.prospects(extra_est=", e.cnae_fisc_sec")}) p
WHERE p.email IS NOT NULL AND p.municipio = '7107'
  AND (p.cnae_fisc_prin = '9609207'
       OR list_contains(list_transform(string_split(coalesce(p.cnae_fisc_sec, ''), ','), lambda x: trim(x, ' ')), '9609207'))"""

DISTINCT_LEAD_CONTACTS_SQL = f"""SELECT CNPJ_COMPLETO, trim(lower(email), ' ') AS email_norm,
       list_sort(list_distinct(list(first_name) FILTER (WHERE first_name IS NOT NULL))) AS first_names,
       count(*) AS lead_rows
FROM ({duck.leads()}) GROUP BY ALL"""

NEW_LEADS_SQL = f"""SELECT DISTINCT CNPJ_COMPLETO, email FROM ({duck.leads('2026-12')})
EXCEPT SELECT DISTINCT CNPJ_COMPLETO, email FROM ({duck.leads('2026-11')})"""

LEADS_WITHOUT_SHARED_EMAILS_SQL = f"""SELECT l.* FROM ({duck.leads()}) l
WHERE trim(lower(l.email), ' ') IS NULL OR trim(lower(l.email), ' ') NOT IN (
  SELECT trim(lower(email), ' ') FROM estabelecimentos WHERE trim(lower(email), ' ') <> ''
  GROUP BY 1 HAVING count(DISTINCT cnpj_basico) >= 10)"""

ENRICHED_PROSPECTS_SQL = f"""SELECT p.* EXCLUDE (dd1, telefone1), p.dd1, p.telefone1,
       CASE WHEN p.email IS NULL OR p.email = '' THEN 'missing'
            WHEN regexp_matches(p.email, {duck.q(duck.EMAIL_RE)}) THEN 'valid' ELSE 'invalid' END AS email_status,
       CASE WHEN p.dd1 || p.telefone1 IS NULL THEN NULL
            WHEN length(p.dd1 || p.telefone1) = 11 AND substr(p.dd1 || p.telefone1, 3, 1) = '9' THEN 'mobile'
            WHEN length(p.dd1 || p.telefone1) = 10 THEN 'fixo' ELSE '0' END AS phone1_type,
       m.nome AS municipio_nome
FROM ({duck.prospects(extra_est=", e.dd1, e.telefone1")}) p LEFT JOIN municipios m ON m.codigo = p.municipio"""
