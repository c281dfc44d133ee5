"""Market-sizing, profile, graph, approximate and learned jobs over the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjflow.layouts import RELEASE_COL
from cnpjflow.operators import analytics as AN
from cnpjflow.operators import approx as AP
from cnpjflow.operators import graph as G
from cnpjflow.operators import learning as ML
from cnpjflow.operators import resolution as RS
from cnpjflow.operators import similarity as SIM
from cnpjflow.operators.history import current_establishments
from cnpjflow.plans import duck
from cnpjflow.plans.common import NEWEST, SKEW_ROWS, hot_roots
from cnpjflow.sources.registry import load_registry, read_municipios, read_table


def _current(spark: SparkSession, tables: str, upto: str | None = None) -> DataFrame:
    return current_establishments(read_table(spark, tables, "estabelecimentos"), upto)


def active_count_by_city_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Currently active establishments and companies per city and main activity."""
    return AN.active_count_by_city_activity(_current(spark, tables, "municipio"), read_municipios(spark, tables))


def company_profile(spark: SparkSession, tables: str) -> DataFrame:
    """One wide current row per company root."""
    reg = load_registry(spark, tables)
    return AN.company_profile(reg.empresas, current_establishments(reg.estabelecimentos, "municipio"), reg.socios)


def largest_chains_top_k(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """Top companies by currently active establishments."""
    return AN.largest_chains(_current(spark, tables, "municipio"), k)


def partners_in_many_companies(spark: SparkSession, tables: str, min_companies: int = 3) -> DataFrame:
    """People who are partners in several companies."""
    return AN.partners_in_many_companies(read_table(spark, tables, "socios"), min_companies)


def shared_contact_emails(spark: SparkSession, tables: str, min_companies: int = 10) -> DataFrame:
    """Emails shared by many companies (offices)."""
    return AN.shared_contact_emails(read_table(spark, tables, "estabelecimentos"), min_companies)


def top_email_domains(spark: SparkSession, tables: str, k: int = 50) -> DataFrame:
    """Top email domains by distinct companies."""
    return AN.top_email_domains(read_table(spark, tables, "estabelecimentos"), k)


def openings_and_closures_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Openings and closures per month and state from current versions."""
    return AN.openings_and_closures(_current(spark, tables, "uf"))


def secondary_activity_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Active establishments per activity code as main and as secondary activity."""
    return AN.secondary_activity_counts(_current(spark, tables, "cnae_fisc_sec"))


def area_code_state_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Current establishments whose phone area code is of another state than their address."""
    return AN.area_code_state_mismatch(_current(spark, tables, "dd1"))


def closure_age_by_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Age at closure per activity division."""
    return AN.closure_age_by_activity(_current(spark, tables, "cnae_fisc_prin"))


def partners_per_company_distribution(spark: SparkSession, tables: str, release: str = NEWEST) -> DataFrame:
    """Companies per number of partners in one release."""
    reg = load_registry(spark, tables, release)
    return AN.partners_per_company_distribution(reg.empresas, reg.socios)


def companies_by_legal_form_and_size(spark: SparkSession, tables: str, release: str = NEWEST) -> DataFrame:
    """Companies per legal form and size class in one release."""
    return AN.companies_by_legal_form_and_size(load_registry(spark, tables, release).empresas)


def capital_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Declared share capital per head-office state."""
    reg = load_registry(spark, tables)
    return AN.capital_by_state(reg.empresas, current_establishments(reg.estabelecimentos, "uf"))


def contact_quality_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Reachability of each city's currently active establishments (email, mobile, landline)."""
    return AN.contact_quality_by_city(_current(spark, tables), read_municipios(spark, tables))


def approx_distinct_companies_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct companies with an active establishment per city."""
    return AP.approx_distinct_companies_by_city(read_table(spark, tables, "estabelecimentos"))


def capital_quantiles_by_size(spark: SparkSession, tables: str, release: str = NEWEST) -> DataFrame:
    """Approximate capital quantiles per size class in one release."""
    return AP.capital_quantiles_by_size(load_registry(spark, tables, release).empresas)


def approx_top_email_domains(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Email domains above ``share`` of all establishment rows with a domain."""
    return AP.heavy_email_domains(read_table(spark, tables, "estabelecimentos"), share)


def corporate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Economic groups as connected components of ownership links."""
    return G.corporate_groups(read_table(spark, tables, "socios"))


def ultimate_parent_company(spark: SparkSession, tables: str) -> DataFrame:
    """Top-level owners of every owned company, with the shortest distance."""
    return G.ultimate_parents(read_table(spark, tables, "socios"))


def beneficial_owners(spark: SparkSession, tables: str) -> DataFrame:
    """People behind each company, directly or through the companies that own it."""
    return G.beneficial_owners(read_table(spark, tables, "socios"))


def establishment_survival(spark: SparkSession, tables: str) -> DataFrame:
    """Survival curve of each activity division, establishments still open included."""
    return AN.establishment_survival(_current(spark, tables))


def restarted_businesses(spark: SparkSession, tables: str) -> DataFrame:
    """People who run a company that opened after an earlier one of theirs had closed."""
    return AN.restarted_businesses(read_table(spark, tables, "socios"), _current(spark, tables))


def similar_company_names(spark: SparkSession, tables: str, release: str = NEWEST,
                          threshold: float = 0.8) -> DataFrame:
    """Pairs of companies of one release with near-identical legal names."""
    emp = load_registry(spark, tables, release).empresas
    names = emp.groupBy("cnpj_basico").agg(F.max("razao_soc").alias("name"))
    return SIM.similar_names(names, threshold)


def company_entity_resolution(spark: SparkSession, tables: str, skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """Clusters of company roots that are the same business."""
    reg = load_registry(spark, tables)
    return RS.company_entities(reg.empresas, current_establishments(reg.estabelecimentos, "email"),
                               hot=hot_roots(reg.estabelecimentos, skew_rows))


def partner_identity_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Partner rows linked to persons."""
    return RS.partner_identities(read_table(spark, tables, "socios"))


def activity_from_trade_name(spark: SparkSession, tables: str, skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """Activity division predicted from names, with a held-out split for accuracy."""
    reg = load_registry(spark, tables)
    return ML.activity_from_names(current_establishments(reg.estabelecimentos, "cnae_fisc_prin"), reg.empresas,
                                  hot=hot_roots(reg.estabelecimentos, skew_rows))


def closure_risk_score(spark: SparkSession, tables: str, skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """Closure probability of the newest release's active establishments."""
    reg = load_registry(spark, tables)
    releases = sorted(r[0] for r in reg.estabelecimentos.select(RELEASE_COL).distinct().collect())
    return ML.closure_risk(reg.estabelecimentos, reg.empresas, reg.socios, releases,
                           hot=hot_roots(reg.estabelecimentos, skew_rows))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views) that the tests compare jobs with.

ACTIVE_BY_CITY_ACTIVITY_SQL = f"""SELECT c.municipio, c.cnae_fisc_prin, m.nome AS municipio_nome, m.uf AS municipio_uf,
       count(*) AS active_establishments, count(DISTINCT c.cnpj_basico) AS active_companies
FROM {duck.CURRENT_EST} c LEFT JOIN municipios m ON m.codigo = c.municipio
WHERE c.situ_cad = '02' GROUP BY ALL"""

COMPANY_PROFILE_SQL = f"""WITH c AS {duck.CURRENT_EMP},
b AS (SELECT cnpj_basico, count(*) AS establishments, count(*) FILTER (WHERE situ_cad = '02') AS active_establishments,
             count(DISTINCT upper(uf)) AS states, max(municipio) FILTER (WHERE cnpj_ordem = '0001') AS head_office_municipio
      FROM {duck.CURRENT_EST} GROUP BY cnpj_basico),
lm AS (SELECT cnpj_basico, max(ref_month) AS m FROM socios GROUP BY cnpj_basico),
p AS (SELECT s.cnpj_basico, count(DISTINCT (s.id_socio, s.nom_socio, s.cnpj_cpf_socio)) AS partners
      FROM socios s JOIN lm ON lm.cnpj_basico = s.cnpj_basico AND lm.m = s.ref_month GROUP BY s.cnpj_basico)
SELECT c.cnpj_basico, c.razao_soc, c.nat_jurid, c.porte_empresa, c.capital_social,
       {duck.capital('c.capital_social')} AS capital_value,
       coalesce(b.establishments, 0) AS establishments, coalesce(b.active_establishments, 0) AS active_establishments,
       coalesce(b.states, 0) AS states, b.head_office_municipio, coalesce(p.partners, 0) AS partners
FROM c LEFT JOIN b USING (cnpj_basico) LEFT JOIN p USING (cnpj_basico)"""

LARGEST_CHAINS_SQL = f"""SELECT (row_number() OVER (ORDER BY n DESC, cnpj_basico))::INTEGER AS rank, cnpj_basico,
       n AS active_establishments, cities
FROM (SELECT cnpj_basico, count(*) AS n, count(DISTINCT municipio) AS cities FROM {duck.CURRENT_EST}
      WHERE situ_cad = '02' GROUP BY cnpj_basico)
ORDER BY n DESC, cnpj_basico LIMIT 100"""

PARTNERS_MANY_SQL = f"""SELECT partner_name, partner_doc, count(DISTINCT cnpj_basico) AS companies FROM (
  SELECT trim(regexp_replace(upper({duck.fold('nom_socio')}), ' +', ' ', 'g'), ' ') AS partner_name,
         cnpj_cpf_socio AS partner_doc, cnpj_basico
  FROM socios WHERE id_socio = '2')
WHERE partner_name <> '' AND partner_doc IS NOT NULL AND partner_doc <> ''
GROUP BY ALL HAVING count(DISTINCT cnpj_basico) >= 3"""

SHARED_EMAILS_SQL = """SELECT e AS email_norm, count(DISTINCT cnpj_basico) AS companies,
       count(DISTINCT (cnpj_basico, cnpj_ordem)) AS establishments
FROM (SELECT trim(lower(email), ' ') AS e, cnpj_basico, cnpj_ordem FROM estabelecimentos)
WHERE e IS NOT NULL AND e <> '' GROUP BY e HAVING count(DISTINCT cnpj_basico) >= 10"""

TOP_DOMAINS_SQL = """WITH d AS (
  SELECT split_part(e, '@', 2) AS domain, cnpj_basico, cnpj_ordem
  FROM (SELECT trim(lower(email), ' ') AS e, cnpj_basico, cnpj_ordem FROM estabelecimentos)
  WHERE length(e) - length(replace(e, '@', '')) = 1 AND split_part(e, '@', 1) <> '' AND split_part(e, '@', 2) <> '')
SELECT (row_number() OVER (ORDER BY companies DESC, domain))::INTEGER AS rank, domain, companies, establishments
FROM (SELECT domain, count(DISTINCT cnpj_basico) AS companies, count(DISTINCT (cnpj_basico, cnpj_ordem)) AS establishments
      FROM d GROUP BY domain)
ORDER BY companies DESC, domain LIMIT 50"""

OPENINGS_CLOSURES_SQL = f"""WITH c AS (SELECT upper(uf) AS state, {duck.real_date('dat_ini_ativ')} AS o,
                  CASE WHEN situ_cad = '08' THEN {duck.real_date('dat_sit_cad')} END AS x FROM {duck.CURRENT_EST}),
ev AS (SELECT strftime(o, '%Y-%m') AS month, state, 1 AS op, 0 AS cl FROM c WHERE o IS NOT NULL
       UNION ALL SELECT strftime(x, '%Y-%m'), state, 0, 1 FROM c WHERE x IS NOT NULL)
SELECT month, state, sum(op)::BIGINT AS openings, sum(cl)::BIGINT AS closures FROM ev GROUP BY ALL"""

SECONDARY_COUNTS_SQL = f"""WITH a AS (SELECT * FROM {duck.CURRENT_EST} WHERE situ_cad = '02'),
s AS (SELECT DISTINCT cnpj_basico, cnpj_ordem, trim(x, ' ') AS cnae
      FROM a, unnest(string_split(coalesce(cnae_fisc_sec, ''), ',')) t(x) WHERE trim(x, ' ') <> ''),
m AS (SELECT cnae_fisc_prin AS cnae, count(*) AS n FROM a WHERE cnae_fisc_prin IS NOT NULL GROUP BY 1),
sc AS (SELECT cnae, count(*) AS n FROM s GROUP BY 1)
SELECT coalesce(m.cnae, sc.cnae) AS cnae, coalesce(m.n, 0) AS as_main, coalesce(sc.n, 0) AS as_secondary
FROM m FULL OUTER JOIN sc ON m.cnae = sc.cnae"""

AREA_CODE_MISMATCH_SQL = f"""WITH k(key, code) AS (VALUES {duck.state_values()}),
d(ddd, uf) AS (VALUES {duck.ddd_values()})
SELECT c.cnpj_basico, c.cnpj_ordem, c.dd1, c.uf, d.uf AS code_state, k.code AS address_state
FROM {duck.CURRENT_EST} c JOIN d ON d.ddd = c.dd1 JOIN k ON k.key = lower({duck.fold('c.uf')})
WHERE d.uf <> k.code"""

CLOSURE_AGE_SQL = f"""WITH c AS (SELECT substr(cnae_fisc_prin, 1, 2) AS division,
    {duck.real_date('dat_sit_cad')} - {duck.real_date('dat_ini_ativ')} AS age
  FROM {duck.CURRENT_EST} WHERE situ_cad = '08')
SELECT division, count(*) AS closed, quantile_disc(age, 0.5)::INTEGER AS median_age_days, avg(age) AS mean_age_days
FROM c WHERE age IS NOT NULL AND age >= 0 GROUP BY division"""

PARTNERS_DISTRIBUTION_SQL = """WITH c AS (SELECT DISTINCT cnpj_basico FROM empresas WHERE ref_month = '2026-12'),
p AS (SELECT cnpj_basico, count(*) AS n FROM (SELECT DISTINCT * FROM socios WHERE ref_month = '2026-12')
      GROUP BY cnpj_basico)
SELECT coalesce(p.n, 0) AS partners, count(*) AS companies FROM c LEFT JOIN p USING (cnpj_basico) GROUP BY 1"""

LEGAL_FORM_SIZE_SQL = """SELECT nat_jurid, porte_empresa, count(DISTINCT cnpj_basico) AS companies
FROM empresas WHERE ref_month = '2026-12' GROUP BY ALL"""

CAPITAL_BY_STATE_SQL = f"""WITH c AS (SELECT cnpj_basico, {duck.capital('capital_social')} AS cap FROM {duck.CURRENT_EMP}),
h AS (SELECT cnpj_basico, upper(uf) AS state FROM {duck.CURRENT_EST} WHERE cnpj_ordem = '0001')
SELECT h.state, count(*) AS companies, sum(c.cap)::DECIMAL(38,2) AS total_capital
FROM c LEFT JOIN h USING (cnpj_basico) WHERE c.cap IS NOT NULL GROUP BY h.state"""

CONTACT_QUALITY_SQL = f"""WITH k(ddd, uf) AS (VALUES {duck.ddd_values()}),
a AS (SELECT municipio, email, regexp_replace(telefone1, '[^0-9]', '', 'g') AS d, dd1
      FROM {duck.CURRENT_EST} WHERE situ_cad = '02'),
b AS (SELECT *, CASE WHEN length(d) IN (12, 13) AND starts_with(d, '55') THEN substr(d, 3) ELSE d END AS d2 FROM a),
c AS (SELECT *, CASE WHEN length(d2) IN (10, 11) THEN substr(d2, 1, 2)
                     WHEN length(d2) IN (8, 9) THEN regexp_replace(dd1, '^0', '') END AS area,
                CASE WHEN length(d2) IN (10, 11) THEN substr(d2, 3) WHEN length(d2) IN (8, 9) THEN d2 END AS num
      FROM b),
e AS (SELECT c.*, regexp_matches(email, {duck.q(duck.EMAIL_RE)}) AS email_ok,
             CASE WHEN k.ddd IS NULL THEN NULL
                  WHEN length(num) = 8 AND substr(num, 1, 1) BETWEEN '2' AND '5' THEN 'fixo'
                  WHEN length(num) = 9 AND substr(num, 1, 1) = '9' THEN 'mobile' END AS kind
      FROM c LEFT JOIN k ON k.ddd = c.area),
g AS (SELECT municipio, count(*) AS active_establishments, count(*) FILTER (WHERE email_ok) AS with_email,
             count(*) FILTER (WHERE kind = 'mobile') AS with_mobile, count(*) FILTER (WHERE kind = 'fixo') AS with_landline,
             count(*) FILTER (WHERE coalesce(email_ok, false) OR kind IS NOT NULL) AS contactable
      FROM e GROUP BY municipio)
SELECT g.municipio, m.nome AS municipio_nome, m.uf AS municipio_uf, active_establishments, with_email, with_mobile,
       with_landline, contactable, contactable / active_establishments AS contactable_share
FROM g LEFT JOIN municipios m ON m.codigo = g.municipio"""

_EDGES = """(SELECT DISTINCT cnpj_basico AS child, substr(cnpj_cpf_socio, 1, 8) AS parent FROM socios
   WHERE id_socio = '1' AND regexp_matches(cnpj_cpf_socio, '^[0-9]{14}$') AND cnpj_basico <> substr(cnpj_cpf_socio, 1, 8))"""

CORPORATE_GROUPS_SQL = f"""WITH RECURSIVE e AS (SELECT child AS a, parent AS b FROM {_EDGES} UNION SELECT parent, child FROM {_EDGES}),
r(node, other) AS (SELECT a, a FROM e UNION SELECT r.node, e.b FROM r JOIN e ON e.a = r.other),
g AS (SELECT node, min(other) AS group_id FROM r GROUP BY node)
SELECT node AS cnpj_basico, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g"""

ULTIMATE_PARENT_SQL = f"""WITH RECURSIVE e AS {_EDGES},
r(start, node, depth) AS (SELECT child, parent, 1 FROM e
  UNION SELECT r.start, e.parent, r.depth + 1 FROM r JOIN e ON e.child = r.node WHERE r.depth < 64),
tops AS (SELECT DISTINCT parent AS node FROM e WHERE parent NOT IN (SELECT child FROM e))
SELECT start AS cnpj_basico, r.node AS ultimate_parent, min(depth)::INTEGER AS depth
FROM r JOIN tops ON tops.node = r.node GROUP BY ALL"""

BENEFICIAL_OWNERS_SQL = f"""WITH RECURSIVE e AS {_EDGES},
p AS (SELECT DISTINCT cnpj_basico, cnpj_cpf_socio AS owner_doc,
        trim(regexp_replace(upper({duck.fold('nom_socio')}), ' +', ' ', 'g'), ' ') AS owner_name
      FROM socios WHERE id_socio IN ('2', '3')),
r(start, node, depth) AS (SELECT DISTINCT cnpj_basico, cnpj_basico, 1 FROM socios
  UNION SELECT r.start, e.parent, r.depth + 1 FROM r JOIN e ON e.child = r.node WHERE r.depth < 64)
SELECT start AS cnpj_basico, owner_name, owner_doc, min(depth)::INTEGER AS depth
FROM r JOIN p ON p.cnpj_basico = r.node WHERE owner_name <> '' GROUP BY ALL"""

SURVIVAL_SQL = f"""WITH c AS {duck.CURRENT_EST},
d AS (SELECT substr(cnae_fisc_prin, 1, 2) AS division, situ_cad = '08' AS gone, {duck.real_date('dat_ini_ativ')} AS a,
             CASE WHEN situ_cad = '08' THEN {duck.real_date('dat_sit_cad')} ELSE CAST(ref_month || '-01' AS DATE) END AS b FROM c),
e AS (SELECT division, gone, (year(b) - year(a)) * 12 + month(b) - month(a) AS age FROM d WHERE a IS NOT NULL AND b IS NOT NULL),
n AS (SELECT division, age, count(*) AS n, count(*) FILTER (gone) AS closed FROM e WHERE age >= 0 GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY division ORDER BY age DESC) AS at_risk FROM n)
SELECT division, age AS age_months, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY division ORDER BY age) AS survival FROM r WHERE closed > 0"""

RESTARTED_SQL = f"""WITH c AS {duck.CURRENT_EST},
h AS (SELECT cnpj_basico, situ_cad, {duck.real_date('dat_ini_ativ')} AS opened, {duck.real_date('dat_sit_cad')} AS closed
      FROM c WHERE cnpj_ordem = '0001'),
p AS (SELECT DISTINCT cnpj_basico, trim(regexp_replace(upper({duck.fold('nom_socio')}), ' +', ' ', 'g'), ' ') AS partner_name,
             cnpj_cpf_socio AS partner_doc FROM socios WHERE id_socio = '2')
SELECT n.cnpj_basico, n.partner_name, n.partner_doc, a.opened AS opened_on, o.cnpj_basico AS previous_cnpj, b.closed AS closed_on
FROM p n JOIN h a ON a.cnpj_basico = n.cnpj_basico AND a.situ_cad = '02'
JOIN p o ON o.partner_name = n.partner_name AND o.partner_doc = n.partner_doc
JOIN h b ON b.cnpj_basico = o.cnpj_basico AND b.situ_cad = '08' AND b.closed <= a.opened
WHERE n.partner_name <> '' AND n.partner_doc <> ''
QUALIFY row_number() OVER (PARTITION BY n.cnpj_basico, n.partner_name, n.partner_doc ORDER BY b.closed DESC, o.cnpj_basico) = 1"""
