"""Validation and standardisation jobs over whole registry tables.

Each job keeps every input row (repeats included), appends its result columns and returns the
key columns with them.  They are narrow transformations: no shuffle, one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjflow.functions import quality as Q
from cnpjflow.functions import rules as R
from cnpjflow.functions.sql import CLEANSE_REGISTRY_SQL, register_functions, register_views
from cnpjflow.operators.profiling import key_verdicts
from cnpjflow.plans import duck
from cnpjflow.plans.common import output_root
from cnpjflow.sources.registry import read_municipios, read_table

_EST_KEYS = ["cnpj_basico", "cnpj_ordem", "ref_month"]


def _est(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "estabelecimentos")


def validate_partner_cpf(spark: SparkSession, tables: str) -> DataFrame:
    """Partners' personal tax ids: clean 11 digits and a status."""
    soc = read_table(spark, tables, "socios").select("cnpj_basico", "ref_month", "cnpj_cpf_socio")
    return Q.validate_cpf(soc, "cnpj_cpf_socio")


def classify_establishment_phones(spark: SparkSession, tables: str) -> DataFrame:
    """First phone (area code in front) classified as mobile, fixo or '0'."""
    est = _est(spark, tables).select(*_EST_KEYS, "dd1", "telefone1")
    return Q.classify_phones(est, F.concat("dd1", "telefone1"), "phone1_type")


def validate_establishment_emails(spark: SparkSession, tables: str) -> DataFrame:
    """Emails checked against an address pattern anchored at the start."""
    return Q.validate_emails(_est(spark, tables).select(*_EST_KEYS, "email"), "email")


def standardize_establishment_states(spark: SparkSession, tables: str) -> DataFrame:
    """State values resolved to the two-letter code."""
    return Q.standardize_states(_est(spark, tables).select(*_EST_KEYS, "uf"), "uf")


def strip_phone_country_code(spark: SparkSession, tables: str) -> DataFrame:
    """Phones without a leading 55 before a full area code and number."""
    df = _est(spark, tables).select(*_EST_KEYS, "telefone1", "telefone2", "fax")
    for c in ("telefone1", "telefone2", "fax"):
        df = Q.strip_country_code(df, c)
    return df.select(*_EST_KEYS, "telefone1", "telefone1_clean", "telefone2", "telefone2_clean", "fax", "fax_clean")


def validate_area_codes(spark: SparkSession, tables: str) -> DataFrame:
    """First area code checked against the national list, with its state."""
    return Q.validate_area_codes(_est(spark, tables).select(*_EST_KEYS, "dd1"), "dd1")


def expand_street_types(spark: SparkSession, tables: str) -> DataFrame:
    """Street types upper-cased with abbreviations expanded."""
    return Q.expand_street_types(_est(spark, tables).select(*_EST_KEYS, "tip_logradouro"), "tip_logradouro")


def strip_street_prefix(spark: SparkSession, tables: str) -> DataFrame:
    """Street names without a leading street type."""
    return Q.strip_street_prefix(_est(spark, tables).select(*_EST_KEYS, "logradouro"), "logradouro")


def cleanse_establishment_contacts(spark: SparkSession, tables: str) -> DataFrame:
    """Email, area code and first phone validated together, with a contactable flag."""
    df = _est(spark, tables).select(*_EST_KEYS, "email", "dd1", "telefone1")
    df = Q.validate_emails(df, "email")
    df = Q.validate_area_codes(df, "dd1")
    df = Q.strip_country_code(df, "telefone1")
    df = Q.classify_phones(df, F.concat("dd1", "telefone1_clean"), "phone1_type")
    contactable = (F.col("email_status") == "valid") | (
        F.col("phone1_type").isin("mobile", "fixo") & (F.col("dd1_status") == "valid")
    )
    return df.select(
        *_EST_KEYS, "email_clean", "email_status", "dd1_clean", "dd1_status", "dd1_uf", "telefone1_clean",
        "phone1_type", F.coalesce(contactable, F.lit(False)).alias("contactable"),
    )


def cleanse_establishment_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """State, street type and street name standardised, with the municipality's name and state."""
    df = _est(spark, tables).select(*_EST_KEYS, "uf", "tip_logradouro", "logradouro", "numero", "complemento",
                                    "bairro", "cep", "municipio")
    df = Q.standardize_states(df, "uf")
    df = Q.expand_street_types(df, "tip_logradouro")
    df = Q.strip_street_prefix(df, "logradouro")
    # The municipality lookup has one row per code.
    cities = read_municipios(spark, tables).select(
        F.col("codigo").alias("__code"), F.col("nome").alias("municipio_nome"), F.col("uf").alias("municipio_uf")
    )
    df = df.join(cities, F.col("municipio") == F.col("__code"), "left")
    matches = F.when(F.col("uf_clean").isNotNull() & F.col("municipio_uf").isNotNull(),
                     F.col("uf_clean") == F.col("municipio_uf"))
    return df.select(
        *_EST_KEYS, "uf_clean", "uf_status", "tip_logradouro_clean", "logradouro_clean", "numero", "complemento",
        "bairro", "cep", "municipio", "municipio_nome", "municipio_uf", matches.alias("uf_matches"),
    )


def validate_registry_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Status and opening dates parsed from yyyyMMdd, with statuses and an order check."""
    df = _est(spark, tables).select(*_EST_KEYS, "dat_sit_cad", "dat_ini_ativ")
    df = Q.validate_dates(Q.validate_dates(df, "dat_sit_cad"), "dat_ini_ativ")
    both = (F.col("dat_sit_cad_status") == "valid") & (F.col("dat_ini_ativ_status") == "valid")
    return df.select(
        *_EST_KEYS, "dat_sit_cad_date", "dat_sit_cad_status", "dat_ini_ativ_date", "dat_ini_ativ_status",
        F.when(both, F.col("dat_sit_cad_date") < F.col("dat_ini_ativ_date")).alias("status_before_opening"),
    )


def parse_company_capital(spark: SparkSession, tables: str) -> DataFrame:
    """Share capital text to an exact decimal with a status."""
    emp = read_table(spark, tables, "empresas").select("cnpj_basico", "ref_month", "capital_social")
    return Q.parse_capital(emp, "capital_social")


def normalize_phone_numbers(spark: SparkSession, tables: str) -> DataFrame:
    """First phone as one international number (+55, area code, number) with type and status."""
    df = _est(spark, tables).select(*_EST_KEYS, "dd1", "telefone1")
    return df.select(
        *df.columns,
        F.expr(R.phone_e164("dd1", "telefone1")).alias("phone_e164"),
        F.expr(R.phone_kind("dd1", "telefone1")).alias("phone_type"),
        F.expr(R.phone_status("dd1", "telefone1")).alias("phone_status"),
    )


def validate_establishment_keys(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Key parts and status validated on load; failing rows go to a quarantine table.

    The verdict is a cheap expression over each row, so each write (quarantine with reasons, valid
    rows unchanged) and the returned rows compute it while they scan the table."""
    root = output_root(spark, target, "key_check")
    verdicts = key_verdicts(_est(spark, tables))
    verdicts.where(~F.col("valid")).write.mode("overwrite").parquet(f"{root}/quarantine")
    verdicts.where(F.col("valid")).drop("valid", "reason").write.mode("overwrite").parquet(f"{root}/valid")
    return verdicts.select("cnpj_basico", "cnpj_ordem", "cnpj_dv", "situ_cad", "ref_month", "valid", "reason")


def register_cleansing_functions(spark: SparkSession, tables: str) -> DataFrame:
    """Register the eight SQL cleansing functions and the registry views, then cleanse in SQL."""
    register_functions(spark)
    register_views({"estabelecimentos": _est(spark, tables), "socios": read_table(spark, tables, "socios")})
    return spark.sql(CLEANSE_REGISTRY_SQL)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, over the registry tables as views) that the tests compare jobs with.

def _cpf_check(d: str, n: int) -> str:
    terms = " + ".join(f"(ascii(substr({d}, {i}, 1)) - 48) * {n + 2 - i}" for i in range(1, n + 1))
    return f"((({terms}) * 10) % 11 % 10)"


_D = "regexp_replace(cnpj_cpf_socio, '[^0-9]', '', 'g')"

PARTNER_CPF_SQL = f"""WITH t AS (
  SELECT cnpj_basico, ref_month, cnpj_cpf_socio, {_D} AS d,
    CASE WHEN cnpj_cpf_socio IS NULL OR cnpj_cpf_socio = '' THEN 'missing'
         WHEN length({_D}) <> 11 THEN 'bad_length'
         WHEN {_D} = repeat(substr({_D}, 1, 1), 11) THEN 'repeated_digits'
         WHEN {_cpf_check(_D, 9)} <> ascii(substr({_D}, 10, 1)) - 48
           OR {_cpf_check(_D, 10)} <> ascii(substr({_D}, 11, 1)) - 48 THEN 'bad_checksum'
         ELSE 'valid' END AS st
  FROM socios)
SELECT cnpj_basico, ref_month, cnpj_cpf_socio, CASE WHEN st = 'valid' THEN d END AS cnpj_cpf_socio_clean,
       st AS cnpj_cpf_socio_status FROM t"""

_PHONE = ("CASE WHEN {p} IS NULL THEN NULL WHEN length({p}) = 11 AND substr({p}, 3, 1) = '9' THEN 'mobile' "
          "WHEN length({p}) = 10 THEN 'fixo' ELSE '0' END")

PHONE_TYPES_SQL = f"""SELECT cnpj_basico, cnpj_ordem, ref_month, dd1, telefone1,
       {_PHONE.format(p='(dd1 || telefone1)')} AS phone1_type FROM estabelecimentos"""

_EMAIL_STATUS = (f"CASE WHEN email IS NULL OR email = '' THEN 'missing' "
                 f"WHEN regexp_matches(email, {duck.q(duck.EMAIL_RE)}) THEN 'valid' ELSE 'invalid' END")

EMAILS_SQL = f"""SELECT cnpj_basico, cnpj_ordem, ref_month, email,
       CASE WHEN {_EMAIL_STATUS} = 'valid' THEN email END AS email_clean, {_EMAIL_STATUS} AS email_status
FROM estabelecimentos"""

STATES_SQL = f"""WITH k(key, code) AS (VALUES {duck.state_values()})
SELECT e.cnpj_basico, e.cnpj_ordem, e.ref_month, e.uf, k.code AS uf_clean,
       CASE WHEN e.uf IS NULL OR e.uf = '' THEN 'missing' WHEN k.code IS NOT NULL THEN 'valid' ELSE 'invalid' END
           AS uf_status
FROM estabelecimentos e LEFT JOIN k ON k.key = lower({duck.fold('e.uf')})"""


def _no_ddi(c: str) -> str:
    return (f"CASE WHEN length({c}) IN (12, 13) AND starts_with({c}, '55') AND NOT regexp_matches({c}, '[^0-9]') "
            f"THEN substr({c}, 3) ELSE {c} END")


COUNTRY_CODE_SQL = f"""SELECT cnpj_basico, cnpj_ordem, ref_month, telefone1, {_no_ddi('telefone1')} AS telefone1_clean,
       telefone2, {_no_ddi('telefone2')} AS telefone2_clean, fax, {_no_ddi('fax')} AS fax_clean
FROM estabelecimentos"""

AREA_CODES_SQL = f"""WITH k(ddd, uf) AS (VALUES {duck.ddd_values()})
SELECT e.cnpj_basico, e.cnpj_ordem, e.ref_month, e.dd1, k.ddd AS dd1_clean,
       CASE WHEN e.dd1 IS NULL OR e.dd1 = '' THEN 'missing' WHEN k.ddd IS NOT NULL THEN 'valid' ELSE 'invalid' END
           AS dd1_status, k.uf AS dd1_uf
FROM estabelecimentos e LEFT JOIN k ON k.ddd = e.dd1"""

STREET_TYPES_SQL = f"""WITH k(abbr, full_type) AS (VALUES {duck.street_values()})
SELECT e.cnpj_basico, e.cnpj_ordem, e.ref_month, e.tip_logradouro,
       coalesce(k.full_type, upper(coalesce(e.tip_logradouro, ''))) AS tip_logradouro_clean
FROM estabelecimentos e LEFT JOIN k ON k.abbr = upper(coalesce(e.tip_logradouro, ''))"""

_STRIP = f"regexp_replace(upper(coalesce(logradouro, '')), '^({duck.STREET_TYPES_ALT})( +|$)', '')"

STREET_PREFIX_SQL = f"""SELECT cnpj_basico, cnpj_ordem, ref_month, logradouro, {_STRIP} AS logradouro_clean
FROM estabelecimentos"""

CONTACTS_SQL = f"""WITH k(ddd, uf) AS (VALUES {duck.ddd_values()}),
t AS (SELECT e.*, {_EMAIL_STATUS.replace('email', 'e.email')} AS email_status, k.ddd AS dd1_clean, k.uf AS dd1_uf,
        CASE WHEN e.dd1 IS NULL OR e.dd1 = '' THEN 'missing' WHEN k.ddd IS NOT NULL THEN 'valid' ELSE 'invalid' END
            AS dd1_status,
        {_no_ddi('e.telefone1')} AS telefone1_clean
      FROM estabelecimentos e LEFT JOIN k ON k.ddd = e.dd1)
SELECT cnpj_basico, cnpj_ordem, ref_month, CASE WHEN email_status = 'valid' THEN email END AS email_clean,
       email_status, dd1_clean, dd1_status, dd1_uf, telefone1_clean,
       {_PHONE.format(p='(dd1 || telefone1_clean)')} AS phone1_type,
       coalesce(email_status = 'valid' OR ({_PHONE.format(p='(dd1 || telefone1_clean)')} IN ('mobile', 'fixo')
                AND dd1_status = 'valid'), false) AS contactable
FROM t"""

ADDRESSES_SQL = f"""WITH k(key, code) AS (VALUES {duck.state_values()}),
s(abbr, full_type) AS (VALUES {duck.street_values()})
SELECT e.cnpj_basico, e.cnpj_ordem, e.ref_month, k.code AS uf_clean,
       CASE WHEN e.uf IS NULL OR e.uf = '' THEN 'missing' WHEN k.code IS NOT NULL THEN 'valid' ELSE 'invalid' END
           AS uf_status,
       coalesce(s.full_type, upper(coalesce(e.tip_logradouro, ''))) AS tip_logradouro_clean,
       {_STRIP.replace('logradouro', 'e.logradouro')} AS logradouro_clean,
       e.numero, e.complemento, e.bairro, e.cep, e.municipio, m.nome AS municipio_nome, m.uf AS municipio_uf,
       CASE WHEN k.code IS NOT NULL AND m.uf IS NOT NULL THEN k.code = m.uf END AS uf_matches
FROM estabelecimentos e
LEFT JOIN k ON k.key = lower({duck.fold('e.uf')})
LEFT JOIN s ON s.abbr = upper(coalesce(e.tip_logradouro, ''))
LEFT JOIN municipios m ON m.codigo = e.municipio"""


def _date_status(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} IN ('', '0', '00000000') THEN 'missing' "
            f"WHEN length({c}) = 8 AND NOT regexp_matches({c}, '[^0-9]') AND substr({c}, 1, 4) BETWEEN '1900' AND '2099' "
            f"AND try_strptime({c}, '%Y%m%d') IS NOT NULL THEN 'valid' ELSE 'invalid' END")


REGISTRY_DATES_SQL = f"""WITH t AS (SELECT cnpj_basico, cnpj_ordem, ref_month,
    {_date_status('dat_sit_cad')} AS s1, {_date_status('dat_ini_ativ')} AS s2,
    try_strptime(dat_sit_cad, '%Y%m%d')::DATE AS d1, try_strptime(dat_ini_ativ, '%Y%m%d')::DATE AS d2
  FROM estabelecimentos)
SELECT cnpj_basico, cnpj_ordem, ref_month, CASE WHEN s1 = 'valid' THEN d1 END AS dat_sit_cad_date,
       s1 AS dat_sit_cad_status, CASE WHEN s2 = 'valid' THEN d2 END AS dat_ini_ativ_date, s2 AS dat_ini_ativ_status,
       CASE WHEN s1 = 'valid' AND s2 = 'valid' THEN d1 < d2 END AS status_before_opening
FROM t"""

CAPITAL_SQL = f"""SELECT cnpj_basico, ref_month, capital_social, {duck.capital('capital_social')} AS capital_value,
       CASE WHEN trim(capital_social, ' ') IS NULL OR trim(capital_social, ' ') = '' THEN 'missing'
            WHEN regexp_matches(trim(capital_social, ' '), '^[0-9]+(,[0-9]{{1,2}})?$') THEN 'valid'
            ELSE 'invalid' END AS capital_status
FROM empresas"""

KEY_VERDICTS_SQL = """WITH t AS (SELECT cnpj_basico, cnpj_ordem, cnpj_dv, situ_cad, ref_month,
    CASE WHEN cnpj_basico IS NULL OR NOT regexp_matches(cnpj_basico, '^[0-9]{8}$') THEN 'root'
         WHEN cnpj_ordem IS NULL OR NOT regexp_matches(cnpj_ordem, '^[0-9]{4}$') THEN 'branch'
         WHEN cnpj_dv IS NULL OR NOT regexp_matches(cnpj_dv, '^[0-9]{2}$') THEN 'check_digits'
         WHEN situ_cad IS NULL OR situ_cad NOT IN ('01', '02', '03', '04', '08') THEN 'status' END AS reason
  FROM estabelecimentos)
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, situ_cad, ref_month, reason IS NULL AS valid, reason FROM t"""


def _phone_sql() -> str:
    d = "regexp_replace(telefone1, '[^0-9]', '', 'g')"
    return f"""WITH k(ddd, uf) AS (VALUES {duck.ddd_values()}),
a AS (SELECT *, {d} AS d FROM estabelecimentos),
b AS (SELECT *, CASE WHEN length(d) IN (12, 13) AND starts_with(d, '55') THEN substr(d, 3) ELSE d END AS d2 FROM a),
c AS (SELECT *, CASE WHEN length(d2) IN (10, 11) THEN substr(d2, 1, 2)
                     WHEN length(d2) IN (8, 9) THEN regexp_replace(dd1, '^0', '') END AS area,
                CASE WHEN length(d2) IN (10, 11) THEN substr(d2, 3) WHEN length(d2) IN (8, 9) THEN d2 END AS num
      FROM b),
e AS (SELECT c.*, CASE WHEN k.ddd IS NULL THEN NULL
                       WHEN length(num) = 8 AND substr(num, 1, 1) BETWEEN '2' AND '5' THEN 'fixo'
                       WHEN length(num) = 9 AND substr(num, 1, 1) = '9' THEN 'mobile' END AS kind
      FROM c LEFT JOIN k ON k.ddd = c.area)
SELECT cnpj_basico, cnpj_ordem, ref_month, dd1, telefone1,
       CASE WHEN kind IS NOT NULL THEN '+55' || area || num END AS phone_e164, kind AS phone_type,
       CASE WHEN telefone1 IS NULL OR d = '' THEN 'missing' WHEN kind IS NOT NULL THEN 'valid' ELSE 'invalid' END
           AS phone_status
FROM e"""


PHONE_NUMBERS_SQL = _phone_sql()
