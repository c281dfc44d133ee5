"""The cleansing rules as SQL functions, for analysts who cleanse registry columns in SQL.

Each function is a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN <expression>``) whose
body is the rule's expression text from :mod:`cnpjflow.functions.rules`.  Spark inlines the
body into the calling query, so the functions run inside code-generated stages like any
built-in expression, with no Python worker involved.

The functions return text sentinels for rejected values (as their names suggest, they check
and pass a value through):

==========================  ===============================================================
``udf_cpf_valido(s)``       11 digits when valid; '' for a wrong length or repeated digits;
                            'false' for wrong check digits; NULL for NULL or ''
``udf_check_phone_type(s)`` 'mobile', 'fixo', '0', or NULL
``udf_check_email(s)``      the value when an address opens it, else NULL
``udf_remove_accents(s)``   ASCII transliteration; NULL becomes ''
``udf_check_state(s)``      two-letter code for a code, name or alias; '' for ''; NULL for
                            NULL; else 'uf invalida - <s>'
``udf_check_ddd(s)``        the area code when valid, else 'DDD invalido - <s>' ('None'
                            for NULL)
``udf_remove_ddi(s)``       the phone without a leading 55 before a full number
``udf_transf_address(s,     street type with abbreviations expanded, or (``true``) the street
logradouro)``               name without a leading street type
==========================  ===============================================================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cnpjflow.functions import rules as R


def helpers() -> dict[str, tuple[str, str]]:
    """Functions the public ones call.  A function's parameter is computed once per row, so
    passing the CPF's digits to a helper evaluates the digit extraction once instead of once per
    check-digit term (about six times faster)."""
    d = "d"
    return {
        "udf_cpf_from_digits": (
            "d STRING",
            f"CASE ({R.cpf_digits_status(d)}) WHEN 'valid' THEN d WHEN 'bad_checksum' THEN 'false' ELSE '' END",
        ),
    }


def definitions() -> dict[str, tuple[str, str]]:
    """Function name -> (parameter list, body expression)."""
    s = "s"
    return {
        "udf_cpf_valido": (
            "s STRING",
            f"CASE WHEN s IS NULL OR s = '' THEN NULL ELSE udf_cpf_from_digits({R.only_digits(s)}) END",
        ),
        "udf_check_phone_type": ("s STRING", R.phone_type(s)),
        "udf_check_email": ("s STRING", f"CASE WHEN {R.email_valid(s)} THEN s END"),
        "udf_remove_accents": ("s STRING", R.fold_accents(s)),
        "udf_check_state": (
            "s STRING",
            f"CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN '' "
            f"ELSE coalesce({R.state_code(s)}, concat('uf invalida - ', s)) END",
        ),
        "udf_check_ddd": (
            "s STRING",
            f"CASE WHEN ({R.area_code_state(s)}) IS NOT NULL THEN s "
            f"ELSE concat('DDD invalido - ', coalesce(s, 'None')) END",
        ),
        "udf_remove_ddi": ("s STRING", R.strip_country_code(s)),
        "udf_transf_address": (
            "s STRING, logradouro BOOLEAN DEFAULT false",
            f"CASE WHEN logradouro THEN {R.strip_street_prefix(s)} ELSE {R.expand_street_type(s)} END",
        ),
    }


def register_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the eight cleansing functions in the session; returns their names."""
    for name, (params, body) in {**helpers(), **definitions()}.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS STRING RETURN {body}")
    return list(definitions())


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given view names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


# A cleansing statement over the registry views using every function once.
CLEANSE_REGISTRY_SQL = """
SELECT 'estabelecimentos' AS source, cnpj_basico, ref_month,
       udf_remove_accents(nom_fantasia) AS name_ascii,
       udf_check_email(email) AS email,
       udf_check_phone_type(concat(dd1, telefone1)) AS phone_type,
       udf_check_state(uf) AS uf,
       udf_check_ddd(dd1) AS ddd,
       udf_remove_ddi(telefone1) AS telefone1,
       udf_transf_address(tip_logradouro) AS tip_logradouro,
       udf_transf_address(logradouro, true) AS logradouro,
       CAST(NULL AS STRING) AS cpf
FROM estabelecimentos
UNION ALL
SELECT 'socios', cnpj_basico, ref_month,
       udf_remove_accents(nom_socio), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
       udf_cpf_valido(cnpj_cpf_socio)
FROM socios
"""
