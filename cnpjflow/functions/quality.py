"""Table jobs that validate and standardise registry values.

Every job keeps every input row and appends result columns next to the value it checks:
``<col>_clean`` (NULL unless the value is usable) and, where a value can fail in several ways,
``<col>_status``.  The logic is the SQL text of :mod:`cnpjflow.functions.rules`, so a job and the
matching SQL function always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnpjflow.functions import rules as R


def _e(text: str) -> Column:
    return F.expr(text)


def _missing(col: str) -> Column:
    return F.col(col).isNull() | (F.col(col) == "")


def validate_cpf(df: DataFrame, col: str) -> DataFrame:
    """Personal tax id check: ``<col>_clean`` (11 digits when valid) and ``<col>_status``."""
    digits = f"__{col}_digits"
    status = f"{col}_status"
    return (
        df.withColumn(digits, _e(R.only_digits(R.ident(col))))
        .withColumn(status, _e(R.cpf_status(R.ident(col), R.ident(digits))))
        .select(
            *df.columns,
            F.when(F.col(status) == "valid", F.col(digits)).alias(f"{col}_clean"),
            status,
        )
    )


def classify_phones(df: DataFrame, col: str | Column, out: str = "phone_type") -> DataFrame:
    """Phone class of ``col`` (area code in front): mobile, fixo, '0', or NULL for NULL."""
    tmp = "__phone"
    src = F.col(col) if isinstance(col, str) else col
    return df.withColumn(tmp, src).withColumn(out, _e(R.phone_type(R.ident(tmp)))).drop(tmp)


def validate_emails(df: DataFrame, col: str) -> DataFrame:
    """Email check anchored at the start: ``<col>_clean`` and ``<col>_status``."""
    ok = _e(R.email_valid(R.ident(col)))
    status = F.when(_missing(col), "missing").when(ok, "valid").otherwise("invalid")
    return df.withColumn(f"{col}_status", status).select(
        *df.columns,
        F.when(F.col(f"{col}_status") == "valid", F.col(col)).alias(f"{col}_clean"),
        f"{col}_status",
    )


def standardize_states(df: DataFrame, col: str) -> DataFrame:
    """State written as code, name or alias in any case, resolved to its two-letter code."""
    code = _e(R.state_code(R.ident(col)))
    return df.withColumn(f"{col}_clean", code).withColumn(
        f"{col}_status",
        F.when(_missing(col), "missing").when(F.col(f"{col}_clean").isNotNull(), "valid").otherwise("invalid"),
    )


def strip_country_code(df: DataFrame, col: str) -> DataFrame:
    """``<col>_clean``: the phone without a leading 55 when it carries a full number after it."""
    return df.withColumn(f"{col}_clean", _e(R.strip_country_code(R.ident(col))))


def validate_area_codes(df: DataFrame, col: str) -> DataFrame:
    """Area code check: ``<col>_clean``, ``<col>_status`` and the code's state ``<col>_uf``."""
    uf = _e(R.area_code_state(R.ident(col)))
    return (
        df.withColumn(f"{col}_uf", uf)
        .withColumn(
            f"{col}_status",
            F.when(_missing(col), "missing").when(F.col(f"{col}_uf").isNotNull(), "valid").otherwise("invalid"),
        )
        .select(
            *df.columns,
            F.when(F.col(f"{col}_uf").isNotNull(), F.col(col)).alias(f"{col}_clean"),
            f"{col}_status",
            f"{col}_uf",
        )
    )


def expand_street_types(df: DataFrame, col: str) -> DataFrame:
    """Upper-cased street type with abbreviations expanded; NULL becomes ''."""
    return df.withColumn(f"{col}_clean", _e(R.expand_street_type(R.ident(col))))


def strip_street_prefix(df: DataFrame, col: str) -> DataFrame:
    """Upper-cased street name without a leading full street type; NULL becomes ''."""
    return df.withColumn(f"{col}_clean", _e(R.strip_street_prefix(R.ident(col))))


def validate_dates(df: DataFrame, col: str) -> DataFrame:
    """yyyyMMdd text to ``<col>_date`` with ``<col>_status`` (missing, valid, invalid)."""
    return df.withColumn(f"{col}_date", _e(R.parse_date(R.ident(col)))).withColumn(
        f"{col}_status", _e(R.date_status(R.ident(col)))
    )


def parse_capital(df: DataFrame, col: str, prefix: str = "capital") -> DataFrame:
    """Share capital with decimal comma to ``<prefix>_value`` decimal(18,2) and ``<prefix>_status``."""
    return df.withColumn(f"{prefix}_value", _e(R.capital_value(R.ident(col)))).withColumn(
        f"{prefix}_status", _e(R.capital_status(R.ident(col)))
    )
