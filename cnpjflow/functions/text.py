"""Name and identifier jobs used to shape prospects and leads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjflow.functions import rules as R


def fold_accents(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each column by its ASCII transliteration; NULL becomes ''."""
    return df.withColumns({c: F.expr(R.fold_accents(R.ident(c))) for c in cols})


def normalize_names(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fold accents, then turn every character outside A-Z/a-z into one space (no trimming)."""
    return df.withColumns({c: F.expr(R.clean_name(R.ident(c))) for c in cols})


def assemble_cnpj(df: DataFrame, out: str = "cnpj_completo") -> DataFrame:
    """Full tax id ``root/branch-digits``; NULL when a part is NULL."""
    return df.withColumn(out, F.expr(R.cnpj_full("cnpj_basico", "cnpj_ordem", "cnpj_dv")))


def derive_first_name(df: DataFrame, partner: str = "nom_socio", legal: str = "razao_soc",
                      out: str = "first_name") -> DataFrame:
    """First word of the partner's name, else of the legal name, else NULL."""
    return df.withColumn(out, F.expr(R.first_token_name(R.ident(partner), R.ident(legal))))


def derive_company_name(df: DataFrame, trade: str = "nom_fantasia", legal: str = "razao_soc",
                        out: str = "company_name") -> DataFrame:
    """Trade name when longer than one character, else the legal name, else NULL; trimmed, with
    every 'LTDA' and then every '-' deleted."""
    return df.withColumn(out, F.expr(R.company_label(R.ident(trade), R.ident(legal))))


def shorten_company_name(df: DataFrame, col: str = "company_name", tokens: int = 3) -> DataFrame:
    """The first ``tokens`` words split at single spaces (missing ones as ''), joined by spaces;
    NULL stays NULL."""
    return df.withColumn(col, F.expr(R.first_tokens(R.ident(col), tokens)))


def stamp_load_month(df: DataFrame, name: str = "dat_ref_carga", as_of: str | None = None) -> DataFrame:
    """Add the load month ``yyyy-MM``: ``as_of`` (a date or month text) or today's date."""
    day = F.current_date() if as_of is None else F.to_date(F.lit(as_of[:7] + "-01"))
    return df.withColumn(name, F.date_format(day, "yyyy-MM"))
