"""Leads: prospects of one segment shaped into contact rows for outreach.

A lead keeps the establishment's full tax id and email, addresses a person by first name
(partner, else the company's legal name) and carries a short company name and fixed labels.
Leads are not deduplicated: an email repeats once per partner of its company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjflow.functions import rules as R
from cnpjflow.operators.prospects import DEFAULT_SEGMENT, Segment

LEAD_COLUMNS = ["CNPJ_COMPLETO", "first_name", "email", "country", "company_name", "location"]

# Header labels of the exported file (two contain a space).
EXPORT_LABELS = {"first_name": "first name", "company_name": "company name"}


def filter_segment(prospects: DataFrame, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Prospects with an email, in one of the segment's cities and main activities."""
    return prospects.where(
        F.col("email").isNotNull()
        & F.col("municipio").isin(list(segment.municipalities))
        & F.col("cnae_fisc_prin").isin(list(segment.activities))
    )


def lead_columns(location=None, country: str = "Brazil") -> list:
    """The six lead columns over prospects columns.  ``location`` is a Column or a literal."""
    label = R.company_label("nom_fantasia", "razao_soc")
    loc = location if location is not None and not isinstance(location, str) else F.lit(location)
    return [
        F.col("cnpj_completo").alias("CNPJ_COMPLETO"),
        F.expr(R.first_token_name("nom_socio", "razao_soc")).alias("first_name"),
        F.col("email"),
        F.lit(country).alias("country"),
        F.expr(R.first_tokens(f"({label})", 3)).alias("company_name"),
        loc.alias("location"),
    ]


def project_leads(prospects: DataFrame, segment: Segment = DEFAULT_SEGMENT, extra: list | None = None) -> DataFrame:
    """The six lead columns (plus ``extra``) for prospect rows already in the segment."""
    return prospects.select(*lead_columns(segment.location, segment.country), *(extra or []))


def build_leads(prospects: DataFrame, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Leads of ``segment`` from a prospects table."""
    return project_leads(filter_segment(prospects, segment), segment)
