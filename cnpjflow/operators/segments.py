"""Lead variants: configurable segments, all segments at once, sizing, dedup and enrichment.

All of them reuse the prospect join and the lead shaping of :mod:`cnpjflow.operators.prospects`
and :mod:`cnpjflow.operators.leads`; the segment filters are applied to the establishments
*before* the joins, so only the establishments that can become leads are shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cnpjflow.functions import rules as R
from cnpjflow.operators.leads import LEAD_COLUMNS, lead_columns
from cnpjflow.operators.prospects import DEFAULT_SEGMENT, Segment, build_prospects, filter_active, join_prospects
from cnpjflow.sources.registry import Registry


def segment_establishments(registry: Registry, segment: Segment, main_only: bool = True) -> DataFrame:
    """Establishments of the segment with an email: status, state, city and activity filters."""
    est = filter_active(registry.estabelecimentos, segment).where(
        F.col("email").isNotNull() & F.col("municipio").isin(list(segment.municipalities))
    )
    if main_only:
        return est.where(F.col("cnae_fisc_prin").isin(list(segment.activities)))
    return est


def export_segment_leads(registry: Registry, segment: Segment, hot: DataFrame | None = None) -> DataFrame:
    """Leads for every activity of ``segment``, with the activity code as a seventh column."""
    est = segment_establishments(registry, segment)
    prospects = join_prospects(registry, est, "", hot=hot)
    return prospects.select(*lead_columns(segment.location, segment.country), "cnae_fisc_prin")


def leads_by_city_activity(registry: Registry, municipios: DataFrame, segment: Segment = DEFAULT_SEGMENT,
                           hot: DataFrame | None = None) -> DataFrame:
    """Leads of every city and main activity of the segment's states, located by city name.

    The municipality lookup has a fixed size (one row per code, independent of the registry's
    size), which Spark broadcasts by its measured size.
    """
    est = filter_active(registry.estabelecimentos, segment).where(F.col("email").isNotNull())
    prospects = join_prospects(registry, est, "", hot=hot)
    cities = municipios.select(F.col("codigo").alias("municipio"), F.col("nome").alias("__nome"),
                               F.col("uf").alias("__uf"))
    located = prospects.join(cities, "municipio", "left")
    location = F.concat(F.col("__nome"), F.lit(", "), F.col("__uf"), F.lit(", Brazil"))
    return located.select("municipio", "cnae_fisc_prin", *lead_columns(location, segment.country))


def segment_lead_counts(prospects: DataFrame) -> DataFrame:
    """Per (city, main activity): prospect rows, lead rows, distinct emails, establishments.

    Rows are first counted per establishment and email, then per email, so that no step has to
    repeat the partner fan-out for its distinct counts."""
    city = ["municipio", "cnae_fisc_prin"]
    per_contact = prospects.groupBy(*city, "cnpj_basico", "cnpj_completo", "email").agg(F.count(F.lit(1)).alias("n"))
    tally = per_contact.select(*city, "n", F.when(F.col("email").isNotNull(), F.col("n")).otherwise(0).alias("leads"), F.explode(F.array(
        F.struct(F.lit(True).alias("first"), F.col("email").alias("value"), F.lit(None).cast("string").alias("root")),
        F.struct(F.lit(False).alias("first"), F.col("cnpj_completo").alias("value"), F.col("cnpj_basico").alias("root")),
    )).alias("v")).groupBy(*city, "v").agg(F.sum("n").alias("n"), F.sum("leads").alias("leads"))
    by_email = F.col("v.first")
    return tally.groupBy(*city).agg(
        F.sum(F.when(by_email, F.col("n"))).alias("prospect_rows"),
        F.sum(F.when(by_email, F.col("leads"))).alias("lead_rows"),
        F.count(F.when(by_email, F.col("v.value"))).alias("distinct_emails"),
        F.count(F.when(~by_email, 1)).alias("establishments"),
    )


def leads_including_secondary(registry: Registry, segment: Segment = DEFAULT_SEGMENT,
                              hot: DataFrame | None = None) -> DataFrame:
    """Segment leads whose activity is the main one or one of the secondary ones."""
    activities = list(segment.activities)
    est = segment_establishments(registry, segment, main_only=False)
    # One of the comma-separated pieces, spaces around it ignored, is a target activity: an
    # anchored pattern over the whole list, evaluated in generated code (no lambda per piece).
    codes = "|".join(re.escape(a) for a in activities)
    in_secondary = F.coalesce(F.col("cnae_fisc_sec").rlike(f"(^|,) *({codes}) *(,|\\z)"), F.lit(False))
    est = est.where(F.col("cnae_fisc_prin").isin(activities) | in_secondary)
    prospects = join_prospects(registry, est, "", hot=hot)
    match = F.when(F.col("cnae_fisc_prin").isin(activities), "main").otherwise("secondary")
    return prospects.select(*lead_columns(segment.location, segment.country), match.alias("match"))


def distinct_lead_contacts(leads: DataFrame) -> DataFrame:
    """One row per (full tax id, normalised email) with the sorted distinct first names."""
    email_norm = F.trim(F.lower(F.col("email")))
    return (
        leads.withColumn("email_norm", email_norm)
        .groupBy("CNPJ_COMPLETO", "email_norm")
        .agg(
            F.array_sort(F.collect_set("first_name")).alias("first_names"),
            F.count(F.lit(1)).alias("lead_rows"),
        )
    )


def enriched_prospects(registry: Registry, municipios: DataFrame, segment: Segment = DEFAULT_SEGMENT,
                       load_month: str = "2026-12", hot: DataFrame | None = None) -> DataFrame:
    """Prospects with the establishment's first phone, email and phone quality and city name."""
    prospects = build_prospects(registry, segment, load_month, extra=["dd1", "telefone1"], hot=hot)
    email_status = (
        F.when(F.col("email").isNull() | (F.col("email") == ""), "missing")
        .when(F.expr(R.email_valid("email")), "valid")
        .otherwise("invalid")
    )
    phone = F.expr(R.phone_type("concat(dd1, telefone1)"))
    cities = municipios.select(F.col("codigo").alias("__code"), F.col("nome").alias("municipio_nome"))
    return (
        prospects.withColumn("email_status", email_status)
        .withColumn("phone1_type", phone)
        .join(cities, F.col("municipio") == F.col("__code"), "left")
        .drop("__code")
    )


def new_leads(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Distinct (full tax id, email) pairs of ``newer`` leads absent from ``older`` (NULL-safe)."""
    pairs = ["CNPJ_COMPLETO", "email"]
    a = newer.select(*pairs).distinct()
    b = older.select(*pairs).distinct()
    # exceptAll/subtract compare NULLs as equal, as required here.
    return a.subtract(b)


__all__ = [
    "LEAD_COLUMNS",
    "distinct_lead_contacts",
    "enriched_prospects",
    "export_segment_leads",
    "leads_by_city_activity",
    "leads_including_secondary",
    "new_leads",
    "segment_establishments",
    "segment_lead_counts",
]


def without_shared_emails(leads: DataFrame, shared: DataFrame) -> DataFrame:
    """Leads whose normalised email is not one of ``shared`` (column ``email_norm``).

    The shared-email list is an aggregate (one row per email used by many companies) and is
    joined by a left anti join on the normalised email."""
    keyed = leads.withColumn("__email_norm", F.trim(F.lower(F.col("email"))))
    return keyed.join(shared.select(F.col("email_norm").alias("__email_norm")), "__email_norm", "left_anti").drop(
        "__email_norm"
    )


def outreach_sample(registry: Registry, segment: Segment = DEFAULT_SEGMENT, per_city: int = 50, seed: int = 1) -> DataFrame:
    """Up to ``per_city`` random contacts (distinct emails) of every city, with the city's number of contacts.

    Every contact draws a number from its own values and ``seed``, and the smallest ones of a city win.  So
    all have the same chance, the draw doesn't depend on the order of rows, and each task sends on no more
    than ``per_city`` contacts of a city, however large that is."""
    est = filter_active(registry.estabelecimentos, segment).select("cnpj_basico", "municipio", F.trim(F.lower("email")).alias("email_norm")).where("email_norm != ''")
    contacts = est.join(registry.empresas.select("cnpj_basico"), "cnpj_basico", "left_semi").select("municipio", "email_norm").distinct()
    drawn = Window.partitionBy("municipio").orderBy(F.xxhash64(F.lit(seed), "municipio", "email_norm"), "email_norm")
    chosen = contacts.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= per_city)
    cities = contacts.groupBy(F.col("municipio").alias("city")).agg(F.count(F.lit(1)).alias("city_contacts"))
    return chosen.join(cities, F.col("municipio").eqNullSafe(F.col("city"))).select("municipio", "email_norm", "city_contacts")
