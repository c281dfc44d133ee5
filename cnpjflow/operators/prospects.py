"""Prospects: active establishments of the chosen states joined to their company and partners.

One prospects row per establishment x company x partner (one row when the company has no
partner).  Both joins use the company root, so Spark shuffles each input once by
``cnpj_basico`` and runs the two sort-merge joins in one stage.  Names are cleaned on the
company and partner sides *before* the joins, where there are fewer rows than after the
partner fan-out.  Roots with very many combinations are cut into cells (see
:mod:`cnpjflow.operators.joins`) so that no single task receives a hot company's fan-out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnpjflow.functions import rules as R
from cnpjflow.layouts import RELEASE_COL
from cnpjflow.operators.joins import grid_join, grid_join_last
from cnpjflow.sources.registry import Registry

PROSPECT_COLUMNS = [
    "cnpj_basico", "razao_soc", "nom_fantasia", "nat_jurid", "cnpj_completo", "email", "pais",
    "uf", "municipio", "cnae_fisc_prin", "tip_logradouro", "logradouro", "numero", "bairro",
    "cep", "id_socio", "nom_socio", "dat_ref_carga",
]

# Establishment columns the prospects (and their enriched variant) need.
EST_COLUMNS = [
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "nom_fantasia", "email", "pais", "uf", "municipio",
    "cnae_fisc_prin", "cnae_fisc_sec", "tip_logradouro", "logradouro", "numero", "bairro", "cep",
    "dd1", "telefone1",
]


@dataclass(frozen=True)
class Segment:
    """Which establishments become prospects and leads, and the labels leads carry."""

    statuses: tuple[str, ...] = ("02",)
    states: tuple[str, ...] = ("SP",)
    municipalities: tuple[str, ...] = ("7107",)
    activities: tuple[str, ...] = ("9609207",)
    country: str = "Brazil"
    location: str = "Sao Paulo, Sao Paulo, Brazil"


DEFAULT_SEGMENT = Segment()


def filter_active(establishments: DataFrame, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Establishments whose status and state are exactly in the segment (no trimming or case change)."""
    return establishments.where(
        F.col("situ_cad").isin(list(segment.statuses)) & F.col("uf").isin(list(segment.states))
    )


def clean_companies(companies: DataFrame, key: str = "cnpj_basico") -> DataFrame:
    """Company side of the join: root, cleaned legal name, legal form."""
    return companies.select(key, F.expr(R.clean_name("razao_soc")).alias("razao_soc"), "nat_jurid")


def clean_partners(partners: DataFrame, key: str = "cnpj_basico") -> DataFrame:
    """Partner side of the join: root, partner kind, cleaned partner name."""
    return partners.select(key, "id_socio", F.expr(R.clean_name("nom_socio")).alias("nom_socio"))


def join_establishments(companies: DataFrame, establishments: DataFrame, hot: DataFrame | None = None,
                        key: str = "cnpj_basico") -> DataFrame:
    """Inner equi-join on the company root; unmatched rows and NULL roots drop out."""
    return grid_join(establishments, companies, key, "inner", hot)


def attach_partners(df: DataFrame, partners: DataFrame, hot: DataFrame | None = None,
                    key: str = "cnpj_basico") -> DataFrame:
    """Left equi-join on the company root: e establishments and p partners give e x max(p, 1) rows."""
    return grid_join_last(df, partners, key, hot)


def project_prospects(df: DataFrame, load_month: str | Column, extra: list[str] | None = None) -> DataFrame:
    """The 18 prospect columns (plus ``extra`` establishment columns)."""
    return df.select(
        "cnpj_basico",
        "razao_soc",
        "nom_fantasia",
        "nat_jurid",
        F.expr(R.cnpj_full("cnpj_basico", "cnpj_ordem", "cnpj_dv")).alias("cnpj_completo"),
        "email", "pais", "uf", "municipio", "cnae_fisc_prin", "tip_logradouro", "logradouro",
        "numero", "bairro", "cep", "id_socio",
        # A company without partners has no partner name; the cleaned form of NULL is ''.
        F.coalesce(F.col("nom_socio"), F.lit("")).alias("nom_socio"),
        (F.lit(load_month) if isinstance(load_month, str) else load_month).alias("dat_ref_carga"),
        *(extra or []),
    )


def join_prospects(registry: Registry, establishments: DataFrame, load_month: str,
                   extra: list[str] | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Join already-filtered establishments of one release to companies and partners and project
    prospects.  ``hot`` holds the grid sizes of roots with very many combinations."""
    joined = join_establishments(clean_companies(registry.empresas), establishments.select(*EST_COLUMNS), hot)
    return project_prospects(attach_partners(joined, clean_partners(registry.socios), hot), load_month, extra)


def key_by_release(registry: Registry) -> Registry:
    """The registry with ``release_root``: a company root together with its release."""
    key = F.concat_ws(" ", RELEASE_COL, "cnpj_basico")
    return Registry(*[df.withColumn("release_root", F.when(F.col("cnpj_basico").isNotNull(), key))
                      for df in (registry.empresas, registry.estabelecimentos, registry.socios)])


def join_release_prospects(registry: Registry, establishments: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Prospects of all releases at once, each release joined to its own companies and partners.

    All inputs and ``hot`` are keyed by ``release_root`` (see :func:`key_by_release`)."""
    key = "release_root"
    names = clean_companies(registry.empresas, key)
    joined = join_establishments(names, establishments.select(key, RELEASE_COL, *EST_COLUMNS), hot, key)
    return project_prospects(attach_partners(joined, clean_partners(registry.socios, key), hot, key), F.col(RELEASE_COL))


def build_prospects(registry: Registry, segment: Segment = DEFAULT_SEGMENT, load_month: str = "2026-12",
                    extra: list[str] | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Prospects of ``registry`` (already restricted to one release) for ``segment``."""
    est = filter_active(registry.estabelecimentos, segment)
    return join_prospects(registry, est, load_month, extra, hot)
