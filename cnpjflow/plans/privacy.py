"""Erasure requests: stored partner rows and all that was built from them forget a person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjflow.layouts import RELEASE_COL
from cnpjflow.operators import leads as L
from cnpjflow.operators import privacy as PR
from cnpjflow.operators.prospects import DEFAULT_SEGMENT, Segment
from cnpjflow.plans.pipeline import read_release_prospects, store_release_prospects
from cnpjflow.session import scratch_path
from cnpjflow.sources import sinks
from cnpjflow.sources.registry import Registry


def read_partners(like: DataFrame, target: str) -> DataFrame:
    """The partner rows kept under ``target``, in the columns of ``like``."""
    return sinks.read_partitioned(like.schema, like.sparkSession, f"{target}/socios", RELEASE_COL)


def erase_people(registry: Registry, target: str, requests: DataFrame, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Erase the people of ``requests`` (name, tax_id), and of all earlier requests, from the releases
    that ``registry`` holds, and return the stored partner rows.

    Partners, prospects and leads are kept under ``target``, by release, and are replaced for those
    releases only.  New requests are therefore run over all releases; a later release is run alone,
    with no requests (an empty table), and the known ones apply to it.  ``registry.socios`` may be
    the stored partner table itself."""
    spark = requests.sparkSession
    people = PR.remember_requests(requests, f"{target}/requests")
    # Stored apart first: the rows may come from the very files that are replaced next.
    erased = sinks.store_table(PR.erase_people(registry.socios, people), scratch_path(spark, "erased_partners"))
    months = erased.select(RELEASE_COL).union(registry.estabelecimentos.select(RELEASE_COL)).distinct().collect()
    releases = sorted(r[0] for r in months)
    sinks.write_partitions(erased, f"{target}/socios", RELEASE_COL, releases)

    store_release_prospects(Registry(registry.empresas, registry.estabelecimentos, erased), f"{target}/prospects", releases, segment)
    prospects = read_release_prospects(spark, f"{target}/prospects").where(F.col("dat_ref_carga").isin(releases))
    leads = L.project_leads(L.filter_segment(prospects, segment), segment, ["dat_ref_carga"])
    sinks.write_partitions(leads, f"{target}/leads", "dat_ref_carga", releases)
    return read_partners(registry.socios, target)
