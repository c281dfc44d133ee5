"""Market sizing, company profiles and contact analytics over current registry versions.

Aggregations that count distinct things are staged: first the distinct combinations are
formed (partial aggregation before the shuffle), then they are counted per group.  This keeps
every shuffle pre-aggregated and avoids Spark's ``Expand`` for several distinct counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cnpjflow.functions import rules as R
from cnpjflow.layouts import EMPRESAS, RELEASE_COL, row_digest
from cnpjflow.operators.history import latest_versions


def _active(current: DataFrame) -> DataFrame:
    return current.where(F.col("situ_cad") == "02")


def _city_names(municipios: DataFrame) -> DataFrame:
    return municipios.select(F.col("codigo").alias("__code"), F.col("nome").alias("municipio_nome"),
                             F.col("uf").alias("municipio_uf"))


def active_count_by_city_activity(current: DataFrame, municipios: DataFrame) -> DataFrame:
    """Active establishments and companies per (city, main activity), with the city's name."""
    per_company = (
        _active(current).groupBy("municipio", "cnae_fisc_prin", "cnpj_basico").agg(F.count(F.lit(1)).alias("n"))
    )
    counts = per_company.groupBy("municipio", "cnae_fisc_prin").agg(
        F.sum("n").alias("active_establishments"), F.count(F.lit(1)).alias("active_companies")
    )
    return (
        counts.join(_city_names(municipios), F.col("municipio") == F.col("__code"), "left")
        .select("municipio", "cnae_fisc_prin", "municipio_nome", "municipio_uf",
                "active_establishments", "active_companies")
    )


def company_profile(empresas: DataFrame, current: DataFrame, socios: DataFrame) -> DataFrame:
    """One wide current row per company root (all three inputs aggregated by root, then joined
    on the root; each aggregate is already partitioned by it, so the joins add no shuffle)."""
    company = latest_versions(empresas, ["cnpj_basico"], EMPRESAS, "porte_empresa").select(
        "cnpj_basico", "razao_soc", "nat_jurid", "porte_empresa", "capital_social",
        F.expr(R.capital_value("capital_social")).alias("capital_value"),
    )
    branches = current.groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("establishments"),
        F.count(F.when(F.col("situ_cad") == "02", 1)).alias("active_establishments"),
        F.count_distinct(F.upper("uf")).alias("states"),
        F.max(F.when(F.col("cnpj_ordem") == "0001", F.col("municipio"))).alias("head_office_municipio"),
    )
    per_release = socios.groupBy("cnpj_basico", RELEASE_COL).agg(
        F.count_distinct(F.struct("id_socio", "nom_socio", "cnpj_cpf_socio")).alias("n")
    )
    partners = per_release.groupBy("cnpj_basico").agg(F.max(F.struct(RELEASE_COL, "n")).alias("__p")).select(
        "cnpj_basico", F.col("__p.n").alias("partners")
    )
    return (
        company.join(branches, "cnpj_basico", "left")
        .join(partners, "cnpj_basico", "left")
        .select(
            "cnpj_basico", "razao_soc", "nat_jurid", "porte_empresa", "capital_social", "capital_value",
            F.coalesce("establishments", F.lit(0)).alias("establishments"),
            F.coalesce("active_establishments", F.lit(0)).alias("active_establishments"),
            F.coalesce("states", F.lit(0)).alias("states"),
            "head_office_municipio",
            F.coalesce("partners", F.lit(0)).cast("bigint").alias("partners"),
        )
    )


def _ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with rank 1..k.  The top-k runs distributed (per-partition
    top-k, then a merge of k rows per partition); only the k survivors are ranked."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def largest_chains(current: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` companies by active establishments, with the number of cities they cover."""
    chains = _active(current).groupBy("cnpj_basico").agg(
        F.count(F.lit(1)).alias("active_establishments"), F.count_distinct("municipio").alias("cities")
    )
    order = [F.col("active_establishments").desc(), F.col("cnpj_basico").asc()]
    return _ranked(chains, order, k).select("rank", "cnpj_basico", "active_establishments", "cities")


def partners_in_many_companies(socios: DataFrame, min_companies: int = 3) -> DataFrame:
    """People (normalised name + published masked id) who are partners in several companies."""
    name = F.trim(F.regexp_replace(F.upper(F.expr(R.fold_accents("nom_socio"))), " +", " "))
    people = socios.where(F.col("id_socio") == "2").select(
        name.alias("partner_name"), F.col("cnpj_cpf_socio").alias("partner_doc"), "cnpj_basico"
    ).where((F.col("partner_name") != "") & F.col("partner_doc").isNotNull() & (F.col("partner_doc") != ""))
    return (
        people.distinct()
        .groupBy("partner_name", "partner_doc")
        .agg(F.count(F.lit(1)).alias("companies"))
        .where(F.col("companies") >= min_companies)
    )


def _email_norm() -> Column:
    return F.trim(F.lower(F.col("email")))


def shared_contact_emails(estabelecimentos: DataFrame, min_companies: int = 10) -> DataFrame:
    """Normalised emails used by at least ``min_companies`` distinct company roots."""
    keyed = estabelecimentos.select(_email_norm().alias("email_norm"), "cnpj_basico", "cnpj_ordem").where(
        F.col("email_norm").isNotNull() & (F.col("email_norm") != "")
    )
    per_company = keyed.distinct().groupBy("email_norm", "cnpj_basico").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_company.groupBy("email_norm")
        .agg(F.count(F.lit(1)).alias("companies"), F.sum("n").alias("establishments"))
        .where(F.col("companies") >= min_companies)
    )


def email_domains(estabelecimentos: DataFrame) -> DataFrame:
    """(domain, cnpj_basico, cnpj_ordem) for emails holding exactly one '@' with text around it."""
    e = _email_norm()
    parts = F.split(e, "@", -1)
    return estabelecimentos.select(
        F.when((F.size(parts) == 2) & (F.get(parts, 0) != "") & (F.get(parts, 1) != ""), F.get(parts, 1)).alias("domain"),
        "cnpj_basico", "cnpj_ordem",
    ).where(F.col("domain").isNotNull())


def top_email_domains(estabelecimentos: DataFrame, k: int = 50) -> DataFrame:
    """Top ``k`` email domains by distinct companies (ties by domain)."""
    per_company = email_domains(estabelecimentos).distinct().groupBy("domain", "cnpj_basico").agg(
        F.count(F.lit(1)).alias("n")
    )
    domains = per_company.groupBy("domain").agg(
        F.count(F.lit(1)).alias("companies"), F.sum("n").alias("establishments")
    )
    order = [F.col("companies").desc(), F.col("domain").asc()]
    return _ranked(domains, order, k).select("rank", "domain", "companies", "establishments")


def openings_and_closures(current: DataFrame) -> DataFrame:
    """Openings (valid opening date) and closures (status '08', valid status date) per month and state."""
    opened = F.expr(R.real_date("dat_ini_ativ"))
    closed = F.when(F.col("situ_cad") == "08", F.expr(R.real_date("dat_sit_cad")))
    events = F.array(
        F.when(opened.isNotNull(), F.struct(F.date_format(opened, "yyyy-MM").alias("month"),
                                            F.lit(1).alias("o"), F.lit(0).alias("c"))),
        F.when(closed.isNotNull(), F.struct(F.date_format(closed, "yyyy-MM").alias("month"),
                                            F.lit(0).alias("o"), F.lit(1).alias("c"))),
    )
    exploded = current.select(F.upper("uf").alias("state"), F.explode(events).alias("e")).where(F.col("e").isNotNull())
    return exploded.groupBy(F.col("e.month").alias("month"), "state").agg(
        F.sum("e.o").cast("bigint").alias("openings"), F.sum("e.c").cast("bigint").alias("closures")
    ).select("month", "state", "openings", "closures")


def secondary_activity_counts(current: DataFrame) -> DataFrame:
    """Per activity code: active establishments listing it as main and as secondary activity.

    Each row becomes one array (main code first, then its distinct secondary codes), exploded
    with positions: position 0 counts as main, the others as secondary."""
    pieces = F.split(F.trim(F.coalesce(F.col("cnae_fisc_sec"), F.lit(""))), " *, *")
    secondary = F.array_distinct(F.array_remove(pieces, ""))
    codes = F.concat(F.array(F.col("cnae_fisc_prin")), secondary)
    exploded = _active(current).select(F.posexplode(codes).alias("pos", "cnae")).where(F.col("cnae").isNotNull())
    return exploded.groupBy("cnae").agg(
        F.count(F.when(F.col("pos") == 0, 1)).alias("as_main"),
        F.count(F.when(F.col("pos") > 0, 1)).alias("as_secondary"),
    )


def area_code_state_mismatch(current: DataFrame) -> DataFrame:
    """Establishments whose first phone's area code belongs to another state than their address."""
    return (
        current.select(
            "cnpj_basico", "cnpj_ordem", "dd1", "uf",
            F.expr(R.area_code_state("dd1")).alias("code_state"),
            F.expr(R.state_code("uf")).alias("address_state"),
        )
        .where(F.col("code_state").isNotNull() & F.col("address_state").isNotNull()
               & (F.col("code_state") != F.col("address_state")))
    )


def closure_age_by_activity(current: DataFrame) -> DataFrame:
    """Count, lower median and mean age in days at closure per two-digit activity division.

    The exact lower median keeps one counter per distinct age (bounded by the span of dates),
    not the rows themselves."""
    start = F.expr(R.real_date("dat_ini_ativ"))
    end = F.expr(R.real_date("dat_sit_cad"))
    closed = current.where(F.col("situ_cad") == "08").select(
        F.substring("cnae_fisc_prin", 1, 2).alias("division"),
        F.datediff(end, start).alias("age"),
    ).where(F.col("age").isNotNull() & (F.col("age") >= 0))
    return closed.groupBy("division").agg(
        F.count(F.lit(1)).alias("closed"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY age)").cast("int").alias("median_age_days"),
        F.avg("age").alias("mean_age_days"),
    )


def partners_per_company_distribution(empresas: DataFrame, socios: DataFrame) -> DataFrame:
    """Companies per number of distinct partner rows (0 for companies without partners)."""
    companies = empresas.select("cnpj_basico").distinct()
    # Distinct partner rows per root, compared by digest: only (root, 32 bytes) is shuffled.
    partners = (
        socios.select("cnpj_basico", row_digest(socios.columns).alias("__row")).distinct()
        .groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("partners"))
    )
    per_company = companies.join(partners, "cnpj_basico", "left").select(
        F.coalesce("partners", F.lit(0)).cast("bigint").alias("partners")
    )
    return per_company.groupBy("partners").agg(F.count(F.lit(1)).alias("companies"))


def companies_by_legal_form_and_size(empresas: DataFrame) -> DataFrame:
    """Distinct company roots per (legal form, size class)."""
    return (
        empresas.select("nat_jurid", "porte_empresa", "cnpj_basico").distinct()
        .groupBy("nat_jurid", "porte_empresa").agg(F.count(F.lit(1)).alias("companies"))
    )


def capital_by_state(empresas: DataFrame, current: DataFrame) -> DataFrame:
    """Count and exact total of valid share capital per head-office state."""
    company = latest_versions(empresas, ["cnpj_basico"], EMPRESAS, "capital_social").select(
        "cnpj_basico", F.expr(R.capital_value("capital_social")).alias("capital")
    ).where(F.col("capital").isNotNull())
    head = current.where(F.col("cnpj_ordem") == "0001").select("cnpj_basico", F.upper("uf").alias("state"))
    return (
        company.join(head, "cnpj_basico", "left")
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("companies"), F.sum("capital").cast("decimal(38,2)").alias("total_capital"))
    )


def head_office_consistency(current: DataFrame) -> DataFrame:
    """Company roots whose current establishments hold no head office or several."""
    return (
        current.groupBy("cnpj_basico")
        .agg(F.count(F.lit(1)).alias("establishments"),
             F.count(F.when(F.col("id_matriz_filial") == "1", 1)).alias("head_offices"))
        .where(F.col("head_offices") != 1)
    )


def contact_quality_by_city(current: DataFrame, municipios: DataFrame) -> DataFrame:
    """Per city: active establishments and how many can be reached by email, mobile or landline.

    A valid email matches the address pattern; a valid mobile or landline is a first phone that
    normalises to an international number of that type.  ``contactable`` counts establishments
    with any of the three."""
    active = _active(current).select(
        "municipio",
        F.expr(R.email_valid("email")).alias("email_ok"),
        F.expr(R.phone_kind("dd1", "telefone1")).alias("kind"),
    )
    counts = active.groupBy("municipio").agg(
        F.count(F.lit(1)).alias("active_establishments"),
        F.count(F.when(F.col("email_ok"), 1)).alias("with_email"),
        F.count(F.when(F.col("kind") == "mobile", 1)).alias("with_mobile"),
        F.count(F.when(F.col("kind") == "fixo", 1)).alias("with_landline"),
        F.count(F.when(F.coalesce(F.col("email_ok"), F.lit(False)) | F.col("kind").isNotNull(), 1)).alias("contactable"),
    )
    return (
        counts.join(_city_names(municipios), F.col("municipio") == F.col("__code"), "left")
        .select("municipio", "municipio_nome", "municipio_uf", "active_establishments", "with_email",
                "with_mobile", "with_landline", "contactable",
                (F.col("contactable") / F.col("active_establishments")).alias("contactable_share"))
    )


def establishment_survival(current: DataFrame) -> DataFrame:
    """Share of establishments of each activity division that reach each age, in months.

    Those still open count as being at risk up to their present age (a Kaplan-Meier curve).  One row
    per division and age at which one closed.  Establishments are counted per age first, so the running
    sums only see one row per division and month of age."""
    def month(date: Column) -> Column:
        return F.year(date) * 12 + F.month(date)

    closed = F.col("situ_cad") == "08"
    last = F.when(closed, month(F.expr(R.real_date("dat_sit_cad")))).otherwise(month(F.to_date(F.concat(F.col(RELEASE_COL), F.lit("-01")))))
    ages = current.select(
        F.substring("cnae_fisc_prin", 1, 2).alias("division"), closed.cast("long").alias("closed"),
        (last - month(F.expr(R.real_date("dat_ini_ativ")))).cast("int").alias("age_months"),
    ).where("age_months >= 0").groupBy("division", "age_months").agg(F.count(F.lit(1)).alias("reached"), F.sum("closed").alias("closed"))
    older = Window.partitionBy("division").orderBy(F.col("age_months").desc())
    younger = Window.partitionBy("division").orderBy("age_months")
    return (
        ages.withColumn("at_risk", F.sum("reached").over(older))
        .where("closed > 0")
        .withColumn("survival", F.product(1 - F.col("closed") / F.col("at_risk")).over(younger))
        .select("division", "age_months", "at_risk", "closed", "survival")
    )


def restarted_businesses(socios: DataFrame, current: DataFrame) -> DataFrame:
    """People with a running company that opened after another company of theirs had closed.

    A company's state is that of its head office.  Each person's openings and closures are read in order of
    time, so every opening meets the last closure before it without pairing the person's companies."""
    name = F.trim(F.regexp_replace(F.upper(F.expr(R.fold_accents("nom_socio"))), " +", " "))
    people = socios.where("id_socio = '2'").select("cnpj_basico", name.alias("partner_name"), F.col("cnpj_cpf_socio").alias("partner_doc")).where(
        "partner_name != '' AND partner_doc != ''").distinct()
    running, closed = F.col("situ_cad") == "02", F.col("situ_cad") == "08"
    heads = current.where("cnpj_ordem = '0001'").select(
        "cnpj_basico", running.alias("running"),
        F.when(running, F.expr(R.real_date("dat_ini_ativ"))).when(closed, F.expr(R.real_date("dat_sit_cad"))).alias("day"),
    ).where("day IS NOT NULL")
    in_time = Window.partitionBy("partner_name", "partner_doc").orderBy("day", "running", F.col("cnpj_basico").desc())
    before = F.last(F.when(~F.col("running"), F.struct("cnpj_basico", "day")), ignorenulls=True).over(in_time)
    return people.join(heads, "cnpj_basico").withColumn("before", before).where("running AND before IS NOT NULL").select(
        "cnpj_basico", "partner_name", "partner_doc", F.col("day").alias("opened_on"),
        F.col("before.cnpj_basico").alias("previous_cnpj"), F.col("before.day").alias("closed_on"))
