"""Entity resolution: company roots that are one business, partner rows that are one person.

Both jobs link records through *blocking keys* instead of comparing pairs: every record that
carries a key is linked to the smallest record id carrying the same key (a star, so a key
shared by n records gives n - 1 links, never n^2 pairs), and clusters are the connected
components of those links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjflow.functions import rules as R
from cnpjflow.operators.graph import connected_components, with_sizes
from cnpjflow.operators.history import latest_versions
from cnpjflow.operators.joins import grid_join
from cnpjflow.layouts import EMPRESAS
from cnpjflow.layouts import RELEASE_COL as RELEASE
from cnpjflow.operators.similarity import name_tokens


def star_links(keyed: DataFrame, key: str, node: str) -> DataFrame:
    """Links (src, dst) from each node carrying ``key`` to the smallest node with that key."""
    anchor = keyed.groupBy(key).agg(F.min(node).alias("__anchor"))
    return (
        keyed.join(anchor, key)
        .where(F.col(node) != F.col("__anchor"))
        .select(F.col(node).alias("src"), F.col("__anchor").alias("dst"))
        .distinct()
    )


def company_entities(empresas: DataFrame, current: DataFrame,
                     hot: DataFrame | None = None) -> DataFrame:
    """Clusters of company roots with the same normalised legal name and a shared contact.

    A contact is a normalised email, a first phone (area code + digits) or a street address
    (postcode, number, cleaned street).  An office address shared by many companies (accountants,
    registered agents) links only those that also have the same name.  Output: cnpj_basico, entity_id (smallest root of the cluster), entity_size.
    """
    names = latest_versions(empresas, ["cnpj_basico"], EMPRESAS, "razao_soc").select(
        "cnpj_basico", F.concat_ws(" ", F.array_sort(name_tokens("razao_soc"))).alias("name_key")
    ).where(F.col("name_key") != "")
    email = F.trim(F.lower(F.col("email")))
    phone = F.concat(F.regexp_replace("dd1", "[^0-9]", ""), F.lit("-"), F.regexp_replace("telefone1", "[^0-9]", ""))
    address = F.concat_ws("|", F.col("cep"), F.upper(F.trim("numero")), F.expr(R.strip_street_prefix("logradouro")))
    contacts = current.select(
        "cnpj_basico",
        F.explode(F.array(
            F.when(email.isNotNull() & (email != ""), F.concat(F.lit("e:"), email)),
            F.when(F.col("dd1").isNotNull() & F.col("telefone1").isNotNull(), F.concat(F.lit("p:"), phone)),
            F.when(F.col("cep").isNotNull() & F.col("logradouro").isNotNull(), F.concat(F.lit("a:"), address)),
        )).alias("contact"),
    ).where(F.col("contact").isNotNull()).distinct()
    keyed = grid_join(contacts, names, "cnpj_basico", "inner", hot).select(
        "cnpj_basico", F.concat_ws("#", "name_key", "contact").alias("block")
    )
    links = star_links(keyed, "block", "cnpj_basico")
    comps = connected_components(links, "src", "dst")
    return with_sizes(comps, "entity_size").select(
        F.col("node").alias("cnpj_basico"), F.col("component").alias("entity_id"), "entity_size"
    )


def partner_identities(socios: DataFrame) -> DataFrame:
    """Person id for each person partner row, from normalised name and the id's middle digits.

    The registry masks personal ids as ``***NNNNNN**`` (digits 4-9 visible); a valid full id, plain
    or punctuated, reveals the same six digits.  Other values, such as eleven equal digits, say
    nothing about the person.  Rows with the same name and the same six digits are one person,
    unless valid full ids tell several people apart: then rows with a full id follow it, and
    masked rows, which could be any of them, form a person of their own.
    Output: one row per input person row with person_name, id_digits, person_id, person_cpf,
    companies (distinct roots of the person).
    """
    name = F.trim(F.regexp_replace(F.upper(F.expr(R.fold_accents("nom_socio"))), " +", " "))
    doc = F.col("cnpj_cpf_socio")
    valid = F.expr(R.cpf_status("cnpj_cpf_socio", R.only_digits("cnpj_cpf_socio"))) == "valid"
    people = socios.where(F.col("id_socio") == "2").select(
        "cnpj_basico", RELEASE, "nom_socio", "cnpj_cpf_socio", name.alias("person_name"),
        F.when(valid, F.regexp_replace(doc, "[^0-9]", "")).alias("full"),
        F.when(doc.rlike(r"^\*\*\*[0-9]{6}\*\*\z"), F.substring(doc, 4, 6)).alias("masked"),
    ).withColumn("id_digits", F.coalesce(F.substring("full", 4, 6), "masked")).drop("masked")
    known = people.where((F.col("person_name") != "") & F.col("id_digits").isNotNull())
    group = ["person_name", "id_digits"]
    ids = known.groupBy(*group).agg(F.min("full").alias("one"), F.max("full").alias("other"))
    several = F.col("one") != F.col("other")
    who = F.when(several, F.col("full")).otherwise(F.col("one"))
    persons = known.select(*group, "full", "cnpj_basico").distinct().join(ids, group).withColumn("person_cpf", who)
    per_person = persons.groupBy(*group, "person_cpf").agg(
        F.count_distinct("cnpj_basico").alias("companies"), F.first(F.coalesce(several, F.lit(False))).alias("several"),
    ).withColumn("person_id", F.sha2(F.concat_ws("|", *group, F.when(F.col("several"), F.col("person_cpf"))), 256).substr(1, 16))
    per_person = per_person.withColumnsRenamed({"person_name": "__name", "id_digits": "__digits"})
    # A row belongs to the person of its full id, or to the only person of its group.
    mine = (F.col("person_name") == F.col("__name")) & (F.col("id_digits") == F.col("__digits")) & (
        ~F.col("several") | F.col("full").eqNullSafe(F.col("person_cpf")))
    return people.join(per_person, mine, "left").select(
        "cnpj_basico", RELEASE, "nom_socio", "cnpj_cpf_socio", "person_name", "id_digits",
        "person_id", "person_cpf", "companies",
    )
