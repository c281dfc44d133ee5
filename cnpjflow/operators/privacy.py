"""Erasing people from partner data.

A person is known by the normalised name and the six middle digits of the personal tax id, which
masked, plain and punctuated ids all show.  Of a request, only a digest of both is kept, so that
the list of people to forget doesn't name them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnpjflow.functions import rules as R

REQUEST = "person string"


def person_name(x: str) -> Column:
    """Name without accents, in capitals, with single spaces; '' for NULL."""
    return F.trim(F.regexp_replace(F.upper(F.expr(R.fold_accents(R.ident(x)))), " +", " "))


def middle_digits(x: str) -> Column:
    """Fourth to ninth digit of a personal tax id of 11 characters (dots and hyphens aside), else NULL."""
    plain = F.regexp_replace(F.col(x), "[.-]", "")
    digits = F.substring(plain, 4, 6)
    return F.when((F.length(plain) == 11) & digits.rlike(r"^[0-9]{6}\z"), digits)


def person_digest(name: str, tax_id: str) -> Column:
    """What a person is recognised by; NULL without a name or without middle digits."""
    return F.when(person_name(name) != "", F.sha2(F.concat(middle_digits(tax_id), F.lit(" "), person_name(name)), 256))


def remember_requests(requests: DataFrame, path: str) -> DataFrame:
    """Add ``requests`` (name, tax_id) to those stored at ``path`` and return all, each person once."""
    spark = requests.sparkSession
    spark.createDataFrame([], REQUEST).write.mode("ignore").parquet(path)
    people = requests.select(person_digest("name", "tax_id").alias("person")).where("person IS NOT NULL").distinct()
    people.join(spark.read.schema(REQUEST).parquet(path), "person", "left_anti").write.mode("append").parquet(path)
    return spark.read.schema(REQUEST).parquet(path).distinct()


def erase_people(socios: DataFrame, people: DataFrame) -> DataFrame:
    """Partner rows in which the ``people`` (see :func:`remember_requests`) are no longer named.

    Personal partners lose name, tax id and age band, representatives name and tax id.  All other
    values and all rows stay.  Erasing again changes nothing."""
    out = socios
    # Rows that name nobody get keys of their own, so that they don't all meet in one task.
    nobody = F.concat(F.lit("-"), F.xxhash64(*socios.columns))
    named = {
        "__partner": F.when(F.col("id_socio") == "2", person_digest("nom_socio", "cnpj_cpf_socio")),
        "__agent": person_digest("nom_representante", "repr_legal"),
    }
    out = out.withColumns({key: F.coalesce(person, nobody) for key, person in named.items()})
    for key in named:
        out = out.join(people.select(F.col("person").alias(key), F.lit(True).alias(f"{key}_asked")), key, "left")
    erased = {
        "__partner_asked": ["nom_socio", "cnpj_cpf_socio", "faixa_etaria"],
        "__agent_asked": ["nom_representante", "repr_legal"],
    }
    return out.withColumns({c: F.when(F.col(asked).isNull(), F.col(c)) for asked, cols in erased.items() for c in cols}).select(*socios.columns)
