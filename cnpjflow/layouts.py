"""Fixed positional layouts of the three registry datasets.

The registry files carry no header: a field's meaning is its position.  Every column is read as
a string so that codes keep their leading zeros and malformed values survive for validation.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Companies (Empresas), in file order.
EMPRESAS = [
    "cnpj_basico", "razao_soc", "nat_jurid", "qualif_resp", "capital_social", "porte_empresa",
    "ente_fed_resp",
]

# Establishments (Estabelecimentos), in file order.
ESTABELECIMENTOS = [
    "cnpj_basico", "cnpj_ordem", "cnpj_dv", "id_matriz_filial", "nom_fantasia", "situ_cad",
    "dat_sit_cad", "motv_situ_cad", "nom_cid_ext", "pais", "dat_ini_ativ", "cnae_fisc_prin",
    "cnae_fisc_sec", "tip_logradouro", "logradouro", "numero", "complemento", "bairro", "cep",
    "uf", "municipio", "dd1", "telefone1", "dd2", "telefone2", "ddd_fax", "fax", "email",
    "situ_espec", "dat_situ_espec",
]

# Partners (Socios), in file order.
SOCIOS = [
    "cnpj_basico", "id_socio", "nom_socio", "cnpj_cpf_socio", "qualif_socio",
    "dat_entr_sociedade", "pais", "repr_legal", "nom_representante", "qualif_repr_legal",
    "faixa_etaria",
]

LAYOUTS = {"empresas": EMPRESAS, "estabelecimentos": ESTABELECIMENTOS, "socios": SOCIOS}

RELEASE_COL = "ref_month"


def schema_of(layout: list[str]) -> T.StructType:
    """All-string, nullable schema for a positional layout."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in layout])


# Names that company files with a header give the layout's columns, without accents.
COMPANY_HEADERS = {
    "CNPJ_BASICO": "cnpj_basico", "RAZAO_SOCIAL": "razao_soc", "NATUREZA_JURIDICA": "nat_jurid",
    "QUALIFICACAO": "qualif_resp", "CAPITAL": "capital_social", "PORTE": "porte_empresa", "ENTE": "ente_fed_resp",
}


def without_accents(name: str) -> str:
    """``name`` with its letters decomposed and all combining marks dropped."""
    return "".join(ch for ch in unicodedata.normalize("NFD", name) if not unicodedata.combining(ch))


def conform_layout(df: DataFrame, mapping: dict[str, str] | list[str]) -> DataFrame:
    """Rename source columns to the layout's names, keep them in layout order, cast to string.

    ``mapping`` maps a source column name, without accents, to its layout name; a list means the
    source columns are positional (``_c0``, ``_c1``, ... as Spark's CSV reader names them).
    Columns outside the mapping are dropped; a mapped column that ``df`` lacks, or has twice, is
    an error.
    """
    if isinstance(mapping, list):
        mapping = {f"_c{i}": name for i, name in enumerate(mapping)}
    found = [without_accents(name) for name in df.columns]
    wrong = [src for src in mapping if found.count(src) != 1]
    if wrong:
        raise ValueError(f"columns missing from input or not unique: {wrong}")
    numbered = df.toDF(*[f"c{i}" for i in range(len(found))])
    return numbered.select([F.col(f"c{found.index(src)}").cast("string").alias(dst) for src, dst in mapping.items()])


def row_digest(cols: list[str]) -> Column:
    """A 96-bit digest of the given columns: (xxhash64, murmur3) over the values and their NULL
    flags (the flags keep ``(NULL, 'a')`` and ``('a', NULL)`` apart).

    Jobs that only need to know whether two rows of the same key are equal compare digests
    and shuffle 12 bytes per row instead of the row.  Rows are only ever compared within one
    key, a handful of rows, so an accidental collision is out of reach (about 2^-96 per pair).
    """
    values = [F.col(c) for c in cols] + [F.col(c).isNull() for c in cols]
    return F.struct(F.xxhash64(*values).alias("h1"), F.hash(*values).alias("h2"))
