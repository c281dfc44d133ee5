"""DuckDB spellings of the lookup data, for the reference SQL that tests the jobs.

The reference SQL next to each job restates what the job returns in DuckDB's dialect, written
from the job's definition rather than from its Spark code.  Only the fixed lookup data (accent
folding table, states, area codes, street types) is shared, rendered here as DuckDB text.
"""

from __future__ import annotations

from cnpjflow import lookups


def q(value: str) -> str:
    """A DuckDB string literal."""
    return "'" + value.replace("'", "''") + "'"


def fold(x: str) -> str:
    """Accents removed (ß to ss, Æ to AE, ...), NULL to ''."""
    src, dst, multi = lookups.fold_tables()
    out = f"coalesce({x}, '')"
    for ch, rep in multi.items():
        out = f"replace({out}, {q(ch)}, {q(rep)})"
    return f"translate({out}, {q(src)}, {q(dst)})"


def clean_name(x: str) -> str:
    return f"regexp_replace({fold(x)}, '[^A-Za-z]', ' ', 'g')"


def state_values() -> str:
    """VALUES rows (k, uf) of the state lookup keys."""
    return ", ".join(f"({q(k)}, {q(v)})" for k, v in lookups.state_keys().items())


def ddd_values() -> str:
    """VALUES rows (ddd, uf) of the national area codes."""
    return ", ".join(f"({q(k)}, {q(v)})" for k, v in lookups.area_code_states().items())


def street_values() -> str:
    """VALUES rows (abbr, full) of street-type abbreviations."""
    return ", ".join(f"({q(k)}, {q(v)})" for k, v in lookups.STREET_ABBREVIATIONS.items())


STREET_TYPES_ALT = "|".join(lookups.STREET_TYPES)

EMAIL_RE = r"^[A-Za-z0-9_][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Za-z]{2,}([^\p{L}\p{N}_]|$)"

# Newest version per establishment key: newest release, then the greatest row (NULL lowest).
EST_ORDER = ("ref_month DESC, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in [
        "cnpj_basico", "cnpj_ordem", "cnpj_dv", "id_matriz_filial", "nom_fantasia", "situ_cad",
        "dat_sit_cad", "motv_situ_cad", "nom_cid_ext", "pais", "dat_ini_ativ", "cnae_fisc_prin",
        "cnae_fisc_sec", "tip_logradouro", "logradouro", "numero", "complemento", "bairro", "cep",
        "uf", "municipio", "dd1", "telefone1", "dd2", "telefone2", "ddd_fax", "fax", "email",
        "situ_espec", "dat_situ_espec",
    ]))

EMP_ORDER = ("ref_month DESC, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in [
        "cnpj_basico", "razao_soc", "nat_jurid", "qualif_resp", "capital_social", "porte_empresa",
        "ente_fed_resp",
    ]))

CURRENT_EST = f"""(SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_basico, cnpj_ordem ORDER BY {EST_ORDER}) AS __rn
    FROM estabelecimentos) WHERE __rn = 1)"""

CURRENT_EMP = f"""(SELECT * EXCLUDE (__rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cnpj_basico ORDER BY {EMP_ORDER}) AS __rn
    FROM empresas) WHERE __rn = 1)"""


def real_date(x: str) -> str:
    return f"CASE WHEN length({x}) = 8 AND NOT regexp_matches({x}, '[^0-9]') THEN try_strptime({x}, '%Y%m%d')::DATE END"


def capital(x: str) -> str:
    v = f"trim({x}, ' ')"
    return (f"CASE WHEN regexp_matches({v}, '^[0-9]+(,[0-9]{{1,2}})?$') "
            f"THEN TRY_CAST(replace({v}, ',', '.') AS DECIMAL(18,2)) END")


def prospects(release: str = "2026-12", load_month: str = "2026-12", extra_est: str = "",
              by_release: bool = False) -> str:
    """Prospects rows in DuckDB: active SP establishments x company x partners."""
    month = "e.ref_month" if by_release else q(load_month)
    same = "AND c.ref_month = e.ref_month" if by_release else f"AND c.ref_month = {q(release)}"
    same_s = "AND s.ref_month = e.ref_month" if by_release else f"AND s.ref_month = {q(release)}"
    where = "" if by_release else f"AND e.ref_month = {q(release)}"
    return f"""
SELECT e.cnpj_basico, {clean_name('c.razao_soc')} AS razao_soc, e.nom_fantasia, c.nat_jurid,
       e.cnpj_basico || '/' || e.cnpj_ordem || '-' || e.cnpj_dv AS cnpj_completo, e.email, e.pais, e.uf,
       e.municipio, e.cnae_fisc_prin, e.tip_logradouro, e.logradouro, e.numero, e.bairro, e.cep,
       s.id_socio, {clean_name('s.nom_socio')} AS nom_socio, {month} AS dat_ref_carga{extra_est}
FROM estabelecimentos e
JOIN empresas c ON c.cnpj_basico = e.cnpj_basico {same}
LEFT JOIN socios s ON s.cnpj_basico = e.cnpj_basico {same_s}
WHERE e.situ_cad = '02' AND e.uf = 'SP' {where}"""


def lead_columns(location: str = "'Sao Paulo, Sao Paulo, Brazil'") -> str:
    """The six lead columns over a prospects row source aliased ``p``."""
    label = ("replace(replace(trim(CASE WHEN length(p.nom_fantasia) > 1 THEN p.nom_fantasia "
             "WHEN length(p.razao_soc) > 1 THEN p.razao_soc END, ' '), 'LTDA', ''), '-', '')")
    return f"""p.cnpj_completo AS CNPJ_COMPLETO,
       CASE WHEN length(p.nom_socio) > 1 THEN split_part(trim(p.nom_socio, ' '), ' ', 1)
            WHEN length(p.razao_soc) > 1 THEN split_part(trim(p.razao_soc, ' '), ' ', 1) END AS first_name,
       p.email, 'Brazil' AS country,
       split_part({label}, ' ', 1) || ' ' || split_part({label}, ' ', 2) || ' ' || split_part({label}, ' ', 3)
           AS company_name,
       {location} AS location"""


def leads(release: str = "2026-12", city: str = "'7107'", activities: str = "'9609207'") -> str:
    return f"""SELECT {lead_columns()} FROM ({prospects(release, release)}) p
WHERE p.email IS NOT NULL AND p.municipio IN ({city}) AND p.cnae_fisc_prin IN ({activities})"""
