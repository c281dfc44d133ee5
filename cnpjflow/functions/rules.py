"""Cleansing rules as Spark SQL expression text.

Each rule is written once, as a function that takes the SQL text of its input and returns the
SQL text of its result.  Table jobs wrap the text in ``F.expr``; the SQL functions registered by
:mod:`cnpjflow.functions.sql` put the same text in a function body.  Everything is a built-in
expression, so rules stay inside whole-stage code generation and never call Python per row.

Regular expressions use ``\\z`` (end of input) rather than ``$``, which in Java also matches
before a final line break.
"""

from __future__ import annotations

from functools import lru_cache

from cnpjflow import lookups


def ident(name: str) -> str:
    """Quote a column name for use in expression text."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """A Spark SQL string literal (single quotes, backslashes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _map_literal(pairs: dict[str, str]) -> str:
    return "map(" + ", ".join(f"{literal(k)}, {literal(v)}" for k, v in pairs.items()) + ")"


@lru_cache(maxsize=1)
def _fold_parts() -> tuple[str, str, dict[str, str]]:
    return lookups.fold_tables()


# ---------------------------------------------------------------------------------------------
# Accent folding and names


def fold_accents(x: str) -> str:
    """Transliterate accented letters to ASCII, keeping case; NULL becomes ''."""
    src, dst, multi = _fold_parts()
    base = f"coalesce({x}, '')"
    if multi:
        replaced = base
        for ch, rep in multi.items():
            replaced = f"replace({replaced}, {literal(ch)}, {literal(rep)})"
        # Most values hold none of the multi-letter characters; skip the replace chain for them.
        klass = "[" + "".join(multi) + "]"
        base = f"CASE WHEN {base} rlike {literal(klass)} THEN {replaced} ELSE {base} END"
    return f"translate({base}, {literal(src)}, {literal(dst)})"


def clean_name(x: str) -> str:
    """Folded name in which every character outside A-Z and a-z becomes one space."""
    return f"regexp_replace({fold_accents(x)}, '[^A-Za-z]', ' ')"


def cnpj_full(basico: str, ordem: str, dv: str) -> str:
    """Full establishment tax id ``root/branch-digits``; NULL if any part is NULL."""
    return f"concat({basico}, '/', {ordem}, '-', {dv})"


def first_token_name(partner: str, legal: str) -> str:
    """First word of the trimmed partner name when longer than one character, else of the
    legal name, else NULL.  Length is tested before trimming."""
    return (
        f"CASE WHEN length({partner}) > 1 THEN split_part(trim({partner}), ' ', 1) "
        f"WHEN length({legal}) > 1 THEN split_part(trim({legal}), ' ', 1) END"
    )


def company_label(trade: str, legal: str) -> str:
    """Trade name when longer than one character, else the legal name by the same test, else
    NULL; trimmed, with every 'LTDA' and then every '-' deleted."""
    chosen = f"CASE WHEN length({trade}) > 1 THEN {trade} WHEN length({legal}) > 1 THEN {legal} END"
    return f"replace(replace(trim({chosen}), 'LTDA', ''), '-', '')"


def first_tokens(x: str, n: int = 3) -> str:
    """The first ``n`` tokens split at single spaces, missing ones as '', joined by spaces."""
    parts = ", ' ', ".join(f"split_part({x}, ' ', {i})" for i in range(1, n + 1))
    return f"concat({parts})"


# ---------------------------------------------------------------------------------------------
# Personal tax id (CPF)


def only_digits(x: str) -> str:
    return f"regexp_replace({x}, '[^0-9]', '')"


def _digit(d: str, i: int) -> str:
    return f"(ascii(substr({d}, {i}, 1)) - 48)"


def _check_digit(d: str, count: int) -> str:
    # Weighted sum of the first `count` digits with weights count+1 .. 2, then *10 mod 11 mod 10.
    terms = " + ".join(f"{_digit(d, i)} * {count + 2 - i}" for i in range(1, count + 1))
    return f"((({terms}) * 10) % 11 % 10)"


def cpf_digits_status(digits: str) -> str:
    """Status of the digits of a personal tax id: bad_length, repeated_digits, bad_checksum or
    valid."""
    return (
        f"CASE WHEN length({digits}) <> 11 THEN 'bad_length' "
        f"WHEN {digits} = repeat(substr({digits}, 1, 1), 11) THEN 'repeated_digits' "
        f"WHEN {_check_digit(digits, 9)} <> {_digit(digits, 10)} "
        f"OR {_check_digit(digits, 10)} <> {_digit(digits, 11)} THEN 'bad_checksum' "
        "ELSE 'valid' END"
    )


def cpf_status(raw: str, digits: str) -> str:
    """Status of a personal tax id: missing, bad_length, repeated_digits, bad_checksum, valid.

    ``digits`` is the text of ``raw`` with every non-digit removed (see :func:`only_digits`)."""
    return f"CASE WHEN {raw} IS NULL OR {raw} = '' THEN 'missing' ELSE {cpf_digits_status(digits)} END"


# ---------------------------------------------------------------------------------------------
# Phones and area codes


def phone_type(p: str) -> str:
    """'mobile' for 11 characters with a third '9', 'fixo' for 10, '0' otherwise, NULL for NULL."""
    return (
        f"CASE WHEN {p} IS NULL THEN NULL "
        f"WHEN length({p}) = 11 AND substr({p}, 3, 1) = '9' THEN 'mobile' "
        f"WHEN length({p}) = 10 THEN 'fixo' ELSE '0' END"
    )


def strip_country_code(x: str) -> str:
    """Drop a leading 55 when the whole value is 55 plus 10 or 11 digits."""
    return (
        f"CASE WHEN length({x}) IN (12, 13) AND startswith({x}, '55') "
        f"AND NOT {x} rlike '[^0-9]' THEN substr({x}, 3) ELSE {x} END"
    )


def area_code_state(x: str) -> str:
    """State of a valid two-character area code, else NULL."""
    return f"try_element_at({_map_literal(lookups.area_code_states())}, {x})"


# ---------------------------------------------------------------------------------------------
# Emails

EMAIL_PATTERN = r"^[A-Za-z0-9_][A-Za-z0-9._%+-]*@[A-Za-z0-9.-]+\.[A-Za-z]{2,}([^\p{L}\p{N}_]|\z)"


def email_valid(x: str) -> str:
    """True when an address opens the value (text after it is accepted)."""
    return f"({x} rlike r'{EMAIL_PATTERN}')"


# ---------------------------------------------------------------------------------------------
# States


def state_code(x: str) -> str:
    """Two-letter code for a state written as code, name or alias in any case; else NULL."""
    return f"try_element_at({_map_literal(lookups.state_keys())}, lower({fold_accents(x)}))"


# ---------------------------------------------------------------------------------------------
# Street types and names


def expand_street_type(x: str) -> str:
    """Upper-cased street type with the known abbreviations expanded; NULL becomes ''."""
    u = f"upper(coalesce({x}, ''))"
    return f"coalesce(try_element_at({_map_literal(lookups.STREET_ABBREVIATIONS)}, {u}), {u})"


def strip_street_prefix(x: str) -> str:
    """Upper-cased street name without a leading full street type and the spaces after it."""
    alts = "|".join(lookups.STREET_TYPES)
    return f"regexp_replace(upper(coalesce({x}, '')), r'^(?:{alts})(?: +|\\z)', '')"


# ---------------------------------------------------------------------------------------------
# Dates and money


def date_status(x: str) -> str:
    """'missing', 'valid' (8 digits, a real yyyyMMdd date, year 1900-2099) or 'invalid'."""
    return (
        f"CASE WHEN {x} IS NULL OR {x} IN ('', '0', '00000000') THEN 'missing' "
        f"WHEN length({x}) = 8 AND NOT {x} rlike '[^0-9]' AND substr({x}, 1, 4) BETWEEN '1900' AND '2099' "
        f"AND try_to_date({x}, 'yyyyMMdd') IS NOT NULL THEN 'valid' ELSE 'invalid' END"
    )


def real_date(x: str) -> str:
    """The date of 8 ASCII digits forming a real yyyyMMdd calendar date, else NULL."""
    return f"CASE WHEN length({x}) = 8 AND NOT {x} rlike '[^0-9]' THEN try_to_date({x}, 'yyyyMMdd') END"


def parse_date(x: str) -> str:
    """The date of a valid yyyyMMdd value, else NULL."""
    return f"CASE WHEN {date_status(x)} = 'valid' THEN try_to_date({x}, 'yyyyMMdd') END"


CAPITAL_PATTERN = r"^[0-9]+(,[0-9]{1,2})?\z"


def capital_status(x: str) -> str:
    """'missing', 'valid' (digits, optional decimal comma and 1-2 digits, spaces trimmed) or 'invalid'."""
    v = f"trim({x})"
    return (
        f"CASE WHEN {v} IS NULL OR {v} = '' THEN 'missing' "
        f"WHEN {v} rlike r'{CAPITAL_PATTERN}' THEN 'valid' ELSE 'invalid' END"
    )


def capital_value(x: str) -> str:
    """Share capital as decimal(18,2) when valid and representable, else NULL."""
    v = f"trim({x})"
    return (
        f"CASE WHEN {v} rlike r'{CAPITAL_PATTERN}' "
        f"THEN try_cast(replace({v}, ',', '.') AS DECIMAL(18,2)) END"
    )


# ---------------------------------------------------------------------------------------------
# International phone numbers


def _phone_parts(dd: str, tel: str) -> tuple[str, str, str]:
    """(digits, area, number) of a first phone: punctuation dropped, a 55 prefix removed from
    12-13 digits; 10-11 digits carry their area code, 8-9 digits take the area code column
    without one leading zero."""
    d = only_digits(tel)
    d2 = f"(CASE WHEN length({d}) IN (12, 13) AND startswith({d}, '55') THEN substr({d}, 3) ELSE {d} END)"
    area = (f"(CASE WHEN length({d2}) IN (10, 11) THEN substr({d2}, 1, 2) "
            f"WHEN length({d2}) IN (8, 9) THEN regexp_replace({dd}, '^0', '') END)")
    number = f"(CASE WHEN length({d2}) IN (10, 11) THEN substr({d2}, 3) WHEN length({d2}) IN (8, 9) THEN {d2} END)"
    return d, area, number


def phone_kind(dd: str, tel: str) -> str:
    """'fixo' (8 digits starting 2-5) or 'mobile' (9 digits starting 9) with a valid area code."""
    _, area, number = _phone_parts(dd, tel)
    return (
        f"CASE WHEN {area_code_state(area)} IS NULL THEN NULL "
        f"WHEN length({number}) = 8 AND substr({number}, 1, 1) BETWEEN '2' AND '5' THEN 'fixo' "
        f"WHEN length({number}) = 9 AND substr({number}, 1, 1) = '9' THEN 'mobile' END"
    )


def phone_status(dd: str, tel: str) -> str:
    """'missing' (NULL or no digit), 'valid' (a phone kind was found) or 'invalid'."""
    d, _, _ = _phone_parts(dd, tel)
    return (f"CASE WHEN {tel} IS NULL OR {d} = '' THEN 'missing' "
            f"WHEN ({phone_kind(dd, tel)}) IS NOT NULL THEN 'valid' ELSE 'invalid' END")


def phone_e164(dd: str, tel: str) -> str:
    """'+55' || area || number for a valid phone, else NULL."""
    _, area, number = _phone_parts(dd, tel)
    return f"CASE WHEN ({phone_kind(dd, tel)}) IS NOT NULL THEN concat('+55', {area}, {number}) END"
