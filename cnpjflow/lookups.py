"""Reference data for the cleansing rules: states, area codes, street types, accent folding.

All tables are small, fixed by law or by the registry's conventions, and are inlined into
Spark expressions as literal maps, so no lookup join or broadcast is needed.
"""

from __future__ import annotations

import unicodedata
from functools import cache
from itertools import zip_longest

# The 27 federative units: code, official name, and extra spellings seen in the data.
STATES = [
    ("AC", "Acre", []),
    ("AL", "Alagoas", []),
    ("AM", "Amazonas", ["amazon", "amazonia"]),
    ("AP", "Amapá", []),
    ("BA", "Bahia", ["baia"]),
    ("CE", "Ceará", []),
    ("DF", "Distrito Federal", []),
    ("ES", "Espírito Santo", ["espirito santos"]),
    ("GO", "Goiás", []),
    ("MA", "Maranhão", []),
    ("MG", "Minas Gerais", ["minas"]),
    ("MS", "Mato Grosso do Sul", []),
    ("MT", "Mato Grosso", []),
    ("PA", "Pará", []),
    ("PB", "Paraíba", []),
    ("PE", "Pernambuco", []),
    ("PI", "Piauí", []),
    ("PR", "Paraná", []),
    ("RJ", "Rio de Janeiro", ["rio", "rio janeiro", "riio"]),
    ("RN", "Rio Grande do Norte", ["rio grande norte"]),
    ("RO", "Rondônia", []),
    ("RR", "Roraima", []),
    ("RS", "Rio Grande do Sul", ["rio grande sul"]),
    ("SC", "Santa Catarina", []),
    ("SE", "Sergipe", ["serjipe"]),
    ("SP", "São Paulo", ["sampa", "sao-paulo"]),
    ("TO", "Tocantins", []),
]

# The 67 national telephone area codes (DDD) and the state each belongs to.
AREA_CODES = {
    "SP": "11 12 13 14 15 16 17 18 19",
    "RJ": "21 22 24",
    "ES": "27 28",
    "MG": "31 32 33 34 35 37 38",
    "PR": "41 42 43 44 45 46",
    "SC": "47 48 49",
    "RS": "51 53 54 55",
    "DF": "61",
    "GO": "62 64",
    "TO": "63",
    "MT": "65 66",
    "MS": "67",
    "AC": "68",
    "RO": "69",
    "BA": "71 73 74 75 77",
    "SE": "79",
    "PE": "81 87",
    "AL": "82",
    "PB": "83",
    "RN": "84",
    "CE": "85 88",
    "PI": "86 89",
    "PA": "91 93 94",
    "AM": "92 97",
    "RR": "95",
    "AP": "96",
    "MA": "98 99",
}

# Street-type abbreviations and the full type each stands for.
STREET_ABBREVIATIONS = {
    "AV": "AVENIDA",
    "AL": "ALAMEDA",
    "BC": "BECO",
    "CJ": "CONJUNTO",
    "EST": "ESTRADA",
    "LOT": "LOTE",
    "PR": "PRACA",
    "PC": "PRACA",
    "Q": "QUADRA",
    "R": "RUA",
    "ROD": "RODOVIA",
    "TV": "TRAVESSA",
}

# Full street types, as they may open a street name.
STREET_TYPES = [
    "AVENIDA", "ALAMEDA", "BECO", "CONJUNTO", "ESTRADA", "LOTE", "PRACA", "QUADRA", "RUA",
    "RODOVIA", "TRAVESSA",
]

# Letters that Unicode does not decompose into a base letter plus marks, and their ASCII spelling.
EXTRA_FOLDS = {
    "ß": "ss", "ẞ": "SS", "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "Ð": "D", "ð": "d", "Đ": "D",
    "đ": "d", "Ø": "O", "ø": "o", "Þ": "Th", "þ": "th", "Ł": "L", "ł": "l", "Ħ": "H",
    "ħ": "h", "ı": "i", "Ŧ": "T", "ŧ": "t", "µ": "u",
}

# Code points covered by the folding rule: all of the basic plane beyond ASCII.
FOLD_RANGE = range(0x0080, 0x10000)


def area_code_states() -> dict[str, str]:
    """Area code -> state code."""
    return {code: uf for uf, codes in AREA_CODES.items() for code in codes.split()}


def _fold_char(ch: str) -> str | None:
    """ASCII spelling of one character: Unicode compatibility decomposition, marks dropped."""
    if ch in EXTRA_FOLDS:
        return EXTRA_FOLDS[ch]
    base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
    if base and base != ch and base.isascii() and base.isalpha():
        return base
    return None


@cache
def fold_tables() -> tuple[str, str, dict[str, str]]:
    """Build the accent-folding tables from the rule above.

    Returns ``(source, target, multi)``: characters mapped one-to-one (for ``translate``) and
    characters that become several letters (for ``replace``).  ``source`` ends with the combining
    marks, which have no counterpart in ``target`` and are therefore dropped.
    """
    src, dst, marks, multi = [], [], [], {}
    for cp in FOLD_RANGE:
        ch = chr(cp)
        if unicodedata.combining(ch):
            marks.append(ch)
            continue
        folded = _fold_char(ch)
        if folded is None or len(folded) > 1 and not ch.isalpha():
            continue
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        else:
            multi[ch] = folded
    return "".join(src + marks), "".join(dst), multi


def fold_text(text: str | None) -> str:
    """Plain-Python accent folding with the same tables, for tests and small helpers."""
    if text is None:
        return ""
    src, dst, multi = fold_tables()
    table = {ord(s): d for s, d in zip_longest(src, dst)}
    table.update({ord(k): v for k, v in multi.items()})
    return text.translate(table)


def state_keys() -> dict[str, str]:
    """Lookup key (code, name or alias; accents folded, lower-cased) -> state code."""
    keys: dict[str, str] = {}
    for code, name, aliases in STATES:
        for key in [code, name, *aliases]:
            keys.setdefault(fold_text(key).lower(), code)
    return keys
