"""Find credentials in texts through a trigram index.

Each rule's pattern is turned into a Boolean query over the trigrams that any match must contain.
The texts of a block are indexed once (trigram -> texts that hold it), a rule's query combines the
posting lists, and the pattern itself runs only on the texts that remain.  A rule without mandatory
trigrams runs on every text.

Null texts count as empty and have no spans.  Positions are code points of the whole text, which may be of any
length.  Repeated rows are searched one by one.  An empty table gives an empty result.  Other columns stay, but for
one named `secrets`, which is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants, _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjflow.llm.blocks import LOWER, blocks, text_bytes

#: Most spellings of one stretch of a pattern that are written out for its query.
MOST_SPELLINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of one of the pattern's groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def spellings(parsed) -> list[set[str]]:
    """Stretches of a pattern that can be written out: each a set of which every match holds one."""
    found, now = [], {""}

    def append(more: set[str] | None) -> None:
        nonlocal now
        if more is None or len(now) * len(more) > MOST_SPELLINGS:
            found.append(now)
            now = {""}
        if more is not None:
            now = {a + b for a in now for b in more}

    for op, arg in parsed:
        if op is _constants.LITERAL:
            append({chr(arg).lower()})
        elif op is _constants.IN and all(kind is _constants.LITERAL for kind, _ in arg):
            append({chr(c).lower() for _, c in arg})
        elif op is _constants.SUBPATTERN:
            inner = spellings(arg[3])
            if len(inner) == 1:
                append(inner[0])
            else:
                append(None)
                found += inner
        elif op is _constants.BRANCH:
            ways = [spellings(x) for x in arg[1]]
            append(set().union(*(w[0] for w in ways)) if all(len(w) == 1 for w in ways) else None)
        elif op is _constants.MAX_REPEAT and arg[:2] == (0, 1) and len(inner := spellings(arg[2])) == 1:
            append(inner[0] | {""})
        else:
            append(None)
    found.append(now)
    return found


def trigram_query(pattern: str) -> list[list[set[int]]]:
    """Trigrams any match must hold: all of the clauses, in each clause all trigrams of one entry."""
    query = []
    for ways in spellings(_parser.parse(pattern)):
        if all(len(w.encode()) >= 3 for w in ways):
            codes = [w.encode() for w in ways]
            query.append([{c[i] << 16 | c[i + 1] << 8 | c[i + 2] for i in range(len(c) - 2)} for c in codes])
    return query


class TrigramIndex:
    """Posting lists of the given trigrams over the texts of one block."""

    def __init__(self, known: np.ndarray, data: np.ndarray, ends: np.ndarray) -> None:
        low = LOWER[data].astype(np.int32)
        codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
        at = np.flatnonzero(known[codes])
        pairs = np.unique(codes[at].astype(np.int64) << 32 | np.searchsorted(ends, at, "right") - 1)
        self.codes, self.texts = pairs >> 32, pairs & 0xFFFFFFFF
        self.every = np.arange(len(ends) - 1)

    def postings(self, code: int) -> np.ndarray:
        return self.texts[slice(*np.searchsorted(self.codes, [code, code + 1]))]

    def candidates(self, query: list[list[set[int]]]) -> np.ndarray:
        left = self.every
        for clause in query:
            found = []
            for trigrams in clause:
                texts = left
                for code in trigrams:
                    texts = np.intersect1d(texts, self.postings(code), assume_unique=True)
                found.append(texts)
            left = np.unique(np.concatenate(found))
        return left


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add `secrets`: array of (kind, start, stop), ordered by start and then by the rules' order."""
    out = docs.drop("secrets")
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(r, re.compile(r.pattern), trigram_query(r.pattern)) for r in rules]
        known = np.zeros(1 << 24, bool)
        known[[c for _, _, q in patterns for clause in q for way in clause for c in way]] = True
        for batch in blocks(batches, text):
            column = batch.column(batch.schema.get_field_index(text))
            index, texts = TrigramIndex(known, *text_bytes(column)), column.to_pylist()
            found: list[list[tuple]] = [[] for _ in texts]
            for rank, (rule, pattern, query) in enumerate(patterns):
                for i in index.candidates(query):
                    for m in pattern.finditer(texts[i] or ""):
                        if m.end(rule.group) - m.start(rule.group) >= rule.least:
                            found[i].append((m.start(), rank, m.end()))
            rows = [[{"kind": rules[k].kind, "start": a, "stop": b} for a, k, b in sorted(x)] for x in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, spans)], [*batch.schema.names, "secrets"])

    kind = "array<struct<kind:string,start:int,stop:int>>"
    return out.mapInArrow(scan, schema_with(out, "secrets", kind))


def schema_with(df: DataFrame, name: str, kind: str):
    """The schema of `df` with one more column."""
    return df.withColumn(name, F.lit(None).cast(kind)).schema


def redact_secrets(found: DataFrame, mark: str = "[secret]", text: str = "text") -> DataFrame:
    """Put `mark` in place of every stretch of text that the spans in `secrets` cover."""

    def cut(state, s):
        return F.struct(
            F.when(s["stop"] <= state["at"], state["text"])
            .when(s["start"] < state["at"], state["text"])
            .otherwise(F.concat(state["text"], F.substring(F.col(text), state["at"] + 1, s["start"] - state["at"]), F.lit(mark))).alias("text"),
            F.greatest(state["at"], s["stop"]).alias("at"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    whole = F.aggregate("secrets", start, cut, lambda s: F.concat(s["text"], F.substring(F.col(text), s["at"] + 1, F.length(text))))
    return found.withColumn(text, F.when(F.size("secrets") > 0, whole).otherwise(F.col(text))).drop("secrets")
