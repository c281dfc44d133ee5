"""Bring chat records of many layouts into turns, and turns into training text with a loss mask.

A record is a JSON object.  Its schema fingerprint is a hash of those of its nested field paths that any
layout uses; it selects a declarative mapping from a table, and the mapping says where each turn's role and
text lie.  New layouts are added as data (`layout`), not as code.  Ids, dates and other fields don't matter, and
a field that an entry of a list lacks counts as empty.

A record whose layout is unknown, or that isn't a JSON object, keeps one row with null role and
text, so that callers can count and set it aside.  A list without entries gives no turn.  Null texts
are empty; a null role is empty.  Texts may be of any length, and repeated rows are repeated turns.  Rows with the
same turn come in order of role and text.  An empty table gives an empty result.  Other columns stay, but for
those named like a column of the result, which are replaced.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def paths(value, at: str = "") -> set[str]:
    """Nested field paths of a JSON value; list entries share the path `[]`."""
    if isinstance(value, dict):
        return set().union(*(paths(v, f"{at}.{k}") for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(paths(v, f"{at}[]") for v in value))
    return {at}


def fingerprint(found: set[str]) -> str:
    return hashlib.blake2b("\n".join(sorted(found)).encode(), digest_size=8).hexdigest()


def layout(*turns: tuple[str, str], each: str = "") -> tuple[str, dict]:
    """A mapping and the fingerprint of the records that it fits.

    Each turn is a pair of role and text: a name that starts with a dot is a field of the record (or
    of every entry of the list `each`), any other is a fixed role.
    """
    base = f".{each}[]" if each else ""
    used = {base + x for turn in turns for x in turn if x[0] == "."}
    return fingerprint(used), {"each": each, "turns": turns, "paths": used}


LAYOUTS = dict((
    layout((".role", ".text")),
    layout((".role", ".content")),
    layout((".role", ".content"), each="messages"),
    layout((".from", ".value"), each="conversations"),
    layout(("user", ".prompt"), ("assistant", ".completion")),
    layout(("user", ".prompt"), ("assistant", ".response")),
    layout(("user", ".question"), ("assistant", ".answer")),
    layout(("user", ".instruction"), ("assistant", ".output")),
    layout(("user", ".instruction"), ("user", ".input"), ("assistant", ".output")),
    layout(("system", ".system"), ("user", ".prompt"), ("assistant", ".response")),
))

#: Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def turns_of(record: str | None, layouts: dict) -> tuple[str | None, list[tuple[str | None, str | None]]]:
    """A record's fingerprint and its turns."""
    try:
        value = json.loads(record or "")
    except ValueError:
        return None, [(None, None)]
    known = {path for mapping in layouts.values() for path in mapping["paths"]}
    key = fingerprint(paths(value) & known or paths(value))
    mapping = layouts.get(key)
    if mapping is None:
        empty = isinstance(value, dict) and len(value) == 1 and next(iter(value.values())) == []
        return key, [] if empty else [(None, None)]
    entries = value[mapping["each"]] if mapping["each"] else [value]
    pick = lambda entry, name: str("" if entry.get(name[1:]) is None else entry[name[1:]]) if name[0] == "." else name
    found = [(pick(e, role), pick(e, text)) for e in entries for role, text in mapping["turns"]]
    return key, [(ROLES.get(role, role), text) for role, text in found]


def canonical_turns(records: DataFrame, record: str = "record", layouts: dict = LAYOUTS) -> DataFrame:
    """One row per turn: the other columns, then schema_key, part (from 0 in the record), role, text."""
    keep = [c for c in records.columns if c not in (record, "schema_key", "part", "role", "text")]
    out = records.select(*keep, record)
    schema = records.select(*keep, F.lit(None).cast("string").alias("schema_key"), F.lit(None).cast("int").alias("part"),
                            F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text")).schema

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, parts, roles, texts = [], [], [], [], []
            for i, value in enumerate(batch.column(len(keep)).to_pylist()):
                key, turns = turns_of(value, layouts)
                for part, (role, text) in enumerate(turns):
                    rows.append(i), keys.append(key), parts.append(part), roles.append(role), texts.append(text)
            kept = batch.select(keep).take(pa.array(rows, pa.int64())) if keep else None
            new = [pa.array(keys, pa.string()), pa.array(parts, pa.int32()), pa.array(roles, pa.string()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays([*(kept.columns if keep else []), *new], [*keep, "schema_key", "part", "role", "text"])

    return out.mapInArrow(convert, schema)


def escape(text: Column) -> Column:
    """Make control strings in a text harmless: `<|` gets a backslash between its two characters."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_turns(turns: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Add `formatted`, a turn's training text, and the span of it that the model learns from.

    A conversation's training text is its turns' in order, end to end.  `loss_start` and `loss_stop`
    (code points in `formatted`) cover the escaped text of turns whose role is in `learn`; elsewhere
    both are 0.  Line ends in a role are escaped too, as the first one ends it.
    """
    role = F.replace(F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    text = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    learned = F.coalesce(F.col("role").isin(*learn), F.lit(False))
    return turns.withColumns({
        "formatted": F.concat(head, text, F.lit(END + "\n")),
        "loss_start": F.when(learned, F.length(head)).otherwise(0),
        "loss_stop": F.when(learned, F.length(head) + F.length(text)).otherwise(0),
    })


def read_turns(formatted: DataFrame) -> DataFrame:
    """Read role, text and learned text back from `formatted` and its loss span."""
    whole, line = F.col("formatted"), F.locate("\n", F.col("formatted"))
    role = F.substring(whole, F.lit(len(START) + 1), line - len(START) - 1)
    # A doubled backslash is one, and a single one before n is a line end.
    role = F.replace(F.replace(F.replace(role, F.lit("\\\\"), F.lit("\0")), F.lit("\\n"), F.lit("\n")), F.lit("\0"), F.lit("\\"))
    text = F.substring(whole, line + 1, F.length(whole) - line - len(END) - 1)
    return formatted.withColumns({
        "role": unescape(role), "text": unescape(text),
        "loss_text": unescape(F.substring(whole, F.col("loss_start") + 1, F.col("loss_stop") - F.col("loss_start"))),
    })


def plain(text: str) -> str:
    """`unescape` for a Python string."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Reader:
    """Finds the turns in a conversation's training text, which may come in pieces of any length."""

    def __init__(self) -> None:
        self.rest = ""

    def turns(self, piece: str) -> Iterator[tuple[str, str]]:
        """Role and text of every turn that ends in this piece.  Only the markers tell where turns are."""
        self.rest += piece
        while (stop := self.rest.find(END + "\n")) >= 0:
            head, _, text = self.rest[:stop].partition("\n")
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], head.removeprefix(START))
            yield plain(role), plain(text)
            self.rest = self.rest[stop + len(END) + 1 :]


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation: its turns and learned texts, read back from its training text and hashed.

    The training text is that of the rows in order of `turn`, end to end.  Its turns are found by their markers,
    and the learned texts by the loss mask.

    Rows of a conversation are hashed as they stream past in order, so that a conversation of any
    length takes no more memory than one batch.
    """
    ordered = (
        turns.select("conv_id", "turn", "part", "formatted", "loss_start", "loss_stop")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "formatted")
    )
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        write = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
        state, done = None, []
        close = lambda s: (s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5])
        for batch in batches:
            for conv, formatted, start, stop in zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_stop"))):
                if state is None or state[0] != conv:
                    done += [close(state)] if state else []
                    state, reader = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0], Reader()
                for role, text in reader.turns(formatted):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                loss = plain(formatted[start:stop])
                state[3] += len(loss)
                state[4].update(loss.encode())
                state[5] += len(formatted)
            if done:
                yield write(done)
                done = []
        if state:
            yield write([close(state)])

    return ordered.mapInArrow(digest, schema)
