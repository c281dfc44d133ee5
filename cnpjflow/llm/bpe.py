"""Byte-level BPE encoding with a lexicon of frequent words, and decoding.

The corpus's frequent words are compiled into a minimal acyclic transducer: words share their starts
and their ends, and the outputs along a word's path add up to its number, under which its token ids
lie.  It is written to a file that every executor maps into memory.  Words it doesn't hold are merged
by the tokenizer's own rules, for all distinct new words of a block at once, so the ids are exactly
the tokenizer's, whatever the lexicon holds.

Null and empty texts have no tokens and decode to an empty text.  The special token's own string in a
text becomes that token.  Ids that don't form valid UTF-8 decode with replacement characters.
Texts may be of any length, and a long one is encoded in one piece.  Repeated rows are encoded one by one.  An empty
table gives an empty result.  Other columns stay, but for those named like a column added here.
"""

from __future__ import annotations

import json
import os
import tempfile
import unicodedata
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjflow.llm.blocks import blocks, text_bytes, word_values
from cnpjflow.llm.secrets import schema_with
from cnpjflow.session import checkpoint_root

#: Number of frequent words in the lexicon.
LEXICON_WORDS = 50_000
#: Most bytes of a word in the lexicon, so that its size is bounded too; longer ones are merged where they occur.
LONGEST_WORD = 64

#: Folders of lexicons that Spark's driver hands to executors, also to later ones; they go when it ends.
served: list[tempfile.TemporaryDirectory] = []

BLANK, LETTER, NUMBER, OTHER = range(4)
#: Unicode's white space.
WHITE = {*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}


def kind_of(code: int) -> int:
    if code in WHITE:
        return BLANK
    return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(code))[0], OTHER)


ASCII_KINDS = np.array([kind_of(c) for c in range(128)] + [OTHER] * 128, np.int8)


def kinds(data: np.ndarray) -> np.ndarray:
    """For every byte, the kind of the character it belongs to."""
    out = ASCII_KINDS[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        code = data[lead].astype(np.int64) & (0xFF >> (size + 1))
        for k in (1, 2, 3):
            more = size > k
            code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
        codes, at = np.unique(code, return_inverse=True)
        own = np.array([kind_of(c) for c in codes.tolist()], np.int8)[at]
        for k in range(4):
            out[lead[size > k] + k] = own[size > k]
    return out


def split_words(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where words start: runs of letters, of digits or of signs, each with one blank before it if any.

    Of several blanks, all but the last form a word.  An apostrophe that starts a word takes the
    English endings s, t, re, ve, m, ll and d with it.  No word crosses one of `ends`.
    """
    n = len(data)
    if not n:
        return np.empty(0, int)
    kind = kinds(data)
    start, edge = np.ones(n, bool), np.zeros(n + 1, bool)
    start[1:] = kind[1:] != kind[:-1]
    edge[ends] = True
    start |= edge[:n]
    after = np.flatnonzero(start & (kind != BLANK) & ~edge[:n])
    after = after[kind[after - 1] == BLANK]
    last = after - 1
    while (tail := (data[last] & 0xC0) == 0x80).any():
        last = last - tail
    start[last] = True
    start[after[data[last] == 0x20]] = False
    quote = np.flatnonzero(start & (data == ord("'")))
    padded, joined = np.r_[data, 0, 0, 0], np.r_[edge, True, True]
    one, two = padded[quote + 1], padded[quote + 2]
    free = ~joined[quote + 1]
    short = free & np.isin(one, list(b"stmd"))
    long = free & ~joined[quote + 2] & np.isin(one.astype(int) << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")])
    for found, size in ((quote[short], 2), (quote[long], 3)):
        start[found + 1] = False
        start[(found + size)[found + size < n]] = True
    return np.flatnonzero(start)


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The given ranges of `flat`, end to end."""
    return flat[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


@dataclass
class Tokenizer:
    """A byte-level BPE vocabulary as arrays."""

    singles: np.ndarray  #: id of each byte
    pairs: np.ndarray  #: pairs of ids that merge, ascending, with their rank and the id they become
    ranks: np.ndarray
    merged: np.ndarray
    pieces: np.ndarray  #: bytes of all tokens, and where each id's start
    offsets: np.ndarray
    special: dict[bytes, int] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> Tokenizer:
        """Read a tokenizer file whose model is BPE over bytes written as printable characters."""
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        vocab = told["model"]["vocab"]
        special = {t["content"].encode(): t["id"] for t in told["added_tokens"]}
        pieces = {i: bytes(letters[c] for c in t) for t, i in vocab.items()} | {i: t for t, i in special.items()}
        flat = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        merges = [m if isinstance(m, list) else m.split(" ") for m in told["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges])
        order = np.argsort(pairs)
        single = {pieces[i][0]: i for t, i in vocab.items() if len(t) == 1}
        return cls(np.array([single[b] for b in range(256)]), pairs[order], order, np.array([vocab[a + b] for a, b in merges])[order],
                   np.frombuffer(b"".join(flat), np.uint8), np.cumsum([0, *map(len, flat)]), special)

    def text(self, ids: np.ndarray) -> str:
        """The text that token ids stand for."""
        starts = self.offsets[ids]
        return gather(self.pieces, starts, self.offsets[ids + np.uint32(1)] - starts).tobytes().decode("utf-8", "replace")

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words that lie end to end in `data`, and how many each word has.

        In every round, each word merges its pair of lowest rank wherever it occurs.  A pair with a
        token in it always ranks behind the merge that makes the token, so this is the same as
        merging one place at a time.
        """
        none = len(self.pairs)
        ids, word, todo = self.singles[data], np.repeat(np.arange(len(sizes)), sizes), sizes.copy()
        numbers, out = np.arange(len(sizes)), []

        def rank(at: np.ndarray) -> np.ndarray:
            """Place in `pairs` of the pair that starts at each position; `none` if there is none."""
            inner = at[at + 1 < len(ids)]
            found = np.full(len(at), none)
            key = ids[inner] << 32 | ids[inner + 1]
            place = np.minimum(np.searchsorted(self.pairs, key), none - 1)
            found[: len(inner)] = np.where((self.pairs[place] == key) & (word[inner] == word[inner + 1]), place, none)
            return found

        ranks = np.r_[self.ranks, none]
        place = rank(np.arange(len(ids)))
        while len(ids):
            starts = np.cumsum(todo) - todo
            now = ranks[place]
            least = np.minimum.reduceat(now, starts)
            done = least == none
            if done.any():
                gone = np.repeat(done, todo)
                out.append((numbers[done], todo[done], ids[gone]))
                ids, word, place, now = ids[~gone], word[~gone], place[~gone], now[~gone]
                numbers, todo, least = numbers[~done], todo[~done], least[~done]
                if not len(ids):
                    break
            hit = np.flatnonzero(now == np.repeat(least, todo))
            # Of neighbouring places, as in a run of one letter, every other one merges.
            first = np.flatnonzero(np.r_[True, np.diff(hit) != 1])
            hit = hit[(np.arange(len(hit)) - np.repeat(first, np.diff(np.r_[first, len(hit)]))) % 2 == 0]
            ids[hit] = self.merged[place[hit]]
            left = np.ones(len(ids), bool)
            left[hit + 1] = False
            todo = todo - np.bincount(np.searchsorted(np.cumsum(todo), hit, "right"), minlength=len(todo))
            hit = hit - np.arange(len(hit))
            ids, word, place = ids[left], word[left], place[left]
            place[hit] = rank(hit)
            before = hit[hit > 0] - 1
            place[before] = rank(before)
        counts = np.zeros(len(sizes), int)
        for number, size, _ in out:
            counts[number] = size
        starts, flat = np.cumsum(counts) - counts, np.empty(counts.sum(), np.uint32)
        for number, size, found in out:
            flat[np.repeat(starts[number] - np.cumsum(size) + size, size) + np.arange(len(found))] = found
        return flat, counts


class Transducer:
    """A minimal acyclic automaton over words; the outputs along a word's path sum up to its number."""

    def __init__(self, edges: np.ndarray, targets: np.ndarray, outputs: np.ndarray, final: np.ndarray, root: int) -> None:
        self.edges, self.targets, self.outputs, self.final, self.root = edges, targets, outputs, final, root

    @classmethod
    def compile(cls, words: list[bytes]) -> Transducer:
        """Build from words in ascending order; states with equal endings are shared as they close."""
        known: dict[tuple, int] = {}
        states: list[tuple] = []  # (final, ((byte, target), ...))
        count: list[int] = []  # words from each state on
        path: list[list] = [[False, []]]

        def close(depth: int) -> None:
            while len(path) > depth:
                end, out = path.pop()
                key = (end, tuple(out))
                if key not in known:
                    known[key] = len(states)
                    states.append(key)
                    count.append(end + sum(count[t] for _, t in out))
                if path:
                    path[-1][1][-1] = (path[-1][1][-1], known[key])

        before = b""
        for word in words:
            same = len(os.path.commonprefix([before, word]))
            close(same + 1)
            for byte in word[same:]:
                path[-1][1].append(byte)
                path.append([False, []])
            path[-1][0] = True
            before = word
        close(1)
        end, out = path.pop()
        root = len(states)
        states.append((end, tuple(out)))
        rows = []
        for s, (end, out) in enumerate(states):
            number = int(end)
            for byte, target in out:
                rows.append((s << 8 | byte, target, number))
                number += count[target]
        edges, targets, outputs = np.array(rows or [(-1, 0, 0)]).T
        return cls(edges, targets, outputs, np.array([s[0] for s in states]), root)

    def numbers(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each word's number, or -1 for words that it doesn't hold.  All words advance together."""
        state, total = np.full(len(starts), self.root), np.zeros(len(starts), int)
        alive, depth = np.flatnonzero(sizes > 0), 0
        while len(alive):
            key = state[alive] << 8 | data[starts[alive] + depth]
            place = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            good = self.edges[place] == key
            state[alive[~good]] = -1
            alive, place = alive[good], place[good]
            state[alive] = self.targets[place]
            total[alive] += self.outputs[place]
            depth += 1
            alive = alive[sizes[alive] > depth]
        return np.where((state >= 0) & self.final[state], total, -1)


PARTS = ("edges", "targets", "outputs", "final", "root", "ids", "offsets")


class Lexicon:
    """Frequent words with their token ids, in one file that is mapped into memory."""

    def __init__(self, path: str) -> None:
        """Map a file written by `write`: a line of offsets, then the arrays."""
        with open(path, "rb") as file:
            told = json.loads(file.readline())
            base = file.tell()
        parts = [np.memmap(path, np.int32, "r", base + 4 * at, (n,)) if n else np.empty(0, np.int32) for at, n in told]
        edges, targets, outputs, final, root, self.ids, self.offsets = parts
        self.words = Transducer(edges, targets, outputs, final.astype(bool), int(root[0]))

    @staticmethod
    def write(path: str, words: list[bytes], tokenizer: Tokenizer) -> None:
        words = sorted(words)
        t = Transducer.compile(words)
        ids, counts = tokenizer.merge(np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], int))
        parts = [np.asarray(x, np.int32).ravel() for x in (t.edges, t.targets, t.outputs, t.final, t.root, ids, np.r_[0, np.cumsum(counts)])]
        starts = np.cumsum([0, *(len(x) for x in parts)]).tolist()
        with open(path, "wb") as file:
            file.write(json.dumps(list(zip(starts, map(len, parts)))).encode() + b"\n")
            for x in parts:
                file.write(x.tobytes())


def distinct_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts of all words; of the distinct ones, start, size and count; and which one each word is."""
    starts = split_words(data, ends)
    stops = np.r_[starts[1:], len(data)] if len(starts) else starts
    sizes = stops - starts
    _, first, which, count = np.unique(word_values(data, starts, stops), return_index=True, return_inverse=True, return_counts=True)
    if not (np.array_equal(sizes[first][which], sizes) and np.array_equal(gather(data, starts[first][which], sizes), data)):
        raw = data.tobytes()  # two different words have the same hash: tell them apart by their bytes
        found: dict[bytes, int] = {}
        which = np.array([found.setdefault(raw[a:b], len(found)) for a, b in zip(starts.tolist(), stops.tolist())])
        _, first, count = np.unique(which, return_index=True, return_counts=True)
    return starts, starts[first], (stops - starts)[first], count, which


def frequent_words(docs: DataFrame, most: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of up to LONGEST_WORD bytes in all texts, `most` at most.

    Words are first counted by the magnitude of their frequency, which tells how rare a word may be,
    so that only the chosen words reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            data, ends = text_bytes(batch.column(0))
            _, starts, sizes, counts, _ = distinct_words(data, ends)
            starts, sizes, counts = (x[sizes <= LONGEST_WORD] for x in (starts, sizes, counts))
            raw = data.tobytes()
            found = [raw[a : a + n] for a, n in zip(starts.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(counts, pa.int64())], ["word", "n"])

    checkpoint_root(docs.sparkSession)
    size = F.floor(F.log2("n") * 8).alias("size")
    counted = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).select("word", size).checkpoint()
    least, total = None, 0
    for row in sorted(counted.groupBy("size").count().collect(), reverse=True):
        total += row["count"]
        if total > most:
            break
        least = row["size"]
    return [] if least is None else [bytes(r.word) for r in counted.where(F.col("size") >= least).select("word").collect()]


def encode(docs: DataFrame, tokenizer: Tokenizer, words: list[bytes] | None = None, decoded: str | None = None) -> DataFrame:
    """Add `ids`: the text's token ids as little-endian unsigned 32-bit integers.

    `words` fill the lexicon; by default, they are the frequent words of these documents.  `decoded`
    names a column for the text that the ids stand for, made in the same pass (see `decode`).
    """
    docs = docs.drop("ids", *([decoded] if decoded else []))
    name = f"lexicon-{uuid.uuid4().hex}"
    served.append(tempfile.TemporaryDirectory())
    path = f"{served[-1].name}/{name}"
    Lexicon.write(path, frequent_words(docs) if words is None else words, tokenizer)
    docs.sparkSession.sparkContext.addFile(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(SparkFiles.get(name))
        for batch in blocks(batches):
            data, ends = text_bytes(batch.column(batch.schema.get_field_index("text")))
            ids, stops = encode_block(data, ends, tokenizer, lexicon)
            raw = ids.astype("<u4").tobytes()
            spans = list(zip(stops[:-1].tolist(), stops[1:].tolist()))
            found = {"ids": pa.array([raw[4 * a : 4 * b] for a, b in spans], pa.binary())}
            if decoded:
                found[decoded] = pa.array([tokenizer.text(ids[a:b]) for a, b in spans], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, *found.values()], [*batch.schema.names, *found])

    schema = schema_with(docs, "ids", "binary")
    return docs.mapInArrow(run, schema.add(decoded, "string") if decoded else schema)


def encode_block(data: np.ndarray, ends: np.ndarray, tokenizer: Tokenizer, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts of a block, and where each text's start and end."""
    raw, marks, names = data.tobytes(), [], []
    for text, number in tokenizer.special.items():
        at = raw.find(text)
        while at >= 0:
            if np.searchsorted(ends, at, "right") == np.searchsorted(ends, at + len(text) - 1, "right"):
                marks.append((at, at + len(text))), names.append(number)
            at = raw.find(text, at + len(text))
    starts, first, sizes, _, which = distinct_words(data, np.unique(np.r_[ends, np.array(marks, int).ravel()]))
    number = lexicon.words.numbers(data, first, sizes)
    new = number < 0
    merged, counts = tokenizer.merge(gather(data, first[new], sizes[new]), sizes[new])
    flat = np.r_[np.asarray(lexicon.ids), merged.astype(np.int32), np.array(names, np.int32)]
    offset, count = np.empty(len(first), int), np.empty(len(first), int)
    offset[~new], count[~new] = lexicon.offsets[number[~new]], np.diff(lexicon.offsets)[number[~new]] if (~new).any() else 0
    offset[new], count[new] = len(lexicon.ids) + np.cumsum(counts) - counts, counts
    offset, count = offset[which], count[which]
    for k, (a, b) in enumerate(marks):
        inside = slice(*np.searchsorted(starts, [a, b]))
        count[inside] = 0
        offset[inside.start], count[inside.start] = len(lexicon.ids) + len(merged) + k, 1
    total = np.r_[0, np.cumsum(count)]
    return gather(flat, offset, count), total[np.searchsorted(starts, ends)]


def decode(encoded: DataFrame, tokenizer: Tokenizer, to: str = "decoded") -> DataFrame:
    """Add the text that `ids` stand for; null ids give an empty text."""
    encoded = encoded.drop(to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "ids"):
            column = batch.column(batch.schema.get_field_index("ids")).to_pylist()
            texts = [tokenizer.text(np.frombuffer(x or b"", "<u4")) for x in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, to])

    return encoded.mapInArrow(run, schema_with(encoded, to, "string"))
