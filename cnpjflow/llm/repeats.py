"""Remove passages that occurred earlier in the corpus, to the byte.

A byte goes if a string of `width` bytes covers it that also starts earlier: in a document with a
smaller id, or further up in its own.  The work is that of a suffix array built block by block with a
difference cover:

* Cover samples.  Positions in a text whose remainder by 57 lies in COVER are sampled.  For any two
  positions, some shift below 57 takes both to a sample, so two equal strings of `width` bytes hold
  equal samples of width - 56 bytes.  Samples are ranked first, as single or repeated.
* Suffix buckets.  Only suffixes that can tie with another through a repeated sample are sorted.
  They are dealt into buckets by the smallest hash of 16 bytes among their first `width`, which
  neighbouring suffixes share, so a bucket gets stretches of text rather than single suffixes.
* One bucket is sorted at a time.  As only equal prefixes matter here, not their order, suffixes are
  sorted by a 64-bit hash of their first `width` bytes, ties by document and position.  The first of
  each group of equals stays.

Each block settles its own repeats first, so that a bucket gets a passage once per block at most,
however many documents share it.

Null texts count as empty.  Texts shorter than `width` stay whole.  Rows with the same doc_id come in
order of their text; a null doc_id comes before all others.
Texts may be of any length.  An empty table gives an empty result.  Only doc_id and text are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cnpjflow.llm.blocks import Rolling, mix, text_bytes
from cnpjflow.llm.shared import ASKED, answer_shared, answered, ask, bucket_bits, in_blocks, ordered, text_size

PERIOD = 57
#: Every remainder by 57 is the difference of two of these.
COVER = np.array([0, 1, 3, 13, 32, 36, 43, 52])
#: Bytes whose hash decides the bucket.
GRAM = 16

STRETCHES = "bucket int, block int, doc_id long, start int, stop int, piece binary"
SPANS = "block int, start int, stop int"


def cover_samples(ends: np.ndarray, length: int) -> np.ndarray:
    """Positions of all samples of `length` bytes, none of which crosses two texts."""
    sizes = np.diff(ends)
    grid = (np.arange(0, sizes.max(initial=0) + 1, PERIOD)[:, None] + COVER).ravel()
    counts = np.searchsorted(grid, sizes - length, "right")
    return np.concatenate([grid[:n] + at for n, at in zip(counts, ends)] or [grid[:0]])


def within(n: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which of n positions lie in any of the ranges."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(stops, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours."""
    n = len(x) - width + 1
    rows = np.pad(x, (0, -len(x) % width), constant_values=np.iinfo(x.dtype).max).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def runs(at: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every run of successive positions that agree in `same`."""
    if not len(at):
        return at, at
    cut = np.diff(at) != 1
    for x in same:
        cut |= x[1:] != x[:-1]
    cut = np.flatnonzero(cut)
    return np.r_[0, cut + 1], np.r_[cut, len(at) - 1]


def later(values: np.ndarray) -> np.ndarray:
    """Which values occurred before."""
    out = np.ones(len(values), bool)
    out[np.unique(values, return_index=True)[1]] = False
    return out


def bucket_of_block(block: int, bits: int) -> int:
    """The bucket that a block's settled spans pass through, so that all buckets share them."""
    return block % (1 << bits)


def remove_repeats(docs: DataFrame, width: int = 100) -> DataFrame:
    """Per document: doc_id, n_bytes, removed (array of start and stop, in bytes), kept (the rest, as binary)."""
    if width < PERIOD + GRAM:
        raise ValueError(f"width must be at least {PERIOD + GRAM}")
    sample = width - PERIOD + 1
    size = text_size(docs)
    bits = bucket_bits(size * len(COVER) / PERIOD)
    texts = in_blocks(docs, size).groupBy("block")

    def samples(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, Rolling, np.ndarray, np.ndarray]:
        data, ends = text_bytes(rows["text"])
        rolling, at = Rolling(), cover_samples(ends, sample)
        sums = rolling.sums(data)
        return data, ends, rolling, sums, at

    def ask_samples(key: tuple, table: pa.Table) -> pa.Table:
        _, _, rolling, sums, at = samples(ordered(table))
        return ask(key[0].as_py(), np.unique(rolling.ranges(sums, at, at + sample)), bits)

    def stretches(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        """Suffixes that may start equal strings elsewhere, and spans repeated within the block."""
        rows = ordered(table)
        data, ends, rolling, sums, at = samples(rows)
        values, which, counts = np.unique(rolling.ranges(sums, at, at + sample), return_inverse=True, return_counts=True)
        elsewhere = answered(answers, values, bits)
        begin = ends[np.searchsorted(ends, at, "right") - 1]
        full = np.maximum(ends[1:] - width + 1, ends[:-1])  # no string of full width starts from here on
        short = within(len(data), full, ends[1:])

        def near(hit: np.ndarray) -> np.ndarray:
            return within(len(data), np.maximum(at[hit] - PERIOD + 1, begin[hit]), at[hit] + 1) & ~short

        starts = np.flatnonzero(near((elsewhere | (counts > 1))[which]))
        again = later(rolling.ranges(sums, starts, starts + width))
        own = starts[again]
        first, last = runs(own)
        sent = starts[~again]
        sent = sent[near(elsewhere[which])[sent]]
        out = [(bucket_of_block(key[0].as_py(), bits), None, None, int(own[a]), int(own[b]) + width, None) for a, b in zip(first, last)]
        if len(sent):
            least = sliding_min(rolling.windows(sums, GRAM), width - GRAM + 1)[sent]
            ids = rows["doc_id"].to_pylist()
            first, last = runs(sent, least)
            a, b = sent[first], sent[last] + width
            owner = np.searchsorted(ends, a, "right") - 1
            bucket = (mix(least[first]) >> np.uint64(64 - bits)).astype(int) if bits else np.zeros(len(a), int)
            out += [(k, None, ids[o], s, e, data[s:e].tobytes()) for k, o, s, e in zip(bucket.tolist(), owner.tolist(), a.tolist(), b.tolist())]
        columns = list(zip(*out)) or [()] * 6
        columns[1] = [key[0].as_py()] * len(out)
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        return pa.Table.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], ["bucket", "block", "doc_id", "start", "stop", "piece"])

    def sort_bucket(table: pa.Table) -> pa.Table:
        """Spans of a bucket's suffixes that start like an earlier one; spans already known pass."""
        known = table.filter(table["piece"].is_null())
        table = table.filter(table["piece"].is_valid())
        table = table.take(pc.sort_indices(table, [("doc_id", "ascending"), ("start", "ascending")], null_placement="at_start"))
        pieces, origin = table["piece"].to_pylist(), table["start"].to_numpy()
        sizes = np.array([len(x) for x in pieces], int)
        ends = np.r_[0, np.cumsum(sizes)]
        starts = np.flatnonzero(~within(ends[-1], ends[1:] - width + 1, ends[1:]))
        rolling = Rolling()
        sums = rolling.sums(np.frombuffer(b"".join(pieces), np.uint8))
        repeated = starts[later(rolling.ranges(sums, starts, starts + width))]
        owner = np.searchsorted(ends, repeated, "right") - 1
        first, last = runs(repeated, owner)
        shift = (origin - ends[:-1])[owner[first]] if len(first) else first
        found = pa.table({
            "block": table["block"].take(pa.array(owner[first])), "start": pa.array(repeated[first] + shift, pa.int32()),
            "stop": pa.array(repeated[last] + shift + width, pa.int32()),
        })
        return pa.concat_tables([known.select(["block", "start", "stop"]), found]).combine_chunks()

    def cut(key: tuple, table: pa.Table, spans: pa.Table) -> pa.Table:
        rows = ordered(table)
        data, ends = text_bytes(rows["text"])
        gone = within(len(data), spans["start"].to_numpy(), spans["stop"].to_numpy())
        at = np.flatnonzero(gone)
        owner = np.searchsorted(ends, at, "right") - 1
        first, last = runs(at, owner)
        owner = owner[first]
        bounds = np.searchsorted(owner, np.arange(len(rows) + 1))
        a, b = at[first] - ends[owner], at[last] + 1 - ends[owner]
        kept, rest = data[~gone].tobytes(), ends - np.searchsorted(at, ends)
        removed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["start", "stop"]))
        return pa.table({
            "doc_id": rows["doc_id"], "n_bytes": pa.array(np.diff(ends), pa.int64()), "removed": removed,
            "kept": pa.array([kept[x:y] for x, y in zip(rest[:-1], rest[1:])], pa.binary()),
        })

    answers = answer_shared(texts.applyInArrow(ask_samples, ASKED))
    found = texts.cogroup(answers.groupBy("block")).applyInArrow(stretches, STRETCHES)
    spans = found.groupBy("bucket").applyInArrow(sort_bucket, SPANS)
    return texts.cogroup(spans.groupBy("block")).applyInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:long,stop:long>>, kept binary")
