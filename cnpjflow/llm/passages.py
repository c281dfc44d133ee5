"""Remove passages that an earlier document has word for word.

A word goes if a passage of `width` successive words covers it that also occurs in a document with a
smaller id.  Texts are indexed by fixed blocks:

1. Anchors.  Every document's words are cut into blocks of half a passage, end to end, so that each
   passage holds a whole block wherever it starts.  These anchors are the index.
2. Probes.  Every run of words as long as a block, at every position, is looked up in it.  A hit is a run
   that is an anchor of some document and that another one has too.
3. Extension.  Around hits, the text is extended word by word to passages of full width.  Those are
   looked up in turn, together with the smallest id that has them.  Passages found in earlier documents
   overlap and join to the longest exact repeats.

Hits are not followed pair by pair, since a passage in a third of all documents would give a pair for
every two of them.  Documents are dealt into blocks of a few megabytes, and each asks once for every
distinct run or passage it holds, however many of its documents share it.

Passages count as equal if they agree in 64 bits, hashed anew at every step from single words to the whole
passage, and hold an anchor that agrees as well.

Null, empty and blank texts have no words, and an empty table gives an empty result.  Very long texts form
a block of their own.  Documents with the same id don't take passages from each other, and neither does a
document from itself.  A null id comes before all others.  Only doc_id and text are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cnpjflow.llm.blocks import BASE, SPACE, mix, text_bytes, word_values, words
from cnpjflow.llm.repeats import runs, within
from cnpjflow.llm.shared import answered, bucket_bits, contains, in_blocks, ordered, text_size

#: Blocks of documents, beyond which blocks grow instead, up to eightfold.
MANY_BLOCKS = 1_000_000
NO_ID = np.iinfo(np.int64).min

PROBES = "bucket int, block int, codes binary, anchors binary"
PASSAGES = "bucket int, block int, codes binary, firsts binary, near binary"
FOUND = "block int, bucket int, answers binary, near binary"
RESULT = "doc_id long, n_words long, removed array<struct<start:long,stop:long>>, kept string"


def run_values(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` successive values, put together from runs of 1, 2, 4, 8 and so on."""
    count = max(0, len(values) - width + 1)
    out, done, power = np.zeros(count, np.uint64), 0, 1
    while done < width and count:
        if width & power:
            out = mix(out * np.uint64(BASE) + values[done : done + count])
            done += power
        values = mix(values[: len(values) - power] * np.uint64(BASE) + values[power:])
        power *= 2
    return out


def deal(values: np.ndarray, bits: int) -> tuple[list[int], list[slice]]:
    """The buckets of ascending values, and where each one's lie."""
    if not len(values):
        return [], []
    buckets = (values >> np.uint64(64 - bits) if bits else np.zeros_like(values)).astype(np.int64)
    cuts = np.r_[0, np.flatnonzero(np.diff(buckets)) + 1, len(values)].tolist()
    return buckets[cuts[:-1]].tolist(), [slice(a, b) for a, b in zip(cuts, cuts[1:])]


class Words:
    """The words of a block's documents."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        data, ends = text_bytes(rows["text"])
        self.data, ends = np.insert(data, ends[1:], 0x20), ends + np.arange(len(ends))  # a blank ends each text
        self.starts, self.stops, self.bounds = words(self.data, ends)
        self.values = word_values(self.data, self.starts, self.stops)
        self.owner = np.repeat(np.arange(len(rows)), np.diff(self.bounds))
        self.ids = pc.fill_null(rows["doc_id"], NO_ID).to_numpy()[self.owner]

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of `width` words within a document."""
        starts = np.arange(max(0, len(self.values) - width + 1))
        starts = starts[starts + width <= self.bounds[self.owner[: len(starts)] + 1]]
        return starts, run_values(self.values, width)[starts]

    def anchors(self, starts: np.ndarray, values: np.ndarray, width: int) -> np.ndarray:
        """Distinct hashes of the runs that are blocks of the index."""
        return np.unique(values[(starts - self.bounds[self.owner[starts]]) % width == 0])


def remove_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Per document: doc_id, n_words, removed (array of start and stop, in words), kept (the rest, joined by blanks)."""
    if width < 2:
        raise ValueError("a passage has two words or more")
    half = (width + 1) // 2
    size = text_size(docs)
    bits = bucket_bits(size / 6)
    texts = in_blocks(docs, size / min(8, max(1, size / MANY_BLOCKS / (2 << 20)))).groupBy("block")

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        block = Words(ordered(table))
        starts, values = block.runs(half)
        anchors, values = block.anchors(starts, values, half), np.unique(values)
        buckets, parts = deal(values, bits)
        codes, blocks = (values >> np.uint64(32 - bits)).astype(np.uint32), dict(zip(*deal(anchors, bits)))
        anchors = (anchors >> np.uint64(32 - bits)).astype(np.uint32)
        return pa.table({
            "bucket": pa.array(buckets, pa.int32()), "block": pa.array([key[0].as_py()] * len(parts), pa.int32()),
            "codes": pa.array([codes[p].tobytes() for p in parts], pa.binary()),
            "anchors": pa.array([anchors[blocks.get(b, slice(0, 0))].tobytes() for b in buckets], pa.binary()),
        })

    def look_up(table: pa.Table) -> pa.Table:
        """For every run, one bit: whether it is an anchor and another block has it too."""
        codes = [np.frombuffer(x, np.uint32) for x in table["codes"].to_pylist()]
        every = np.concatenate(codes)
        known = np.sort(every)
        known = np.unique(known[1:][known[1:] == known[:-1]])
        known = known[contains(np.unique(np.frombuffer(b"".join(table["anchors"].to_pylist()), np.uint32)), known)]
        bits = [np.packbits(x).tobytes() for x in np.split(contains(known, every), np.cumsum([len(x) for x in codes])[:-1])]
        return pa.table({"block": table["block"], "bucket": table["bucket"], "answers": pa.array(bits, pa.binary())})

    def extend(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        """Passages around hits, each with the smallest id that has it here; and which positions they start at."""
        block = Words(ordered(table))
        starts, values = block.runs(half)
        distinct, which, counts = np.unique(values, return_inverse=True, return_counts=True)
        hit = answered(answers, distinct, bits) | (counts > 1) & contains(block.anchors(starts, values, half), distinct)
        hits = starts[hit[which]]
        near = within(len(block.values), np.maximum(hits - (width - half), 0), hits + 1)
        starts, values = block.runs(width)
        near = near[starts]
        distinct, first = np.unique(values[near], return_index=True)
        buckets, parts = deal(distinct, bits)
        firsts = block.ids[starts[near][first]]
        own = key[0].as_py()
        return pa.table({
            "bucket": pa.array(buckets + [own % (1 << bits)], pa.int32()), "block": pa.array([own] * (len(parts) + 1), pa.int32()),
            "codes": pa.array([distinct[p].tobytes() for p in parts] + [None], pa.binary()),
            "firsts": pa.array([firsts[p].tobytes() for p in parts] + [None], pa.binary()),
            "near": pa.array([None] * len(parts) + [np.packbits(near).tobytes()], pa.binary()),
        })

    def find_earlier(table: pa.Table) -> pa.Table:
        """For every passage, one bit: whether a smaller id has it in another block."""
        passed, table = table.filter(table["codes"].is_null()), table.filter(table["codes"].is_valid())
        codes = [np.frombuffer(x, np.uint64) for x in table["codes"].to_pylist()]
        firsts = np.frombuffer(b"".join(table["firsts"].to_pylist()), np.int64)
        _, which = np.unique(np.concatenate(codes or [np.empty(0, np.uint64)]), return_inverse=True)
        least = np.full(which.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, which, firsts)
        bits = [np.packbits(x).tobytes() for x in np.split(least[which] < firsts, np.cumsum([len(x) for x in codes])[:-1])] if codes else []
        return pa.table({
            "block": pa.concat_arrays(table["block"].chunks + passed["block"].chunks), "bucket": pa.concat_arrays(table["bucket"].chunks + passed["bucket"].chunks),
            "answers": pa.array(bits + [None] * len(passed), pa.binary()), "near": pa.array([None] * len(table) + passed["near"].to_pylist(), pa.binary()),
        })

    def cut(key: tuple, table: pa.Table, found: pa.Table) -> pa.Table:
        rows = ordered(table)
        block = Words(rows)
        starts, values = block.runs(width)
        near = next(x for x in found["near"].to_pylist() if x is not None)
        near = np.unpackbits(np.frombuffer(near, np.uint8), count=len(starts)).astype(bool)
        starts = starts[near]
        distinct, first, which = np.unique(values[near], return_index=True, return_inverse=True)
        ids = block.ids[starts]
        starts = starts[answered(found, distinct, bits)[which] | (ids > ids[first][which])]
        gone = within(len(block.values), starts, starts + width)
        at = np.flatnonzero(gone)
        begin, last = runs(at, block.owner[at])
        owner = block.owner[at[begin]]
        spans = [pa.array(at[i] - block.bounds[owner] + more, pa.int64()) for i, more in ((begin, 0), (last, 1))]
        kept = within(len(block.data), block.starts[~gone], block.stops[~gone] + 1)
        text = np.where(SPACE[block.data], np.uint8(0x20), block.data)[kept].tobytes()
        sizes = np.r_[0, np.cumsum(np.where(gone, 0, block.stops - block.starts + 1))][block.bounds]
        return pa.table({
            "doc_id": rows["doc_id"], "n_words": pa.array(np.diff(block.bounds), pa.int64()),
            "removed": pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(rows) + 1)), pa.int32()), pa.StructArray.from_arrays(spans, ["start", "stop"])),
            "kept": pa.array([text[a : max(a, b - 1)] for a, b in zip(sizes[:-1], sizes[1:])], pa.binary()).cast(pa.string()),
        })

    hits = texts.applyInArrow(probe, PROBES).groupBy("bucket").applyInArrow(look_up, "block int, bucket int, answers binary")
    passages = texts.cogroup(hits.groupBy("block")).applyInArrow(extend, PASSAGES)
    found = passages.groupBy("bucket").applyInArrow(find_earlier, FOUND)
    return texts.cogroup(found.groupBy("block")).applyInArrow(cut, RESULT)
