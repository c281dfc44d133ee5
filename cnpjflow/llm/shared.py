"""Which hashed values of a block of texts also occur in other blocks, and how often in all.

Documents are dealt into blocks by a hash of their id, a few megabytes of text each, and the stages
of an operator all read them through the same shuffle.  A block sends each of its distinct values
once, packed by bucket (the values' leading bits); a bucket answers every block in the order asked,
so answers need neither values nor positions.  Both blocks and buckets grow in number, not in size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in a block, on average, and values in a bucket, at most if no block repeats another's.
BLOCK_TEXT = 2 << 20
BUCKET_VALUES = 1 << 20

ASKED = "bucket int, block int, whole boolean, codes binary, counts binary"
ANSWERED = "block int, bucket int, answers binary"


def text_size(docs: DataFrame) -> int:
    """Bytes of text in all documents."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_blocks(docs: DataFrame, size: int, *extra: str) -> DataFrame:
    """doc_id and text with the block each document belongs to."""
    count = max(1, math.ceil(size / BLOCK_TEXT))
    return docs.select("doc_id", "text", *extra, F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("block"))


def bucket_bits(values: float) -> int:
    """Leading bits by which to deal out so many values."""
    return max(0, math.ceil(math.log2(max(1.0, values / BUCKET_VALUES))))


def ordered(table: pa.Table) -> pa.RecordBatch:
    """A block's documents by doc_id and text, so that every stage numbers them alike."""
    table = table.set_column(table.schema.get_field_index("text"), "text", pc.fill_null(table["text"], ""))
    keys = [("doc_id", "ascending"), ("text", "ascending")]
    return table.take(pc.sort_indices(table, keys, null_placement="at_start")).combine_chunks().to_batches()[0]


def ask(block: int, values: np.ndarray, bits: int, counts: np.ndarray | None = None, whole: bool = False) -> pa.Table:
    """Rows of ASKED for a block's distinct values in ascending order.

    A value is known by its bucket and the next 32 bits, or by all bits if `whole`.
    """
    buckets = (values >> np.uint64(64 - bits) if bits else np.zeros_like(values)).astype(np.int64)
    codes = values if whole else (values >> np.uint64(32 - bits)).astype(np.uint32)
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]) if len(values) else np.empty(0, int)
    stops = np.r_[starts[1:], len(values)] if len(values) else starts
    return pa.table({
        "bucket": pa.array(buckets[starts], pa.int32()), "block": pa.array(np.full(len(starts), block), pa.int32()),
        "whole": pa.array([whole] * len(starts), pa.bool_()),
        "codes": pa.array([codes[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
        "counts": pa.array([None if counts is None else counts[a:b].astype(np.uint32).tobytes() for a, b in zip(starts, stops)], pa.binary()),
    })


def answer_shared(asked: DataFrame) -> DataFrame:
    """For each value asked, one bit: whether another block has it too."""

    def answer(table: pa.Table) -> pa.Table:
        codes = [np.frombuffer(x, np.uint32) for x in table["codes"].to_pylist()]
        every = np.concatenate(codes)
        known = np.sort(every)
        known = np.unique(known[1:][known[1:] == known[:-1]])
        bits = np.split(contains(known, every), np.cumsum([len(x) for x in codes])[:-1])
        return pa.table({"block": table["block"], "bucket": table["bucket"], "answers": pa.array([np.packbits(x).tobytes() for x in bits], pa.binary())})

    return asked.groupBy("bucket").applyInArrow(answer, ANSWERED)


def answer_totals(asked: DataFrame) -> DataFrame:
    """For each value asked, the sum of all blocks' counts for it, 2**32 - 1 at most."""

    def answer(table: pa.Table) -> pa.Table:
        kind = np.uint64 if table["whole"][0].as_py() else np.uint32
        codes = [np.frombuffer(x, kind) for x in table["codes"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
        _, at = np.unique(np.concatenate(codes), return_inverse=True)
        totals = np.split(np.minimum(np.bincount(at, counts), 0xFFFFFFFF).astype(np.uint32)[at], np.cumsum([len(x) for x in codes])[:-1])
        return pa.table({"block": table["block"], "bucket": table["bucket"], "answers": pa.array([x.tobytes() for x in totals], pa.binary())})

    return asked.groupBy("bucket").applyInArrow(answer, ANSWERED)


def contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are among the known ones, which ascend."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def answered(answers: pa.Table, values: np.ndarray, bits: int, marks: bool = True, kind: type = np.uint32) -> np.ndarray:
    """What a block was answered, in the order of its values: marks, or totals of type `kind`."""
    found = {b: x for b, x in zip(answers["bucket"].to_pylist(), answers["answers"].to_pylist()) if x is not None}
    names, sizes = np.unique(values >> np.uint64(64 - bits) if bits else np.zeros_like(values), return_counts=True)
    read = (lambda x, n: np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool)) if marks else (lambda x, n: np.frombuffer(x, kind))
    return np.concatenate([read(found[b], n) for b, n in zip(names.tolist(), sizes.tolist())] or [np.empty(0, bool if marks else kind)])
