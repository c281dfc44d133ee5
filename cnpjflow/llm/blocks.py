"""Whole texts of an Arrow column as one numpy byte array, with hashes of its words and windows.

The operators hand the texts of one record batch to numpy in blocks of bounded size, so that a
task's memory follows the block (or its longest single text), never its partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one numpy block holds, unless a single text is longer.
BLOCK_BYTES = 2 << 20

#: White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Bytes with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of a word that are hashed in one step, and the longest word hashed so.
STEP = 8
LONG_WORD = 512
#: Masks that keep the first 0 to 8 bytes of a step.
FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(STEP + 1)], np.uint64)

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


#: A 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end in UTF-8, and the offsets where they start and end; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[ends[0] : ends[-1]], ends - ends[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold at most `limit` bytes, or one text."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(at)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class Rolling:
    """Position-independent 64-bit polynomial hashes of any byte range of a block."""

    def __init__(self) -> None:
        self.powers = self.inverse = np.empty(0, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Prefix sums from which `ranges` and `windows` take hashes."""
        if len(self.powers) <= len(data):
            n = max(BLOCK_BYTES, len(data)) + 1
            self.powers, self.inverse = (np.full(n, x, np.uint64) for x in (BASE, INVERSE))
            self.powers[0] = self.inverse[0] = 1
            np.multiply.accumulate(self.powers, out=self.powers)
            np.multiply.accumulate(self.inverse, out=self.inverse)
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.powers[: len(data)], out=out[1:])
        return out

    def ranges(self, sums: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((sums[stops] - sums[starts]) * self.inverse[starts])

    def windows(self, sums: np.ndarray, width: int) -> np.ndarray:
        """Hashes of all ranges of `width` bytes, by start."""
        n = max(0, len(sums) - width)
        return mix((sums[width:] - sums[:n]) * self.inverse[:n])


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of every word, and the offsets in these arrays where each text's words lie."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    full = ends[1:] > ends[:-1]
    begin, final = ends[:-1][full], ends[1:][full] - 1
    first[begin] = inside[begin]
    last[final] = inside[final]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, ends)


def word_values(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    ahead = np.ndarray(len(data), "<u8", np.r_[data, np.zeros(STEP, np.uint8)].tobytes(), strides=(1,))
    left = stops - starts
    values = mix(left)
    for i in np.flatnonzero(left > LONG_WORD):
        values[i] = int.from_bytes(hashlib.blake2b(data[starts[i] : stops[i]], digest_size=8).digest(), "little")
    at = np.flatnonzero(left <= LONG_WORD)
    while len(at):
        rest = left[at]
        values[at] = mix(values[at] ^ (ahead[stops[at] - rest] & FIRST_BYTES[np.minimum(rest, STEP)]))
        at = at[rest > STEP]
        left[at] -= STEP
    return values
