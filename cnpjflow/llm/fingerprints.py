"""Fingerprints of documents that follow edits: hashed paragraphs summed in a wide vector.

Every line of a text is a paragraph, cut into pieces of a few words.  A piece adds a vector of 128
hashed bits, and a text's fingerprint is the sum of its pieces' vectors, together with the number of pieces.
Two sums share one 64-bit word, which has room for every text that a string can hold.  While pieces are
summed, four sums share a word, so one addition moves four of them.

Sums don't depend on order, so texts with the same paragraphs have equal fingerprints in whatever
order, and a paragraph is added or taken away without reading the rest (`add`, `subtract`).  Two
fingerprints' distance from chance also tells how many pieces the texts share (`likeness`).

A null, empty or blank text has no pieces and the fingerprint of all zeros; two such texts are alike.
Fingerprints are columns of any table: repeated rows get equal ones, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in a piece.
PIECE_WORDS = 6
#: One bit for each of the four sums in a word while pieces are summed, and the most pieces they hold.
ONES = 0x0001000100010001
MOST = 0x7FFF
#: Every other one of four sums, each with room to grow to 32 bits.
WIDE = 0x0000FFFF0000FFFF


def bound(value: Column, body) -> Column:
    """Evaluate `value` once and hand it to `body`, which may use it many times."""
    return F.element_at(F.transform(F.array(value), body), 1)


def fingerprint(text: Column | str) -> Column:
    """The fingerprint as array<bigint>: number of pieces, then 64 words of two sums each."""
    pieces = F.regexp_extract_all(
        F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")),
        F.lit(rf"[^\x20\x09-\x0D]+(?:[\x20\x09]+[^\x20\x09-\x0D]+){{0,{PIECE_WORDS - 1}}}"), F.lit(0),
    )

    def sums(hashes: Column) -> Column:
        zero = F.lit(0).cast("long")
        runs = F.transform(F.sequence(F.lit(0), F.floor(F.size(hashes) / MOST).cast("int")), lambda n: F.slice(hashes, n * MOST + 1, MOST))
        packed = bound(runs, lambda every: F.transform(F.sequence(F.lit(0), F.lit(15)), lambda k: F.transform(every, lambda run: F.aggregate(
            run, zero, lambda total, h: total + F.call_function("shiftrightunsigned", h, k).bitwiseAND(F.lit(ONES)),
        ))))
        return bound(packed, lambda rows: F.flatten(F.transform(F.array(F.lit(0), F.lit(16)), lambda s: F.transform(rows, lambda row: F.aggregate(
            row, zero, lambda total, x: total + F.call_function("shiftrightunsigned", x, s).bitwiseAND(F.lit(WIDE)),
        )))))

    return bound(F.transform(pieces, lambda p: F.xxhash64(p)), lambda first: F.concat(
        F.array(F.size(first).cast("long")), sums(first),
        bound(F.transform(first, lambda h: F.xxhash64(h, F.lit(1))), sums),
    ))


def add(a: Column, b: Column) -> Column:
    """Fingerprint of both texts' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: x + y)


def subtract(a: Column, b: Column) -> Column:
    """Fingerprint of a's paragraphs without b's, all of which a must contain."""
    return F.zip_with(a, b, lambda x, y: x - y)


def as_text(fp: Column) -> Column:
    """The fingerprint as a string of hexadecimal words."""
    return F.lower(F.array_join(F.transform(fp, lambda x: F.hex(x)), "."))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common pieces, 0 to 1; 1 for equal fingerprints.

    A piece's bit is set by chance in half of all cases, so twice a sum less the number of pieces
    is a sum of +1 and -1, and the cosine of two such vectors estimates what the texts share.
    """

    def signs(fp: Column) -> Column:
        return bound(fp, lambda x: F.flatten(F.transform(F.slice(x, 2, 64), lambda w: F.transform(
            F.array(F.lit(0), F.lit(32)),
            lambda s: (F.call_function("shiftrightunsigned", w, s).bitwiseAND(F.lit(0xFFFFFFFF)) * 2 - F.element_at(x, 1)).cast("double"),
        ))))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda t, v: t + v)

    cosine = bound(signs(a), lambda x: bound(signs(b), lambda y: F.try_divide(dot(x, y), F.sqrt(dot(x, x)) * F.sqrt(dot(y, y)))))
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(cosine, F.lit(0.0)))))
