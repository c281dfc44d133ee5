"""Score texts with a log-bilinear language model trained by noise-contrastive estimation.

Tokens are lower-cased words, with one end token after each text.  The model's vocabulary are the most
frequent tokens, more of them the larger the corpus (`vocabulary_size`), and one entry for all others.  From a
token's two predecessors, the model predicts its class and then the word within the class.  Classes are
neighbours by frequency, as many as each one has words, so that even a large vocabulary is normalised
exactly at the cost of two short lists:

    log P(word | context) = log P(class | context) + log P(word | class, context)

The context is the sum of both predecessors' vectors, each through its position's matrix.  Its products with
the vectors of classes and words are the scores.  All training texts take part in training: they are cut into
shards by size, each shard trains a copy of the model in numpy, and the copies' mean is the model.  A shard holds
many times more text than the model has numbers, so the copies stay a small part of the data.  Small corpora are
read several times.

A token outside the vocabulary has the probability of the entry for others times its smoothed relative
frequency among them.  So all probabilities after a context, with one share for unseen tokens, sum to 1.

Null, empty and blank texts consist of the end token.  Very long texts are read in one piece.  Repeated rows count
as often as they occur.  An empty table gives an empty result.  Without training texts, all tokens are unseen
and all scores 0.  Only doc_id, text and the columns that tell training texts are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjflow.llm.blocks import LOWER, blocks, text_bytes, word_values, words
from cnpjflow.llm.shared import ANSWERED, ASKED, answered, ask, bucket_bits, in_blocks, text_size
from cnpjflow.session import checkpoint_root

#: The end token's value among hashed words.
END = np.uint64(1)
#: Numbers in a vector.
SIZE = 24
#: Tokens that a small corpus is trained on at least, by reading it again.
LEAST_TRAINING = 600_000
#: Distinct tokens that a task gathers before it sends them on.
GATHERED = 1 << 21

COUNTED = "bucket int, codes binary, counts binary, tokens long, known long, sizes array<long>"


def vocabulary_size(tokens: int) -> int:
    """Tokens with an entry of their own: some 20,000 for 100 million training tokens, a million for 10**13."""
    return int(45 * tokens ** (1 / 3))


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' tokens, and where each text's start and end."""
    data, ends = text_bytes(column)
    starts, stops, bounds = words(data, ends)
    hashes = word_values(LOWER[data], starts, stops)
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def magnitude(counts: np.ndarray) -> np.ndarray:
    """Eighths of a power of two, by which counts are compared."""
    return np.floor(np.log2(np.maximum(counts, 1)) * 8).astype(np.int64)


def count_tokens(training: DataFrame, bits: int) -> DataFrame:
    """One row per bucket: all distinct tokens with their counts, and how many there are of each magnitude."""

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        codes, at = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        return codes, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Frequent tokens are summed within the task, so that a bucket gets them once per task."""
        parts, held = [], 0
        for batch in blocks(batches):
            parts.append(np.unique(tokens(batch.column(0))[0], return_counts=True))
            held += len(parts[-1][0])
            if held > GATHERED:
                parts = [merge(parts)]
                held = len(parts[0][0])
                if held > GATHERED // 2:
                    yield from ask(0, parts[0][0], bits, parts[0][1], whole=True).to_batches()
                    parts, held = [], 0
        if parts:
            codes, counts = merge(parts)
            yield from ask(0, codes, bits, counts, whole=True).to_batches()

    def total(key: tuple, table: pa.Table) -> pa.Table:
        codes, counts = merge([(np.frombuffer(c, np.uint64), np.frombuffer(n, np.uint32)) for c, n in zip(table["codes"].to_pylist(), table["counts"].to_pylist())])
        return pa.table({
            "bucket": pa.array([key[0].as_py()], pa.int32()), "codes": pa.array([codes.tobytes()], pa.binary()), "counts": pa.array([counts.tobytes()], pa.binary()),
            "tokens": [int(counts.sum())], "known": [len(codes)], "sizes": pa.array([np.bincount(magnitude(counts), minlength=512)], pa.list_(pa.int64())),
        })

    return training.select("text").mapInArrow(count, ASKED).groupBy("bucket").applyInArrow(total, COUNTED)


class Vocabulary:
    """Entries by falling frequency: tokens, and OTHERS for all without one."""

    OTHERS = 0

    def __init__(self, codes: np.ndarray, counts: np.ndarray, others: int) -> None:
        """`codes` ascend, and `counts` belong to them; `others` is the number of all other training tokens."""
        self.others = others
        counts = np.r_[others, counts].astype(float)
        order = np.argsort(-counts[1:], kind="stable") + 1
        self.codes, self.number = codes, np.empty(len(codes), np.int64)
        self.number[order - 1] = np.arange(1, len(order) + 1)
        self.frequency = np.r_[counts[0], counts[order]] + 1
        self.frequency /= self.frequency.sum()
        self.width = max(1, math.isqrt(len(self.frequency)))

    @classmethod
    def choose(cls, counted: DataFrame, most: int, n: int) -> Vocabulary:
        """The most frequent tokens, `most` at most; those of a magnitude are taken together."""
        sizes = sum((np.array(r.sizes) for r in counted.select("sizes").toLocalIterator()), np.zeros(512, np.int64))
        least = int(np.argmax(np.cumsum(sizes[::-1])[::-1] <= most))

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for codes, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    codes, counts = np.frombuffer(codes, np.uint64), np.frombuffer(counts, np.int64)
                    chosen = magnitude(counts) >= least
                    yield pa.RecordBatch.from_arrays([pa.array([x[chosen].tobytes()], pa.binary()) for x in (codes, counts)], ["codes", "counts"])

        rows = counted.select("codes", "counts").mapInArrow(pick, "codes binary, counts binary").collect()
        codes = np.frombuffer(b"".join(r.codes for r in rows), np.uint64)
        counts, order = np.frombuffer(b"".join(r.counts for r in rows), np.int64), np.argsort(codes)
        return cls(codes[order], counts[order], n - int(counts.sum()))

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.codes):
            return np.full(len(hashes), self.OTHERS)
        place = np.minimum(np.searchsorted(self.codes, hashes), len(self.codes) - 1)
        return np.where(self.codes[place] == hashes, self.number[place], self.OTHERS)

    def contexts(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries of each token's predecessors, the nearest first, and its own; texts follow an end token."""
        own, end = self.entries(hashes), self.entries(np.array([END]))[0]
        one, two = np.r_[end, own[:-1]], np.r_[end, end, own[:-2]][: len(own)]
        two[bounds[:-1]] = end
        return one, two, own


class Model:
    """Vectors of entries as context (`read`) and as prediction (`word`), of classes, and a matrix per position."""

    def __init__(self, vocabulary: Vocabulary, seed: int = 1) -> None:
        rng, f, self.width = np.random.default_rng(seed), vocabulary.frequency, vocabulary.width
        self.firsts = np.arange(0, len(f), self.width)
        self.mass = np.add.reduceat(f, self.firsts)
        self.frequency, self.within = f, f / self.mass[np.arange(len(f)) // self.width]
        vectors = lambda n: rng.normal(0, 0.1, (n, SIZE)).astype(np.float32)
        eye = np.eye(SIZE, dtype=np.float32)
        self.parts = {
            "read": vectors(len(f)), "one": eye.copy(), "two": eye / 2, "word": vectors(len(f)) / 10, "kind": vectors(len(self.mass)) / 10,
            "word_bias": np.log(self.within).astype(np.float32)[:, None], "kind_bias": np.log(self.mass).astype(np.float32)[:, None],
        }

    def learn(self, one: np.ndarray, two: np.ndarray, own: np.ndarray, seen: dict, rng: np.random.Generator, noise: int = 16, classes: int = 40, rate: float = 0.05) -> None:
        """One step of noise-contrastive estimation: tell observed classes and words from random ones.

        Random classes are drawn by frequency for all tokens, and random words of a class for all tokens
        in it.  `seen` keeps the squared slopes of every vector, which set its step size (AdaGrad).
        """
        p = self.parts
        order = np.argsort(own)
        one, two, own = one[order], two[order], own[order]
        kind = own // self.width
        ahead = p["read"][one] @ p["one"] + p["read"][two] @ p["two"]

        def odds(score: np.ndarray, more: np.ndarray) -> np.ndarray:
            """Probability that an entry was observed, not drawn; computed in place."""
            score += more
            np.exp(np.minimum(np.negative(score, out=score), 30, out=score), out=score)
            score += 1
            return np.reciprocal(score, out=score)

        def firsts(ascending: np.ndarray) -> np.ndarray:
            return np.concatenate(([0], np.flatnonzero(ascending[1:] != ascending[:-1]) + 1))

        def tell(name: str, true: np.ndarray, false: np.ndarray, chance: np.ndarray, ahead: np.ndarray) -> tuple[np.ndarray, ...]:
            """Slopes of the entries from `true[0]` on up to the last, and of the contexts; `true` ascends."""
            first = min(true[0], false.min())
            vectors, bias = p[name], p[name + "_bias"][:, 0]
            ours = vectors[true]
            up = 1 - odds(np.einsum("nd,nd->n", ahead, ours), bias[true] - chance[true])
            down = -odds(ahead @ vectors[false].T, bias[false] - chance[false])
            starts = firsts(true)
            change = np.zeros((max(true[-1], false.max()) + 1 - first, SIZE + 1), np.float32)
            change[true[starts] - first, :SIZE] = np.add.reduceat(up[:, None] * ahead, starts)
            change[true[starts] - first, SIZE] = np.add.reduceat(up, starts)
            np.add.at(change[:, :SIZE], false - first, down.T @ ahead)
            np.add.at(change[:, SIZE], false - first, down.sum(axis=0))
            return first, change, up[:, None] * ours + down @ vectors[false]

        def move(name: str, rows: np.ndarray | slice, change: np.ndarray) -> None:
            seen[name][rows] += np.einsum("nd,nd->n", change, change)[:, None] / change.shape[1]
            p[name][rows] += rate * change / np.sqrt(seen[name][rows] + 1e-6)

        false = rng.choice(len(self.mass), classes, p=self.mass / self.mass.sum())
        first, change, back = tell("kind", kind, false, np.log(classes * self.mass).astype(np.float32), ahead)
        moves = [("kind", first, change)]
        chance, sums = np.log(noise * self.within).astype(np.float32), np.cumsum(self.frequency)
        cuts = np.r_[0, np.flatnonzero(np.diff(kind)) + 1, len(kind)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            start = self.firsts[kind[a]]
            stop = min(start + self.width, len(sums))
            false = start + np.minimum(np.searchsorted(sums[start:stop], sums[stop - 1] - rng.random(noise) * self.mass[kind[a]], "right"), stop - start - 1)
            first, change, more = tell("word", own[a:b], false, chance, ahead[a:b])
            moves.append(("word", first, change))
            back[a:b] += more
        for name, first, change in moves:
            move(name, slice(first, first + len(change)), change[:, :SIZE])
            move(name + "_bias", slice(first, first + len(change)), change[:, SIZE:])
        read, slopes = [], {}
        for name, entry in (("one", one), ("two", two)):
            order = np.argsort(entry)
            starts = firsts(entry[order])
            rows, sums = entry[order[starts]], np.add.reduceat(back[order], starts)
            read.append((rows, sums @ p[name].T))
            slopes[name] = p["read"][rows].T @ sums / 10
        rows = np.union1d(read[0][0], read[1][0])
        change = np.zeros((len(rows), SIZE), np.float32)
        for some, part in read:
            change[np.searchsorted(rows, some)] += part
        move("read", rows, change)
        for name, change in slopes.items():
            move(name, slice(None), change)

    def log_probabilities(self, one: np.ndarray, two: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Natural log-probability of each entry `own` after its context, normalised by batched matrix products."""
        p, out = self.parts, np.empty(len(own), np.float64)
        first, second = p["read"] @ p["one"], p["read"] @ p["two"]

        def settle(score: np.ndarray, at: np.ndarray | int) -> np.ndarray:
            found, top = score[np.arange(len(score)), at], score.max(axis=1)
            score -= top[:, None]
            return found - top - np.log(np.exp(score, out=score).sum(axis=1))

        order = np.argsort(own // self.width, kind="stable")
        cuts = np.searchsorted(own[order] // self.width, np.arange(len(self.mass) + 1))
        for kind, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            words = slice(self.firsts[kind], self.firsts[kind] + self.width)
            for at in range(a, b, 1 << 12):  # few enough for their scores to stay in the processor's cache
                some = order[at : min(b, at + (1 << 12))]
                ahead = first[one[some]] + second[two[some]]
                out[some] = settle(ahead @ p["kind"].T + p["kind_bias"][:, 0], kind)
                out[some] += settle(ahead @ p["word"][words].T + p["word_bias"][words, 0], own[some] - words.start)
        return out


def share(spark: SparkSession, vocabulary: Vocabulary, model: Model) -> Broadcast:
    """Send both to all executors, as plain arrays: tasks bring the classes, so executors need not have this package."""
    return spark.sparkContext.broadcast((vars(vocabulary), vars(model)))


def received(shared: Broadcast) -> tuple[Vocabulary, Model]:
    """What `share` sent, with fresh objects around the shared arrays."""
    found = Vocabulary.__new__(Vocabulary), Model.__new__(Model)
    for one, parts in zip(found, shared.value):
        vars(one).update(parts)
    return found


def train(training: DataFrame, vocabulary: Vocabulary, size: int, n: int) -> Model:
    """The mean of the models that all shards of the training texts train, weighted by their tokens."""
    model = Model(vocabulary)
    spark, told = training.sparkSession, {k: v.shape for k, v in model.parts.items()}
    shards = max(1, size // (32 * sum(v.nbytes for v in model.parts.values())))
    batch = min(1 << 15, max(1 << 11, n // shards // 300))  # a few hundred steps at least
    passes, shared = max(1, min(40, LEAST_TRAINING // max(1, n))), share(spark, vocabulary, model)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, own = received(shared)
        own.parts = {k: v.copy() for k, v in own.parts.items()}
        seen, rng, read = {k: np.zeros((s[0], 1), np.float32) for k, s in told.items()}, np.random.default_rng(2), 0
        for piece in blocks(batches):
            found = words.contexts(*tokens(piece.column(0)))
            read += len(found[0])
            for _ in range(passes):
                order = rng.permutation(len(found[0]))
                for a in range(0, len(order), batch):
                    own.learn(*(x[order[a : a + batch]] for x in found), seen, rng)
        for name, part in own.parts.items() if read else ():
            for at in range(0, len(part), 1 << 14):
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([at], pa.int64()), pa.array([read], pa.int64()), pa.array([part[at : at + (1 << 14)].tobytes()], pa.binary())], ["part", "at", "read", "numbers"])

    def mean(key: tuple, copies: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, read = 0.0, 0
        for copy in copies:
            for n, numbers in zip(copy.column("read").to_pylist(), copy.column("numbers").to_pylist()):
                total, read = total + n * np.frombuffer(numbers, np.float32).astype(float), read + n
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([key[1].as_py()], pa.int64()), pa.array([read], pa.int64()), pa.array([(total / read).astype(np.float32).tobytes()], pa.binary())], ["part", "at", "read", "numbers"])

    kind = "part string, at long, read long, numbers binary"
    for r in training.select("text").coalesce(shards).mapInArrow(fit, kind).groupBy("part", "at").applyInArrow(mean, kind).toLocalIterator():
        numbers = np.frombuffer(r.numbers, np.float32).reshape(-1, told[r.part][1])
        model.parts[r.part][r.at : r.at + len(numbers)] = numbers
    return model


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Per document: doc_id, learned (whether it was a training text), n_tokens, n_known, train_tokens,
    base_score (log10 probability by smoothed frequency alone) and score (by the model)."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text", training.alias("learned"))
    size = text_size(docs)
    bits = bucket_bits(size / 30)  # distinct words per block, all blocks together
    counted = count_tokens(docs.where("learned"), bits).checkpoint()
    totals = counted.agg(F.sum("tokens"), F.sum("known")).first()
    n, v = totals[0] or 0, totals[1] or 0
    vocabulary = Vocabulary.choose(counted, vocabulary_size(n), n)
    other_tokens, other_known = vocabulary.others, v - len(vocabulary.codes)
    shared = share(docs.sparkSession, vocabulary, train(docs.where("learned"), vocabulary, size, n))
    texts = in_blocks(docs, size, "learned").groupBy("block")

    def ordered(rows: pa.Table) -> pa.RecordBatch:
        return rows.combine_chunks().to_batches()[0]

    def look_up(key: tuple, rows: pa.Table) -> pa.Table:
        return ask(key[0].as_py(), np.unique(tokens(ordered(rows)["text"])[0]), bits, whole=True)

    def answer(asked: pa.Table, counts: pa.Table) -> pa.Table:
        found = []
        codes, known = ((np.frombuffer(counts[c][0].as_py(), np.uint64) for c in ("codes", "counts")) if len(counts) else (np.empty(0, np.uint64),) * 2)
        for x in asked["codes"].to_pylist():
            x = np.frombuffer(x, np.uint64)
            place = np.searchsorted(codes, x)
            hit = place < len(codes)
            hit[hit] = codes[place[hit]] == x[hit]
            out = np.zeros(len(x), np.uint64)
            out[hit] = known[place[hit]]
            found.append(out.tobytes())
        return pa.table({"block": asked["block"], "bucket": asked["bucket"], "answers": pa.array(found, pa.binary())})

    def score(key: tuple, rows: pa.Table, answers: pa.Table) -> pa.Table:
        rows = ordered(rows)
        hashes, bounds = tokens(rows["text"])
        values, at = np.unique(hashes, return_inverse=True)
        count = answered(answers, values, bits, marks=False, kind=np.uint64)[at].astype(float)
        words, model = received(shared)
        one, two, own = words.contexts(hashes, bounds)
        base = np.log10((count + 1) / (n + v + 1))
        among = np.where(own == words.OTHERS, np.log10((count + 1) / (other_tokens + other_known + 1)), 0)
        found = model.log_probabilities(one, two, own) / np.log(10) + among if n else base
        add = lambda x: np.add.reduceat(x, bounds[:-1])
        return pa.table({
            "doc_id": rows["doc_id"], "learned": rows["learned"], "n_tokens": pa.array(np.diff(bounds), pa.int64()), "n_known": pa.array(add((count > 0).astype(np.int64)), pa.int64()),
            "train_tokens": pa.array([n] * len(rows), pa.int64()), "base_score": add(base), "score": add(found),
        })

    asked = texts.applyInArrow(look_up, ASKED)
    answers = asked.groupBy("bucket").cogroup(counted.select("bucket", "codes", "counts").groupBy("bucket")).applyInArrow(answer, ANSWERED)
    return texts.cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
