"""Mix documents of several sources to target weights by repeating or thinning each source.

Sizes are summed per source, every source gets a target, and its repetition rate is target over
size.  Each document is emitted floor(rate) times, plus one more time with a probability equal to
the rest, drawn from a hash of its id, so that a rerun takes the same documents.  Several seeds are
tried, and every source keeps the one whose draw comes nearest to its target: with few or very
uneven documents, a single draw may miss it widely.  With a fractional limit, a source's
documents are taken up to one time more than it says, so that the source as a whole comes to it.

Null or blank texts have size 0.  Texts may be of any length.  Repeated rows all take part; those with the same
id are taken equally often.  Rows without a source form a source of their own.  A source of
size 0 has target 0 and its documents are left out.  An empty table gives an empty mix.  Columns
of the input stay, except that the columns added here replace any of the same name.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cnpjflow.session import checkpoint_root

#: Sources up to this number are broadcast to the documents; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000

#: Number of seeds that are tried for each source.
SEEDS = 32


def word_count(text: Column | str) -> Column:
    """Number of words (anything between blanks, tabs and line ends); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Targets (source, source_size, target) that share the total size by weight.

    Sources in ascending order (null last) take the weights in turn.  No target exceeds `most`
    times its source's size; what is cut off goes to the others by weight.  With sources ordered by
    the level at which they reach their limit, that common level is the highest one found when
    the first k are at their limits, for any k.
    """
    every = Window.orderBy(F.lit(0))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cyclic = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    limited = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (
        sizes.withColumn("weight", cyclic).withColumn("limit", limit)
        .withColumn("level", (F.sum("source_size").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - limited) / open_weight)
        .withColumn("level", F.max("level").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("source", "source_size", F.least("limit", F.col("weight") * F.col("level")).alias("target"))
    )


def copies(seed: Column) -> Column:
    """How often the mix takes a document of this size, source_size and target under a seed."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(seed, "doc_id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def with_source(docs: DataFrame, sources: DataFrame, few: bool) -> DataFrame:
    """Join one row per source to the documents; null is a source too."""
    sources = sources.withColumnRenamed("source", "mixed_source")
    return docs.join(F.broadcast(sources) if few else sources, docs["source"].eqNullSafe(sources["mixed_source"])).drop("mixed_source")


def mix_sources(docs: DataFrame, size: Column | None = None, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Add to each document its size, source_size, target and copies (how often the mix takes it)."""
    docs = docs.drop("size", "source_size", "target", "seed", "copies").withColumn("size", word_count("text") if size is None else size)
    checkpoint_root(docs.sparkSession)
    slim = docs.select("doc_id", "source", "size").checkpoint()
    targets = source_targets(slim.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most).checkpoint()
    few = targets.count() <= BROADCAST_SOURCES
    taken = with_source(slim, targets, few).groupBy("source", "source_size", "target").agg(
        *(F.sum(F.col("size") * copies(F.lit(s))).alias(f"taken_{s}") for s in range(SEEDS))
    )
    misses = F.array(*(F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")).alias("by"), F.lit(s).alias("seed")) for s in range(SEEDS)))
    seeds = taken.select("source", "source_size", "target", F.array_min(misses)["seed"].alias("seed")).checkpoint()
    return with_source(docs, seeds, few).withColumn("copies", F.least(copies(F.col("seed")), F.lit(math.ceil(most)))).drop("seed")


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Emit every document as often as `copies` says; the added columns go."""
    return (
        mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .drop("copy", "copies", "size", "source_size", "target")
    )
