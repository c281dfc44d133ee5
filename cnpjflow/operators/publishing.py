"""Monthly releases that readers see only after a check against the last published one.

Every delivery is written to a folder of its own.  It becomes readable when its verdict, one row,
is added to the log of verdicts.  A delivery without a verdict, such as one whose job stopped
part-way, or with a bad one is therefore never read, and a published release is never touched by
later deliveries.  One publisher works on a store at a time; readers need no lock.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjflow.layouts import RELEASE_COL
from cnpjflow.operators.history import EST_KEY

VERDICT = "delivery int, ref_month string, folder string, compared_with string, keys_before long, keys_kept long, published boolean"


def read_verdicts(spark: SparkSession, store: str) -> DataFrame:
    """One row per delivery, in order of ``delivery``; an empty store is set up on first use."""
    path = f"{store}/verdicts"
    spark.createDataFrame([], VERDICT).write.mode("ignore").parquet(path)
    return spark.read.schema(VERDICT).parquet(path)


def count_kept(before: DataFrame, after: DataFrame, key: list[str] | None = None) -> tuple[int, int]:
    """How many different keys ``before`` has, and how many of them are in ``after``."""
    key = key or EST_KEY
    sides = before.select(*key, F.lit(1).alias("side")).unionByName(after.select(*key, F.lit(2).alias("side")))
    keys = sides.groupBy(*key).agg(F.bit_or("side").alias("sides"))
    return tuple(keys.agg(F.count_if(F.col("sides").isin(1, 3)), F.count_if(F.col("sides") == 3)).first())


def publish_release(rows: DataFrame, month: str, store: str, least_percent: int = 95) -> bool:
    """Store a delivery of release ``month`` and publish it if it is sound; returns whether it is.

    It is compared with the last published release before it and is sound if it has at least
    ``least_percent`` percent of that one's keys.  The first release has nothing to be compared with
    and is published.  A corrected delivery is checked anew and, if sound, takes the place of earlier
    deliveries of its release; an unsound one leaves these readable."""
    spark = rows.sparkSession
    log = read_verdicts(spark, store)
    past = log.orderBy("delivery").collect()
    folder = f"{month}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{store}/deliveries/{folder}")

    earlier = {v.ref_month: v.folder for v in past if v.published and v.ref_month < month}
    last = max(earlier, default=None)
    before = kept = None
    if last is not None:
        stored = [spark.read.schema(rows.schema).parquet(f"{store}/deliveries/{f}") for f in (earlier[last], folder)]
        before, kept = count_kept(*stored)
    sound = last is None or 100 * kept >= least_percent * before
    verdict = (len(past) + 1, month, folder, last, before, kept, sound)
    spark.createDataFrame([verdict], VERDICT).coalesce(1).write.mode("append").parquet(f"{store}/verdicts")
    return sound


def read_published(spark: SparkSession, store: str, month: str | None = None) -> DataFrame | None:
    """The last published release, or release ``month`` as last published (None if there is none)."""
    published = {v.ref_month: v.folder for v in read_verdicts(spark, store).where("published").orderBy("delivery").collect()}
    folder = published.get(month or max(published, default=None))
    return None if folder is None else spark.read.parquet(f"{store}/deliveries/{folder}")


def release_verdicts(spark: SparkSession, store: str) -> DataFrame:
    """The verdict on the newest delivery of every release."""
    names = ["compared_with", "keys_before", "keys_kept", "published"]
    newest = read_verdicts(spark, store).groupBy(RELEASE_COL).agg(F.max_by(F.struct(*names), "delivery").alias("verdict"))
    return newest.select(RELEASE_COL, "verdict.*")
