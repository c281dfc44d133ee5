"""Comparisons between complete monthly releases of the registry.

The monthly registry holds one wide row per establishment and release, told apart by
``record_id``.  Rows with an equal ``record_id`` are copies, and of several rows of an
establishment in one release the greatest ``record_id`` counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cnpjflow.functions import rules as R
from cnpjflow.layouts import RELEASE_COL
from cnpjflow.operators.history import EST_KEY
from cnpjflow.operators.leads import lead_columns
from cnpjflow.operators.prospects import DEFAULT_SEGMENT, Segment, filter_active

PERIOD_VALUES = ["situ_cad", "cnae_fisc_prin", "uf", "municipio"]


def release_rows(monthly: DataFrame, month: str) -> DataFrame:
    """The establishments of one release, each with the values of its row that counts."""
    values = [c for c in monthly.columns if c not in EST_KEY]
    newest = F.max_by(F.struct(*values), "record_id").alias("row")
    return monthly.where(F.col(RELEASE_COL) == month).groupBy(*EST_KEY).agg(newest).select(*EST_KEY, "row.*")


def contactable_leads(monthly: DataFrame, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Rows of the segment with an email, each record once, with the normalised ``email_norm``."""
    return (
        filter_active(monthly, segment)
        .where(F.col("municipio").isin(list(segment.municipalities)) & F.col("cnae_fisc_prin").isin(list(segment.activities)))
        .withColumn("email_norm", F.trim(F.lower(F.col("email"))))
        .where("email_norm != ''")
        .dropDuplicates(["record_id"])
    )


def suppression_list(leads: DataFrame, newest: str) -> DataFrame:
    """Emails of leads before release ``newest``, with how many of its leads each one holds back."""
    before = F.col(RELEASE_COL) < newest
    return leads.groupBy("email_norm").agg(
        F.min(F.when(before, F.col(RELEASE_COL))).alias("first_release"),
        F.max(F.when(before, F.col(RELEASE_COL))).alias("last_release"),
        F.count(F.when(F.col(RELEASE_COL) == newest, 1)).alias("suppressed_leads"),
    ).where(F.col("first_release").isNotNull())


def unsuppressed_leads(leads: DataFrame, suppressed: DataFrame, newest: str, segment: Segment = DEFAULT_SEGMENT) -> DataFrame:
    """Leads of release ``newest`` whose email is not in ``suppressed``, in the columns of a lead."""
    fresh = leads.where(F.col(RELEASE_COL) == newest).join(suppressed, "email_norm", "left_anti")
    shaped = fresh.withColumns({
        "cnpj_completo": F.expr(R.cnpj_full("cnpj_basico", "cnpj_ordem", "cnpj_dv")),
        "razao_soc": F.expr(R.clean_name("razao_soc")),
        "nom_socio": F.lit(""),
    })
    return shaped.select(*lead_columns(segment.location, segment.country))


def release_changes(monthly: DataFrame, previous: str, newest: str) -> DataFrame:
    """Establishments added, changed or removed between two releases.

    Columns: the key, ``change``, ``changed_columns`` (sorted names) and the new values, which are
    NULL for removed ones.  Both releases are read in one scan and meet in one shuffle by key."""
    values = [c for c in monthly.columns if c not in (*EST_KEY, "record_id", RELEASE_COL)]

    def row_of(month: str) -> Column:
        return F.max_by(F.struct(*values), F.when(F.col(RELEASE_COL) == month, F.col("record_id")))

    pairs = monthly.where(F.col(RELEASE_COL).isin(previous, newest)).groupBy(*EST_KEY).agg(
        row_of(previous).alias("old"), row_of(newest).alias("new"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(values)]))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return (
        pairs.withColumn("changed_columns", F.when(both, differing).otherwise(F.array().cast("array<string>")))
        .withColumn("change", F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
                    .when(F.size("changed_columns") > 0, "changed"))
        .where(F.col("change").isNotNull())
        .select(*EST_KEY, "change", "changed_columns", "new.*")
    )


def all_release_changes(monthly: DataFrame, releases: list[str]) -> DataFrame:
    """:func:`release_changes` of every release against the one before it, with its ``ref_month``.

    ``releases`` lists all releases in order.  The table is read once, and each establishment's rows
    meet in one shuffle."""
    values = [c for c in monthly.columns if c not in (*EST_KEY, "record_id", RELEASE_COL)]
    number = F.array_position(F.array(*[F.lit(r) for r in releases]), F.col(RELEASE_COL))
    in_order = Window.partitionBy(*EST_KEY).orderBy("number", F.col("record_id").desc())
    rows = (
        monthly.select(*EST_KEY, "record_id", number.alias("number"), F.struct(*values).alias("new"))
        .withColumn("again", F.lag("number").over(in_order).eqNullSafe(F.col("number")))
        .where(~F.col("again"))
        .withColumns({"before": F.lag("number").over(in_order), "old": F.lag("new").over(in_order), "after": F.lead("number").over(in_order)})
    )
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in sorted(values)]))
    none, gone = F.array().cast("array<string>"), F.lit(None).cast(rows.schema["new"].dataType)
    stayed = F.col("before").eqNullSafe(F.col("number") - 1)

    def event(number: Column, change: Column, changed: Column, new: Column) -> Column:
        return F.struct(number.alias("number"), change.alias("change"), changed.alias("changed_columns"), new.alias("new"))

    here = event(F.col("number"), F.when(~stayed, "added").when(F.size("differing") > 0, "changed"), F.when(stayed, F.col("differing")).otherwise(none), F.col("new"))
    next_one = event(F.col("number") + 1, F.when(~F.col("after").eqNullSafe(F.col("number") + 1), "removed"), none, gone)
    return (
        rows.withColumn("differing", differing).select(*EST_KEY, F.inline(F.array(here, next_one)))
        .where(F.col("change").isNotNull() & F.col("number").between(2, len(releases)))
        .select(F.element_at(F.array(*[F.lit(r) for r in releases]), F.col("number").cast("int")).alias(RELEASE_COL), *EST_KEY, "change", "changed_columns", "new.*")
    )


def unchanged_periods(monthly: DataFrame, releases: list[str]) -> DataFrame:
    """Longest runs of consecutive releases in which an establishment keeps its status, activity
    and place.  ``releases`` lists all releases in order.

    One shuffle by key: the windows and the final grouping all work on it."""
    number = F.array_position(F.array(*[F.lit(r) for r in releases]), F.col(RELEASE_COL))
    in_order = Window.partitionBy(*EST_KEY).orderBy("number", F.col("record_id").desc())
    rows = (
        monthly.select(*EST_KEY, "record_id", RELEASE_COL, *PERIOD_VALUES, number.alias("number"))
        .withColumn("again", F.lag("number").over(in_order).eqNullSafe(F.col("number")))
        .where(~F.col("again"))
        .withColumn("values", F.struct(*PERIOD_VALUES))
    )
    follows = F.lag("number").over(in_order).eqNullSafe(F.col("number") - 1) & F.lag("values").over(in_order).eqNullSafe(F.col("values"))
    runs = rows.withColumn("starts", (~follows).cast("int")).withColumn("run", F.sum("starts").over(in_order))
    return runs.groupBy(*EST_KEY, "run").agg(
        F.min(RELEASE_COL).alias("first_release"), F.max(RELEASE_COL).alias("last_release"), F.first("values").alias("values"),
    ).select(*EST_KEY, "first_release", "last_release", "values.*",
             (F.col("last_release") == releases[-1] if releases else F.lit(False)).alias("is_current"))


def new_branches(monthly: DataFrame, earlier: str, later: str) -> DataFrame:
    """Companies active in release ``earlier`` that had opened branches by ``later``.

    Establishments are counted first, then the company's cities, then the company, so that a large
    chain reaches its last step as a few partial sums."""
    active = F.col("situ_cad") == "02"
    was, now = active & (F.col(RELEASE_COL) == earlier), active & (F.col(RELEASE_COL) == later)
    branches = monthly.where((F.col(RELEASE_COL) <= earlier) | (F.col(RELEASE_COL) == later)).groupBy(*EST_KEY).agg(
        F.coalesce(F.max(was), F.lit(False)).alias("was"), F.coalesce(F.max(now), F.lit(False)).alias("now"),
        F.max(F.col(RELEASE_COL) <= earlier).alias("known"),
        F.collect_set(F.when(was, F.col("municipio"))).alias("old_cities"),
        F.collect_set(F.when(now, F.col("municipio"))).alias("cities"),
    ).withColumn("opened", F.col("now") & ~F.col("known"))

    def row(was, now, opened, city, old_city, new_city) -> Column:
        return F.struct(was.cast("long").alias("was"), now.cast("long").alias("now"), opened.cast("long").alias("opened"),
                        city.alias("city"), old_city.alias("old_city"), new_city.alias("new_city"))

    no, nowhere = F.lit(False), F.lit(None).cast("string")
    parts = F.concat(
        F.array(row(F.col("was"), F.col("now"), F.col("opened"), nowhere, no, no)),
        F.transform("old_cities", lambda city: row(no, no, no, city, F.lit(True), no)),
        F.transform(F.when(F.col("opened"), F.col("cities")).otherwise(F.array().cast("array<string>")),
                    lambda city: row(no, no, no, city, no, F.lit(True))),
    )
    per_city = branches.select("cnpj_basico", F.explode(parts).alias("p")).groupBy("cnpj_basico", "p.city").agg(
        F.sum("p.was").alias("was"), F.sum("p.now").alias("now"), F.sum("p.opened").alias("opened"),
        (F.max("p.new_city") & ~F.max("p.old_city")).alias("new_city"),
    )
    return per_city.groupBy("cnpj_basico").agg(
        F.sum("was").alias("branches_before"), F.sum("now").alias("branches_after"), F.sum("opened").alias("new_branches"),
        F.count(F.when(F.col("new_city"), 1)).alias("new_cities"),
    ).where("branches_before > 0 AND new_branches > 0")
