"""Jobs over landed file lines: dataset readers, quarantine and the landing report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cnpjflow.operators import leads as L
from cnpjflow.operators import prospects as P
from cnpjflow.plans import pipeline
from cnpjflow.plans.common import NEWEST, SKEW_ROWS, hot_roots, output_root
from cnpjflow.sources import sinks
from cnpjflow.sources.landed import FILE_PREFIX, classify_lines, layout_rows, parse_lines
from cnpjflow.sources.registry import Registry, read_table


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "raw_lines")


def landed_registry(raw: DataFrame, also: list[str] | None = None) -> Registry:
    """The three registry datasets as the landed lines ``raw`` hold them, with ``also`` columns of the lines."""
    parsed = parse_lines(raw)
    return Registry(*[layout_rows(parsed, prefix, also) for prefix in ("Empresas", "Estabelecimentos", "Socios")])


def read_empresas_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landed company lines in the 7-column layout (ragged rows padded or cut)."""
    return layout_rows(parse_lines(_raw(spark, tables)), "Empresas")


def read_estabelecimentos_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landed establishment lines in the 30-column layout (ragged rows padded or cut)."""
    return layout_rows(parse_lines(_raw(spark, tables)), "Estabelecimentos")


def read_socios_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landed partner lines in the 11-column layout (ragged rows padded or cut)."""
    return layout_rows(parse_lines(_raw(spark, tables)), "Socios")


def quarantine_malformed_lines(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Set malformed lines aside with one reason each; load only well-formed lines.

    Each write reads the lines again and keeps only its own files' lines before it parses them,
    which costs less than storing parsed lines in between.  Returns the stored quarantine table."""
    root = output_root(spark, target, "landing")
    classified = classify_lines(_raw(spark, tables))
    quarantine = classified.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line_no", "reason")
    stored = sinks.store_table(quarantine, f"{root}/quarantine")
    for prefix, name in FILE_PREFIX.items():
        layout_rows(classified.where(F.col("reason").isNull()), prefix).write.mode("overwrite").parquet(f"{root}/{name}")
    return stored


def landing_file_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per landed file: rows, distinct lines, malformed and late lines, arrival window.

    Every line is validated where it is read (a narrow step); only (file, line id, arrival,
    verdict) is then shuffled to collapse repeated lines, never the line bytes."""
    classified = classify_lines(_raw(spark, tables)).select(
        "file_name", "line_id", "loaded_at", "dataset", "ref_month", F.col("reason").isNotNull().alias("bad")
    )
    lines = classified.groupBy("file_name", "line_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first_at"), F.max("loaded_at").alias("last_at"),
        F.max("bad").alias("bad"), F.first("dataset").alias("dataset"), F.first("ref_month").alias("ref_month"),
    )
    month_start = F.to_date(F.concat(F.col("ref_month"), F.lit("-01")))
    late_from = F.add_months(month_start, 2)
    late_ts = F.make_timestamp(F.year(late_from), F.month(late_from), F.lit(1), F.lit(0), F.lit(0), F.lit(0),
                               F.lit("UTC"))
    return lines.groupBy("file_name").agg(
        F.first("dataset").alias("dataset"),
        F.first("ref_month").alias("ref_month"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("bad"), 1)).alias("malformed"),
        F.min("first_at").alias("first_loaded_at"),
        F.max("last_at").alias("last_loaded_at"),
        F.count(F.when(F.col("first_at") >= late_ts, 1)).alias("late_lines"),
    )


def raw_files_to_leads(spark: SparkSession, tables: str, target: str | None = None, release: str = NEWEST,
                       load_month: str = NEWEST, segment: P.Segment = P.DEFAULT_SEGMENT,
                       skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """The whole run from landed lines: parse, store prospects, export the segment's leads."""
    root = output_root(spark, target, "raw_run")
    registry = landed_registry(_raw(spark, tables)).release(release)
    active, registry = pipeline.stage_joins(registry, segment)
    hot = hot_roots(active, skew_rows, registry.socios)
    prospects = sinks.store_table(P.join_prospects(registry, active, load_month, hot=hot), f"{root}/prospects")
    leads = L.build_leads(prospects, segment)
    sinks.export_csv(leads, f"{root}/leads", labels=L.EXPORT_LABELS)
    return leads


def backfill_late_landings(spark: SparkSession, tables: str, target: str | None = None,
                           late_from: str = "2027-01-01T00:00:00Z", segment: P.Segment = P.DEFAULT_SEGMENT,
                           skew_rows: int | None = SKEW_ROWS) -> DataFrame:
    """Store the prospects of all releases from the lines landed before ``late_from``, then redo
    only the releases for which lines landed later.

    One row per release: late lines, and prospects stored before and after the second run."""
    root = output_root(spark, target, "backfill")
    path = f"{root}/prospects"
    raw = _raw(spark, tables)
    late = F.col("loaded_at") >= F.lit(late_from).cast("timestamp")
    landed = sinks.store_table(
        raw.groupBy(F.substring_index("file_name", "/", 1).alias("ref_month"))
        .agg(F.count_distinct(F.when(late, F.col("line_id"))).alias("late_lines")), f"{root}/landed")
    months = {r.ref_month: r.late_lines for r in landed.collect()}  # one row per monthly release

    def stored(name: str) -> DataFrame:
        counts = pipeline.read_release_prospects(spark, path).groupBy(F.col("dat_ref_carga").alias("ref_month"))
        return counts.agg(F.count(F.lit(1)).alias(name))

    # Both runs and their joins read the parsed lines, so these are stored once.
    parsed = landed_registry(raw.withColumn("late", late), ["late"])
    registry = Registry(*[sinks.store_table(df, f"{root}/parsed/{name}") for name, df in (
        ("empresas", parsed.empresas), ("estabelecimentos", parsed.estabelecimentos), ("socios", parsed.socios))])
    early = Registry(*[df.where("NOT late") for df in (registry.empresas, registry.estabelecimentos, registry.socios)])
    pipeline.store_release_prospects(early, path, sorted(months), segment, skew_rows)
    before = sinks.store_table(stored("prospects_before"), f"{root}/before")
    redo = sorted(month for month, lines in months.items() if lines)
    pipeline.store_release_prospects(registry, path, redo, segment, skew_rows)
    return landed.join(before, "ref_month", "left").join(stored("prospects_after"), "ref_month", "left").select(
        "ref_month", "late_lines", F.coalesce("prospects_before", F.lit(0)).alias("prospects_before"),
        F.coalesce("prospects_after", F.lit(0)).alias("prospects_after"))
