"""Data-quality monitoring of each monthly landing: duplicates, orphans, column profiles, keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cnpjflow.functions import rules as R
from cnpjflow.layouts import ESTABELECIMENTOS, RELEASE_COL, row_digest

VALID_STATUSES = ("01", "02", "03", "04", "08")


def duplicate_keys(df: DataFrame, table_name: str, row_key) -> DataFrame:
    """Keys occurring more than once within one release: row count and number of distinct rows.

    Rows are first collapsed to (key, release, row digest, multiplicity), then counted per key
    and release.  Both shuffles carry pre-aggregated data, and the first carries a 32-byte
    digest of each row instead of the row (see :func:`cnpjflow.layouts.row_digest`)."""
    keyed = df.select(row_key.alias("row_key"), RELEASE_COL, row_digest(df.columns).alias("__row"))
    rows = keyed.groupBy("row_key", RELEASE_COL, "__row").agg(F.count(F.lit(1)).alias("__n"))
    return (
        rows.groupBy("row_key", RELEASE_COL)
        .agg(F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select(F.lit(table_name).alias("table_name"), "row_key", RELEASE_COL, "row_count", "distinct_rows")
    )


def duplicate_registry_rows(empresas: DataFrame, estabelecimentos: DataFrame) -> DataFrame:
    """Repeated company roots and establishment keys per release."""
    return duplicate_keys(empresas, "empresas", F.col("cnpj_basico")).unionByName(
        duplicate_keys(estabelecimentos, "estabelecimentos",
                       F.concat(F.col("cnpj_basico"), F.lit("/"), F.col("cnpj_ordem")))
    )


def _root_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("cnpj_basico").agg(F.count(F.lit(1)).alias("rows"))


def registry_orphans(empresas: DataFrame, estabelecimentos: DataFrame, socios: DataFrame) -> DataFrame:
    """Roots in establishments or partners without a company, and companies without establishments."""
    emp = _root_counts(empresas)
    est = _root_counts(estabelecimentos)
    soc = _root_counts(socios)

    def orphans(name: str, counts: DataFrame, other: DataFrame) -> DataFrame:
        return counts.join(other.select("cnpj_basico"), "cnpj_basico", "left_anti").select(
            F.lit(name).alias("table_name"), "cnpj_basico", "rows"
        )

    return (
        orphans("estabelecimentos", est, emp)
        .unionByName(orphans("socios", soc, emp))
        .unionByName(orphans("empresas", emp, est))
    )


def column_null_profile(estabelecimentos: DataFrame, layout: list[str] | None = None) -> DataFrame:
    """Per (release, column): rows, NULLs, blanks, distinct values and greatest length."""
    layout = layout or ESTABELECIMENTOS
    long = estabelecimentos.select(RELEASE_COL, *layout).unpivot(
        RELEASE_COL, layout, "column_name", "value"
    )
    # Distinct values first (pre-aggregated per partition), keeping per-value row statistics.
    per_value = long.groupBy(RELEASE_COL, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    return per_value.groupBy(RELEASE_COL, "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(value.isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(value.isNotNull() & (F.trim(value) == ""), F.col("n")).otherwise(0)).alias("blanks"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
    )


def approx_distinct_profile(tables: dict[str, DataFrame], lg_config_k: int = 14) -> DataFrame:
    """Per (table, column): exact row count and an HLL sketch estimate of distinct non-NULL values.

    Each table is read once by one global aggregate with a fixed-size sketch per column, so an
    empty table also has its rows (with zeros)."""
    out = None
    for name, df in tables.items():
        sketches = [F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c).cast("string"), lg_config_k)), F.lit(0)) for c in df.columns]
        one = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*[
            F.struct(F.lit(c).alias("column_name"), sketch.cast("double").alias("distinct_approx"))
            for c, sketch in zip(df.columns, sketches)]).alias("columns"))
        stacked = one.select(F.lit(name).alias("table_name"), "rows", F.explode("columns").alias("c")).select(
            "table_name", "c.column_name", "rows", "c.distinct_approx")
        out = stacked if out is None else out.unionByName(stacked)
    return out


def key_verdicts(estabelecimentos: DataFrame) -> DataFrame:
    """Every establishment row with ``valid`` and the first failing ``reason`` (NULL when valid)."""
    def digits(c: str, n: int):
        return F.col(c).isNotNull() & (F.length(c) == n) & ~F.col(c).rlike("[^0-9]")

    reason = (
        F.when(~digits("cnpj_basico", 8), "root")
        .when(~digits("cnpj_ordem", 4), "branch")
        .when(~digits("cnpj_dv", 2), "check_digits")
        .when(~F.col("situ_cad").isin(list(VALID_STATUSES)) | F.col("situ_cad").isNull(), "status")
    )
    return estabelecimentos.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def active_by_release_and_state(estabelecimentos: DataFrame) -> DataFrame:
    """Distinct active establishments and companies per release and standardised state."""
    keyed = estabelecimentos.where(F.col("situ_cad") == "02").select(
        RELEASE_COL, F.expr(R.state_code("uf")).alias("state"), "cnpj_basico", "cnpj_ordem"
    ).distinct()
    per_company = keyed.groupBy(RELEASE_COL, "state", "cnpj_basico").agg(F.count(F.lit(1)).alias("n"))
    return per_company.groupBy(RELEASE_COL, "state").agg(
        F.sum("n").alias("active_establishments"), F.count(F.lit(1)).alias("active_companies")
    )
