"""Physical plans: filters and column pruning reach the scans, no Python runs per row."""

from __future__ import annotations

import re

from cnpjflow.operators.prospects import build_prospects
from cnpjflow.plans import cleansing, history
from cnpjflow.sources.registry import load_registry


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_prospect_filters_are_pushed(spark, small):
    plan = _plan(build_prospects(load_registry(spark, small, "2026-12")))
    assert "EqualTo(situ_cad,02)" in plan
    assert "EqualTo(uf,SP)" in plan
    assert "EqualTo(ref_month,2026-12)" in plan
    assert "dat_sit_cad" not in plan  # an unused column is never read
    assert "telefone2" not in plan


def test_cleansing_jobs_stay_in_the_jvm(spark, small):
    for job in (cleansing.validate_partner_cpf, cleansing.cleanse_establishment_contacts,
                cleansing.cleanse_establishment_addresses, cleansing.normalize_phone_numbers,
                cleansing.validate_registry_dates):
        plan = _plan(job(spark, small))
        assert "Python" not in plan, job.__name__
        assert "Exchange" not in plan.replace("BroadcastExchange", ""), job.__name__


def test_current_versions_use_one_aggregation(spark, small):
    plan = _plan(history.current_registry_snapshot(spark, small))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "Window" in plan


def _exchanges(plan: str) -> list[str]:
    return re.findall(r"Arguments: (hashpartitioning\([^\n]*)", plan)


def test_prospect_joins_shuffle_each_input_once(spark, medium):
    from cnpjflow.operators.joins import COLUMNS, ROWS

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        reg = load_registry(spark, medium, "2026-12")
        plain = _exchanges(_plan(build_prospects(reg)))
        assert len(plain) == 3 and all("cnpj_basico" in e for e in plain)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    grids = spark.createDataFrame([("00000001", 4, 2)], f"cnpj_basico string, {ROWS} int, {COLUMNS} int").hint("broadcast")
    spread = [e for e in _exchanges(_plan(build_prospects(reg, hot=grids))) if "cnpj_basico" in e]
    assert all("__cell" in e for e in spread)


def test_current_versions_read_only_the_columns_they_compare(spark, small):
    plan = history.head_office_consistency(spark, small)._jdf.queryExecution().executedPlan().toString()
    columns = re.search(r"ReadSchema: struct<([^>]*)>", plan)[1].split(",")
    assert {c.split(":")[0] for c in columns} == {"cnpj_basico", "cnpj_ordem", "cnpj_dv", "id_matriz_filial", "ref_month"}
