"""Value vectors for every cleansing rule, through the table jobs and through the SQL functions."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from cnpjflow.functions import quality as Q
from cnpjflow.functions import rules as R
from cnpjflow.functions import text as X
from cnpjflow.functions.sql import register_functions


def _one(spark, values, job, col="v"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return {r["i"]: r for r in job(df, col).collect()}


def _sql(spark, fn, values, extra=""):
    register_functions(spark)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    df.createOrReplaceTempView("vec")
    rows = spark.sql(f"SELECT i, {fn}(v{extra}) AS out FROM vec").collect()
    return [r["out"] for r in sorted(rows, key=lambda r: r["i"])]


FOLD = [("Conceição", "Conceicao"), ("Straße 1º", "Strasse 1o"), (None, ""), ("ÆØ þ", "AEO th")]


def test_fold_accents(spark):
    got = _sql(spark, "udf_remove_accents", [v for v, _ in FOLD])
    assert got == [e for _, e in FOLD]
    df = spark.createDataFrame([(v,) for v, _ in FOLD], "v string")
    assert [r.v for r in X.fold_accents(df, ["v"]).collect()] == [e for _, e in FOLD]


CPF = [
    ("123.456.789-09", "12345678909", "valid", "12345678909"),
    ("11144477735", "11144477735", "valid", "11144477735"),
    ("12345678900", "false", "bad_checksum", None),
    ("111.111.111-11", "", "repeated_digits", None),
    ("***456789**", "", "bad_length", None),
    ("abc", "", "bad_length", None),
    ("", None, "missing", None),
    (None, None, "missing", None),
]


def test_decomposed_letters_fold_like_composed_ones(spark):
    row = spark.range(1).selectExpr(f"{R.fold_accents(repr('SA' + chr(0x303) + 'O'))} AS a", f"{R.fold_accents(repr('Việt ﬁ Ａ'))} AS b").first()
    assert tuple(row) == ("SAO", "Viet fi A")


def test_cpf_job_and_function(spark):
    rows = _one(spark, [c[0] for c in CPF], Q.validate_cpf)
    for i, (_, _, status, clean) in enumerate(CPF):
        assert rows[i]["v_status"] == status
        assert rows[i]["v_clean"] == clean
    assert _sql(spark, "udf_cpf_valido", [c[0] for c in CPF]) == [c[1] for c in CPF]


PHONES = [("11900000000", "mobile"), ("1130000000", "fixo"), ("abcdefghij", "fixo"),
          ("11800000000", "0"), ("", "0"), (None, None)]


def test_phone_types(spark):
    df = spark.createDataFrame([(v,) for v, _ in PHONES], "v string")
    got = [r.t for r in Q.classify_phones(df, "v", "t").collect()]
    assert got == [e for _, e in PHONES]
    assert _sql(spark, "udf_check_phone_type", [v for v, _ in PHONES]) == [e for _, e in PHONES]


EMAILS = [
    ("Ana.B+x@example.com", "valid"),
    ("a@example.com; b@example.com", "valid"),
    (" a@example.com", "invalid"),
    (".a@example.com", "invalid"),
    ("a@example", "invalid"),
    ("a@example.com1", "invalid"),
    ("a@example.comé", "invalid"),
    ("a@example.c|m", "invalid"),
    ("", "missing"),
    (None, "missing"),
]


def test_emails(spark):
    rows = _one(spark, [v for v, _ in EMAILS], Q.validate_emails)
    for i, (v, status) in enumerate(EMAILS):
        assert rows[i]["v_status"] == status, v
        assert rows[i]["v_clean"] == (v if status == "valid" else None)
    assert _sql(spark, "udf_check_email", [v for v, _ in EMAILS]) == [
        v if s == "valid" else None for v, s in EMAILS]


STATES = [("sp", "SP", "valid"), ("XX", None, "invalid"), ("", None, "missing"), ("AP", "AP", "valid"),
          ("São Paulo", "SP", "valid"), ("sampa", "SP", "valid"), (None, None, "missing"),
          (" SP", None, "invalid"), ("EX", None, "invalid"), ("PERNAMBUCO", "PE", "valid"),
          ("rio grande sul", "RS", "valid"), ("Amapá", "AP", "valid")]


def test_states(spark):
    rows = _one(spark, [s[0] for s in STATES], Q.standardize_states)
    for i, (v, clean, status) in enumerate(STATES):
        assert (rows[i]["v_clean"], rows[i]["v_status"]) == (clean, status), v
    want = [None if v is None else "" if v == "" else (c or f"uf invalida - {v}") for v, c, _ in STATES]
    assert _sql(spark, "udf_check_state", [s[0] for s in STATES]) == want


DDI = [("5511900000000", "11900000000"), ("551130000000", "1130000000"), ("55900000000", "55900000000"),
       (None, None), ("55119000000a0", "55119000000a0"), ("5511900000000\n", "5511900000000\n")]


def test_country_code(spark):
    rows = _one(spark, [v for v, _ in DDI], Q.strip_country_code)
    assert [rows[i]["v_clean"] for i in range(len(DDI))] == [e for _, e in DDI]
    assert _sql(spark, "udf_remove_ddi", [v for v, _ in DDI]) == [e for _, e in DDI]


DDD = [("11", "11", "valid", "SP"), ("20", None, "invalid", None), ("011", None, "invalid", None),
       (None, None, "missing", None), ("96", "96", "valid", "AP"), ("55", "55", "valid", "RS")]


def test_area_codes(spark):
    rows = _one(spark, [d[0] for d in DDD], Q.validate_area_codes)
    for i, (v, clean, status, uf) in enumerate(DDD):
        assert (rows[i]["v_clean"], rows[i]["v_status"], rows[i]["v_uf"]) == (clean, status, uf)
    want = [v if c else f"DDD invalido - {v if v is not None else 'None'}" for v, c, _, _ in DDD]
    assert _sql(spark, "udf_check_ddd", [d[0] for d in DDD]) == want


STREET_TYPES = [("av", "AVENIDA"), ("PC", "PRACA"), ("R", "RUA"), ("P", "P"), ("Av.", "AV."), ("A", "A"),
                ("ST", "ST"), (None, ""), ("rod", "RODOVIA")]
STREETS = [("Av Paulista", "AV PAULISTA"), ("Praça da Sé", "PRAÇA DA SÉ"), ("Ruana", "RUANA"), ("RUA", ""),
           ("Rua das Flores", "DAS FLORES"), ("RUA PERUANA", "PERUANA"), (None, ""), ("RUA   X", "X"),
           ("RUA\nX", "RUA\nX")]


def test_streets(spark):
    rows = _one(spark, [v for v, _ in STREET_TYPES], Q.expand_street_types)
    assert [rows[i]["v_clean"] for i in range(len(STREET_TYPES))] == [e for _, e in STREET_TYPES]
    rows = _one(spark, [v for v, _ in STREETS], Q.strip_street_prefix)
    assert [rows[i]["v_clean"] for i in range(len(STREETS))] == [e for _, e in STREETS]
    assert _sql(spark, "udf_transf_address", [v for v, _ in STREET_TYPES]) == [e for _, e in STREET_TYPES]
    assert _sql(spark, "udf_transf_address", [v for v, _ in STREETS], ", true") == [e for _, e in STREETS]


DATES = [("20260105", "valid"), ("20260231", "invalid"), ("2026-11-05", "invalid"), ("00000000", "missing"),
         ("0", "missing"), ("", "missing"), (None, "missing"), ("18991231", "invalid"), (" 20260105", "invalid")]


def test_dates(spark):
    rows = _one(spark, [v for v, _ in DATES], Q.validate_dates)
    for i, (v, status) in enumerate(DATES):
        assert rows[i]["v_status"] == status, v
        assert (rows[i]["v_date"] is not None) == (status == "valid")


CAPITAL = [("15000,00", "15000.00", "valid"), ("15000,00 ", "15000.00", "valid"), ("1.000,00", None, "invalid"),
           ("R$ 10,00", None, "invalid"), ("10.5", None, "invalid"), ("7", "7.00", "valid"), ("", None, "missing"),
           (None, None, "missing"), ("1,5", "1.50", "valid"), ("100\n", None, "invalid")]


def test_capital(spark):
    rows = _one(spark, [v for v, _, _ in CAPITAL], Q.parse_capital)
    for i, (v, value, status) in enumerate(CAPITAL):
        got = rows[i]["capital_value"]
        assert (None if got is None else str(got)) == value, v
        assert rows[i]["capital_status"] == status, v


@pytest.mark.parametrize("udf", ["udf_cpf_valido", "udf_check_email", "udf_check_state", "udf_transf_address"])
def test_sql_functions_run_without_python(spark, udf):
    register_functions(spark)
    df = spark.createDataFrame([("x",)], "v string")
    df.createOrReplaceTempView("one")
    plan = spark.sql(f"SELECT {udf}(v) FROM one")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_schema_is_string(spark):
    df = spark.createDataFrame([("1",)], T.StructType([T.StructField("v", T.StringType())]))
    out = Q.validate_cpf(df, "v")
    assert out.schema["v_clean"].dataType == T.StringType()
