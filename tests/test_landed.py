"""Landed-line parsing and validation against a plain-Python restatement of the file format."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cnpjflow.layouts import LAYOUTS
from cnpjflow.plans import landing, streams
from cnpjflow.sources.landed import classify_lines, layout_rows

WIDTH = {"Empresas": 7, "Estabelecimentos": 30, "Socios": 11}
NAMES = {"Empresas": "empresas", "Estabelecimentos": "estabelecimentos", "Socios": "socios"}


def split_fields(text: str) -> list[str]:
    fields, cur, inside = [], [], False
    for ch in text:
        if ch == '"':
            inside = not inside
        if ch == ";" and not inside:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def unquote(f: str | None) -> str | None:
    if f is None:
        return None
    if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
        f = f[1:-1].replace('""', '"')
    return f or None


def decode(raw: bytes) -> str:
    text = raw.decode("latin-1")
    return text[:-1] if text.endswith("\r") else text


def dataset_of(file_name: str) -> str:
    return re.match(r"[^/]*/([^0-9]*)", file_name).group(1)


def reason_of(file_name: str, raw: bytes) -> str | None:
    text = decode(raw)
    if text.strip(" ") == "":
        return "empty"
    if re.search(rb"[\xc2-\xdf][\x80-\xbf]", raw):
        return "encoding"
    if text.count('"') % 2:
        return "quotes"
    fields = split_fields(text)
    if len(fields) != WIDTH.get(dataset_of(file_name), -1):
        return "width"
    first = unquote(fields[0])
    if first is None or not re.fullmatch(r"[0-9]{8}", first):
        return "key"
    return None


def raw_rows(tables: str):
    return pq.read_table(f"{tables}/raw_lines.parquet").to_pylist()


def expected_rows(tables: str, dataset: str):
    out = []
    for r in raw_rows(tables):
        if not r["file_name"].split("/", 1)[1].startswith(dataset):
            continue
        text = decode(r["line"])
        if text == "" or text.count('"') % 2:
            continue
        fields = [unquote(f) for f in split_fields(text)]
        fields = (fields + [None] * 30)[: WIDTH[dataset]]
        out.append((r["line_id"], r["file_name"].split("/")[0], *fields))
    return Counter(out)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("dataset,job", [
    ("Empresas", landing.read_empresas_files),
    ("Estabelecimentos", landing.read_estabelecimentos_files),
    ("Socios", landing.read_socios_files),
])
def test_dataset_readers(spark, tables, dataset, job):
    df = job(spark, tables)
    assert df.columns == ["line_id", "ref_month", *LAYOUTS[NAMES[dataset]]]
    got = Counter(tuple(r) for r in df.collect())
    assert got == expected_rows(tables, dataset)


def test_quarantine(spark, tables, workdir):
    got = Counter(tuple(r) for r in landing.quarantine_malformed_lines(spark, tables, workdir).collect())
    want = Counter()
    for r in raw_rows(tables):
        reason = reason_of(r["file_name"], r["line"])
        if reason:
            want[(r["line_id"], r["file_name"], r["line_no"], reason)] += 1
    assert got == want
    loaded = spark.read.parquet(f"{workdir}/empresas").count()
    assert loaded == sum(1 for r in raw_rows(tables)
                         if dataset_of(r["file_name"]) == "Empresas" and reason_of(r["file_name"], r["line"]) is None)


def test_landing_file_summary(spark, tables):
    got = {r.file_name: r for r in landing.landing_file_summary(spark, tables).collect()}
    per_file: dict[str, dict] = {}
    for r in raw_rows(tables):
        f = per_file.setdefault(r["file_name"], {"rows": 0, "ids": {}, "at": []})
        f["rows"] += 1
        f["ids"][r["line_id"]] = r
        f["at"].append(r["loaded_at"])
    assert set(got) == set(per_file)
    for name, f in per_file.items():
        y, m = map(int, name.split("/")[0].split("-"))
        y2, m2 = (y + (m + 1) // 12, (m + 1) % 12 + 1)
        late_from = dt.datetime(y2, m2, 1, tzinfo=dt.timezone.utc)
        row = got[name]
        assert row.dataset == dataset_of(name)
        assert row.rows == f["rows"]
        assert row.lines == len(f["ids"])
        assert row.malformed == sum(1 for r in f["ids"].values() if reason_of(name, r["line"]))
        assert row.late_lines == sum(1 for r in f["ids"].values() if r["loaded_at"] >= late_from)
        assert row.first_loaded_at.replace(tzinfo=dt.timezone.utc) == min(f["at"])
        assert row.last_loaded_at.replace(tzinfo=dt.timezone.utc) == max(f["at"])


def test_line_stream_processes_each_line_once(spark, tables, workdir):
    first = streams.stream_raw_line_ingestion(spark, tables, workdir)
    rows = first.collect()
    ids = [r.line_id for r in rows]
    assert len(ids) == len(set(ids))
    want = {}
    for r in raw_rows(tables):
        want[r["line_id"]] = reason_of(r["file_name"], r["line"])
    assert {r.line_id: r.reason for r in rows} == want
    assert all((r.status == "loaded") == (r.reason is None) for r in rows)
    # A restart finds nothing new to process and leaves the same tables.
    again = streams.stream_raw_line_ingestion(spark, tables, workdir)
    assert again.count() == len(rows)


def test_hourly_volume_stream(spark, tables, workdir):
    got = {(r.dataset, r.window_start.replace(tzinfo=dt.timezone.utc)): (r.lines, r.bytes)
           for r in streams.landing_volume_by_hour(spark, tables, workdir).collect()}
    want: dict = {}
    for r in raw_rows(tables):
        start = r["loaded_at"].replace(minute=0, second=0, microsecond=0)
        key = (dataset_of(r["file_name"]), start)
        lines, size = want.get(key, (0, 0))
        want[key] = (lines + 1, size + len(r["line"]))
    assert got == want


def test_raw_files_to_leads(spark, tables, workdir):
    import os

    import pyarrow as pa

    from cnpjflow.plans.pipeline import LEADS_SQL
    from oracle import diff

    parsed = f"{workdir}/parsed"
    for dataset, name in NAMES.items():
        cols = ["line_id", "ref_month", *LAYOUTS[name]]
        rows = list(expected_rows(tables, dataset).elements())
        data = {c: [r[i] for r in rows] for i, c in enumerate(cols)}
        os.makedirs(parsed, exist_ok=True)
        pq.write_table(pa.table(data), f"{parsed}/{name}.parquet")
    problem = diff(landing.raw_files_to_leads(spark, tables, f"{workdir}/run"), parsed, LEADS_SQL)
    assert problem is None, problem


@pytest.mark.parametrize("dataset", ["Empresas", "Estabelecimentos"])
def test_lines_are_split_once(spark, small, dataset):
    """Filters on parsed values don't bring further copies of the split into the plan."""
    classified = classify_lines(spark.read.parquet(f"{small}/raw_lines.parquet"))
    clean = layout_rows(classified.where("reason IS NULL"), dataset).where("ref_month = '2026-12' AND cnpj_basico > '1'")
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1
