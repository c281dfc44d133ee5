"""Landed registry file lines: decoding, splitting, validation and the positional layouts.

The registry publishes ISO-8859-1 text files of ``;``-separated, double-quoted fields with no
header.  Landed lines are kept as raw bytes (``line``) with the file they came from.  Parsing is
done with built-in expressions so it runs inside the scan's code-generated stage:

* decode one character per byte and drop one trailing carriage return;
* split at ``;`` outside double quotes;
* a field enclosed in double quotes loses them, and a doubled quote inside stands for one;
* an empty field, quoted or not, is NULL; missing trailing fields are NULL, extra ones dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cnpjflow.layouts import LAYOUTS

# Split at a ';' followed by an even number of double quotes up to the end of the line.
FIELD_SPLIT = r';(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'

# A byte C2-DF followed by a byte 80-BF: the lead and continuation bytes of two-byte UTF-8.
UTF8_PAIR = "[Â-ß][\u0080-¿]"

# Dataset names as they open a landed file's name, and the layout each one uses.
FILE_PREFIX = {"Empresas": "empresas", "Estabelecimentos": "estabelecimentos", "Socios": "socios"}

def _unquote_at(fields: str, i: int) -> Column:
    f = f"get({fields}, {i})"
    return F.expr(
        f"nullif(CASE WHEN length({f}) >= 2 AND startswith({f}, '\"') AND endswith({f}, '\"') "
        f"THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END, '')"
    )


def compute_once(df: DataFrame, columns: list[str]) -> DataFrame:
    """The same rows, with ``columns`` computed once for each.

    Spark pushes filters on computed columns below the step that computes them and copies the
    expressions into every use.  Columns that come out of a generator aren't copied."""
    kept = [c for c in df.columns if c not in columns]
    return df.select(*kept, F.inline(F.array(F.struct(*columns))))


def parse_lines(raw: DataFrame) -> DataFrame:
    """Decode and split landed lines.

    Adds ``dataset`` (file name text after '/' up to the first digit), ``ref_month`` (text
    before '/'), ``text`` (decoded line), ``quotes`` (number of double quotes), ``fields`` (raw
    field texts) and ``n_fields``.
    """
    parsed = (
        raw.withColumn("text", F.decode(F.col("line"), "ISO-8859-1"))
        .withColumn(
            "text",
            F.when(F.col("text").endswith(F.lit("\r")), F.expr("substr(text, 1, length(text) - 1)"))
            .otherwise(F.col("text")),
        )
        .withColumn("dataset", F.regexp_extract("file_name", r"/([^0-9]*)", 1))
        .withColumn("ref_month", F.substring_index("file_name", "/", 1))
        .withColumn("quotes", F.length("text") - F.length(F.replace(F.col("text"), F.lit('"'), F.lit(""))))
        .withColumn("fields", F.split(F.col("text"), FIELD_SPLIT, -1))
        .withColumn("n_fields", F.size("fields"))
    )
    return compute_once(parsed, [c for c in parsed.columns if c not in raw.columns])


def quarantine_reason(expected_width: Column) -> Column:
    """First reason that makes a parsed line malformed, or NULL when it is well formed."""
    first = _unquote_at("fields", 0)
    return (
        F.when(F.trim(F.col("text")) == "", "empty")
        .when(F.col("text").rlike(UTF8_PAIR), "encoding")
        .when(F.col("quotes") % 2 == 1, "quotes")
        .when(expected_width.isNull(), "dataset")
        .when(F.col("n_fields") != expected_width, "width")
        .when(first.isNull() | (F.length(first) != 8) | first.rlike("[^0-9]"), "key")
    )


def expected_width() -> Column:
    """Field count of the line's dataset layout (NULL for an unknown dataset)."""
    expr = F.lit(None).cast("int")
    for prefix, name in FILE_PREFIX.items():
        expr = F.when(F.col("dataset") == prefix, F.lit(len(LAYOUTS[name]))).otherwise(expr)
    return expr


def classify_lines(raw: DataFrame) -> DataFrame:
    """Parsed lines with ``reason`` (NULL when well formed) for every landed line."""
    return compute_once(parse_lines(raw).withColumn("reason", quarantine_reason(expected_width())), ["reason"])


def layout_rows(parsed: DataFrame, dataset: str, also: list[str] | None = None) -> DataFrame:
    """Rows of one dataset in its positional layout: line_id, ref_month, ``also``, layout columns.

    Lines that are empty or hold an odd number of double quotes give no row; header lines and
    ragged rows stay (short rows padded with NULL, long rows cut).
    """
    layout = LAYOUTS[FILE_PREFIX[dataset]]
    rows = parsed.where(
        F.substring_index("file_name", "/", -1).startswith(dataset)
        & (F.length("text") > 0)
        & (F.col("quotes") % 2 == 0)
    )
    return rows.select(
        F.col("line_id"),
        F.col("ref_month"),
        *(also or []),
        *[_unquote_at("fields", i).alias(c) for i, c in enumerate(layout)],
    )


def read_landed_dataset(raw: DataFrame, dataset: str) -> DataFrame:
    """One dataset (``Empresas``, ``Estabelecimentos`` or ``Socios``) from landed lines."""
    return layout_rows(parse_lines(raw), dataset)
