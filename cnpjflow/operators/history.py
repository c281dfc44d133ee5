"""Release history: current versions, release-over-release changes, and a stored current table.

The registry republishes every establishment each month and sometimes carries older versions
or conflicting duplicates.  The *current* version of a key is the row of its newest release;
among several rows of that release, the greatest comparing the layout columns in order (NULL
lowest), so the choice never depends on row order.

Choosing a version is a ``row_number`` window partitioned by the key and ordered by release and
then the layout columns (descending, NULL last): one shuffle by key and one sort.  (A
``max(struct(...))`` aggregate gives the same rows but Spark runs it as a sort aggregate that
sorts the data twice; the window measured about 10 % faster.)  A key only ever has a few
versions, so no window partition grows with the data.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cnpjflow.layouts import ESTABELECIMENTOS, RELEASE_COL

EST_KEY = ["cnpj_basico", "cnpj_ordem"]


def latest_versions(df: DataFrame, key: list[str] | None = None, layout: list[str] | None = None,
                    upto: str | None = None) -> DataFrame:
    """One row per key: the newest release's greatest row.  Columns: layout + ref_month.

    ``upto`` names the last layout column that the caller needs.  Rows are compared column by
    column, so the greatest row also has the greatest leading columns, and the columns after it
    are neither read nor sorted.
    """
    key = key or EST_KEY
    layout = layout or ESTABELECIMENTOS
    if upto:
        layout = layout[: layout.index(upto) + 1]
    order = [F.col(RELEASE_COL).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in layout]]
    newest_first = Window.partitionBy(*key).orderBy(*order)
    return (
        df.select(*dict.fromkeys([*key, *layout, RELEASE_COL]))
        .withColumn("__rank", F.row_number().over(newest_first))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )


def current_establishments(estabelecimentos: DataFrame, upto: str | None = None) -> DataFrame:
    """Current version of every establishment across all releases (layout columns up to ``upto``)."""
    return latest_versions(estabelecimentos, EST_KEY, ESTABELECIMENTOS, upto)


def status_changes(estabelecimentos: DataFrame, previous: str = "2026-11", newest: str = "2026-12") -> DataFrame:
    """Keys present in both releases whose status differs (NULL equals NULL).

    ``change`` is 'activated' (now '02', before not), 'deactivated' (before '02', now not) or
    'other'.  The two releases are aggregated in one pass: each key's greatest row per release.
    """
    both = estabelecimentos.where(F.col(RELEASE_COL).isin(previous, newest))
    layout_struct = F.struct(*[F.col(c) for c in ESTABELECIMENTOS[: ESTABELECIMENTOS.index("dat_sit_cad") + 1]])
    per_key = both.groupBy(*EST_KEY).agg(
        F.max(F.when(F.col(RELEASE_COL) == previous, layout_struct)).alias("old"),
        F.max(F.when(F.col(RELEASE_COL) == newest, layout_struct)).alias("new"),
    )
    before, after = F.col("old.situ_cad"), F.col("new.situ_cad")
    return (
        per_key.where(F.col("old").isNotNull() & F.col("new").isNotNull() & ~before.eqNullSafe(after))
        .select(
            *EST_KEY,
            before.alias("situ_cad_before"),
            after.alias("situ_cad_after"),
            F.col("new.dat_sit_cad").alias("dat_sit_cad_after"),
            F.when(after.eqNullSafe("02"), "activated")
            .when(before.eqNullSafe("02"), "deactivated")
            .otherwise("other")
            .alias("change"),
        )
    )


class CurrentTable:
    """A stored current-establishment table that releases or stream batches are merged into.

    Merge-on-read layout (``root`` is a shared folder)::

        root/deltas/batch=<id>/   rows of one merged batch, one row per key (newest version)
        root/base/v=<n>/          a compacted version of the whole table
        root/_base.json           newest complete base: its version and the batches it holds
        root/_applied/<id>.json   one marker per merged batch, written after its delta; only
                                  its name and time are ever read

    The newest-version rule (greatest release, then greatest row) is commutative and
    idempotent, so the table is the rule applied to the base and every delta not yet
    compacted, in any order.  A merge writes only its batch (its own partition, replaced if
    the batch is replayed); :meth:`compact` folds deltas into a new base.  A merge or
    compaction that stops part-way leaves no marker and is redone by the next call.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schema = T.StructType([T.StructField(c, T.StringType(), True) for c in ESTABELECIMENTOS + [RELEASE_COL]])

    # -- small metadata files, read and written through Hadoop's file system API ------------

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _read_json(self, path: str) -> dict | None:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            data = bytes(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        finally:
            stream.close()
        return json.loads(data.decode("utf-8"))

    def _write_json(self, path: str, value: dict) -> None:
        tmp, fs = self._fs(path + ".tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(value).encode("utf-8")))
        finally:
            out.close()
        final, _ = self._fs(path)
        fs.delete(final, False)
        if not fs.rename(tmp, final):
            raise OSError(f"could not store {path}")

    def _marker(self, batch_id: str) -> str:
        return f"{self.root}/_applied/{batch_id}.json"

    # -- state ---------------------------------------------------------------------------------

    def applied(self) -> list[str]:
        """Identifiers of the batches merged so far, in merge order."""
        p, fs = self._fs(f"{self.root}/_applied")
        if not fs.exists(p):
            return []
        marks = [(st.getModificationTime(), st.getPath().getName()) for st in fs.listStatus(p)]
        return [name.removesuffix(".json") for _, name in sorted(marks) if name.endswith(".json")]

    def _base(self) -> dict:
        return self._read_json(f"{self.root}/_base.json") or {"version": 0, "batches": []}

    def _delta(self, batch_id: str) -> str:
        return f"{self.root}/deltas/batch={batch_id}"

    def _pending(self, base: dict) -> list[str]:
        folded = set(base["batches"])
        return [b for b in self.applied() if b not in folded]

    def pending_share(self) -> float:
        """Stored size of the batches not yet compacted, as a share of the base's."""
        def size(path: str) -> int:
            p, fs = self._fs(path)
            return fs.getContentSummary(p).getLength()

        base = self._base()
        waiting = sum(size(self._delta(b)) for b in self._pending(base))
        if not base["version"]:
            return float("inf") if waiting else 0.0
        return waiting / max(size(f"{self.root}/base/v={base['version']}"), 1)

    def version(self) -> int:
        """Version of the newest compacted base (0 before the first compaction)."""
        return self._base()["version"]

    def read(self) -> DataFrame:
        """The current table: one row per key, newest version across base and pending deltas."""
        base = self._base()
        pending = self._pending(base)
        parts = []
        if base["version"]:
            parts.append(self.spark.read.schema(self._schema).parquet(f"{self.root}/base/v={base['version']}"))
        if pending:
            deltas = self.spark.read.schema(self._schema).parquet(*[self._delta(b) for b in pending])
            parts.append(deltas)
        if not parts:
            return self.spark.createDataFrame([], self._schema)
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if len(parts) == 1 and not pending:
            return rows
        return latest_versions(rows, EST_KEY, ESTABELECIMENTOS)

    # -- writes --------------------------------------------------------------------------------

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Merge establishment rows (any releases) under ``batch_id``; a repeated id is skipped."""
        marker, fs = self._fs(self._marker(batch_id))
        if fs.exists(marker):
            return
        rows = latest_versions(batch.select(*ESTABELECIMENTOS, RELEASE_COL), EST_KEY, ESTABELECIMENTOS)
        rows.write.mode("overwrite").parquet(self._delta(batch_id))
        self._write_json(self._marker(batch_id), {"batch": batch_id})

    def compact(self) -> None:
        """Fold every merged batch into a new base version (no-op when nothing is pending)."""
        base = self._base()
        applied = self.applied()
        if base["version"] and set(applied) <= set(base["batches"]):
            return
        if not applied:
            return
        version = base["version"] + 1
        self.read().write.mode("overwrite").parquet(f"{self.root}/base/v={version}")
        self._write_json(f"{self.root}/_base.json", {"version": version, "batches": applied})


def apply_release(table: CurrentTable, estabelecimentos: DataFrame, release: str, compact: bool = True) -> None:
    """Merge one monthly release into a stored current table (idempotent), then compact it."""
    table.merge(estabelecimentos.where(F.col(RELEASE_COL) == release), f"release-{release}")
    if compact:
        table.compact()
