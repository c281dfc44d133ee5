"""Releases that become readable only when they are sound."""

from __future__ import annotations

from cnpjflow.operators import publishing as PB


def _rows(spark, keys, email="a"):
    return spark.createDataFrame([(f"{k:08d}", "0001", email) for k in keys], "cnpj_basico string, cnpj_ordem string, email string")


def _published(spark, store, month=None):
    rows = PB.read_published(spark, store, month)
    return None if rows is None else {int(r.cnpj_basico): r.email for r in rows.collect()}


def test_an_incomplete_release_stays_hidden_until_it_is_corrected(spark, workdir):
    store = f"{workdir}/store"
    assert _published(spark, store) is None
    assert PB.publish_release(_rows(spark, [*range(100), 5, 5]), "2026-01", store)
    assert not PB.publish_release(_rows(spark, range(6, 300)), "2026-02", store)
    assert set(_published(spark, store)) == set(range(100))
    assert _published(spark, store, "2026-02") is None
    assert PB.publish_release(_rows(spark, range(5, 300)), "2026-02", store)  # exactly 95 of 100
    assert set(_published(spark, store)) == set(range(5, 300))

    # A later delivery of a published release replaces it only if it is sound, too.
    assert not PB.publish_release(_rows(spark, range(10), "bad"), "2026-02", store)
    assert set(_published(spark, store).values()) == {"a"}
    assert PB.publish_release(_rows(spark, range(100), "new"), "2026-02", store)
    assert set(_published(spark, store).values()) == {"new"}
    last = {r.ref_month: tuple(r)[1:] for r in PB.release_verdicts(spark, store).collect()}
    assert last == {"2026-01": (None, None, None, True), "2026-02": ("2026-01", 100, 100, True)}


def test_a_delivery_without_a_verdict_is_never_read(spark, workdir):
    store = f"{workdir}/store"
    PB.publish_release(_rows(spark, range(10)), "2026-01", store)
    _rows(spark, range(99)).write.parquet(f"{store}/deliveries/2026-02-stopped")
    assert set(_published(spark, store)) == set(range(10))
    assert PB.publish_release(_rows(spark, range(0), "none"), "2026-03", store) is False
