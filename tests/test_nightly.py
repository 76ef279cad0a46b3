"""The nightly refresh: lands CSV drops, rebuilds Silver and Gold, and is stable on rerun."""

from __future__ import annotations

from collections import Counter

from ledgerline.operators import checks
from ledgerline.plans import gold, ingest, silver
from ledgerline.plans.ingest import read_baan_bronze
from ledgerline.schemas import SILVER_SCHEMA
from ledgerline.tables import Lakehouse


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_nightly_refresh_is_stable_and_uses_appended_bronze(spark, sf01):
    first = [tuple(r) for r in ingest.nightly_refresh(spark, sf01).collect()]
    lh = Lakehouse(spark, sf01)
    silver_first = _rows(lh.store.read("silver_strict", SILVER_SCHEMA))
    gold_first = _rows(lh.store.read("gold_invoices"))
    second = [tuple(r) for r in ingest.nightly_refresh(spark, sf01).collect()]
    assert first == second
    assert _rows(lh.store.read("silver_strict", SILVER_SCHEMA)) == silver_first
    assert _rows(lh.store.read("gold_invoices")) == gold_first

    bronze = silver.bronze_tables(lh)
    bronze["baan_ap_invoices"] = read_baan_bronze(lh)
    expected_silver = silver.build_silver(bronze)
    assert _rows(lh.store.read("silver_strict", SILVER_SCHEMA)) == _rows(expected_silver)
    expected = [tuple(r) for r in checks.strict_suite(expected_silver, SILVER_SCHEMA).collect()]
    assert first == expected
    assert sum(gold_first.values()) == sum(silver_first.values())
    alert = gold.high_value_summary(lh.store.read("gold_invoices"), gold.MAX_HIGH_VALUE)
    assert _rows(lh.store.read("high_value_alert")) == _rows(alert)
