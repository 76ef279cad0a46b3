"""Corrected exchange rates, Gold as of a past moment, sources added by rows, and changing payment terms."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import gold, gold_history, onboarding, restatement, terms_drift
from ledgerline.plans.silver import bronze_tables, silver_frame
from ledgerline.schemas import FX_RATES, SOURCE_COLUMN_MAP
from ledgerline.sources.mapping import conform_with_tables
from ledgerline.sources.specs import SAP, SOURCES
from ledgerline.tables import Lakehouse, list_children


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def rate(currency, value, start, end):
    return currency, Decimal(value), dt.date.fromisoformat(start), dt.date.fromisoformat(end)


def test_only_ranges_with_another_rate_are_changed(spark):
    """Made-up rates: one month corrected in its second half, one dropped, one added, one contradicted."""
    before = [rate("EUR", "1.1", "2025-01-01", "2025-02-01"), rate("EUR", "1.2", "2025-02-01", "2025-03-01"), rate("GBP", "1.3", "2025-01-01", "2025-02-01")]
    after = [rate("EUR", "1.1", "2025-01-01", "2025-01-16"), rate("EUR", "1.5", "2025-01-16", "2025-02-01"), rate("EUR", "1.2", "2025-02-01", "2025-03-01"),
             rate("EUR", "9", "2025-02-20", "2025-03-01"), rate("CHF", "1", "2025-01-01", "2025-02-01")]
    frames = [spark.createDataFrame(r, FX_RATES) for r in (before, after)]
    found = {(r["currency"], r["from_date"].isoformat(), r["to_date"].isoformat()): r["new_rate"] for r in restatement.changed_rates(*frames).collect()}
    assert found == {("EUR", "2025-01-16", "2025-02-01"): Decimal("1.5"), ("EUR", "2025-02-20", "2025-03-01"): None,
                     ("GBP", "2025-01-01", "2025-02-01"): None, ("CHF", "2025-01-01", "2025-02-01"): Decimal("1")}
    assert restatement.changed_rates(frames[0], frames[0]).isEmpty()


def test_stored_gold_follows_corrected_rates(spark, sf001):
    lh = Lakehouse(spark, sf001)
    gold.gold_invoices(spark, sf001)
    rates = lh.read("fx_rates")
    versions = len(list_children(spark, lh.store.table_dir("gold_invoices")))
    assert restatement.restate_gold(lh, rates, rates).isEmpty()
    assert len(list_children(spark, lh.store.table_dir("gold_invoices"))) == versions
    corrected = rates.where("currency_code <> 'CHF'").withColumn(
        "rate_to_usd", F.when(F.col("currency_code") == "EUR", F.lit("3").cast("decimal(18,6)")).otherwise(F.col("rate_to_usd")))
    assert restatement.restate_gold(lh, rates, corrected).count()
    expected = gold.enrich(silver_frame(spark, sf001), corrected, lh.read("gl_account_map"), lh.read("cost_center_map"))
    assert rows(lh.store.read("gold_invoices", expected.schema)) == rows(expected)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_gold_as_of_a_past_moment(spark, request, folder):
    tables, as_of = request.getfixturevalue(folder), dt.datetime(2024, 9, 1, 12)
    expected = {}
    for spec in SOURCES:
        bronze = Lakehouse(spark, tables).read(spec.table)
        key = spec.latest_per[0] if spec.latest_per else spec.id_column
        versions = defaultdict(set)
        for r in bronze.collect():
            if r[key] is not None and r[spec.event_time] is not None and r[spec.event_time] <= as_of:
                versions[str(r[key])].add(r)
        for name, found in versions.items():
            last = max(found, key=lambda r: (r[spec.event_time], str(r[spec.id_column]), r["cdc_seq"] if spec is SAP else 0,
                                             [(v is not None, v) for v in r]))
            if spec is not SAP or last["cdc_op"] != "D":
                expected[spec.system, name] = (len(found), last[spec.event_time], *[
                    str(last[c]) if c == spec.id_column and last[c] is not None else last[c] for c in spec.columns[:13]])
    found = gold_history.gold_history(spark, tables, as_of.isoformat(" "))
    assert {(r["SOURCE_SYSTEM"], r["INVOICE_KEY"]): tuple(r)[1:16] for r in found.collect()} == expected
    # The Gold columns are those of Gold for the same Silver rows.
    lh = Lakehouse(spark, tables)
    again = gold.enrich(found.select(*gold.SILVER_COLUMNS), lh.read("fx_rates"), lh.read("gl_account_map"), lh.read("cost_center_map"))
    assert rows(found.select(*again.columns)) == rows(again)


def test_later_versions_change_nothing(spark, sf001):
    lh = Lakehouse(spark, sf001)
    lookups, as_of = [lh.read(name) for name in ("fx_rates", "gl_account_map", "cost_center_map")], "2024-09-01 12:00:00"
    bronze = bronze_tables(lh)
    earlier = {spec.table: bronze[spec.table].where(F.col(spec.event_time) <= F.lit(as_of).cast("timestamp_ntz")) for spec in SOURCES}
    assert rows(gold_history.gold_as_of(bronze, *lookups, as_of)) == rows(gold_history.gold_as_of(earlier, *lookups, as_of))


STATUS_MAP = "source_system string, raw_status string, status string"


def test_a_source_is_added_by_rows(spark):
    """A made-up source with three columns."""
    bronze = spark.createDataFrame([("1", "ok", "12.5"), ("2", "OK", "3"), ("3", None, None), ("1", "ok", "12.5")], "id string, state string, total string")
    mapping = [("NEW", "new_invoices", "id", "INVOICE_ID", None, True, "direct"), ("NEW", "new_invoices", "state", "APPROVAL_STATUS", "string", True, "map values"),
               ("NEW", "new_invoices", "total", "INVOICE_AMOUNT", "decimal(18,2)", False, "direct"), ("NEW", "new_invoices", "other", None, None, False, "drop")]
    statuses = [("NEW", "ok", "APPROVED"), ("NEW", "ok", "APPROVED"), ("OLD", "OK", "PENDING")]

    def silver(mapping, statuses):
        return conform_with_tables(lambda name: {"new_invoices": bronze}[name], spark.createDataFrame(mapping, SOURCE_COLUMN_MAP), spark.createDataFrame(statuses, STATUS_MAP))

    found = silver(mapping, statuses)
    assert rows(found.select("INVOICE_ID", "APPROVAL_STATUS", "INVOICE_AMOUNT", "SOURCE_SYSTEM", "VENDOR_ID")) == Counter(
        {("1", "APPROVED", Decimal("12.50"), "NEW", None): 2, ("2", "UNKNOWN", Decimal("3.00"), "NEW", None): 1, ("3", "UNKNOWN", None, "NEW", None): 1})
    assert rows(silver(mapping[::-1], statuses[::-1])) == rows(found)
    assert rows(onboarding.with_onboarded(found, lambda _: bronze, spark.createDataFrame(mapping, SOURCE_COLUMN_MAP),
                                          spark.createDataFrame(statuses, STATUS_MAP))) == rows(found) + rows(found)
    with pytest.raises(ValueError, match="more than one status for NEW 'ok'"):
        silver(mapping, [*statuses, ("NEW", "ok", "PENDING")])


def test_changes_of_terms_in_order(spark):
    """Made-up entries of two vendors; times within one day, on several days and at the same moment."""
    def at(day, hour=0):
        return dt.datetime(2025, 1, day, hour)

    entries = {"a": [(at(1), 30), (at(1, 5), 30), (at(1, 9), 60), (at(3), 60), (at(4), 30), (at(4), 45), (at(9), 45)], "b": [(at(2), 30), (at(5), 30)]}
    table = spark.createDataFrame([(v, "SAP", str(k), t, d) for v, found in entries.items() for k, (t, d) in enumerate(found)],
                                  "component_id string, SOURCE_SYSTEM string, INVOICE_KEY string, valid_from timestamp_ntz, days int")
    assert rows(terms_drift.changes_in_order(table)) == Counter([("a", "SAP", 3, at(4)), ("b", "SAP", 0, None)])


def test_drifting_vendors(spark):
    """Made-up vendors: one with other terms in another source, one whose terms changed, one that is steady."""
    silver = spark.createDataFrame([("SAP", "1", "NET30"), ("BAAN", "2", "N60"), ("SAP", "3", "NET30"), ("SAP", "3", "NET60"), ("SAP", "4", "NET30"),
                                    ("WORKDAY", "5", "Net 30"), ("SAP", None, "NET60"), ("SAP", "6", "odd")], "SOURCE_SYSTEM string, VENDOR_ID string, PAYMENT_TERMS string")
    entities = spark.createDataFrame([("SAP", "1", "A"), ("BAAN", "2", "A"), ("SAP", "3", "B"), ("SAP", "4", "C"), ("WORKDAY", "5", "C"), ("SAP", "6", "D")],
                                     "SOURCE_SYSTEM string, VENDOR_ID string, component_id string")
    first, later = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    entries = spark.createDataFrame([("SAP", "3", "i", 30, first), ("SAP", "3", "j", 60, later), ("SAP", "1", "k", 30, first)],
                                    "SOURCE_SYSTEM string, VENDOR_ID string, INVOICE_KEY string, days int, valid_from timestamp_ntz")
    found = {(r[0], r[1]): (list(r[2]), *r[3:]) for r in terms_drift.terms_drift(silver, entries, entities).collect()}
    assert found == {("A", "SAP"): ([30], 0, None, True), ("A", "BAAN"): ([60], 0, None, True), ("B", "SAP"): ([30, 60], 1, later, False)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_drift_of_the_given_vendors(spark, request, folder):
    found = terms_drift.vendor_payment_terms_drift(spark, request.getfixturevalue(folder)).collect()
    assert len({(r["component_id"], r["SOURCE_SYSTEM"]) for r in found}) == len(found) > 0
    assert all(r["term_days"] == sorted(set(r["term_days"])) and (r["last_change"] is None) == (r["changes"] == 0) for r in found)
