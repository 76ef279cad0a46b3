"""Mapping-driven onboarding, schema drift, the stored-schema check and the check suites."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from helpers import duckdb_rows
from ledgerline.plans import onboarding, quality, silver, sql


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _conform_union(spark, tables):
    return silver.conform_sap(spark, tables).unionByName(silver.conform_oracle(spark, tables)) \
        .unionByName(silver.conform_baan(spark, tables)).unionByName(silver.conform_workday(spark, tables))


def test_mapping_equals_the_four_conform_jobs(spark, sf01):
    assert _rows(onboarding.conform_from_mapping(spark, sf01)) == _rows(_conform_union(spark, sf01))


def test_mapping_rows_without_target_yield_nothing(spark, odd):
    # The odd mapping leaves the target of SAP's due date and Baan's PO number
    # empty, and the type of Workday's invoice id.
    mapped = onboarding.conform_from_mapping(spark, odd)
    by_source = {r.SOURCE_SYSTEM: r for r in mapped.groupBy("SOURCE_SYSTEM").agg(
        F.count("DUE_DATE").alias("due"), F.count("PO_NUMBER").alias("po"),
        F.count("INVOICE_ID").alias("ids")).collect()}
    assert by_source["SAP"].due == 0 and by_source["BAAN"].po == 0
    reference = {r.SOURCE_SYSTEM: r for r in _conform_union(spark, odd).groupBy("SOURCE_SYSTEM").agg(
        F.count("INVOICE_ID").alias("ids")).collect()}
    assert by_source["WORKDAY"].ids == reference["WORKDAY"].ids
    assert mapped.count() == _conform_union(spark, odd).count()


def test_schema_drift(spark, sf01):
    mapping = pq.read_table(f"{sf01}/source_column_map.parquet").to_pylist()
    want = {}
    for table in {m["bronze_table"] for m in mapping}:
        mapped = {m["source_column"].lower() for m in mapping if m["bronze_table"] == table}
        actual = {f.name.lower() for f in pq.read_schema(f"{sf01}/{table}.parquet")}
        for col in mapped | actual:
            want[(table, col)] = "ok" if col in mapped and col in actual else ("missing" if col in mapped else "unmapped")
    got = {(r.bronze_table, r.column_name): r.status for r in onboarding.bronze_schema_drift(spark, sf01).collect()}
    assert got == want
    assert got[("sap_ap_invoices", "loaded_at")] == "unmapped"


def test_check_schema_lists_contract_columns(spark, sf01):
    listing = quality.check_schema(spark, sf01).orderBy("position").collect()
    assert [r.column_name for r in listing][:3] == ["INVOICE_ID", "INVOICE_NUMBER", "VENDOR_ID"]
    assert len(listing) == 16 and not any(r.forbidden for r in listing)
    assert {r.column_name: r.data_type for r in listing}["CREATED_AT"] == "timestamp_ntz"


def _count(tables, name):
    return len(duckdb_rows(tables, sql.statement(name))[1])
