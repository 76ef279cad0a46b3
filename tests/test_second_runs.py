"""Jobs that run again after more input has landed, and rows that earlier versions lost or counted twice."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
from collections import Counter
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F

from ledgerline.operators.lookups import convert_currency
from ledgerline.plans import current, history, ingest, insights, onboarding, silver, spend, vendors
from ledgerline.plans.silver import bronze_tables
from ledgerline.schemas import SILVER_SCHEMA
from ledgerline.streaming import incremental
from ledgerline.tables import Lakehouse

TABLES = ["sap_ap_invoices", "oracle_ap_invoices", "baan_ap_invoices", "workday_ap_invoices", "baan_csv_drops",
          "fx_rates", "gl_account_map", "cost_center_map", "source_feeds", "source_column_map"]


def landed(spark, source, folder, half=None):
    """Copies the tables of ``source`` as folders of files; of Baan's feed only the even or odd ids if ``half`` is given."""
    for name in TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "baan_ap_invoices" and half is not None:
            df = df.where(F.pmod(F.hash("ban_invoice_id"), F.lit(2)) == half)
        elif half:
            continue
        df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_rows_that_land_later_reach_bronze_silver_and_gold(spark, sf001, scratch_dir):
    landed(spark, sf001, scratch_dir, half=0)
    ingest.nightly_refresh(spark, scratch_dir)
    before = ingest.bronze_append(spark, scratch_dir).count()
    landed(spark, sf001, scratch_dir, half=1)
    after = ingest.bronze_append(spark, scratch_dir)
    feed = spark.read.parquet(f"{sf001}/baan_ap_invoices.parquet")
    ids = [r[0] for r in after.select("ban_invoice_id").collect()]
    assert after.count() > before and len(ids) == len(set(ids))
    assert {r[0] for r in feed.select("ban_invoice_id").collect()} <= set(ids)
    ingest.nightly_refresh(spark, scratch_dir)
    store = Lakehouse(spark, scratch_dir).store
    stored = {r[0] for r in store.read("silver_strict").where("SOURCE_SYSTEM = 'BAAN'").select("INVOICE_ID").collect()}
    gold = {r[0] for r in store.read("gold_invoices").where("SOURCE_SYSTEM = 'BAAN'").select("INVOICE_ID").collect()}
    late = {r[0] for r in feed.where(F.pmod(F.hash("ban_invoice_id"), F.lit(2)) == 1).select("ban_invoice_id").collect()}
    assert stored == gold and stored & late


STREAMS = """
import sys
from pyspark.sql import SparkSession
from ledgerline.streaming import counts, incremental, keyed
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.warehouse.dir", sys.argv[2]).config("spark.sql.session.timeZone", "UTC").getOrCreate())
for job in (incremental.silver_incremental, incremental.gold_incremental, keyed.baan_dedup_stream):
    print("ROWS", job(spark, sys.argv[1]).count())
print("ROWS", counts.high_value_stream_counts(spark, sys.argv[1]).agg({"invoices": "sum"}).first()[0])
"""


def test_streams_go_on_in_a_new_application(spark, sf001, scratch_dir):
    def run(tables, warehouse):
        path = os.pathsep.join([str(Path(__file__).resolve().parents[1]), os.environ.get("PYTHONPATH", "")])
        done = subprocess.run([sys.executable, "-c", STREAMS, tables, f"{scratch_dir}/{warehouse}"], env=os.environ | {"PYTHONPATH": path},
                              capture_output=True, text=True, check=True)
        return [line for line in done.stdout.splitlines() if line.startswith("ROWS")]

    grown = f"{scratch_dir}/grown"
    landed(spark, sf001, grown, half=0)
    first = run(grown, "w1")
    landed(spark, sf001, grown, half=1)
    assert first != (second := run(grown, "w1")) and second == run(grown, "w2")


def test_full_refresh_brings_changed_rates_to_old_rows(spark, sf001, scratch_dir):
    landed(spark, sf001, scratch_dir)
    rows = incremental.gold_incremental(spark, scratch_dir)
    assert rows.where("CURRENCY_CODE = 'CAD' AND RATE_TO_USD = 9").count() == 0
    rates = spark.read.parquet(f"{sf001}/fx_rates.parquet").where("currency_code <> 'CAD'")
    cad = rates.where("currency_code = 'EUR'").withColumns({"currency_code": F.lit("CAD"), "rate_to_usd": F.lit(9).cast("decimal(18,6)")})
    rates.union(cad).write.parquet(f"{scratch_dir}/changed")
    (Path(scratch_dir) / "fx_rates.parquet").rename(f"{scratch_dir}/fx_rates_before")
    (Path(scratch_dir) / "changed").rename(f"{scratch_dir}/fx_rates.parquet")
    assert incremental.gold_incremental(spark, scratch_dir).where("RATE_TO_USD = 9").count() == 0
    refreshed = incremental.gold_incremental(spark, scratch_dir, full_refresh=True)
    assert refreshed.where("RATE_TO_USD = 9").count() > 0
    assert incremental.gold_incremental(spark, scratch_dir).count() == refreshed.count() == rows.count()


def test_no_rate_without_amount_date_or_currency(spark):
    names = ["CURRENCY_CODE", "INVOICE_DATE", "INVOICE_AMOUNT"]
    day = dt.date(2024, 5, 5)
    rows = [("EUR", day, Decimal(10)), ("EUR", day, None), ("EUR", None, Decimal(10)), (None, day, Decimal(10))]
    df = spark.createDataFrame(rows, "CURRENCY_CODE string, INVOICE_DATE date, INVOICE_AMOUNT decimal(18,2)")
    rates = spark.createDataFrame([("EUR", Decimal("1.5"), dt.date(2024, 1, 1), dt.date(2025, 1, 1))],
                                  "currency_code string, rate_to_usd decimal(18,6), valid_from date, valid_to date")
    found = {tuple(r[n] for n in names): (r["RATE_TO_USD"], r["AMOUNT_USD"]) for r in convert_currency(df, rates).collect()}
    assert found[rows[0]] == (Decimal("1.5"), Decimal(15)) and all(found[row] == (None, None) for row in rows[1:])


def test_versions_microseconds_apart_stay_and_exact_repeats_merge(spark, sf001):
    bronze = bronze_tables(Lakehouse(spark, sf001))
    one = bronze["baan_ap_invoices"].where("ban_created IS NOT NULL AND ban_invoice_ref IS NOT NULL").limit(1).checkpoint()
    later = one.withColumn("ban_created", F.col("ban_created") + F.expr("INTERVAL 5 MICROSECONDS"))
    bronze = {name: df.limit(0) for name, df in bronze.items()} | {"baan_ap_invoices": one.union(later).union(later)}
    assert sorted(r["version_no"] for r in history.build_history(bronze).collect()) == [1, 2]


def test_forecast_counts_an_invoice_once(spark, sf001):
    found = spend.cash_requirements_forecast(spark, sf001, "2023-01-01", 400).agg(F.sum("invoices")).first()[0]
    due = current.current_invoices(spark, sf001).where("DUE_DATE >= '2023-01-02'")
    assert found <= due.count() + 5 and due.where("SOURCE_SYSTEM = 'SAP'").count() == due.where(
        "SOURCE_SYSTEM = 'SAP'").select("INVOICE_ID").distinct().count()


def test_every_invoice_is_scored_or_null(spark):
    rows = [("SAP", "V1", k, 100.0) for k in range(9)] + [("SAP", "V1", 9, 90000.0), ("SAP", "V1", 10, None), ("SAP", None, 11, 5.0)]
    df = spark.createDataFrame(rows, "SOURCE_SYSTEM string, VENDOR_ID string, INVOICE_ID int, AMOUNT_USD double")
    for name in set(SILVER_SCHEMA.names) - set(df.columns):
        df = df.withColumn(name, F.lit(None).cast(SILVER_SCHEMA[name].dataType))
    found = {r["INVOICE_ID"]: (r["anomaly_score"], r["is_anomaly"]) for r in insights.amount_scores(df).collect()}
    assert len(found) == 12 and found[9][1] and not found[0][1] and found[10] == found[11] == (None, False)


def test_incomplete_invoices_name_the_missing_columns(spark, sf01):
    rows = current.incomplete_invoices(spark, sf01, ["VENDOR_ID", "DUE_DATE", "INVOICE_ID"]).collect()
    assert rows and all(set(r["missing_columns"]) <= {"VENDOR_ID", "DUE_DATE", "INVOICE_ID"} and r["missing_columns"] for r in rows)
    assert all(("VENDOR_ID" in r["missing_columns"]) == (r["VENDOR_ID"] is None) for r in rows)
    assert current.incomplete_invoices(spark, sf01).count() > 0


def test_a_column_of_a_newer_file_is_reported(spark, sf001, scratch_dir):
    landed(spark, sf001, scratch_dir)
    newer = spark.read.parquet(f"{sf001}/baan_ap_invoices.parquet").limit(1).withColumn("ban_new_column", F.lit("x"))
    newer.write.mode("append").parquet(f"{scratch_dir}/baan_ap_invoices.parquet")
    assert any("ban_new_column" in map(str, r) for r in onboarding.bronze_schema_drift(spark, scratch_dir).collect())


def test_changes_turn_the_earlier_silver_into_the_later_one(spark, sf01):
    def bag(df):
        return Counter(map(tuple, df.collect()))

    changes = silver.silver_change_feed(spark, sf01).collect()
    bags = {kind: Counter({tuple(r)[:-2]: r["copies"] for r in changes if r["change"] == kind}) for kind in ("added", "removed")}
    before = bag(silver.silver_as_of(spark, sf01, silver.DEFAULT_CHANGES_SINCE))
    assert changes and before + bags["added"] - bags["removed"] == bag(silver.silver_as_of(spark, sf01))
    assert silver.silver_change_feed(spark, sf01, "2024-06-01 00:00:00", "2024-06-01 00:00:00").isEmpty()


def test_entity_spend_adds_up_to_the_current_invoices(spark, sf001):
    rows = vendors.vendor_entity_spend(spark, sf001).collect()
    assert sum(r["invoices"] for r in rows) == current.current_invoices(spark, sf001).where("VENDOR_ID IS NOT NULL").count()
    assert len({(r["component_id"], r["year"]) for r in rows}) == len(rows) and any(len(r["sources"]) > 1 for r in rows)
