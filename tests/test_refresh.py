"""The continuous refresh equals a batch run for any order, split, restart and replay."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

from ledgerline.plans import gold, ingest
from ledgerline.plans.silver import bronze_tables, build_silver
from ledgerline.schemas import CSV_DROPS
from ledgerline.sources import csv_drops
from ledgerline.streaming import refresh
from ledgerline.tables import Lakehouse
from test_csv_drops import made_up_drop
import test_streaming
from test_streaming import _rows, deliver

split_tables, split_odd_tables = test_streaming.split_tables, test_streaming.split_odd_tables


def batch_gold(spark, tables):
    """Gold over Baan Bronze with the CSV rows, built at once in a separate output folder."""
    lh = Lakehouse(spark, tables, out_root=f"{tables}_batch")
    bronze = bronze_tables(lh)
    bronze["baan_ap_invoices"] = ingest.append_to_bronze(lh, csv_drops.parse_drops(lh.read("baan_csv_drops")))
    silver = build_silver(bronze)
    return silver, gold.gold_frame(lh, silver)


RESTARTED = """
import sys
from pyspark.sql import SparkSession
from ledgerline.streaming import refresh
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4")
         .config("spark.sql.warehouse.dir", sys.argv[2]).config("spark.sql.session.timeZone", "UTC").getOrCreate())
refresh.continuous_refresh(spark, sys.argv[1], 1).count()
"""


@pytest.mark.parametrize("tables", ["split_tables", "split_odd_tables"])
def test_equals_batch_across_applications(spark, request, tables):
    target, rounds = request.getfixturevalue(tables)
    deliver(target, rounds[0])
    path = os.pathsep.join([str(Path(__file__).resolve().parents[1]), os.environ.get("PYTHONPATH", "")])
    subprocess.run([sys.executable, "-c", RESTARTED, str(target), spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")],
                   env=os.environ | {"PYTHONPATH": path}, check=True, capture_output=True)
    for delivery in rounds[1:]:
        deliver(target, delivery)
    streamed = _rows(refresh.continuous_refresh(spark, str(target), 2))
    silver, expected = batch_gold(spark, str(target))
    assert streamed == _rows(expected)
    assert _rows(refresh.refreshed_silver(spark, str(target))) == _rows(silver)
    assert _rows(refresh.continuous_refresh(spark, str(target))) == streamed


def test_a_file_sent_again_takes_its_rows_back(spark, scratch_dir):
    """Made-up files: the second delivery no longer has the newest row of a reference, so an older one counts again."""
    def in_silver_form(*drops):
        return refresh.delivered_invoices(csv_drops.parse_drops(spark.createDataFrame(list(drops), CSV_DROPS)))

    def current(*batches):
        rows = refresh.newest_of_deliveries(batches[0])
        for batch in batches[1:]:
            rows = refresh.newest_of_deliveries(rows.unionByName(refresh.newest_of_deliveries(batch)))
        found = refresh.newest_baan(rows.where("has_invoice = 'yes'"))
        return sorted((r["INVOICE_NUMBER"], r["CREATED_AT"].day) for r in found.collect())

    old = in_silver_form(made_up_drop(1, "old.csv", ["X1", "X2"], 1))
    new = in_silver_form(made_up_drop(2, "new.csv", ["X1"], 2))
    again = in_silver_form(made_up_drop(3, "new.csv", [], 3, header_ok=False))
    assert current(old, new) == current(new, old, new) == [("RX1", 2), ("RX2", 1)]
    assert current(old, new, again) == current(again, old, new) == current(new, again, again, old) == [("RX1", 1), ("RX2", 1)]
