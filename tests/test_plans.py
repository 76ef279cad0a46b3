"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io

from ledgerline.plans import gold, quality, silver
from ledgerline.tables import Lakehouse


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_silver_has_one_shuffle_and_no_python(spark, sf01):
    plan = plan_text(silver.silver_frame(spark, sf01))
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "EvalPython" not in plan


def test_checks_read_only_what_they_need(spark, sf01):
    plan = plan_text(quality.check_baan_duplicates(spark, sf01))
    assert plan.count("FileScan parquet") == 1
    assert "baan_ap_invoices" in plan and "sap_ap_invoices" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ban_vendor_desc" not in scan


def test_as_of_filter_reaches_the_scans(spark, sf01):
    plan = plan_text(silver.silver_as_of(spark, sf01))
    assert plan.count("LessThanOrEqual(loaded_at") == 4


def test_gold_lookups_are_broadcast(spark, sf01):
    plan = plan_text(gold.gold_frame(Lakehouse(spark, sf01)))
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan
