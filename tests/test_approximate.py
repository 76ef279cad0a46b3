"""Approximate dashboards stay within their stated error of the exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from conftest import data_root
from ledgerline.plans import silver, spend, vendors


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    tables = str(data_root() / request.param)
    return tables, [r.asDict() for r in silver.silver_frame(spark, tables).collect()]


def _month(d):
    return None if d is None else d.replace(day=1)


def test_distinct_vendors_within_five_percent(spark, case):
    tables, rows = case
    exact = defaultdict(set)
    for r in rows:
        exact[(r["SOURCE_SYSTEM"], _month(r["INVOICE_DATE"]))]
        if r["VENDOR_ID"] is not None:
            exact[(r["SOURCE_SYSTEM"], _month(r["INVOICE_DATE"]))].add(r["VENDOR_ID"])
    got = {(r.SOURCE_SYSTEM, r.month): r.approx_vendors for r in vendors.approx_distinct_vendors(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, ids in exact.items():
        assert abs(got[key] - len(ids)) <= 0.05 * len(ids), key


def test_quantiles_within_rank_bounds(spark, case):
    tables, rows = case
    groups = defaultdict(list)
    for r in rows:
        if r["INVOICE_AMOUNT"] is not None:
            groups[(r["SOURCE_SYSTEM"], r["CURRENCY_CODE"])].append(float(r["INVOICE_AMOUNT"]))
    result = {(r.SOURCE_SYSTEM, r.CURRENCY_CODE): r for r in spend.approx_amount_quantiles(spark, tables).collect()}
    assert set(result) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = result[key]
        assert row.rows == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= got <= values[hi - 1], (key, q)


def test_frequent_vendors_criteria(spark, case):
    tables, rows = case
    counts = defaultdict(lambda: defaultdict(int))
    for r in rows:
        if r["VENDOR_ID"] is not None:
            counts[r["SOURCE_SYSTEM"]][r["VENDOR_ID"]] += 1
    got = {(r.SOURCE_SYSTEM, r.VENDOR_ID): r.approx_share for r in vendors.approx_frequent_vendors(spark, tables).collect()}
    for source, per_vendor in counts.items():
        total = sum(per_vendor.values())
        for vendor, n in per_vendor.items():
            share = n / total
            if share >= 0.01:
                assert abs(got[(source, vendor)] - share) <= 0.001
            if share < 0.009:
                assert (source, vendor) not in got
