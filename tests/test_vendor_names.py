"""Vendor-name jobs checked against plain-Python versions over the same Silver rows."""

from __future__ import annotations

import unicodedata
import re
from collections import Counter, defaultdict

import pytest

from conftest import data_root
from ledgerline.functions.text import normalize_name_text
from ledgerline.plans import silver, vendors


def norm(name: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", name).casefold()).strip()


def silver_rows(spark, tables):
    return [r.asDict() for r in silver.silver_frame(spark, tables).collect()]


def test_normalize_name_text():
    # Made-up vendor names for the test.
    assert normalize_name_text("  ACME  Gmbh\t") == "acme gmbh"
    assert normalize_name_text("Straße") == "strasse"
    assert normalize_name_text("ＡＢＣ") == "abc"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    tables = str(data_root() / request.param)
    return tables, silver_rows(spark, tables)


def test_duplicate_payment_suspects(spark, case):
    tables, rows = case
    groups = defaultdict(set)
    for r in rows:
        if None in (r["VENDOR_NAME"], r["INVOICE_DATE"], r["INVOICE_AMOUNT"], r["CURRENCY_CODE"]):
            continue
        groups[(norm(r["VENDOR_NAME"]), r["INVOICE_DATE"], r["INVOICE_AMOUNT"], r["CURRENCY_CODE"])].add(
            (r["SOURCE_SYSTEM"], r["INVOICE_ID"]))
    want = Counter()
    for key, pairs in groups.items():
        if len(pairs) >= 2:
            refs = tuple(sorted(f"{s}:{i if i is not None else ''}" for s, i in pairs))
            want[(*key, len(pairs), refs)] += 1
    got = Counter((r.vendor_name_norm, r.INVOICE_DATE, r.INVOICE_AMOUNT, r.CURRENCY_CODE, r.invoice_count,
                   tuple(r.invoice_refs)) for r in vendors.duplicate_payment_suspects(spark, tables).collect())
    assert got == want


def test_duplicate_payments_are_collected_by_vendor_only(spark, case):
    plan = vendors.duplicate_payment_suspects(spark, case[0])._jdf.queryExecution().optimizedPlan().toString()
    collected = [line for line in plan.splitlines() if "collect_set" in line]
    assert collected and all("Aggregate [vendor_name_norm" in line for line in collected)


def test_vendor_name_consistency(spark, case):
    tables, rows = case
    names = defaultdict(set)
    for r in rows:
        if r["VENDOR_ID"] is not None and r["VENDOR_NAME"] is not None:
            names[(r["SOURCE_SYSTEM"], r["VENDOR_ID"])].add(r["VENDOR_NAME"])
    want = Counter((s, v, len(n), tuple(sorted(n)), len({norm(x) for x in n}))
                   for (s, v), n in names.items() if len(n) >= 2)
    got = Counter((r.SOURCE_SYSTEM, r.VENDOR_ID, r.name_count, tuple(r.variants), r.normalized_count)
                  for r in vendors.vendor_name_consistency(spark, tables).collect())
    assert got == want


def test_vendor_entity_resolution(spark, case):
    tables, rows = case
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(list)
    for r in rows:
        if r["VENDOR_ID"] is None:
            continue
        node = f"{r['SOURCE_SYSTEM']}:{r['VENDOR_ID']}"
        parent.setdefault(node, node)
        if r["VENDOR_NAME"] is not None:
            by_name[norm(r["VENDOR_NAME"])].append(node)
    for nodes in by_name.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = {}
    for group in members.values():
        smallest = min(group)
        for node in group:
            want[node] = (smallest, len(group))
    got = {f"{r.SOURCE_SYSTEM}:{r.VENDOR_ID}": (r.component_id, r.component_size)
           for r in vendors.vendor_entity_resolution(spark, tables).collect()}
    assert got == want
