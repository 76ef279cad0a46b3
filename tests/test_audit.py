"""The monetary-unit sample and the monthly balances, against plain searches."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from ledgerline.operators.lookups import convert_currency
from ledgerline.plans import audit, gold_history
from ledgerline.plans.silver import bronze_tables
from ledgerline.schemas import SILVER_SCHEMA
from ledgerline.sources.specs import SAP, SOURCES
from ledgerline.tables import Lakehouse


@pytest.mark.parametrize("slices", [1, 7])
def test_every_sampled_dollar_is_found_once(spark, slices):
    """Made-up invoices: small, large, equal in all columns, without an id, and with amounts that do not count."""
    amounts = ["10.00", "0.01", "99.99", "100.00", "1000.00", "0.00", "-5.00", None, "40.00", "40.00"] * 9
    ids = [None if k % 10 == 3 else "same" if k % 10 > 7 else f"{k * 37 % 101:03}" for k in range(len(amounts))]
    empty = dict.fromkeys(SILVER_SCHEMA.names)
    rows = [tuple((empty | {"INVOICE_ID": i, "SOURCE_SYSTEM": "A" if k % 4 else "B"}).values()) + (a and Decimal(a),)
            for k, (i, a) in enumerate(zip(ids, amounts))]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SILVER_SCHEMA) + ", AMOUNT_USD decimal(18,2)"
    interval, start = Decimal("100.00"), Decimal("100.00")
    at, expected = Decimal(0), []
    for row in sorted((r for r in rows if r[-1] and r[-1] > 0), key=lambda r: (r[15], r[0] is not None, r[0] or "")):
        points, at = [start + k * interval for k in range(500) if at < start + k * interval <= at + row[-1]], at + row[-1]
        if points:
            expected.append((row[15], row[0], row[-1], at, len(points)))
    for given in (rows, rows[::-1]):
        found = audit.monetary_unit_sample(spark.createDataFrame(given, schema), interval, start, slices)
        assert [(r["SOURCE_SYSTEM"], r["INVOICE_ID"], r["AMOUNT_USD"], r["cumulative_usd"], r["hits"])
                for r in found.orderBy("cumulative_usd").collect()] == expected
    assert sum(e[-1] for e in expected) == at // interval
    with pytest.raises(ValueError, match="start"):
        audit.monetary_unit_sample(found, interval, Decimal(0))


def test_months_of_made_up_invoices(spark):
    """One invoice that comes, changes, goes and returns, one without an amount that gets one, one deleted at once."""
    states = {"a": [(1, True, "10"), (2, True, "12"), (4, False, "12"), (5, True, "3")], "b": [(2, True, None), (4, True, "5"), (5, True, "5")],
              "c": [(3, False, "7")]}
    rows = [("S", key, dt.date(2025, m, 1), present, usd and Decimal(usd)) for key, found in states.items() for m, present, usd in found]
    found = audit.rolled_forward(spark.createDataFrame(
        rows, "SOURCE_SYSTEM string, INVOICE_KEY string, month date, present boolean, AMOUNT_USD decimal(18,2)"))
    assert [(r["month"].month, *map(int, r[2:])) for r in found.orderBy("month").collect()] == [
        (1, 0, 1, 10, 0, 0, 0, 0, 10), (2, 10, 1, 0, 0, 0, 1, 2, 12), (3, 12, 0, 0, 0, 0, 0, 0, 12),
        (4, 12, 0, 0, 1, 12, 1, 5, 5), (5, 5, 1, 3, 0, 0, 0, 0, 8)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_balances_follow_from_all_versions(spark, request, folder):
    lh = Lakehouse(spark, request.getfixturevalue(folder))
    bronze, expected = bronze_tables(lh), {}
    for spec in SOURCES:
        table = bronze[spec.table]
        priced = convert_currency(table.select("*", *gold_history.silver_columns(spec)), lh.read("fx_rates"))
        events = defaultdict(list)
        for r in priced.collect():
            key, began = r[spec.latest_per[0] if spec.latest_per else spec.id_column], r[spec.event_time]
            if key is not None and began is not None:
                order = (began, str(r[spec.id_column]), r["cdc_seq"] if spec is SAP else 0, [(v is not None, v) for v in r[:len(table.columns)]])
                events[str(key)].append((order, None if spec is SAP and r["cdc_op"] == "D" else r["AMOUNT_USD"] or Decimal(0)))
        months = sorted({order[0].date().replace(day=1) for found in events.values() for order, _ in found})
        for found in events.values():
            found.sort(key=lambda e: e[0])
        for month in months:
            after = (month + dt.timedelta(days=31)).replace(day=1)
            start, end = ({key: states[-1] for key, found in events.items()
                           if (states := [usd for order, usd in found if order[0].date() < day]) and states[-1] is not None} for day in (month, after))
            added, removed = end.keys() - start.keys(), start.keys() - end.keys()
            changed = [end[k] - start[k] for k in end.keys() & start.keys() if end[k] != start[k]]
            expected[spec.system, month] = (sum(start.values()), len(added), sum(end[k] for k in added), len(removed),
                                            sum(start[k] for k in removed), len(changed), sum(changed), sum(end.values()))
    assert {(r[0], r[1]): tuple(r[2:]) for r in audit.roll_forward(bronze, lh.read("fx_rates")).collect()} == expected
