"""CSV drop parsing checked against a plain-Python parser of the same files."""

from __future__ import annotations

import csv
import os
import datetime as dt
import io
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from conftest import data_root
from ledgerline.plans import ingest
from ledgerline.schemas import BAAN_BRONZE, CSV_DROPS
from ledgerline.sources import csv_drops
from ledgerline.tables import Lakehouse

HEADER = list(csv_drops.BAAN_CSV_HEADER)


def _date(text):
    if text is None:
        return None, False
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None, True
    try:
        return dt.date.fromisoformat(text), False
    except ValueError:
        return None, True


def _amount(text):
    if text is None:
        return None, False
    m = re.fullmatch(r"-?([0-9]+)(\.[0-9]{1,2})?", text)
    if not m or len(m.group(1).lstrip("0")) > 16:
        return None, True
    return Decimal(text).quantize(Decimal("0.01")), False


def _timestamp(text):
    if text is None:
        return None, False
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None, True
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), False
    except ValueError:
        return None, True


def brute_force(drops: list[dict]):
    """(valid rows, quarantine rows, typed rows) computed record by record in Python."""
    latest = {}
    for d in drops:
        if d["file_name"] not in latest or d["drop_id"] > latest[d["file_name"]]["drop_id"]:
            latest[d["file_name"]] = d
    valid, quarantine, typed = [], [], []
    for name, d in latest.items():
        text = d["content"][1:] if d["content"].startswith("\ufeff") else d["content"]
        lines = io.StringIO(text, newline="").readlines()
        reader = csv.reader(io.StringIO(text, newline=""))
        records, prev = [], 0
        for fields in reader:
            raw = "".join(lines[prev:reader.line_num])
            prev = reader.line_num
            records.append((fields, raw[:-2] if raw.endswith("\r\n") else raw))
        header, header_raw = records[0] if records else ([], "")
        if header != HEADER:
            quarantine.append((name, 0, "header", header_raw))
            continue
        for no, (fields, raw) in enumerate(records[1:], start=1):
            values = [f if f != "" else None for f in fields]
            if len(values) != 16:
                typed.append((name, no, *([None] * 16), ("FIELD_COUNT",)))
                quarantine.append((name, no, "field_count", raw))
                continue
            out, failed = list(values), []
            for i, col in enumerate(HEADER):
                parser = {"BAN_INV_DATE": _date, "BAN_PAY_DATE": _date, "BAN_AMOUNT": _amount,
                          "BAN_CREATED": _timestamp}.get(col)
                if parser:
                    out[i], bad = parser(values[i])
                    if bad:
                        failed.append(col)
            typed.append((name, no, *out, tuple(failed)))
            if failed:
                reason = {"BAN_INV_DATE": "bad_date:BAN_INV_DATE", "BAN_PAY_DATE": "bad_date:BAN_PAY_DATE",
                          "BAN_AMOUNT": "bad_amount", "BAN_CREATED": "bad_timestamp"}[failed[0]]
                quarantine.append((name, no, reason, raw))
            else:
                valid.append((*out, d["arrived_at"], name, no))
    return valid, quarantine, typed


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def _parse_all(spark, drops_df):
    parsed = csv_drops.parse_drops(drops_df)
    return (csv_drops.valid_records(parsed), csv_drops.quarantined_records(parsed),
            csv_drops.conformed_records(parsed))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parsing_matches_python_csv(spark, folder):
    path = data_root() / folder / "baan_csv_drops.parquet"
    drops = pq.read_table(path).to_pylist()
    want_valid, want_quarantine, want_typed = brute_force(drops)
    valid, quarantine, typed = _parse_all(spark, spark.read.schema(CSV_DROPS).parquet(str(path)))
    assert _rows(valid) == Counter(want_valid)
    assert _rows(quarantine) == Counter(want_quarantine)
    assert _rows(typed) == Counter(want_typed)


# Made-up CSV deliveries for the test: a byte-order mark, quoted commas, quotes
# and line breaks, a truncated record, an impossible date, a comma decimal, a
# second delivery of the same file and a file with two date columns swapped.
GOOD = ",".join(HEADER) + "\r\n" + "\r\n".join([
    'BAN-1,R1,BV-001,"Acme, ""Intl""",2025-01-02,2025-02-01,10.5,EUR,N30,,"line one\r\nline two",GL-100,BC-01,POSTED,2025-01-02 03:04:05,NL01',
    "BAN-2,R2,BV-002,Beta,2025-02-30,2025-03-01,1,EUR,N30,,x,GL-100,BC-01,POSTED,2025-01-02 03:04:05,NL01",
    'BAN-3,R3,BV-003,Gamma,2025-01-02,2025-02-01,"12,50",EUR,N30,,x,GL-100,BC-01,POSTED,2025-01-02 03:04:05,NL01',
    "BAN-4,R4,BV-004,Delta,2025-01-02",
    "BAN-5,R5,,Eps,2025-01-02,2025-02-01,-3,GBP,N60,PO1,,GL-100,BC-011,PENDING,2025-01-02T03:04:05,NL01",
    "BAN-6,R6,BV-006, Zeta ,2025-01-02,,0.01,GBP,N60,PO1,,GL-100,BC-011,PENDING,,NL01",
]) + "\r\n"
SWAPPED = ",".join(HEADER[:4] + [HEADER[5], HEADER[4]] + HEADER[6:]) + "\r\nBAN-9,R9\r\n"


def test_made_up_drops(spark):
    ts = dt.datetime(2025, 1, 3, 2, 0)
    drops = [
        {"drop_id": 1, "file_name": "a.csv", "arrived_at": ts, "content": "\ufeff" + GOOD},
        {"drop_id": 2, "file_name": "b.csv", "arrived_at": ts, "content": SWAPPED},
        {"drop_id": 3, "file_name": "a.csv", "arrived_at": ts + dt.timedelta(days=1), "content": GOOD},
    ]
    want_valid, want_quarantine, want_typed = brute_force(drops)
    valid, quarantine, typed = _parse_all(spark, spark.createDataFrame(drops, CSV_DROPS))
    assert _rows(valid) == Counter(want_valid)
    assert _rows(quarantine) == Counter(want_quarantine)
    assert _rows(typed) == Counter(want_typed)
    reasons = {r.record_no: r.reason for r in quarantine.collect()}
    assert reasons == {0: "header", 2: "bad_date:BAN_INV_DATE", 3: "bad_amount", 4: "field_count",
                       5: "bad_timestamp"}
    first = [r for r in valid.collect() if r.record_no == 1][0]
    assert first.ban_vendor_desc == 'Acme, "Intl"'
    assert first.ban_line_desc == "line one\r\nline two"
    assert first.loaded_at == ts + dt.timedelta(days=1)
    sixth = [r for r in valid.collect() if r.record_no == 6][0]
    assert sixth.ban_vendor_desc == " Zeta " and sixth.ban_pay_date is None and sixth.ban_created is None


def test_bronze_append_is_idempotent(spark, sf01):
    first = _rows(ingest.bronze_append(spark, sf01))
    n = sum(first.values())
    again = _rows(ingest.bronze_append(spark, sf01))
    assert again == first
    seed = spark.read.parquet(f"{sf01}/baan_ap_invoices.parquet").count()
    valid = ingest.baan_csv_ingest(spark, sf01).count()
    assert n == seed + valid


def test_redelivery_replaces_and_rerun_adds_nothing(spark, scratch_dir):
    import pyarrow as pa

    folder = f"{scratch_dir}/bronze"
    os.makedirs(folder)
    pq.write_table(pa.Table.from_pylist([], schema=pa.schema([
        (f.name, {"string": pa.string(), "date": pa.date32(), "decimal(18,2)": pa.decimal128(18, 2),
                  "timestamp_ntz": pa.timestamp("us")}[f.dataType.simpleString()]) for f in BAAN_BRONZE.fields])),
        f"{folder}/baan_ap_invoices.parquet")
    ts = dt.datetime(2025, 1, 3, 2, 0)

    def land(drops):
        pq.write_table(pa.Table.from_pylist(drops, schema=pa.schema([
            ("drop_id", pa.int64()), ("file_name", pa.string()), ("arrived_at", pa.timestamp("us")),
            ("content", pa.string())])), f"{folder}/baan_csv_drops.parquet")

    first = {"drop_id": 1, "file_name": "a.csv", "arrived_at": ts, "content": GOOD}
    land([first])
    once = _rows(ingest.bronze_append(spark, folder))
    assert _rows(ingest.bronze_append(spark, folder)) == once
    # The same file delivered again, later: its rows are replaced, not added.
    land([first, {"drop_id": 2, "file_name": "a.csv", "arrived_at": ts + dt.timedelta(days=1), "content": GOOD}])
    after = ingest.bronze_append(spark, folder)
    assert after.count() == sum(once.values())
    assert {r.loaded_at for r in after.collect()} == {ts + dt.timedelta(days=1)}


def made_up_drop(drop_id, name, ids, day, header_ok=True):
    """A made-up delivery of one file with an invoice per id."""
    lines = [",".join(HEADER) if header_ok else "NOT,A,HEADER"] + [
        f"{k},R{k},BV-1,Vendor,2025-01-01,2025-02-01,10.00,EUR,N30,,,GL-1,BC-1,POSTED,2025-01-0{day} 02:00:00,C1" for k in ids]
    return drop_id, name, dt.datetime(2025, 1, day), "\r\n".join(lines) + "\r\n"


def test_a_delivery_replaces_only_older_ones_of_its_file(spark, scratch_dir):
    lh = Lakehouse(spark, f"{scratch_dir}/bronze")
    spark.createDataFrame([], BAAN_BRONZE).write.parquet(lh.path("baan_ap_invoices"))

    def append(*drops):
        rows = ingest.append_to_bronze(lh, csv_drops.parse_drops(spark.createDataFrame(list(drops), CSV_DROPS)))
        return sorted((r["ban_invoice_id"], r["loaded_at"].day) for r in rows.collect())

    assert append(made_up_drop(5, "a.csv", ["X1", "X2"], 5), made_up_drop(6, "b.csv", ["Y1"], 5)) == [("X1", 5), ("X2", 5), ("Y1", 5)]
    assert append(made_up_drop(3, "a.csv", ["X1", "X3"], 3)) == [("X1", 5), ("X2", 5), ("Y1", 5)]  # older, but read later
    assert append(made_up_drop(8, "a.csv", ["X2"], 8)) == [("X2", 8), ("Y1", 5)]
    assert append(made_up_drop(9, "b.csv", [], 9, header_ok=False)) == [("X2", 8)]  # sent again without a valid row
    assert append(made_up_drop(6, "b.csv", ["Y1"], 5)) == [("X2", 8)]


def test_runs_at_the_same_time_store_a_delivery_once(spark, scratch_dir, monkeypatch):
    lh = Lakehouse(spark, f"{scratch_dir}/bronze")
    spark.createDataFrame([], BAAN_BRONZE).write.parquet(lh.path("baan_ap_invoices"))
    one, two = (csv_drops.parse_drops(spark.createDataFrame(drops, CSV_DROPS)) for drops in (
        [made_up_drop(1, "a.csv", ["X1"], 1)], [made_up_drop(1, "a.csv", ["X1"], 1), made_up_drop(2, "b.csv", ["Y1"], 2)]))
    nothing_stored = ingest.stored_deliveries(lh)
    with monkeypatch.context() as patch:  # both runs look at the manifest before either has written
        patch.setattr(ingest, "stored_deliveries", lambda _: nothing_stored)
        patch.setattr(ingest, "read_baan_bronze", lambda _: None)
        ingest.append_to_bronze(lh, one)
        ingest.append_to_bronze(lh, two)
    assert sorted(r["ban_invoice_id"] for r in ingest.read_baan_bronze(lh).collect()) == ["X1", "Y1"]
