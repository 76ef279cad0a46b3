"""Anomaly scores and GL-account suggestions on rows the test builds."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans.insights import amount_scores, suggest_accounts
from ledgerline.schemas import GL_ACCOUNT_MAP, SILVER_SCHEMA


def silver_row(**values):
    row = {f.name: None for f in SILVER_SCHEMA.fields}
    row.update(values)
    return row


def test_outlier_scores_highest(spark):
    # Made-up invoices: one vendor with steady amounts and one far larger invoice,
    # a vendor with too few invoices to score, and a vendor whose amounts never vary.
    rows = [silver_row(SOURCE_SYSTEM="SAP", VENDOR_ID="V1", INVOICE_ID=f"I{i}", INVOICE_DATE=dt.date(2024, 1, 1),
                       CURRENCY_CODE="USD", INVOICE_AMOUNT=Decimal(100 + i)) for i in range(20)]
    rows.append(silver_row(SOURCE_SYSTEM="SAP", VENDOR_ID="V1", INVOICE_ID="BIG", INVOICE_DATE=dt.date(2024, 1, 1),
                           CURRENCY_CODE="USD", INVOICE_AMOUNT=Decimal(50000)))
    rows += [silver_row(SOURCE_SYSTEM="SAP", VENDOR_ID="V2", INVOICE_ID=f"J{i}", CURRENCY_CODE="USD",
                        INVOICE_AMOUNT=Decimal(10)) for i in range(3)]
    rows += [silver_row(SOURCE_SYSTEM="SAP", VENDOR_ID="V3", INVOICE_ID=f"K{i}", CURRENCY_CODE="USD",
                        INVOICE_AMOUNT=Decimal(7)) for i in range(6)]
    df = spark.createDataFrame(rows, SILVER_SCHEMA).withColumn("AMOUNT_USD", F.col("INVOICE_AMOUNT"))
    scored = {r.INVOICE_ID: r for r in amount_scores(df).collect()}
    assert len(scored) == len(rows)
    assert scored["BIG"].is_anomaly and scored["BIG"].anomaly_score > 100
    assert not any(scored[f"I{i}"].is_anomaly for i in range(20))
    assert all(scored[f"J{i}"].anomaly_score is None for i in range(3))
    assert all(scored[f"K{i}"].anomaly_score is None for i in range(6))


def test_suggestions_recover_held_out_accounts(spark):
    # Made-up chart of accounts: each vendor books to one account and uses words
    # typical of it. Some codes are held out of the cross-reference.
    rng = random.Random(5)
    accounts = {"A1": ("freight", "pallets"), "A2": ("software", "license"), "A3": ("rent", "office")}
    codes = {f"GL-{k}{j}": acct for k, acct in enumerate(accounts) for j in range(4)}
    vendor_of = {acct: f"V-{acct}" for acct in accounts}
    rows = []
    for i in range(1200):
        code = rng.choice(sorted(codes))
        acct = codes[code]
        words = " ".join(rng.choice(accounts[acct]) for _ in range(3)) + " misc"
        vendor = vendor_of[acct] if rng.random() < 0.8 else rng.choice(sorted(vendor_of.values()))
        rows.append(silver_row(SOURCE_SYSTEM="BAAN", INVOICE_ID=f"B{i}", GL_ACCOUNT=code, VENDOR_ID=vendor,
                               LINE_DESCRIPTION=words, INVOICE_AMOUNT=Decimal(rng.randint(1, 999))))
    held_out = {c for c in sorted(codes) if c.endswith("3")}
    mapping = [("BAAN", c, a, f"name {a}") for c, a in codes.items() if c not in held_out]
    suggestions = suggest_accounts(spark.createDataFrame(rows, SILVER_SCHEMA),
                                   spark.createDataFrame(mapping, GL_ACCOUNT_MAP))
    top = {r.GL_ACCOUNT: r.SUGGESTED_ACCOUNT for r in suggestions.where("rank = 1").collect()}
    assert set(top) == held_out
    correct = sum(top[c] == codes[c] for c in held_out)
    assert correct == len(held_out)
