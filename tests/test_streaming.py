"""Incremental jobs equal their batch counterparts for any split, order, restart and replay."""

from __future__ import annotations

import datetime as dt
import decimal
import random
import shutil
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from ledgerline.plans import gold, ingest, silver
from ledgerline.schemas import BAAN_BRONZE, DECLARED, SILVER_SCHEMA
from ledgerline.streaming import counts, csv_stream, incremental, keyed
from ledgerline.streaming.incremental import CurrentTable
from ledgerline.streaming.state import LatestPerKey
from ledgerline.tables import Lakehouse

FEEDS = ["sap_ap_invoices", "oracle_ap_invoices", "baan_ap_invoices", "workday_ap_invoices", "baan_csv_drops"]
LOOKUPS = ["fx_rates", "gl_account_map", "cost_center_map", "source_feeds", "source_column_map"]


def _rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def split_copy(source: Path, target: Path, parts: int, seed: int) -> list[dict[str, Path]]:
    """Shuffle each feed's rows and cut them into ``parts`` files, returned per delivery round."""
    rng = random.Random(seed)
    rounds: list[dict[str, Path]] = [dict() for _ in range(parts)]
    staging = target.parent / (target.name + "_staging")
    for name in FEEDS:
        table = pq.read_table(source / f"{name}.parquet")
        order = list(range(table.num_rows))
        rng.shuffle(order)
        (target / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        (staging / name).mkdir(parents=True, exist_ok=True)
        for k in range(parts):
            piece = table.take(pa.array(order[k::parts], type=pa.int64()))
            path = staging / name / f"part-{k:03d}.parquet"
            pq.write_table(piece, path)
            rounds[k][name] = path
    for name in LOOKUPS:
        shutil.copy(source / f"{name}.parquet", target / f"{name}.parquet")
    return rounds


def deliver(target: Path, delivery: dict[str, Path]) -> None:
    for name, path in delivery.items():
        shutil.copy(path, target / f"{name}.parquet" / path.name)


@pytest.fixture()
def split_tables(scratch_dir):
    target = Path(scratch_dir) / "bronze"
    rounds = split_copy(data_root() / "sf0.001", target, parts=3, seed=7)
    return target, rounds


@pytest.fixture()
def split_odd_tables(scratch_dir):
    target = Path(scratch_dir) / "odd_bronze"
    rounds = split_copy(data_root() / "odd", target, parts=2, seed=3)
    return target, rounds


def test_silver_incremental_on_odd_rows(spark, split_odd_tables):
    target, rounds = split_odd_tables
    for r in rounds:
        deliver(target, r)
        streamed = incremental.silver_incremental(spark, str(target), max_files_per_trigger=2)
    assert _rows(streamed) == _rows(silver.silver_frame(spark, str(target)))


def test_silver_incremental_equals_batch_across_restarts(spark, split_tables):
    target, rounds = split_tables
    deliver(target, rounds[0])
    deliver(target, rounds[1])
    incremental.silver_incremental(spark, str(target), max_files_per_trigger=1).count()
    deliver(target, rounds[2])
    streamed = incremental.silver_incremental(spark, str(target), max_files_per_trigger=1)
    expected = silver.silver_frame(spark, str(target))
    assert _rows(streamed) == _rows(expected)
    again = incremental.silver_incremental(spark, str(target))
    assert _rows(again) == _rows(expected)


def test_keyed_streams_equal_batch(spark, split_tables):
    target, rounds = split_tables
    for r in rounds:
        deliver(target, r)
        baan = keyed.baan_dedup_stream(spark, str(target), max_files_per_trigger=2)
        sap = keyed.sap_current_state_stream(spark, str(target), max_files_per_trigger=2)
    assert _rows(baan) == _rows(silver.baan_dedup(spark, str(target)))
    assert _rows(sap) == _rows(silver.sap_current_state(spark, str(target)))


def test_gold_and_counts_streams_equal_batch(spark, split_tables):
    target, rounds = split_tables
    for r in rounds:
        deliver(target, r)
        streamed_gold = incremental.gold_incremental(spark, str(target), max_files_per_trigger=1)
        counted = counts.high_value_stream_counts(spark, str(target), max_files_per_trigger=1)
    lh = Lakehouse(spark, str(target))
    assert _rows(streamed_gold) == _rows(gold.gold_frame(lh))
    flagged = gold.with_high_value(silver.silver_frame(spark, str(target)), lh.read("fx_rates"))
    assert _rows(counted) == _rows(counts.monthly_counts(flagged))


def test_csv_stream_equals_batch_ingest(spark, split_tables):
    target, rounds = split_tables
    for r in rounds:
        deliver(target, r)
        streamed = csv_stream.csv_drop_stream_ingest(spark, str(target), max_files_per_trigger=1)
    batch = ingest.baan_csv_ingest(spark, str(target)).drop("loaded_at")
    assert _rows(streamed) == _rows(batch)


def _silver_row(number, invoice_id, created):
    """A made-up Baan Silver row for the test."""
    values = {f.name: None for f in SILVER_SCHEMA.fields}
    values.update(INVOICE_ID=invoice_id, INVOICE_NUMBER=number, SOURCE_SYSTEM="BAAN", CREATED_AT=created,
                  APPROVAL_STATUS="APPROVED")
    return values


def test_late_resends_and_replays(spark, scratch_dir):
    lh = Lakehouse(spark, scratch_dir + "/empty")
    table = CurrentTable(lh, "resend_rules", SILVER_SCHEMA)
    t = dt.datetime(2025, 1, 1, 2, 0)
    batches = [
        [_silver_row("R1", "BAN-2", t), _silver_row(None, "BAN-7", t)],
        [_silver_row("R1", "BAN-1", t - dt.timedelta(hours=1)), _silver_row(None, "BAN-8", None)],
        [_silver_row("R1", "BAN-3", t), _silver_row("R2", "BAN-4", None)],
    ]
    table.baan.compact_every = 2  # fold the log into a base after the second batch
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, SILVER_SCHEMA)
        table.apply(df, i)
        table.apply(df, i)  # a replayed batch changes nothing
    result = {(r.INVOICE_NUMBER, r.INVOICE_ID) for r in table.read().collect()}
    # R1: the late, older resend BAN-1 never wins; the equal-time BAN-3 wins on the higher id.
    # NULL references form one group in which the undated row counts as newest.
    assert result == {("R1", "BAN-3"), (None, "BAN-8"), ("R2", "BAN-4")}


def test_baan_dedup_laws(spark, sf01):
    once = silver.baan_dedup(spark, sf01)
    twice = silver.baan_latest(once)
    shuffled = silver.baan_latest(spark.read.schema(BAAN_BRONZE).parquet(f"{sf01}/baan_ap_invoices.parquet")
                                  .orderBy(F.rand(3)).repartition(5))
    assert _rows(twice) == _rows(once)
    assert _rows(shuffled) == _rows(once)


def test_keyed_log_with_compaction_equals_batch(spark, sf01, scratch_dir):
    from ledgerline.plans.silver import baan_latest
    from ledgerline.streaming.state import LatestPerKey

    rows = spark.read.schema(BAAN_BRONZE).parquet(f"{sf01}/baan_ap_invoices.parquet")
    batches = rows.randomSplit([1.0] * 7, seed=11)
    log = LatestPerKey(spark, scratch_dir + "/keyed", BAAN_BRONZE, baan_latest, compact_every=3)
    for i, batch in enumerate(batches):
        log.apply(batch, i)
        if i == 5:
            log.apply(batch, i)  # replay after a compaction
    assert _rows(log.read()) == _rows(silver.baan_latest(rows))


def _baan_row(reference, invoice_id, created, date, amount, currency="USD"):
    """A made-up Baan Bronze row for the test."""
    return {**{f.name: None for f in BAAN_BRONZE.fields}, "ban_invoice_id": invoice_id, "ban_invoice_ref": reference,
            "ban_created": created, "ban_inv_date": date, "ban_amount": amount, "ban_curr": currency,
            "loaded_at": dt.datetime(2025, 1, 1)}


def test_counts_take_resent_invoices_back(spark, scratch_dir):
    early, late = dt.datetime(2025, 1, 1, 2), dt.datetime(2025, 1, 2, 2)
    january, march = dt.date(2025, 1, 9), dt.date(2025, 3, 9)
    dear, cheap = decimal.Decimal("600000.00"), decimal.Decimal("5.00")
    deliveries = [
        [_baan_row("R1", "B1", early, january, dear), _baan_row("R2", "B2", early, january, cheap),
         _baan_row(None, "B3", early, None, cheap, "???")],
        # R1 moves to March and gets cheap; the older copy of R2 changes nothing; the missing reference has a newer row.
        [_baan_row("R1", "B4", late, march, cheap), _baan_row("R2", "B0", early, march, dear),
         _baan_row(None, "B5", None, march, None)],
        # Nothing is newer than a row without a creation time, and R2 leaves January empty.
        [_baan_row(None, "B6", late, january, dear), _baan_row("R2", "B7", late, march, dear)],
    ]
    expected = [
        {(january.replace(day=1), 2, 1, 0), (None, 1, 0, 1)},
        {(january.replace(day=1), 1, 0, 0), (march.replace(day=1), 2, 0, 1)},
        {(march.replace(day=1), 3, 1, 1)},
    ]
    for name in ("sap_ap_invoices", "oracle_ap_invoices", "workday_ap_invoices"):
        spark.createDataFrame([], DECLARED[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    spark.createDataFrame([("USD", decimal.Decimal(1), dt.date(2020, 1, 1), dt.date(2030, 1, 1))], DECLARED["fx_rates"]) \
        .write.parquet(f"{scratch_dir}/fx_rates.parquet")
    for rows, counted in zip(deliveries, expected):
        spark.createDataFrame(rows, BAAN_BRONZE).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/baan_ap_invoices.parquet")
        found = counts.high_value_stream_counts(spark, scratch_dir).collect()
        assert {tuple(row)[1:] for row in found} == counted


def test_counts_compare_references_in_spark(spark, sf001, scratch_dir, monkeypatch):
    """A call of Python for each reference takes hours on a large feed."""
    plans, run = [], counts.run_until_caught_up

    def recorded(stream, *args):
        plans.append(stream._jdf.queryExecution().analyzed().toString())
        run(stream, *args)

    for name in [*FEEDS, *LOOKUPS]:
        shutil.copy(f"{sf001}/{name}.parquet", scratch_dir)
    monkeypatch.setattr(counts, "run_until_caught_up", recorded)
    found = counts.high_value_stream_counts(spark, scratch_dir)
    lh = Lakehouse(spark, scratch_dir)
    assert _rows(found) == _rows(counts.monthly_counts(gold.with_high_value(silver.silver_frame(spark, scratch_dir), lh.read("fx_rates"))))
    assert plans and not any("Pandas" in plan for plan in plans)


def test_equally_new_resends_are_counted_once(spark, scratch_dir):
    schema = counts.REFERENCE_SCHEMA
    references = LatestPerKey(spark, f"{scratch_dir}/references", schema, counts.newest_per_reference, compact_every=2)
    at, january = dt.datetime(2025, 1, 1, 2), dt.date(2025, 1, 1)
    # Made-up rows: copies that differ only in their month, over batches that fold the log into a base.
    batches = [("R1", at, "B1", None, 1, 0, 1), ("R1", at, "B1", january, 1, 1, 0), ("R1", at, "B1", None, 1, 0, 1), ("R1", None, "B0", None, 1, 0, 0)]
    total = Counter()
    for k, row in enumerate(batches):
        references.apply(spark.createDataFrame([row, (None, *row[1:])], schema), k)
        for change in counts.added_up(counts.changes_by_resends(references, k)).collect():
            total[change.invoice_month] += change.invoices
        assert sum(total.values()) == 2 and set(total.values()) <= {0, 2}
    assert total[None] == 2
