"""Version numbering of very large keys equals the per-key window."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from conftest import data_root
from ledgerline.plans import history, silver
from ledgerline.tables import Lakehouse


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_split_numbering_equals_window_on_real_rows(spark):
    tables = str(data_root() / "sf0.01")
    versions = history.history_versions(silver.bronze_tables(Lakehouse(spark, tables)))
    by_window = history.number_versions(versions)
    # Every key with two or more rows takes the range path here.
    by_range = history.number_versions(versions, hot_key_rows=1, ranges=16)
    assert _rows(by_range) == _rows(by_window)


def test_one_key_spread_over_many_slices(spark):
    # Made-up versions: one invoice with 300 versions (some exact repeats) and two small ones.
    t = dt.datetime(2025, 1, 1)
    rows = [("SAP", "HOT", "HOT", t + dt.timedelta(minutes=i // 2), i, False, "PENDING", None, f"r{i}")
            for i in range(300)]
    rows += [rows[10], rows[20]]
    rows += [("BAAN", "R1", "BAN-1", t, None, False, "APPROVED", None, "a"),
             ("BAAN", "R1", "BAN-2", t, None, False, "APPROVED", None, "b")]
    schema = ("SOURCE_SYSTEM string, INVOICE_KEY string, INVOICE_ID string, valid_from timestamp_ntz, "
              "seq bigint, is_deleted boolean, APPROVAL_STATUS string, INVOICE_AMOUNT decimal(18,2), row_text string")
    versions = spark.createDataFrame(rows, schema)
    split = history.number_versions(versions, hot_key_rows=5, ranges=12)
    assert _rows(split) == _rows(history.number_versions(versions))
    hot = sorted((r.version_no, r.valid_from, r.valid_to, r.is_current)
                 for r in split.collect() if r.INVOICE_KEY == "HOT")
    assert [v for v, *_ in hot] == list(range(1, 301))
    assert hot[-1][3] and not any(c for *_, c in hot[:-1])
    assert all(hot[i][2] == hot[i + 1][1] for i in range(299))
