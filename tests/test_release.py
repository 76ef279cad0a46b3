"""Guarded publication of Silver: sources pass or fail on their own, and readers see whole versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from conftest import data_root
from ledgerline.plans import release, silver
from ledgerline.schemas import SILVER_COLUMNS
from ledgerline.tables import Lakehouse


def _rows(df):
    return Counter(tuple(row) for row in df.collect())


def _bad(row) -> bool:
    """The rule for bad rows, written out over one collected row."""
    return row["APPROVAL_STATUS"] == "UNKNOWN" or any(
        row[name] is None for name in SILVER_COLUMNS if name not in ("PO_NUMBER", "LINE_DESCRIPTION"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_source_has_the_rows_of_one_version(spark, folder):
    tables, previous = str(data_root() / folder), "2024-12-15 00:00:00"
    candidate = silver.silver_frame(spark, tables).collect()
    earlier = silver.silver_as_of(spark, tables, previous).collect()
    shares = {}
    for source in ("SAP", "ORACLE", "BAAN", "WORKDAY"):
        mine = [row for row in candidate if row["SOURCE_SYSTEM"] == source]
        shares[source] = (len(mine), sum(map(_bad, mine)))
    # Between the best and the worst source, so that some pass and others fail.
    by_source = sorted(bad / rows for rows, bad in shares.values())
    for limit in (round((by_source[0] + by_source[-1]) / 2, 6), 1, 0):
        passed = {source for source, (rows, bad) in shares.items() if bad <= Decimal(str(limit)) * rows}
        found = release.guarded_silver_publish(spark, tables, previous, limit)
        assert found.columns == SILVER_COLUMNS
        assert _rows(found) == Counter(tuple(row) for row in candidate if row["SOURCE_SYSTEM"] in passed) + Counter(
            tuple(row) for row in earlier if row["SOURCE_SYSTEM"] not in passed)
        report = Lakehouse(spark, tables).store.read(release.REPORT).collect()
        assert {tuple(row) for row in report} == {(source, *counts, source in passed) for source, counts in shares.items()}


def test_a_run_that_breaks_off_changes_nothing(spark, sf001, monkeypatch):
    before = _rows(release.guarded_silver_publish(spark, sf001, max_bad_share=1))
    assert before == _rows(silver.silver_frame(spark, sf001))

    def broken(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(release, "write_text", broken)
    with pytest.raises(OSError):
        release.guarded_silver_publish(spark, sf001, max_bad_share=0)
    assert _rows(release.SilverReleases(Lakehouse(spark, sf001)).read()) == before


def test_share_at_the_limit_passes_and_empty_sources_too(spark, scratch_dir):
    good = ("I1", "N1", "V1", "", dt.date(2025, 1, 1), dt.date(2025, 2, 1), Decimal("1.00"), "USD", "NET30", None, None,
            "6100", "100", "APPROVED", dt.datetime(2025, 1, 1), "SAP")
    rows = [good] * 17 + [good[:13] + ("UNKNOWN",) + good[14:]] * 2 + [good[:13] + (None,) + good[14:]]
    df = spark.createDataFrame(rows, release.SILVER_SCHEMA)
    verdicts = release.write_measured(df, f"{scratch_dir}/at_limit", ["SAP", "BAAN"], 0.15)
    assert verdicts == [release.Verdict("SAP", 20, 3, True), release.Verdict("BAAN", 0, 0, True)]
    assert not release.write_measured(df, f"{scratch_dir}/above", ["SAP"], 0.149)[0].passed
    empty = release.write_measured(df.where("false"), f"{scratch_dir}/empty", ["SAP"], 0.15)
    assert empty == [release.Verdict("SAP", 0, 0, True)]
