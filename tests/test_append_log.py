"""Merging the batches of an append log loses and doubles no row."""

from __future__ import annotations

import pytest

from ledgerline.streaming import state
from ledgerline.streaming.state import AppendLog


def numbers(log):
    return sorted(r[0] for r in log.read().collect())


def write(spark, log, batch, size=2):
    log.write(spark.range(100 * batch, 100 * batch + size).toDF("n"), batch)
    return list(range(100 * batch, 100 * batch + size))


def test_many_batches_leave_few_folders(spark, scratch_dir):
    log = AppendLog(spark, f"{scratch_dir}/log", spark.range(1).toDF("n").schema, merge_every=3)
    expected = []
    for batch in range(40):
        expected += write(spark, log, batch, 1 + batch % 3)
        assert log.stored_parts() <= log.MOST_PARTS + 3
    assert numbers(log) == expected
    log.merge()
    assert log.stored_parts() <= log.MOST_PARTS + 1
    parts = log.merged_parts()
    log.merge()
    assert log.merged_parts() == parts and numbers(log) == expected


def test_late_batches_and_replays(spark, scratch_dir):
    log = AppendLog(spark, f"{scratch_dir}/log", spark.range(1).toDF("n").schema, merge_every=0)
    expected = [n for batch in (1, 2, 5, 6) for n in write(spark, log, batch)]
    log.merge()
    expected += write(spark, log, 3)  # between batches that are merged already
    write(spark, log, 6)  # the newest batch again
    write(spark, log, 2)  # a merged batch again
    assert numbers(log) == sorted(expected)
    assert sorted(r[0] for r in log.read_before(6).collect()) == sorted(n for n in expected if n < 600)
    log.merge()
    assert numbers(log) == sorted(expected)


def test_a_merge_that_breaks_off_changes_nothing(spark, scratch_dir, monkeypatch):
    log = AppendLog(spark, f"{scratch_dir}/log", spark.range(1).toDF("n").schema, merge_every=0)
    expected = [n for batch in range(4) for n in write(spark, log, batch)]

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(state, "write_text", fail)
        with pytest.raises(OSError):
            log.merge()
    assert numbers(log) == expected and not log.merged_parts()
    log.merge()
    assert numbers(log) == expected and log.stored_parts() == 2
