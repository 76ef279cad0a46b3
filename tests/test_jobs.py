"""The job table covers every job and the command line runs one."""

from __future__ import annotations

import inspect

from ledgerline import jobs
from ledgerline.__main__ import main
from ledgerline.plans import (
    feeds, gold, history, ingest, insights, lookback, onboarding, profiling, quality, reconciliation,
    silver, spend, vendors,
)
from ledgerline.streaming import csv_stream, incremental, keyed


# Building blocks with the job signature that return intermediate frames, not job results.
HELPERS = {"silver_frame"}


def test_every_public_job_is_listed():
    modules = [feeds, gold, history, ingest, insights, lookback, onboarding, profiling, quality, reconciliation,
               silver, spend, vendors, csv_stream, incremental, keyed]
    listed = set(jobs.JOBS.values())
    for module in modules:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables"] and not name.startswith("_") \
                    and name not in HELPERS:
                assert fn in listed, name


def test_command_line_writes_a_result(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/row_counts"
    main(["check_row_counts", sf001, "--output", out])
    assert spark.read.parquet(out).count() == 4
