"""Zone-less time arithmetic does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.timeparts import floor_div, micros_between, whole_minutes_between


def test_differences_ignore_daylight_saving(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(
            [(dt.datetime(2025, 3, 9, 1, 0), dt.datetime(2025, 3, 9, 3, 30, 59, 500000))],
            "a timestamp_ntz, b timestamp_ntz")
        row = df.select(micros_between(F.col("a"), F.col("b")).alias("us"),
                        whole_minutes_between(F.col("a"), F.col("b")).alias("m"),
                        whole_minutes_between(F.col("b"), F.col("a")).alias("neg")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.us == (2 * 3600 + 30 * 60 + 59) * 1_000_000 + 500_000
    assert row.m == 150 and row.neg == -151


def test_floor_div_rounds_down(spark):
    rows = spark.createDataFrame([(v,) for v in (-61, -60, -1, 0, 59, 60)], "v bigint") \
        .select(floor_div(F.col("v"), 60).alias("q")).collect()
    assert [r.q for r in rows] == [-2, -1, -1, 0, 0, 1]
