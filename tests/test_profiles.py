"""Rolling feed profiles against exact counts over the raw rows."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import duckdb
import pytest

from conftest import data_root
from ledgerline.schemas import MAPPED_COLUMNS
from ledgerline.sources.specs import SOURCES
from ledgerline.streaming import profiles
from test_streaming import deliver, split_copy


def exact_profiles(tables: str, days: int) -> dict[tuple, tuple]:
    """``{(source, column, day): (rows, null count, distinct values)}`` by counting every window's rows."""
    found = {}
    for spec in SOURCES:
        feed = Path(tables) / f"{spec.table}.parquet"
        for name, source in zip(MAPPED_COLUMNS, spec.columns):
            rows = duckdb.sql(f"""
                WITH landed AS (SELECT CAST(loaded_at AS DATE) AS day, {source} AS value
                                FROM read_parquet('{feed / "*" if feed.is_dir() else feed}'))
                SELECT d.day, count(*), count(*) - count(value), count(DISTINCT value)
                FROM (SELECT DISTINCT day FROM landed) d JOIN landed l ON l.day BETWEEN d.day - {days - 1} AND d.day
                GROUP BY d.day""").fetchall()
            found |= {(spec.system, name, day): tuple(counts) for day, *counts in rows}
    return found


def assert_close(result, expected: dict[tuple, tuple]) -> None:
    rows = {tuple(row)[:3]: tuple(row)[3:] for row in result.collect()}
    assert rows.keys() == expected.keys()
    for key, (count, nulls, distinct) in expected.items():
        assert rows[key][:2] == (count, nulls), key
        assert abs(rows[key][2] - distinct) <= 0.05 * distinct, key


@pytest.mark.parametrize("days", [1, 28])
def test_profiles_are_close_to_exact_counts(spark, sf01, days):
    assert_close(profiles.rolling_feed_profile(spark, sf01, days), exact_profiles(sf01, days))


def test_files_that_land_in_parts(spark, scratch_dir):
    tables = Path(scratch_dir) / "parts"
    for delivery in split_copy(data_root() / "odd", tables, parts=2, seed=5):
        deliver(tables, delivery)
        result = profiles.rolling_feed_profile(spark, str(tables), max_files_per_trigger=1)
    assert_close(result, exact_profiles(str(tables), 28))


def test_empty_texts_count_and_missing_ones_do_not(spark):
    day = dt.date(2025, 1, 31)
    rows = [("SAP", day, *[value] * 15) for value in ("", " ", "a", "A", "a", None)]
    rows += [("SAP", day + dt.timedelta(days=28), *[None] * 15)]
    daily = profiles.daily_profiles(spark.createDataFrame(rows, f"SOURCE_SYSTEM string, day date, {', '.join(f'{c} string' for c in MAPPED_COLUMNS)}"))
    found = {tuple(row)[2:] for row in profiles.rolling_profiles(daily).collect()}
    assert found == {(day, 6, 1, 4.0), (day + dt.timedelta(days=28), 1, 1, 0.0)}


def test_sketches_of_many_values_stay_within_the_error(spark):
    daily = [profiles.daily_profiles(spark.range(k * 40_000, k * 40_000 + 100_000).selectExpr(
        "'SAP' AS SOURCE_SYSTEM", f"date'2025-01-01' + {k} AS day", *[f"CAST(id * {n + 1} AS string) AS {c}" for n, c in enumerate(MAPPED_COLUMNS)]))
        for k in range(3)]
    for row in profiles.rolling_profiles(daily[0].union(daily[1]).union(daily[2])).collect():
        exact = 100_000 + 40_000 * (row.day.day - 1)
        assert abs(row.approx_distinct - exact) <= 0.05 * exact
