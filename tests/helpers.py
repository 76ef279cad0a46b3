"""Comparing Spark results with DuckDB statements of the same query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duckdb_connection(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(tables: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_connection(tables)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("num", format(value.normalize(), "f") if value == value.to_integral() else str(value.normalize()))
    if isinstance(value, int):
        return ("num", str(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("float", round(value, 6))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def _num_key(v):
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, tables: str, sql: str, ordered: bool = False) -> None:
    """The Spark result equals the DuckDB result as a multiset (or list when ``ordered``)."""
    cols, expected = duckdb_rows(tables, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(norm(v) for v in row) for row in spark_rows(spark_df)]
    want = [tuple(norm(v) for v in row) for row in expected]
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (
            f"{len(got)} vs {len(want)} rows; missing {list(missing.items())[:5]}; "
            f"extra {list(extra.items())[:5]}"
        )
