"""Time arithmetic on zone-less timestamps that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000


def _micros_of_day(ts: Column) -> Column:
    seconds = F.extract(F.lit("SECOND"), ts)  # decimal seconds with the fraction
    whole = F.hour(ts).cast("bigint") * 3600 + F.minute(ts).cast("bigint") * 60
    return whole * 1_000_000 + (seconds * 1_000_000).cast("bigint")


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds, for ``timestamp_ntz`` values (wall-clock difference)."""
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * 86_400_000_000 + _micros_of_day(end) - _micros_of_day(start)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounding down (also for negative values), exact for bigint input."""
    exact_multiple = value - F.pmod(value, F.lit(divisor).cast("bigint"))
    return (exact_multiple / F.lit(divisor)).cast("bigint")


def whole_minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole minutes, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_MINUTE)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
