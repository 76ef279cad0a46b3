"""Keep the newest row per key.

Newest means: the largest value of the first ordering column, where NULL counts
as newer than any value, then the largest value of each further column. With a
unique last column the order is total, so the result is independent of input
order and applying it twice changes nothing.

``keep_latest`` uses ``row_number() = 1`` over a window; Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so every map task sends at most
one row per key and a key holding a large share of the rows (for instance the
single group of NULL keys) is reduced before it reaches one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__latest_rank"


def newest_first(order_by: tuple[str, ...] | list[str]) -> list[Column]:
    return [F.col(c).desc_nulls_first() for c in order_by]


def keep_latest(df: DataFrame, keys: tuple[str, ...] | list[str],
                order_by: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per value of ``keys`` (NULL keys form one group): the newest by ``order_by``."""
    window = Window.partitionBy(*keys).orderBy(*newest_first(order_by))
    return df.withColumn(_RN, F.row_number().over(window)).where(F.col(_RN) == 1).drop(_RN)


def newest_struct(order_by: tuple[str, ...] | list[str], *payload: str) -> Column:
    """A struct whose ``max`` over a group is the newest row by ``order_by``.

    Its first field ranks NULL above any time, matching :func:`keep_latest`.
    Usable in plain and streaming aggregations (partial aggregation applies).
    """
    first, *rest = order_by
    fields = [F.col(first).isNull().alias("__null_first"), F.col(first).alias("__o0")]
    fields += [F.col(c).alias(f"__o{i + 1}") for i, c in enumerate(rest)]
    fields += [F.col(c).alias(c) for c in payload]
    return F.struct(*fields)
