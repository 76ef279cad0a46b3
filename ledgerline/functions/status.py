"""Value mapping for status columns: exact matches, then a fallback."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.sources.specs import STRICT, UPPER, SourceSpec

UNKNOWN = "UNKNOWN"


def map_values(col: Column, mapping: Mapping[str, str], default: Column) -> Column:
    """``CASE col WHEN k THEN v ... ELSE default END`` with exact comparison.

    Nothing is trimmed or case-folded; a NULL input falls through to ``default``.
    """
    expr = None
    for raw, mapped in mapping.items():
        cond = col == F.lit(raw)
        expr = F.when(cond, F.lit(mapped)) if expr is None else expr.when(cond, F.lit(mapped))
    return default if expr is None else expr.otherwise(default)


def normalized_status(spec: SourceSpec, profile: str, col: Column | None = None) -> Column:
    """The Silver status of ``spec``'s raw status column under ``profile``.

    strict: unmapped values and NULL become ``UNKNOWN``.
    traced: unmapped values pass through (upper-cased for feeds that ask for it);
    NULL stays NULL.
    """
    raw = F.col(spec.status_column) if col is None else col
    if profile == STRICT:
        default = F.lit(UNKNOWN)
    elif spec.traced_fallback == UPPER:
        default = F.upper(raw)
    else:
        default = raw
    return map_values(raw, spec.statuses(profile), default)
