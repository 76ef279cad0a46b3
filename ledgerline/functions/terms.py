"""Payment terms: one code per spelling, and the number of days each grants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.status import map_values

# Spellings of the same terms across the feeds, mapped to one Gold code.
TERMS_NORMALIZED = {
    "NET30": "NET30", "N30": "NET30", "Net 30": "NET30",
    "NET60": "NET60", "N60": "NET60", "Net 60": "NET60",
}

# Days until due for each exact terms spelling.
TERM_DAYS = {
    "NET30": 30, "NET45": 45, "NET60": 60,
    "N30": 30, "N45": 45, "N60": 60,
    "Net 30": 30, "Net 45": 45, "Net 60": 60,
    "IMMEDIATE": 0,
}


def normalize_terms(terms: Column) -> Column:
    """``NET30`` / ``NET60`` for their known spellings; anything else unchanged."""
    return map_values(terms, TERMS_NORMALIZED, terms)


def term_days(terms: Column) -> Column:
    """Days granted by the terms value; NULL for unknown spellings."""
    expr = None
    for spelling, days in TERM_DAYS.items():
        cond = terms == F.lit(spelling)
        expr = F.when(cond, F.lit(days)) if expr is None else expr.when(cond, F.lit(days))
    return expr
