"""Vendor-name normalization.

Spark has no Unicode NFKC normalization or full case folding built in, so this
is a vectorized (Arrow-batched) pandas UDF: NFKC, case folding, trimming and
collapsing of inner white space.

The UDF's function is built inside :func:`_normalizer`, so it is shipped to the
Python workers by value and the workers need only the standard library and
pandas, not this package.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def normalize_name_text(name: str) -> str:
    folded = unicodedata.normalize("NFKC", name).casefold()
    return _SPACES.sub(" ", folded).strip()


def _normalizer():
    import re as _re
    import unicodedata as _unicodedata

    spaces = _re.compile(r"\s+")

    def one(name: str) -> str:
        return spaces.sub(" ", _unicodedata.normalize("NFKC", name).casefold()).strip()

    def normalize(names: pd.Series) -> pd.Series:
        return names.map(one, na_action="ignore")

    return normalize


normalize_name = F.pandas_udf(_normalizer(), StringType())
