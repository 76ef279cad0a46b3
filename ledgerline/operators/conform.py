"""Bronze to Silver: rename, map the status, tag the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.status import normalized_status
from ledgerline.schemas import SILVER_SCHEMA
from ledgerline.sources.specs import STRICT, TRACED, SourceSpec


def silver_columns(spec: SourceSpec, profile: str = STRICT) -> list[Column]:
    """Column expressions turning one Bronze row of ``spec`` into one Silver row."""
    cols: list[Column] = []
    for field, source in zip(SILVER_SCHEMA.fields[:15], spec.columns):
        target = field.name
        if target == "APPROVAL_STATUS":
            cols.append(normalized_status(spec, profile).alias(target))
        else:
            # Integer ids become their decimal text; other values pass unchanged.
            cols.append(F.col(source).cast(field.dataType).alias(target))
    cols.append(F.lit(spec.system).alias("SOURCE_SYSTEM"))
    if profile == TRACED:
        cols.append(F.col(spec.identifier).cast("string").alias("SOURCE_IDENTIFIER"))
    return cols


def conform(df: DataFrame, spec: SourceSpec, profile: str = STRICT) -> DataFrame:
    """One Silver row per Bronze row of ``spec``; nothing is filtered or deduplicated."""
    return df.select(*silver_columns(spec, profile))


