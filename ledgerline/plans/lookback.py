"""Recovering the system-specific Bronze columns that Silver drops.

Silver leaves out each feed's company, org or tenant code and document type.
Auditors get them back by joining Silver to Bronze on (INVOICE_ID,
SOURCE_SYSTEM). Bronze keeps every version of an invoice, so each feed is
first reduced to its newest row per invoice id (a partially aggregated
``max`` over a struct), which keeps the join from multiplying Silver rows.
Rows with a NULL id cannot match and skip the join, so a feed with many NULL
ids does not pile them onto one join task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.silver import bronze_tables, silver_branch
from ledgerline.sources.specs import SAP, SOURCES, STRICT, SourceSpec
from ledgerline.tables import Lakehouse

EXTRA_COLUMNS = [c.upper() for spec in SOURCES for c in spec.dropped]


def _newest_extras(bronze: DataFrame, spec: SourceSpec) -> DataFrame:
    """One row per invoice id with the dropped columns of its newest Bronze row."""
    order = [F.col("loaded_at"), F.col("cdc_seq") if spec is SAP else F.col(spec.event_time)]
    newest = F.max(F.struct(*order, *[F.col(c).cast("string").alias(c.upper()) for c in spec.dropped]))
    key = F.col(spec.id_column).cast("string").alias("__id")
    return bronze.where(F.col(spec.id_column).isNotNull()).groupBy(key).agg(newest.alias("__n")) \
        .select("__id", *[F.col(f"__n.{c.upper()}").alias(c.upper()) for c in spec.dropped])


def with_bronze_columns(bronze: dict[str, DataFrame]) -> DataFrame:
    """Strict Silver plus the dropped Bronze columns of every feed (NULL for other feeds)."""
    frames = []
    for spec in SOURCES:
        raw = bronze[spec.table]
        rows = silver_branch(raw, spec, STRICT)
        extras = _newest_extras(raw, spec)
        keyed = rows.where(F.col("INVOICE_ID").isNotNull())
        joined = keyed.join(extras, keyed["INVOICE_ID"] == extras["__id"], "left").drop("__id")
        unkeyed = rows.where(F.col("INVOICE_ID").isNull())
        for c in spec.dropped:
            unkeyed = unkeyed.withColumn(c.upper(), F.lit(None).cast("string"))
        frames.append(joined.unionByName(unkeyed))
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return out.select(*rows.columns, *EXTRA_COLUMNS)


def bronze_lookback(spark: SparkSession, tables: str) -> DataFrame:
    """Strict Silver with each row's company, org or tenant code and document type from Bronze."""
    return with_bronze_columns(bronze_tables(Lakehouse(spark, tables)))
