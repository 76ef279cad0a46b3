"""Reconciliation between Bronze and Silver and between the two Silver profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.status import normalized_status
from ledgerline.operators.conform import silver_columns
from ledgerline.operators.dedup import keep_latest
from ledgerline.plans.silver import bronze_tables, silver_branch
from ledgerline.schemas import SILVER_FIELDS
from ledgerline.sources.specs import SOURCES, STRICT, TRACED
from ledgerline.tables import Lakehouse


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def bronze_silver_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Row counts and amount totals per feed, in Bronze and in Silver.

    Bronze and Silver rows of every feed are tagged and counted in one
    aggregation per feed, so nothing is joined.
    """
    bronze = bronze_tables(Lakehouse(spark, tables))
    frames = []
    for spec in SOURCES:
        raw = bronze[spec.table]
        tagged = raw.select(F.lit(True).alias("in_bronze"), F.col(spec.amount_column).alias("amount")) \
            .unionByName(silver_branch(raw, spec).select(F.lit(False).alias("in_bronze"),
                                                         F.col("INVOICE_AMOUNT").alias("amount")))
        frames.append(tagged.agg(
            F.count_if(F.col("in_bronze")).alias("bronze_rows"),
            F.count_if(~F.col("in_bronze")).alias("silver_rows"),
            F.sum(F.when(F.col("in_bronze"), F.col("amount"))).alias("bronze_amount"),
            F.sum(F.when(~F.col("in_bronze"), F.col("amount"))).alias("silver_amount"),
        ).select(F.lit(spec.system).alias("SOURCE_SYSTEM"), "*"))
    return _union(frames).select(
        "SOURCE_SYSTEM", "bronze_rows", "silver_rows",
        F.col("bronze_amount").cast("decimal(28,2)").alias("bronze_amount"),
        F.col("silver_amount").cast("decimal(28,2)").alias("silver_amount"),
        (F.col("bronze_rows") - F.col("silver_rows")).alias("removed_rows"),
    )


def status_crosswalk(spark: SparkSession, tables: str) -> DataFrame:
    """Each raw status value per source with its strict and traced Silver value and row count."""
    bronze = bronze_tables(Lakehouse(spark, tables))
    frames = []
    for spec in SOURCES:
        counted = bronze[spec.table].groupBy(F.col(spec.status_column).alias("raw_status")) \
            .agg(F.count(F.lit(1)).alias("bronze_rows"))
        raw = F.col("raw_status")
        frames.append(counted.select(
            F.lit(spec.system).alias("SOURCE_SYSTEM"), "raw_status",
            normalized_status(spec, STRICT, raw).alias("strict_status"),
            normalized_status(spec, TRACED, raw).alias("traced_status"),
            "bronze_rows",
        ))
    return _union(frames)


def silver_change_impact(spark: SparkSession, tables: str) -> DataFrame:
    """Per source and column, how many Silver rows change between the strict and traced profiles.

    Both profiles are computed side by side from the same surviving Bronze row,
    so the pairing needs no join.
    """
    bronze = bronze_tables(Lakehouse(spark, tables))
    names = [name for name, _ in SILVER_FIELDS]
    frames = []
    for spec in SOURCES:
        raw = bronze[spec.table]
        if spec.latest_per:
            raw = keep_latest(raw, spec.latest_per, spec.latest_by)
        strict = silver_columns(spec, STRICT)
        traced = silver_columns(spec, TRACED)[: len(names)]
        pairs = raw.select(*[s.alias(f"s_{n}") for s, n in zip(strict, names)],
                           *[t.alias(f"t_{n}") for t, n in zip(traced, names)])
        agg = pairs.agg(F.count(F.lit(1)).alias("total_rows"),
                        *[F.count_if(~F.col(f"s_{n}").eqNullSafe(F.col(f"t_{n}"))).alias(n) for n in names])
        frames.append(agg.select(
            F.lit(spec.system).alias("SOURCE_SYSTEM"),
            F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("changed_rows"))
                                for n in names])).alias("x"),
            "total_rows",
        ).select("SOURCE_SYSTEM", "x.column_name", "x.changed_rows", "total_rows"))
    return _union(frames).where(F.col("changed_rows") > 0)
