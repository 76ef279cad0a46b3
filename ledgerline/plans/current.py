"""Current invoices across all sources, and the invoices that lack required fields."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.conform import conform
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.plans.silver import bronze_tables, sap_current_state_frame, silver_branch, silver_frame
from ledgerline.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from ledgerline.sources.specs import BAAN, ORACLE, SAP, STRICT, WORKDAY, SourceSpec
from ledgerline.tables import Lakehouse


def newest_extracts(bronze: DataFrame, spec: SourceSpec) -> DataFrame:
    """The newest row per invoice id of a feed that sends invoices again.

    Newest by creation time (NULL is newest), then landing time, then by comparing all
    columns from left to right. Rows without an id cannot be matched: all stay, exact repeats once.
    """
    window = Window.partitionBy(spec.id_column).orderBy(
        F.col(spec.event_time).desc_nulls_first(), F.desc("loaded_at"), F.struct(*bronze.columns).desc())
    known = bronze.where(F.col(spec.id_column).isNotNull()).withColumn("__age", F.row_number().over(window))
    return known.where("__age = 1").drop("__age").unionByName(bronze.where(F.col(spec.id_column).isNull()).distinct())


def current_invoices_frame(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """One row per invoice in Silver form: no superseded change events, re-extracts or resends."""
    parts = [sap_current_state_frame(bronze[SAP.table]), silver_branch(bronze[BAAN.table], BAAN, STRICT)]
    parts += [conform(newest_extracts(bronze[spec.table], spec), spec, STRICT) for spec in (ORACLE, WORKDAY)]
    return reduce(DataFrame.unionByName, parts)


def current_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """Store one current row per invoice of all four sources, replacing the last version, and return the rows."""
    lh = Lakehouse(spark, tables)
    lh.store.replace(current_invoices_frame(bronze_tables(lh)), "current_invoices", partition_by=["SOURCE_SYSTEM"])
    return lh.store.read("current_invoices", SILVER_SCHEMA)


def incomplete_invoices(spark: SparkSession, tables: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Silver invoices with a NULL in a required column, and the names of those columns.

    Required columns are those that ``source_column_map`` marks for the invoice's source, or ``columns``
    for all sources.
    """
    silver = silver_frame(spark, tables)
    if columns is None:
        required = Lakehouse(spark, tables).read("source_column_map").where(
            F.col("required") & F.col("target_column").isNotNull()).groupBy(
            F.col("source_system").alias("__source")).agg(F.collect_set("target_column").alias("__required"))
        silver = silver.join(broadcast_if_small(required), F.col("SOURCE_SYSTEM") == F.col("__source"))
    else:
        silver = silver.withColumn("__required", F.array(*map(F.lit, columns)).cast("array<string>"))
    missing = F.array_compact(F.array(*[
        F.when(F.col(name).isNull() & F.array_contains("__required", name), F.lit(name)) for name in SILVER_COLUMNS]))
    return silver.withColumn("missing_columns", missing).where(F.size("missing_columns") > 0).select(
        "SOURCE_SYSTEM", "INVOICE_ID", "INVOICE_NUMBER", "VENDOR_ID", "CREATED_AT", "missing_columns")
