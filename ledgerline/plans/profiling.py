"""Column and code profiles of Silver that watch feed quality over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.terms import term_days
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.plans.silver import silver_frame
from ledgerline.sources.specs import TRACED
from ledgerline.tables import Lakehouse


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """NULLs, distinct values and longest text of every Silver column, per source.

    Values are unpivoted to ``(source, column, value)`` and counted per value
    first, so the distinct counts of all columns come out of two aggregations
    that both combine partially on the map side.
    """
    silver = silver_frame(spark, tables)
    fields = [f for f in silver.schema.fields if f.name != "SOURCE_SYSTEM"]
    cells = silver.select("SOURCE_SYSTEM", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("string").alias("v"),
                 F.lit(f.dataType.simpleString() == "string").alias("is_text"))
        for f in fields])).alias("c")).select("SOURCE_SYSTEM", "c.*")
    per_value = cells.groupBy("SOURCE_SYSTEM", "column_name", "is_text", "v").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("SOURCE_SYSTEM", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.count("v").alias("distinct_count"),
        F.max(F.when(F.col("is_text"), F.length("v"))).alias("max_length"),
    ).select("SOURCE_SYSTEM", "column_name", F.col("rows").cast("bigint"),
             F.col("null_count").cast("bigint"), "distinct_count", F.col("max_length").cast("int"))


def terms_due_date_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Per source and terms value: rows whose due date disagrees with the terms."""
    silver = silver_frame(spark, tables)
    days = term_days(F.col("PAYMENT_TERMS"))
    checked = days.isNotNull() & F.col("INVOICE_DATE").isNotNull() & F.col("DUE_DATE").isNotNull()
    gap = F.datediff(F.col("DUE_DATE"), F.col("INVOICE_DATE"))
    return silver.groupBy("SOURCE_SYSTEM", "PAYMENT_TERMS").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(checked).alias("checked"),
        F.count_if(checked & (gap != days)).alias("mismatched"),
        F.count_if(F.col("DUE_DATE") < F.col("INVOICE_DATE")).alias("due_before_invoice"),
    )


def po_coverage_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Share of invoices per source that carry a purchase order."""
    silver = silver_frame(spark, tables)
    return silver.groupBy("SOURCE_SYSTEM").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("PO_NUMBER").isNotNull()).alias("with_po"),
    ).withColumn("po_share", F.col("with_po").cast("double") / F.col("rows").cast("double"))


def cross_source_number_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice numbers used by more than one source."""
    silver = silver_frame(spark, tables).where(F.col("INVOICE_NUMBER").isNotNull())
    return silver.groupBy("INVOICE_NUMBER").agg(
        F.array_sort(F.collect_set("SOURCE_SYSTEM")).alias("sources"),
        F.count(F.lit(1)).alias("rows"),
    ).where(F.size("sources") >= 2)


def company_code_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Traced Silver per source and company, org or tenant code, with status counts."""
    traced = silver_frame(spark, tables, TRACED)
    status = F.col("APPROVAL_STATUS")
    return traced.groupBy("SOURCE_SYSTEM", "SOURCE_IDENTIFIER").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(status == "APPROVED").alias("approved"),
        F.count_if(status == "PENDING").alias("pending"),
    ).withColumn("other", F.col("rows") - F.col("approved") - F.col("pending"))


def unmapped_gl_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """GL codes in Silver missing from the chart-of-accounts cross-reference, with volume."""
    lh = Lakehouse(spark, tables)
    codes = silver_frame(spark, tables).where(F.col("GL_ACCOUNT").isNotNull()) \
        .groupBy("SOURCE_SYSTEM", "GL_ACCOUNT").agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("INVOICE_DATE").alias("first_invoice_date"),
            F.max("INVOICE_DATE").alias("last_invoice_date"))
    mapped = broadcast_if_small(lh.read("gl_account_map").select("source_system", "gl_account").distinct())
    return codes.join(mapped, (codes["SOURCE_SYSTEM"] == mapped["source_system"])
                      & (codes["GL_ACCOUNT"] == mapped["gl_account"]), "left_anti")


def unmapped_cost_centers(spark: SparkSession, tables: str) -> DataFrame:
    """Cost centers in Silver missing from the reconciliation table, with volume."""
    lh = Lakehouse(spark, tables)
    codes = silver_frame(spark, tables).where(F.col("COST_CENTER").isNotNull()) \
        .groupBy("SOURCE_SYSTEM", "COST_CENTER").agg(F.count(F.lit(1)).alias("rows"))
    mapped = broadcast_if_small(lh.read("cost_center_map").select("source_system", "cost_center").distinct())
    return codes.join(mapped, (codes["SOURCE_SYSTEM"] == mapped["source_system"])
                      & (codes["COST_CENTER"] == mapped["cost_center"]), "left_anti")
