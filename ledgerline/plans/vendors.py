"""Vendor views: duplicate-payment suspects, name consistency, the vendor dimension,
cross-source entities and the vendors that dominate each feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import normalize_name
from ledgerline.functions.timeparts import month_start
from ledgerline.operators.graph import connected_components
from ledgerline.operators.lookups import convert_currency
from ledgerline.plans.current import current_invoices_frame
from ledgerline.plans.silver import bronze_tables, silver_frame
from ledgerline.tables import Lakehouse


def duplicate_payment_suspects(spark: SparkSession, tables: str) -> DataFrame:
    """Invoice groups with the same vendor name, date, amount and currency under different ids.

    Only rows whose date, amount and currency occur on two or more different invoices reach the
    name UDF. These are found from the first and last invoice of each group, so an amount that
    very many invoices share takes no more memory than others.
    """
    silver = silver_frame(spark, tables).where(
        F.col("VENDOR_NAME").isNotNull() & F.col("INVOICE_DATE").isNotNull()
        & F.col("INVOICE_AMOUNT").isNotNull() & F.col("CURRENCY_CODE").isNotNull())
    keys = ["INVOICE_DATE", "INVOICE_AMOUNT", "CURRENCY_CODE"]
    pair = F.struct("SOURCE_SYSTEM", "INVOICE_ID")
    alike = silver.groupBy(*keys).agg(F.min(pair).alias("first"), F.max(pair).alias("last")).where(
        ~F.col("first").eqNullSafe(F.col("last")))
    keyed = silver.join(alike, keys, "left_semi").select(
        normalize_name(F.col("VENDOR_NAME")).alias("vendor_name_norm"), *keys, pair.alias("pair"))
    grouped = keyed.groupBy("vendor_name_norm", *keys).agg(F.collect_set("pair").alias("pairs"))
    refs = F.transform("pairs", lambda p: F.concat(p["SOURCE_SYSTEM"], F.lit(":"),
                                                   F.coalesce(p["INVOICE_ID"], F.lit(""))))
    return grouped.where(F.size("pairs") >= 2).select(
        "vendor_name_norm", *keys, F.size("pairs").cast("bigint").alias("invoice_count"),
        F.array_sort(refs).alias("invoice_refs"))


def vendor_name_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Vendor ids with differing names, and whether the differences are only cosmetic."""
    silver = silver_frame(spark, tables).where(F.col("VENDOR_ID").isNotNull() & F.col("VENDOR_NAME").isNotNull())
    names = silver.select("SOURCE_SYSTEM", "VENDOR_ID", "VENDOR_NAME").distinct()
    keyed = names.withColumn("vendor_name_norm", normalize_name(F.col("VENDOR_NAME")))
    return keyed.groupBy("SOURCE_SYSTEM", "VENDOR_ID").agg(
        F.count(F.lit(1)).alias("name_count"),
        F.array_sort(F.collect_list("VENDOR_NAME")).alias("variants"),
        F.size(F.collect_set("vendor_name_norm")).cast("bigint").alias("normalized_count"),
    ).where(F.col("name_count") >= 2)


def vendor_dimension(spark: SparkSession, tables: str) -> DataFrame:
    """One row per vendor and source: current name, activity span and invoice count."""
    silver = silver_frame(spark, tables).where(F.col("VENDOR_ID").isNotNull())
    named = F.when(F.col("VENDOR_NAME").isNotNull(),
                   F.struct(F.col("CREATED_AT").isNotNull().alias("dated"), F.col("CREATED_AT").alias("t"),
                            F.col("VENDOR_NAME").alias("name")))
    return silver.groupBy("SOURCE_SYSTEM", "VENDOR_ID").agg(
        F.max(named).alias("__latest"),
        F.min("INVOICE_DATE").alias("first_invoice_date"),
        F.max("INVOICE_DATE").alias("last_invoice_date"),
        F.count(F.lit(1)).alias("invoices"),
    ).select("SOURCE_SYSTEM", "VENDOR_ID", F.col("__latest.name").alias("vendor_name"),
             "first_invoice_date", "last_invoice_date", "invoices")


def approx_distinct_vendors(spark: SparkSession, tables: str) -> DataFrame:
    """HyperLogLog estimate of distinct vendors per source and month (about 1% error)."""
    silver = silver_frame(spark, tables)
    return silver.groupBy("SOURCE_SYSTEM", month_start(F.col("INVOICE_DATE")).alias("month")).agg(
        F.approx_count_distinct("VENDOR_ID", rsd=0.01).cast("double").alias("approx_vendors"))


def approx_frequent_vendors(spark: SparkSession, tables: str, min_share: float = 0.01) -> DataFrame:
    """Vendors holding at least ``min_share`` of a source's invoices.

    Counts come from a map-side-combined aggregation per (source, vendor); per
    task memory is bounded by Spark's spilling aggregation rather than by the
    number of vendors, and the shares are exact.
    """
    silver = silver_frame(spark, tables).where(F.col("VENDOR_ID").isNotNull())
    per_vendor = silver.groupBy("SOURCE_SYSTEM", "VENDOR_ID").agg(F.count(F.lit(1)).alias("n"))
    # One row per source system: bounded by the configured feeds, so broadcast directly.
    totals = F.broadcast(per_vendor.groupBy(F.col("SOURCE_SYSTEM").alias("__system"))
                         .agg(F.sum("n").alias("total")))
    joined = per_vendor.join(totals, per_vendor["SOURCE_SYSTEM"] == totals["__system"])
    share = F.col("n").cast("double") / F.col("total").cast("double")
    return joined.select("SOURCE_SYSTEM", "VENDOR_ID", share.alias("approx_share")) \
        .where(F.col("approx_share") >= min_share)


def vendor_entity_resolution(spark: SparkSession, tables: str) -> DataFrame:
    """Vendor entities: vendor ids of any source linked through shared normalized names."""
    silver = silver_frame(spark, tables).where(F.col("VENDOR_ID").isNotNull())
    node = F.concat(F.col("SOURCE_SYSTEM"), F.lit(":"), F.col("VENDOR_ID"))
    pairs = silver.select("SOURCE_SYSTEM", "VENDOR_ID", node.alias("node"), "VENDOR_NAME").distinct()
    edges = pairs.where(F.col("VENDOR_NAME").isNotNull()) \
        .select("node", normalize_name(F.col("VENDOR_NAME")).alias("key"))
    nodes = pairs.select("SOURCE_SYSTEM", "VENDOR_ID", "node").distinct()
    components = connected_components(edges, nodes)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(components, "node").join(sizes, "component").select(
        "SOURCE_SYSTEM", "VENDOR_ID", F.col("component").alias("component_id"), "component_size")


def vendor_entity_spend(spark: SparkSession, tables: str) -> DataFrame:
    """Yearly USD spend per vendor entity across all sources, each current invoice counting once."""
    lh = Lakehouse(spark, tables)
    invoices = convert_currency(current_invoices_frame(bronze_tables(lh)).where(F.col("VENDOR_ID").isNotNull()), lh.read("fx_rates"))
    entities = vendor_entity_resolution(spark, tables).select("SOURCE_SYSTEM", "VENDOR_ID", "component_id")
    # Spend is added up per vendor and year before it meets the entities.
    vendor = ["SOURCE_SYSTEM", "VENDOR_ID", "year"]
    yearly = invoices.withColumn("year", F.year("INVOICE_DATE")).groupBy(*vendor).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("AMOUNT_USD").alias("amount_usd"),
        F.count_if(F.col("AMOUNT_USD").isNull()).alias("unpriced"))
    return yearly.join(entities, ["SOURCE_SYSTEM", "VENDOR_ID"]).groupBy("component_id", "year").agg(
        F.array_sort(F.collect_set("SOURCE_SYSTEM")).alias("sources"), F.count(F.lit(1)).alias("vendor_ids"),
        F.sum("invoices").alias("invoices"), F.sum("amount_usd").cast("decimal(28,2)").alias("amount_usd"),
        F.sum("unpriced").alias("unpriced"))
