"""Vendors whose payment terms differ between sources or change over time.

A vendor is an entity: all vendor ids that belong together, in any source. Terms are compared by the days they grant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.terms import term_days
from ledgerline.operators.conform import silver_columns
from ledgerline.plans.silver import bronze_tables, build_silver
from ledgerline.plans.vendors import vendor_entity_resolution
from ledgerline.sources.specs import SOURCES, STRICT
from ledgerline.tables import Lakehouse

VENDOR = ["component_id", "SOURCE_SYSTEM"]


def changes_in_order(entries: DataFrame) -> DataFrame:
    """``changes`` and ``last_change`` per vendor and source, from ``entries`` with ``valid_from`` and ``days``.

    Entries follow each other by time, then days; each that differs from the one before is a change. They are compared
    day by day first, then the days of the calendar with each other, so no task holds all entries of a vendor.
    """
    entry = F.struct("valid_from", "days")
    daily = Window.partitionBy(*VENDOR, "date").orderBy("valid_from", "days")
    within = entries.withColumn("date", F.to_date("valid_from")).withColumn("before", F.lag("days").over(daily)).groupBy(*VENDOR, "date").agg(
        F.count_if(F.col("before") != F.col("days")).alias("changes"),
        F.max(F.when(F.col("before") != F.col("days"), F.col("valid_from"))).alias("last_change"),
        F.min(entry).alias("first"), F.max(entry).alias("last"))
    between = within.withColumn("before", F.lag("last.days").over(Window.partitionBy(*VENDOR).orderBy("date")))
    changed = F.coalesce(F.col("before") != F.col("first.days"), F.lit(False))
    return between.groupBy(*VENDOR).agg(
        (F.sum("changes") + F.count_if(changed)).alias("changes"),
        F.max(F.greatest("last_change", F.when(changed, F.col("first.valid_from")))).alias("last_change"))


def terms_entries(bronze: dict[str, DataFrame]) -> DataFrame:
    """``SOURCE_SYSTEM, VENDOR_ID, INVOICE_KEY, days, valid_from``: when each invoice version granted so many days first."""
    frames = []
    for spec in SOURCES:
        key = F.col(spec.latest_per[0] if spec.latest_per else spec.id_column).cast("string")
        silver = silver_columns(spec, STRICT)
        frames.append(bronze[spec.table].select(key.alias("INVOICE_KEY"), F.col(spec.event_time).alias("valid_from"), *silver).select(
            "SOURCE_SYSTEM", "VENDOR_ID", "INVOICE_KEY", term_days(F.col("PAYMENT_TERMS")).alias("days"), "valid_from"))
    return reduce(DataFrame.unionByName, frames).where(
        "INVOICE_KEY is not null and valid_from is not null and days is not null and VENDOR_ID is not null").groupBy(
        "SOURCE_SYSTEM", "VENDOR_ID", "INVOICE_KEY", "days").agg(F.min("valid_from").alias("valid_from"))


def terms_drift(silver: DataFrame, entries: DataFrame, entities: DataFrame) -> DataFrame:
    """The term days of each drifting vendor per source, with the changes over time, see :func:`vendor_payment_terms_drift`."""
    of_vendor = silver.select("SOURCE_SYSTEM", "VENDOR_ID", term_days(F.col("PAYMENT_TERMS")).alias("days")).where(
        "days is not null and VENDOR_ID is not null").distinct()
    current = of_vendor.join(entities, ["SOURCE_SYSTEM", "VENDOR_ID"]).groupBy(*VENDOR).agg(F.array_sort(F.collect_set("days")).alias("term_days"))
    # An invoice may have moved between vendor ids of one entity.
    by_entity = entries.join(entities, ["SOURCE_SYSTEM", "VENDOR_ID"]).groupBy(*VENDOR, "INVOICE_KEY", "days").agg(F.min("valid_from").alias("valid_from"))
    rows = current.join(changes_in_order(by_entity), VENDOR, "left").withColumn("changes", F.coalesce("changes", F.lit(0)))
    drift = rows.groupBy("component_id").agg((F.count_distinct("term_days") > 1).alias("differs_between_sources"), F.sum("changes").alias("all_changes"))
    return rows.join(drift.where("differs_between_sources or all_changes > 0"), "component_id").select(
        "component_id", "SOURCE_SYSTEM", "term_days", "changes", "last_change", "differs_between_sources")


def vendor_payment_terms_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Vendors whose sources grant different payment terms, or whose terms changed from one invoice to the next."""
    bronze = bronze_tables(Lakehouse(spark, tables))
    entities = vendor_entity_resolution(spark, tables).select("SOURCE_SYSTEM", "VENDOR_ID", "component_id")
    return terms_drift(build_silver(bronze, STRICT), terms_entries(bronze), entities)
