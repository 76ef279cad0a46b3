"""Feed health: staleness, late arrivals, Baan resends and SAP approval cycle times."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timeparts import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    floor_div,
    micros_between,
    month_start,
    whole_minutes_between,
)
from ledgerline.operators.dedup import newest_struct
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.plans.silver import bronze_tables
from ledgerline.sources.specs import BAAN, SAP, SOURCES
from ledgerline.tables import Lakehouse


DEFAULT_FRESHNESS_AS_OF = "2025-07-01 00:00:00"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def source_freshness_frame(lh: Lakehouse, bronze: dict[str, DataFrame],
                           as_of: str = DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """Each registered feed's staleness at ``as_of`` against its allowed lag."""
    bound = F.lit(as_of).cast("timestamp_ntz")
    last = _union([
        bronze[spec.table].where(F.col("loaded_at") <= bound)
        .agg(F.max("loaded_at").alias("last_loaded_at"))
        .select(F.lit(spec.system).alias("__system"), "last_loaded_at")
        for spec in SOURCES
    ])
    feeds = lh.read("source_feeds")
    joined = feeds.join(last, feeds["source_system"] == last["__system"], "left")
    lag = whole_minutes_between(F.col("last_loaded_at"), bound)
    return joined.select(
        "source_system", "last_loaded_at", lag.alias("lag_minutes"), "max_lag_minutes",
        F.coalesce(lag > F.col("max_lag_minutes"), F.lit(True)).alias("stale"),
    )


def source_freshness(spark: SparkSession, tables: str, as_of: str = DEFAULT_FRESHNESS_AS_OF) -> DataFrame:
    """Each registered feed's staleness at ``as_of`` against its allowed lag."""
    lh = Lakehouse(spark, tables)
    return source_freshness_frame(lh, bronze_tables(lh), as_of)


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Rows per feed and landing day, and how many landed later than the feed's allowed lag."""
    lh = Lakehouse(spark, tables)
    bronze = bronze_tables(lh)
    landed = _union([
        bronze[spec.table].select(F.lit(spec.system).alias("SOURCE_SYSTEM"), "loaded_at",
                                  F.col(spec.event_time).alias("event_time"))
        for spec in SOURCES
    ])
    feeds = lh.read("source_feeds")
    lags = broadcast_if_small(feeds.groupBy(F.col("source_system").alias("__system"))
                              .agg(F.min("max_lag_minutes").alias("max_lag_minutes")), bounded_by=feeds)
    joined = landed.join(lags, landed["SOURCE_SYSTEM"] == lags["__system"], "left")
    delay = micros_between(F.col("event_time"), F.col("loaded_at"))
    late = F.coalesce(delay > F.col("max_lag_minutes").cast("bigint") * MICROS_PER_MINUTE, F.lit(False))
    return joined.groupBy("SOURCE_SYSTEM", F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(delay).alias("__max_delay"),
    ).select("SOURCE_SYSTEM", "load_date", "rows", "late_rows",
             floor_div(F.col("__max_delay"), MICROS_PER_MINUTE).alias("max_delay_minutes"))


def baan_resend_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per resent Baan reference: copies, creation span and the copy that survives."""
    baan = Lakehouse(spark, tables).read(BAAN.table).where(F.col("ban_invoice_ref").isNotNull())
    newest = newest_struct(BAAN.latest_by)
    return baan.groupBy("ban_invoice_ref").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ban_created").alias("first_created"),
        F.max("ban_created").alias("last_created"),
        F.count_if(F.col("ban_created").isNull()).alias("null_created"),
        F.max(newest).alias("__newest"),
    ).where(F.col("copies") >= 2).select(
        "ban_invoice_ref", "copies", "first_created", "last_created", "null_created",
        F.col("__newest.__o1").alias("surviving_id"))


def approval_cycle_time(spark: SparkSession, tables: str) -> DataFrame:
    """Hours from capture to first approval of SAP invoices, per company code and month."""
    sap = Lakehouse(spark, tables).read(SAP.table)
    approved = F.col("sap_status") == "APPROVED"
    per_invoice = sap.groupBy("sap_invoice_id").agg(
        F.min(F.struct("cdc_seq", "cdc_ts", "sap_created_at", "sap_company_code")).alias("first"),
        F.min(F.when(approved, F.struct("cdc_seq", "cdc_ts"))).alias("approval"),
    )
    hours = micros_between(F.col("first.cdc_ts"), F.col("approval.cdc_ts")).cast("double") / MICROS_PER_HOUR
    return per_invoice.select(
        F.col("first.sap_company_code").alias("sap_company_code"),
        month_start(F.to_date(F.col("first.sap_created_at"))).alias("month"),
        F.col("approval").isNotNull().alias("is_approved"),
        hours.alias("hours"),
    ).groupBy("sap_company_code", "month").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if("is_approved").alias("approved"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )
