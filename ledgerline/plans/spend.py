"""Spend and payables reports in the invoice currency and in USD."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.timeparts import month_start
from ledgerline.operators.lookups import convert_currency
from ledgerline.plans.current import current_invoices_frame
from ledgerline.plans.gold import gold_frame, with_high_value
from ledgerline.plans.silver import bronze_tables, silver_frame
from ledgerline.tables import Lakehouse


DEFAULT_AGING_AS_OF = "2025-06-30"


def open_payables_aging(spark: SparkSession, tables: str, as_of: str = DEFAULT_AGING_AS_OF) -> DataFrame:
    """Invoices by days past due at ``as_of``, per source, bucket and currency."""
    day = F.lit(as_of).cast("date")
    silver = silver_frame(spark, tables).where(F.col("INVOICE_DATE") <= day)
    overdue = F.datediff(day, F.col("DUE_DATE"))
    bucket = (F.when(F.col("DUE_DATE").isNull(), "no_due_date")
              .when(overdue <= 0, "not_due").when(overdue <= 30, "1-30")
              .when(overdue <= 60, "31-60").when(overdue <= 90, "61-90").otherwise("over_90"))
    return silver.groupBy("SOURCE_SYSTEM", bucket.alias("bucket"), "CURRENCY_CODE").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("INVOICE_AMOUNT").cast("decimal(28,2)").alias("amount"))


def _gold_fx(spark: SparkSession, tables: str, keep_match_info: bool = False) -> DataFrame:
    lh = Lakehouse(spark, tables)
    return convert_currency(silver_frame(spark, tables), lh.read("fx_rates"), keep_match_info)


def currency_mix_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """Each source's currency mix by invoice count and by USD value."""
    per_currency = _gold_fx(spark, tables).groupBy("SOURCE_SYSTEM", "CURRENCY_CODE").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("AMOUNT_USD").cast("decimal(28,2)").alias("amount_usd"))
    w = Window.partitionBy("SOURCE_SYSTEM")
    total_rows = F.sum("rows").over(w)
    total_usd = F.sum("amount_usd").over(w)
    return per_currency.select(
        "SOURCE_SYSTEM", "CURRENCY_CODE", "rows",
        (F.col("rows").cast("double") / total_rows.cast("double")).alias("row_share"),
        "amount_usd",
        F.when(total_usd != 0, F.col("amount_usd").cast("double") / total_usd.cast("double")).alias("usd_share"),
    )


def monthly_spend_usd(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly USD spend per source and unified account from Gold."""
    gold = gold_frame(Lakehouse(spark, tables))
    return gold.groupBy("SOURCE_SYSTEM", month_start(F.col("INVOICE_DATE")).alias("month"), "UNIFIED_ACCOUNT").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("AMOUNT_USD").cast("decimal(28,2)").alias("amount_usd"),
        F.count_if(F.col("AMOUNT_USD").isNull()).alias("unpriced"),
    )


def top_vendors_by_spend(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """The ``top`` vendors by USD spend per source and calendar year."""
    fx = _gold_fx(spark, tables).where(
        F.col("VENDOR_ID").isNotNull() & F.col("INVOICE_DATE").isNotNull() & F.col("AMOUNT_USD").isNotNull())
    per_vendor = fx.groupBy("SOURCE_SYSTEM", F.year("INVOICE_DATE").alias("year"), "VENDOR_ID").agg(
        F.sum("AMOUNT_USD").cast("decimal(28,2)").alias("amount_usd"), F.count(F.lit(1)).alias("invoices"))
    w = Window.partitionBy("SOURCE_SYSTEM", "year").orderBy(F.col("amount_usd").desc(), F.col("VENDOR_ID").asc())
    ranked = per_vendor.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("SOURCE_SYSTEM", "year", F.col("rank").cast("int"), "VENDOR_ID", "amount_usd", "invoices")


def high_value_by_vendor(spark: SparkSession, tables: str) -> DataFrame:
    """Flagged high-value invoices per vendor and source."""
    lh = Lakehouse(spark, tables)
    flagged = with_high_value(silver_frame(spark, tables), lh.read("fx_rates")).where(F.col("HIGH_VALUE"))
    return flagged.groupBy("SOURCE_SYSTEM", "VENDOR_ID").agg(
        F.count(F.lit(1)).alias("flagged"),
        F.sum("AMOUNT_USD").cast("decimal(28,2)").alias("amount_usd"),
        F.max("AMOUNT_USD").alias("largest_usd"),
        F.max("INVOICE_DATE").alias("last_invoice_date"),
    )


def unpriced_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """Why Silver invoices have no USD amount, per source, currency and month."""
    fx = _gold_fx(spark, tables, keep_match_info=True).where(F.col("AMOUNT_USD").isNull())
    reason = (F.when(F.col("CURRENCY_CODE").isNull(), "null_currency")
              .when(F.col("INVOICE_DATE").isNull(), "null_date")
              .when(F.col("INVOICE_AMOUNT").isNull(), "null_amount")
              .when(F.col("__rate_ambiguous"), "ambiguous_rate")
              .otherwise("no_rate"))
    return fx.groupBy("SOURCE_SYSTEM", "CURRENCY_CODE", month_start(F.col("INVOICE_DATE")).alias("month"),
                      reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def approx_amount_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per source and currency."""
    silver = silver_frame(spark, tables).where(F.col("INVOICE_AMOUNT").isNotNull())
    q = F.percentile_approx(F.col("INVOICE_AMOUNT").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return silver.groupBy("SOURCE_SYSTEM", "CURRENCY_CODE").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q")
    ).select("SOURCE_SYSTEM", "CURRENCY_CODE", "rows",
             F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


DEFAULT_FORECAST_WEEKS = 13


def cash_requirements_forecast(spark: SparkSession, tables: str, as_of: str = DEFAULT_AGING_AS_OF,
                               weeks: int = DEFAULT_FORECAST_WEEKS) -> DataFrame:
    """Amounts falling due per week over the next ``weeks`` weeks, per source and currency.

    Each current invoice counts once, whatever its number of change events and re-extracts. Input: Gold rows with ``as_of <= DUE_DATE < as_of + 7 * weeks`` days. Weeks start on
    Monday. ``amount`` is in the invoice currency, ``amount_usd`` sums the priced rows,
    ``approved_usd`` only the approved ones, ``unpriced`` counts rows without a USD amount.
    """
    day = F.lit(as_of).cast("date")
    lh = Lakehouse(spark, tables)
    gold = gold_frame(lh, current_invoices_frame(bronze_tables(lh))).where(
        (F.col("DUE_DATE") >= day) & (F.col("DUE_DATE") < F.date_add(day, 7 * weeks)))
    approved = F.col("APPROVAL_STATUS") == "APPROVED"
    return gold.groupBy("SOURCE_SYSTEM", F.date_trunc("week", F.col("DUE_DATE")).cast("date").alias("due_week"),
                        "CURRENCY_CODE").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("INVOICE_AMOUNT").cast("decimal(28,2)").alias("amount"),
        F.sum("AMOUNT_USD").cast("decimal(28,2)").alias("amount_usd"),
        F.sum(F.when(approved, F.col("AMOUNT_USD"))).cast("decimal(28,2)").alias("approved_usd"),
        F.count_if(F.col("AMOUNT_USD").isNull()).alias("unpriced"),
    )
