"""Bringing stored Gold to corrected exchange rates without rebuilding it.

The old and the corrected rates are cut into ranges in which neither changes. Only ranges whose rate differs
matter: a stored row in one of them gets the new rate, amount and high-value flag. All other rows are copied
as they are. The changed ranges are few, so finding the rows takes one scan and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timeparts import month_start
from ledgerline.operators.lookups import broadcast_if_small, resolve_rates, usd_amount
from ledgerline.plans.gold import high_value_flag
from ledgerline.schemas import GOLD_COLUMNS
from ledgerline.tables import Lakehouse

GOLD_TABLE = "gold_invoices"


def changed_rates(before: DataFrame, after: DataFrame) -> DataFrame:
    """``currency, from_date, to_date, new_rate`` of every range of days whose rate differs.

    No rate and an ambiguous one are the same: NULL.
    """
    old, new = (resolve_rates(rates).select(F.col("currency_code").alias("currency"), "range_from", "range_to", "rate_to_usd") for rates in (before, after))
    days = old.unionByName(new).select("currency", F.explode(F.array("range_from", "range_to")).alias("from_date")).distinct()
    ranges = days.withColumn("to_date", F.lead("from_date").over(Window.partitionBy("currency").orderBy("from_date"))).where("to_date is not null")

    def rate_in(ranges: DataFrame, rates: DataFrame, name: str) -> DataFrame:
        rates = rates.select(F.col("currency").alias("rated"), "range_from", "range_to", F.col("rate_to_usd").alias(name))
        inside = (F.col("currency") == F.col("rated")) & (F.col("range_from") <= F.col("from_date")) & (F.col("range_to") >= F.col("to_date"))
        return ranges.join(rates, inside, "left").drop("rated", "range_from", "range_to")

    both = rate_in(rate_in(ranges, old, "old_rate"), new, "new_rate")
    return both.where(~F.col("old_rate").eqNullSafe(F.col("new_rate"))).drop("old_rate")


def restated(gold: DataFrame, changed: DataFrame) -> DataFrame:
    """``gold`` with ``restated`` (whether its rate changed) and ``NEW_RATE``, ``NEW_USD`` and ``NEW_FLAG``."""
    affected = (F.col("CURRENCY_CODE") == F.col("currency")) & (F.col("from_date") <= F.col("INVOICE_DATE")) & (F.col("INVOICE_DATE") < F.col("to_date"))
    found = gold.join(changed, affected, "left").withColumn("restated", F.col("currency").isNotNull())
    rate = F.when(F.col("INVOICE_AMOUNT").isNotNull(), F.col("new_rate"))
    new = {"NEW_RATE": F.when(F.col("restated"), rate).otherwise(F.col("RATE_TO_USD")),
           "NEW_USD": F.when(F.col("restated"), usd_amount(F.col("INVOICE_AMOUNT"), rate)).otherwise(F.col("AMOUNT_USD"))}
    return found.withColumns(new).withColumn(
        "NEW_FLAG", F.when(F.col("restated"), high_value_flag(F.col("NEW_USD"))).otherwise(F.col("HIGH_VALUE"))
    ).select(*GOLD_COLUMNS, "restated", *new, "NEW_FLAG")


def restate_gold(lh: Lakehouse, before: DataFrame, corrected: DataFrame) -> DataFrame:
    """Bring the stored Gold table from the rates ``before`` to the ``corrected`` ones and report what changed.

    The report has a row per ``SOURCE_SYSTEM``, ``CURRENCY_CODE`` and ``month`` with invoices whose USD amount differs: their number,
    both sums, and how many are of high value before and after. Unchanged rates write nothing and report nothing.
    """
    stored = lh.store.read(GOLD_TABLE, lh.store.stored_schema(GOLD_TABLE)).select(*GOLD_COLUMNS)
    changed = lh.store.replace(changed_rates(before, corrected), "changed_rates")
    rows = restated(stored, broadcast_if_small(changed))
    if not changed.isEmpty():
        renamed = {"RATE_TO_USD": "NEW_RATE", "AMOUNT_USD": "NEW_USD", "HIGH_VALUE": "NEW_FLAG"}
        lh.store.replace(rows.select(*[F.col(renamed.get(name, name)).alias(name) for name in GOLD_COLUMNS]), GOLD_TABLE, partition_by=["SOURCE_SYSTEM"])
    differing = rows.where(F.col("restated") & ~F.col("AMOUNT_USD").eqNullSafe(F.col("NEW_USD")))
    return differing.groupBy("SOURCE_SYSTEM", "CURRENCY_CODE", month_start(F.col("INVOICE_DATE")).alias("month")).agg(
        F.count("*").alias("invoices"), F.sum("AMOUNT_USD").cast("decimal(28,2)").alias("usd_before"),
        F.sum("NEW_USD").cast("decimal(28,2)").alias("usd_after"),
        F.count_if("HIGH_VALUE").alias("high_value_before"), F.count_if("NEW_FLAG").alias("high_value_after"))
