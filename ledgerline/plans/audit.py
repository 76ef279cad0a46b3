"""What auditors ask for: a sample by monetary unit, and balances rolled forward month by month."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.timeparts import month_start
from ledgerline.operators.conform import silver_columns
from ledgerline.operators.lookups import convert_currency
from ledgerline.operators.running import with_running_total
from ledgerline.plans.current import current_invoices_frame
from ledgerline.plans.gold_history import invoice_key, version
from ledgerline.plans.silver import bronze_tables
from ledgerline.schemas import SILVER_COLUMNS
from ledgerline.sources.specs import SAP, SOURCES, STRICT, SourceSpec
from ledgerline.tables import Lakehouse

INTERVAL_USD = Decimal("500000.00")
START_USD = Decimal("250000.00")
SAMPLED = ["SOURCE_SYSTEM", "INVOICE_ID", "INVOICE_NUMBER", "VENDOR_ID", "VENDOR_NAME", "INVOICE_DATE", "INVOICE_AMOUNT",
           "CURRENCY_CODE", "AMOUNT_USD"]


def monetary_unit_sample(invoices: DataFrame, interval: Decimal = INTERVAL_USD, start: Decimal = START_USD,
                         slices: int | None = None) -> DataFrame:
    """The ``invoices`` that hold one of the dollars ``start``, ``start + interval``, ``start + 2 * interval`` ...

    Dollars are counted through all invoices with a positive ``AMOUNT_USD``, ordered by source, invoice id and the other
    Silver columns. An invoice's chance grows with its amount, and one of ``interval`` or more is always
    selected. ``hits`` is the number of such dollars it holds. The order of the input plays no part.
    """
    if not 0 < start <= interval:
        raise ValueError("start must be above 0 and at most interval")
    order = ["SOURCE_SYSTEM", "INVOICE_ID", *[c for c in SILVER_COLUMNS if c not in ("SOURCE_SYSTEM", "INVOICE_ID")]]
    counted = with_running_total(invoices.where("AMOUNT_USD > 0"), order, "AMOUNT_USD", "cumulative_usd", SAMPLED, slices)

    def points_up_to(total: str) -> str:  # whole numbers only, so nothing is rounded
        return f"(({total} + {interval - start}BD) div {interval}BD)"

    hits = F.expr(f"{points_up_to('cumulative_usd')} - {points_up_to('(cumulative_usd - AMOUNT_USD)')}")
    return counted.withColumn("hits", hits).where("hits > 0")


def audit_sample(spark: SparkSession, tables: str, interval: Decimal = INTERVAL_USD, start: Decimal = START_USD) -> DataFrame:
    """Draw the auditors' sample from the current invoices of all sources."""
    lh = Lakehouse(spark, tables)
    return monetary_unit_sample(convert_currency(current_invoices_frame(bronze_tables(lh)), lh.read("fx_rates")), interval, start)


def month_end_states(bronze: DataFrame, spec: SourceSpec) -> DataFrame:
    """The last version of each invoice in every month in which it has one, and whether the invoice is ``present`` then."""
    began = F.col(spec.event_time)
    last = bronze.where(invoice_key(spec).isNotNull() & began.isNotNull()).groupBy(
        invoice_key(spec).alias("INVOICE_KEY"), month_start(began).alias("month")).agg(F.max(version(bronze, spec)).alias("last"))
    present = F.coalesce(F.col("cdc_op") != "D", F.lit(True)) if spec is SAP else F.lit(True)
    return last.select("INVOICE_KEY", "month", "last.row.*").select(
        "INVOICE_KEY", "month", present.alias("present"), *silver_columns(spec, STRICT)
    ).select("SOURCE_SYSTEM", "INVOICE_KEY", "month", "present", "INVOICE_DATE", "INVOICE_AMOUNT", "CURRENCY_CODE")


def rolled_forward(states: DataFrame) -> DataFrame:
    """Monthly balances per source from ``SOURCE_SYSTEM, INVOICE_KEY, month, present, AMOUNT_USD``.

    An invoice has at most one state a month, so the window per invoice stays small however often it was sent.
    """
    invoice = Window.partitionBy("SOURCE_SYSTEM", "INVOICE_KEY").orderBy("month")
    usd = F.when(F.col("present"), F.coalesce("AMOUNT_USD", F.lit(0).cast("decimal(18,2)"))).otherwise(F.lit(0).cast("decimal(18,2)"))
    moves = states.withColumn("usd", usd).select(
        "SOURCE_SYSTEM", "month", "present", "usd", F.lag("present", 1, False).over(invoice).alias("was_present"),
        F.coalesce(F.lag("usd").over(invoice), F.lit(0)).alias("was_usd"))
    kinds = {"added": F.col("present") & ~F.col("was_present"), "removed": ~F.col("present") & F.col("was_present"),
             "changed": F.col("present") & F.col("was_present") & (F.col("usd") != F.col("was_usd"))}
    moved = {"added": F.col("usd"), "removed": F.col("was_usd"), "changed": F.col("usd") - F.col("was_usd")}
    months = moves.groupBy("SOURCE_SYSTEM", "month").agg(
        *[F.count_if(which).alias(f"{kind}_invoices") for kind, which in kinds.items()],
        *[F.sum(F.when(which, moved[kind]).otherwise(0)).cast("decimal(28,2)").alias(f"{kind}_usd") for kind, which in kinds.items()])
    net = F.col("added_usd") - F.col("removed_usd") + F.col("changed_usd")
    so_far = F.sum(net).over(Window.partitionBy("SOURCE_SYSTEM").orderBy("month"))
    return months.select(
        "SOURCE_SYSTEM", "month", (so_far - net).cast("decimal(28,2)").alias("opening_usd"),
        *[f"{kind}_{what}" for kind in kinds for what in ("invoices", "usd")], so_far.cast("decimal(28,2)").alias("closing_usd"))


def roll_forward(bronze: Mapping[str, DataFrame], rates: DataFrame) -> DataFrame:
    states = reduce(DataFrame.unionByName, [month_end_states(bronze[spec.table], spec) for spec in SOURCES])
    return rolled_forward(convert_currency(states, rates))


def payables_rollforward(spark: SparkSession, tables: str) -> DataFrame:
    """Roll recorded invoices forward from each month's opening to its closing balance in USD, per source.

    A month's invoices are ``added`` when they exist at its end only, ``removed`` when at its start only, and ``changed`` when
    their amounts differ. Opening + added - removed + changed gives closing, which the next row opens with. Invoices without
    a USD amount count with 0. Months in which a source sent no version have no row.
    """
    lh = Lakehouse(spark, tables)
    return roll_forward(bronze_tables(lh), lh.read("fx_rates"))
