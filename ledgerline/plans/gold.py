"""The Gold layer: Silver plus USD amounts, unified accounts and cost centers,
normalized payment terms and the high-value flag.

Every enrichment is a left join with a lookup reduced to one row per key (or a
pure column expression), so Gold has exactly Silver's rows. Lookups with
conflicting keys or overlapping rate ranges are rejected before use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.terms import normalize_terms
from ledgerline.operators.lookups import (
    convert_currency,
    map_accounts,
    map_cost_centers,
    pad_cost_center,
)
from ledgerline.plans.silver import bronze_tables, build_silver, silver_frame
from ledgerline.schemas import GOLD_COLUMNS, SILVER_COLUMNS
from ledgerline.sources.specs import STRICT
from ledgerline.tables import Lakehouse

HIGH_VALUE_USD = 500_000  # invoices above this USD equivalent need manual review
MAX_HIGH_VALUE = 100  # more of these than the controller expects raise the alert


def high_value_flag(amount_usd: Column, threshold: int = HIGH_VALUE_USD) -> Column:
    """True above ``threshold`` USD, false at or below it, NULL without a USD amount."""
    return amount_usd > F.lit(threshold).cast("decimal(18,2)")


def with_fx(silver: DataFrame, rates: DataFrame) -> DataFrame:
    return convert_currency(silver, rates)


def with_high_value(silver: DataFrame, rates: DataFrame) -> DataFrame:
    fx = convert_currency(silver, rates)
    return fx.select(*SILVER_COLUMNS, "AMOUNT_USD", high_value_flag(F.col("AMOUNT_USD")).alias("HIGH_VALUE"))


def with_gold_columns(silver: DataFrame, rates: DataFrame, accounts: DataFrame, centers: DataFrame) -> DataFrame:
    """``silver``, with any further columns it has, and every Gold column."""
    df = convert_currency(silver, rates)
    df = map_accounts(df, accounts)
    df = map_cost_centers(df, centers)
    df = df.withColumn("PAYMENT_TERMS_NORM", normalize_terms(F.col("PAYMENT_TERMS")))
    return df.withColumn("HIGH_VALUE", high_value_flag(F.col("AMOUNT_USD")))


def enrich(silver: DataFrame, rates: DataFrame, accounts: DataFrame, centers: DataFrame) -> DataFrame:
    """Silver rows with every Gold column, in Gold column order."""
    return with_gold_columns(silver, rates, accounts, centers).select(*GOLD_COLUMNS)


# --- lookup validation -------------------------------------------------------------------------

def _fmt(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def lookup_problems(rates: DataFrame, accounts: DataFrame, centers: DataFrame) -> DataFrame:
    """Duplicate keys, overlapping rate ranges and gaps in rate coverage, one row each."""

    def dupes(df: DataFrame, table: str, keys: list[Column]) -> DataFrame:
        return (
            df.groupBy(F.concat_ws("|", *keys).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("problem"),
                    "key_value", "n")
        )

    dup_rates = dupes(rates, "fx_rates", [F.col("currency_code"), _fmt(F.col("valid_from"))])
    dup_accounts = dupes(accounts, "gl_account_map", [F.col("source_system"), F.col("gl_account")])
    dup_centers = dupes(centers, "cost_center_map", [F.col("source_system"), F.col("cost_center")])

    a, b = rates.alias("a"), rates.alias("b")
    overlaps = (
        a.join(b, (F.col("a.currency_code") == F.col("b.currency_code"))
               & (F.col("a.valid_from") < F.col("b.valid_from"))
               & (F.col("b.valid_from") < F.col("a.valid_to"))
               & (F.col("b.valid_from") < F.col("b.valid_to")))
        .select(F.lit("fx_rates").alias("table_name"), F.lit("overlap").alias("problem"),
                F.concat_ws("|", F.col("a.currency_code"), _fmt(F.col("a.valid_from")),
                            _fmt(F.col("b.valid_from"))).alias("key_value"),
                F.lit(2).cast("bigint").alias("n"))
        .distinct()
    )

    # Gaps: walk each currency's ranges by start date, tracking the furthest end so far.
    w = Window.partitionBy("currency_code").orderBy("valid_from", "valid_to") \
        .rowsBetween(Window.unboundedPreceding, -1)
    walked = rates.select("currency_code", "valid_from", "valid_to") \
        .withColumn("covered_to", F.max("valid_to").over(w))
    gaps = (
        walked.where(F.col("covered_to").isNotNull() & (F.col("valid_from") > F.col("covered_to")))
        .select(F.lit("fx_rates").alias("table_name"), F.lit("gap").alias("problem"),
                F.concat_ws("|", F.col("currency_code"), _fmt(F.col("covered_to"))).alias("key_value"),
                F.datediff(F.col("valid_from"), F.col("covered_to")).cast("bigint").alias("n"))
    )
    return dup_rates.unionByName(dup_accounts).unionByName(dup_centers) \
        .unionByName(overlaps).unionByName(gaps)


def lookup_table_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Problems in the rate, account and cost-center lookups that would multiply or lose invoices."""
    lh = Lakehouse(spark, tables)
    return lookup_problems(lh.read("fx_rates"), lh.read("gl_account_map"), lh.read("cost_center_map"))


# --- queries -----------------------------------------------------------------------------------

def gold_frame(lh: Lakehouse, silver: DataFrame | None = None) -> DataFrame:
    """Gold rows over ``silver`` (default: strict Silver from the Bronze folder).

    Conflicting lookup entries never reach the joins; they count as unmapped.
    """
    rates, accounts, centers = lh.read("fx_rates"), lh.read("gl_account_map"), lh.read("cost_center_map")
    if silver is None:
        silver = build_silver(bronze_tables(lh), STRICT)
    return enrich(silver, rates, accounts, centers)


def publish_gold(lh: Lakehouse, gold: DataFrame) -> DataFrame:
    """Replace the stored Gold table whole, with the lookup problems found next to it."""
    lh.store.replace(
        lookup_problems(lh.read("fx_rates"), lh.read("gl_account_map"), lh.read("cost_center_map")),
        "gold_lookup_problems")
    lh.store.replace(gold, "gold_invoices", partition_by=["SOURCE_SYSTEM"])
    return lh.store.read("gold_invoices", gold.schema)


def gold_invoices(spark: SparkSession, tables: str) -> DataFrame:
    """Build the Gold table from strict Silver and the lookups and store it, replacing the last version."""
    lh = Lakehouse(spark, tables)
    return publish_gold(lh, gold_frame(lh))


def gold_fx(spark: SparkSession, tables: str) -> DataFrame:
    """Strict Silver plus the USD rate valid on the invoice date and the USD amount."""
    lh = Lakehouse(spark, tables)
    return with_fx(silver_frame(spark, tables), lh.read("fx_rates"))


def gold_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Strict Silver plus the unified account of each source's GL code."""
    lh = Lakehouse(spark, tables)
    return map_accounts(silver_frame(spark, tables), lh.read("gl_account_map"))


def gold_cost_center_map(spark: SparkSession, tables: str) -> DataFrame:
    """Strict Silver plus one unified code per cost center, from the mapping table."""
    lh = Lakehouse(spark, tables)
    return map_cost_centers(silver_frame(spark, tables), lh.read("cost_center_map"))


def gold_cost_center_regex(spark: SparkSession, tables: str) -> DataFrame:
    """Strict Silver plus Baan's old two-digit cost centers zero-padded to the new form."""
    silver = silver_frame(spark, tables)
    return silver.withColumn("UNIFIED_COST_CENTER",
                             pad_cost_center(F.col("SOURCE_SYSTEM"), F.col("COST_CENTER")))


def gold_payment_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Strict Silver plus payment terms normalized to one code per meaning."""
    silver = silver_frame(spark, tables)
    return silver.withColumn("PAYMENT_TERMS_NORM", normalize_terms(F.col("PAYMENT_TERMS")))


def flag_high_value(spark: SparkSession, tables: str) -> DataFrame:
    """Strict Silver plus the USD amount and a flag for invoices above 500,000 USD."""
    lh = Lakehouse(spark, tables)
    return with_high_value(silver_frame(spark, tables), lh.read("fx_rates"))


def high_value_measures() -> list[Column]:
    return [F.count_if(F.col("HIGH_VALUE")).alias("high_value_count"),
            F.count_if(F.col("HIGH_VALUE").isNull()).alias("unpriced_count")]


def high_value_summary(flagged: DataFrame, max_expected: int) -> DataFrame:
    return high_value_verdict(flagged.agg(*high_value_measures()), max_expected)


def high_value_verdict(counts: DataFrame, max_expected: int) -> DataFrame:
    """The alert row for counted :func:`high_value_measures`."""
    if max_expected < 0:
        raise ValueError("max_expected must be non-negative")
    return counts.select(
        "high_value_count", "unpriced_count",
        F.lit(max_expected).cast("bigint").alias("max_expected"),
        (F.col("high_value_count") > F.lit(max_expected)).alias("alert"),
    )


def high_value_alert(spark: SparkSession, tables: str, max_expected: int = MAX_HIGH_VALUE) -> DataFrame:
    """One row telling whether more high-value invoices appear than the controller expects."""
    lh = Lakehouse(spark, tables)
    return high_value_summary(with_high_value(silver_frame(spark, tables), lh.read("fx_rates")),
                              max_expected)
