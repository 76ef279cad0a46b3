"""Joins against lookup tables: currency rates, chart of accounts, cost centers.

Every join here keeps the invoice side's row count: lookups are reduced to one
row per join key before they are joined. Lookups are broadcast only after a
bounded row count shows they are small; otherwise Spark plans a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup (in rows) that is broadcast to every executor.
BROADCAST_MAX_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       bounded_by: DataFrame | None = None) -> DataFrame:
    """``broadcast(df)`` when it is known to be small, else ``df`` unchanged (a shuffle join).

    The size is checked on ``df`` itself, or on ``bounded_by`` when ``df`` is
    derived from it and has at most as many rows (a lookup's distinct keys,
    for instance); that avoids running the derivation twice.
    """
    if is_small(bounded_by if bounded_by is not None else df, max_rows):
        return F.broadcast(df)
    return df


def unique_entries(lookup: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key: exact copies collapse, keys with conflicting rows are left out.

    A left join with the result can neither multiply invoices nor pick one of
    two contradicting entries at random; a conflicting key simply finds no match.
    """
    entries = lookup.groupBy(*keys).agg(F.collect_set(F.struct(*values)).alias("__entries"))
    return entries.where(F.size("__entries") == 1) \
        .select(*keys, *[F.col("__entries")[0][v].alias(v) for v in values])


def resolve_rates(rates: DataFrame) -> DataFrame:
    """Turn dated rates into disjoint ranges with one decision each.

    Exact repeated rows count once. For each currency the ``valid_from`` and
    ``valid_to`` boundaries cut the time line into elementary ranges; a range
    covered by exactly one distinct rate gets that rate, a range covered by two
    or more different rates is marked ambiguous (``rate_to_usd`` NULL). Ranges
    covered by no row are left out. The result has at most one row per date
    and currency, so a join with it cannot multiply invoices.
    """
    # Every step below is keyed by currency, so one repartition serves them all.
    distinct = rates.select("currency_code", "rate_to_usd", "valid_from", "valid_to") \
        .repartition("currency_code").distinct()
    bounds = (
        distinct.select("currency_code", F.explode(F.array("valid_from", "valid_to")).alias("b"))
        .where(F.col("b").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("currency_code").orderBy("b")
    pieces = (
        bounds.withColumn("range_to", F.lead("b").over(w))
        .where(F.col("range_to").isNotNull())
        .withColumnRenamed("b", "range_from")
    )
    covered = pieces.alias("p").join(
        distinct.alias("r"),
        (F.col("p.currency_code") == F.col("r.currency_code"))
        & (F.col("r.valid_from") <= F.col("p.range_from"))
        & (F.col("r.valid_to") >= F.col("p.range_to")),
        "inner",
    )
    return (
        covered.groupBy(F.col("p.currency_code").alias("currency_code"),
                        F.col("p.range_from").alias("range_from"),
                        F.col("p.range_to").alias("range_to"))
        .agg(F.countDistinct("r.rate_to_usd").alias("rates"), F.min("r.rate_to_usd").alias("rate"))
        .select(
            "currency_code", "range_from", "range_to",
            F.when(F.col("rates") == 1, F.col("rate")).alias("rate_to_usd"),
            (F.col("rates") > 1).alias("ambiguous"),
        )
    )


def usd_amount(amount: Column, rate: Column) -> Column:
    """``amount * rate`` rounded half away from zero to cents; NULL on overflow."""
    return F.round(amount * rate, 2).try_cast("decimal(18,2)")


def convert_currency(df: DataFrame, rates: DataFrame, keep_match_info: bool = False) -> DataFrame:
    """Add ``RATE_TO_USD`` and ``AMOUNT_USD`` from the rate valid on ``INVOICE_DATE``.

    The rate's currency must equal ``CURRENCY_CODE`` exactly and
    ``valid_from <= INVOICE_DATE < valid_to``. No match, an ambiguous match or
    a NULL amount, date or currency gives NULL. With ``keep_match_info`` the
    columns ``__rate_matched`` and ``__rate_ambiguous`` are kept for reporting.
    """
    resolved = broadcast_if_small(resolve_rates(rates), max_rows=BROADCAST_MAX_ROWS // 2, bounded_by=rates)
    cols = df.columns
    joined = df.alias("i").join(
        resolved.alias("x"),
        (F.col("i.CURRENCY_CODE") == F.col("x.currency_code"))
        & (F.col("x.range_from") <= F.col("i.INVOICE_DATE"))
        & (F.col("i.INVOICE_DATE") < F.col("x.range_to")),
        "left",
    )
    rate = F.when(F.col("i.INVOICE_AMOUNT").isNotNull(), F.col("x.rate_to_usd"))
    out = [F.col(f"i.{c}") for c in cols] + [
        rate.alias("RATE_TO_USD"),
        usd_amount(F.col("i.INVOICE_AMOUNT"), rate).alias("AMOUNT_USD"),
    ]
    if keep_match_info:
        out += [
            F.col("x.currency_code").isNotNull().alias("__rate_matched"),
            F.coalesce(F.col("x.ambiguous"), F.lit(False)).alias("__rate_ambiguous"),
        ]
    return joined.select(*out)


def map_accounts(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``UNIFIED_ACCOUNT`` and ``ACCOUNT_NAME`` by exact source and GL code.

    A code mapped twice with different results counts as unmapped.
    """
    lookup = broadcast_if_small(
        unique_entries(accounts, ["source_system", "gl_account"], ["unified_account", "account_name"]),
        bounded_by=accounts)
    cols = df.columns
    return df.alias("i").join(
        lookup.alias("a"),
        (F.col("i.SOURCE_SYSTEM") == F.col("a.source_system"))
        & (F.col("i.GL_ACCOUNT") == F.col("a.gl_account")),
        "left",
    ).select(*[F.col(f"i.{c}") for c in cols],
             F.col("a.unified_account").alias("UNIFIED_ACCOUNT"),
             F.col("a.account_name").alias("ACCOUNT_NAME"))


def map_cost_centers(df: DataFrame, centers: DataFrame) -> DataFrame:
    """Add ``UNIFIED_COST_CENTER`` from the mapping table, else the code itself.

    A code mapped twice with different results keeps its own code.
    """
    lookup = broadcast_if_small(
        unique_entries(centers, ["source_system", "cost_center"], ["unified_cost_center"]),
        bounded_by=centers)
    cols = df.columns
    return df.alias("i").join(
        lookup.alias("c"),
        (F.col("i.SOURCE_SYSTEM") == F.col("c.source_system"))
        & (F.col("i.COST_CENTER") == F.col("c.cost_center")),
        "left",
    ).select(*[F.col(f"i.{c}") for c in cols],
             F.coalesce(F.col("c.unified_cost_center"), F.col("i.COST_CENTER"))
             .alias("UNIFIED_COST_CENTER"))


def pad_cost_center(source_system: Column, cost_center: Column) -> Column:
    """Baan's old ``BC-nn`` codes in the new ``BC-0nn`` form; all else unchanged."""
    old_form = (source_system == F.lit("BAAN")) & cost_center.rlike(r"^BC-[0-9]{2}\z")
    return F.when(old_form, F.concat(F.lit("BC-0"), F.substring(cost_center, 4, 2))).otherwise(cost_center)
