"""Gold as of a past moment, from the invoice versions that Bronze keeps.

An invoice has one row: its last version that began at or before the moment, unless that is a deletion. Its
amount is converted at the rate of the invoice date, as in Gold, not of the moment. Versions that began later
are never looked at, so they change nothing.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.conform import silver_columns
from ledgerline.plans.gold import with_gold_columns
from ledgerline.plans.silver import DEFAULT_AS_OF_CUTOFF, bronze_tables
from ledgerline.schemas import GOLD_COLUMNS
from ledgerline.sources.specs import SAP, SOURCES, STRICT, SourceSpec
from ledgerline.tables import Lakehouse


def invoice_key(spec: SourceSpec) -> Column:
    return F.col(spec.latest_per[0] if spec.latest_per else spec.id_column).cast("string")


def version(bronze: DataFrame, spec: SourceSpec) -> Column:
    """A Bronze row as a value that compares as versions follow each other: by time, invoice id and
    sequence number, then by all Bronze columns from left to right. Its field ``row`` holds these."""
    sequence = F.col("cdc_seq") if spec is SAP else F.lit(None).cast("long")
    return F.struct(F.col(spec.event_time).alias("began"), F.col(spec.id_column).cast("string").alias("id"),
                    sequence.alias("sequence"), F.struct(*bronze.columns).alias("row"))


def last_versions(bronze: DataFrame, spec: SourceSpec, as_of: str) -> DataFrame:
    """``INVOICE_KEY, version_no, valid_from`` and the Silver columns of each invoice's version at ``as_of``.

    The version's number and its columns come from one aggregation that combines before the shuffle,
    so an invoice with very many versions does not load one task.
    """
    key = invoice_key(spec)
    versions = bronze.where(key.isNotNull() & (F.col(spec.event_time) <= F.lit(as_of).cast("timestamp_ntz"))).distinct()
    last = versions.groupBy(key.alias("INVOICE_KEY")).agg(
        F.count("*").cast("int").alias("version_no"), F.max(version(bronze, spec)).alias("last"))
    rows = last.select("INVOICE_KEY", "version_no", F.col("last.began").alias("valid_from"), "last.row.*")
    if spec is SAP:
        rows = rows.where(F.coalesce(F.col("cdc_op") != "D", F.lit(True)))
    return rows.select("INVOICE_KEY", "version_no", "valid_from", *silver_columns(spec, STRICT))


def gold_as_of(bronze: Mapping[str, DataFrame], rates: DataFrame, accounts: DataFrame, centers: DataFrame, as_of: str) -> DataFrame:
    """One Gold row per invoice that existed at ``as_of``, with the version behind it."""
    silver = reduce(DataFrame.unionByName, [last_versions(bronze[spec.table], spec, as_of) for spec in SOURCES])
    return with_gold_columns(silver, rates, accounts, centers).select("INVOICE_KEY", "version_no", "valid_from", *GOLD_COLUMNS)


def gold_history(spark: SparkSession, tables: str, as_of: str = DEFAULT_AS_OF_CUTOFF) -> DataFrame:
    """Rebuild Gold as it stood at ``as_of``, for audits of converted amounts."""
    lh = Lakehouse(spark, tables)
    return gold_as_of(bronze_tables(lh), lh.read("fx_rates"), lh.read("gl_account_map"), lh.read("cost_center_map"), as_of)
