"""The Silver table: four conformed feeds in one current-state table.

Each feed is conformed on its own; only Baan is reduced to its latest row per
invoice reference, before the union, so equal invoice numbers of other feeds
survive. The union keeps every other row, repeats and SAP change events
included. That Baan window is the plan's only shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.conform import conform
from ledgerline.operators.dedup import keep_latest
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.schemas import BAAN_BRONZE, SILVER_COLUMNS, SILVER_SCHEMA, TRACED_SCHEMA
from ledgerline.sources.specs import BAAN, ORACLE, SAP, SOURCES, STRICT, TRACED, WORKDAY, SourceSpec
from ledgerline.tables import Lakehouse

DEFAULT_AS_OF_CUTOFF = "2025-01-01 00:00:00"
DEFAULT_CHANGES_SINCE = "2024-12-01 00:00:00"


def bronze_tables(lh: Lakehouse, specs: tuple[SourceSpec, ...] = SOURCES) -> dict[str, DataFrame]:
    return {spec.table: lh.read(spec.table) for spec in specs}


def silver_branch(bronze: DataFrame, spec: SourceSpec, profile: str = STRICT) -> DataFrame:
    """One feed in Silver form, deduplicated first when the feed asks for it."""
    if spec.latest_per:
        bronze = keep_latest(bronze, spec.latest_per, spec.latest_by)
    return conform(bronze, spec, profile)


def build_silver(bronze: Mapping[str, DataFrame], profile: str = STRICT,
                 specs: tuple[SourceSpec, ...] = SOURCES) -> DataFrame:
    """``UNION ALL`` of the conformed feeds under ``profile`` (strict or traced)."""
    branches = [silver_branch(bronze[spec.table], spec, profile) for spec in specs]
    return reduce(DataFrame.unionByName, branches)


def silver_frame(spark: SparkSession, tables: str, profile: str = STRICT) -> DataFrame:
    """Silver computed from the Bronze folder ``tables``, not stored."""
    return build_silver(bronze_tables(Lakehouse(spark, tables)), profile)


def publish_silver(lh: Lakehouse, df: DataFrame, profile: str = STRICT) -> DataFrame:
    """Replace the stored Silver table of ``profile`` whole and return its rows."""
    name = "silver_strict" if profile == STRICT else "silver_traced"
    schema = SILVER_SCHEMA if profile == STRICT else TRACED_SCHEMA
    lh.store.replace(df, name, partition_by=["SOURCE_SYSTEM"])
    return lh.store.read(name, schema)


def silver_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Build the strict Silver table from the four feeds and store it, replacing the last version."""
    lh = Lakehouse(spark, tables)
    return publish_silver(lh, build_silver(bronze_tables(lh), STRICT), STRICT)


def silver_traced(spark: SparkSession, tables: str) -> DataFrame:
    """Build and store the traced Silver table: the source's company, org or tenant code
    is kept as ``SOURCE_IDENTIFIER`` and unmapped statuses pass through."""
    lh = Lakehouse(spark, tables)
    return publish_silver(lh, build_silver(bronze_tables(lh), TRACED), TRACED)


def _conform_feed(spark: SparkSession, tables: str, spec: SourceSpec) -> DataFrame:
    return conform(Lakehouse(spark, tables).read(spec.table), spec, STRICT)


def conform_sap(spark: SparkSession, tables: str) -> DataFrame:
    """Every SAP change event in Silver form."""
    return _conform_feed(spark, tables, SAP)


def conform_oracle(spark: SparkSession, tables: str) -> DataFrame:
    """Every Oracle row in Silver form, re-extracted invoices included."""
    return _conform_feed(spark, tables, ORACLE)


def conform_baan(spark: SparkSession, tables: str) -> DataFrame:
    """Every Baan row in Silver form, before resends are resolved."""
    return _conform_feed(spark, tables, BAAN)


def conform_workday(spark: SparkSession, tables: str) -> DataFrame:
    """Every Workday row in Silver form, exact repeats and NULL ids included."""
    return _conform_feed(spark, tables, WORKDAY)


def baan_latest(baan: DataFrame) -> DataFrame:
    """The newest Baan Bronze row per invoice reference, all Bronze columns unchanged."""
    return keep_latest(baan, BAAN.latest_per, BAAN.latest_by).select(*BAAN_BRONZE.fieldNames())


def baan_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve the Baan extract's resends: one row per invoice reference."""
    return baan_latest(Lakehouse(spark, tables).read(BAAN.table))


def silver_as_of_frame(bronze: Mapping[str, DataFrame], cutoff: str,
                       specs: tuple[SourceSpec, ...] = SOURCES) -> DataFrame:
    """Silver as it stood at ``cutoff``: Bronze rows loaded later are ignored."""
    bound = F.lit(cutoff).cast("timestamp_ntz")
    visible = {name: df.where(F.col("loaded_at") <= bound) for name, df in bronze.items()}
    return build_silver(visible, STRICT, specs)


def silver_as_of(spark: SparkSession, tables: str, cutoff: str = DEFAULT_AS_OF_CUTOFF) -> DataFrame:
    """Rebuild strict Silver from the Bronze rows that had landed by ``cutoff``."""
    return silver_as_of_frame(bronze_tables(Lakehouse(spark, tables)), cutoff)


def silver_change_feed(spark: SparkSession, tables: str, since: str = DEFAULT_CHANGES_SINCE,
                       until: str = DEFAULT_AS_OF_CUTOFF) -> DataFrame:
    """Rows that entered or left strict Silver between two moments, with the number of copies.

    Both states are added up in one grouped aggregation, copies of the earlier one counting negative.
    """
    bronze = bronze_tables(Lakehouse(spark, tables))
    before, after = (silver_as_of_frame(bronze, moment).withColumn("__copies", F.lit(sign))
                     for moment, sign in ((since, -1), (until, 1)))
    changed = after.unionByName(before).groupBy(*SILVER_COLUMNS).agg(F.sum("__copies").alias("__copies"))
    return changed.where("__copies <> 0").select(
        *SILVER_COLUMNS, F.when(F.col("__copies") > 0, "added").otherwise("removed").alias("change"),
        F.abs("__copies").alias("copies"))


def gate_sources(silver: DataFrame, feeds: DataFrame) -> DataFrame:
    """Only the rows of sources signed off (``approved``) in the feed register."""
    approved = broadcast_if_small(
        feeds.where(F.col("approved")).select(F.col("source_system").alias("__approved")).distinct()
    )
    return silver.join(approved, silver["SOURCE_SYSTEM"] == approved["__approved"], "left_semi")


def source_gate(spark: SparkSession, tables: str) -> DataFrame:
    """Strict Silver restricted to the sources approved in ``source_feeds``."""
    lh = Lakehouse(spark, tables)
    return gate_sources(build_silver(bronze_tables(lh), STRICT), lh.read("source_feeds"))


def sap_latest_events(sap: DataFrame) -> DataFrame:
    """Per invoice the event with the highest ``cdc_seq`` (copies share a sequence number).

    Reduced with ``max`` over a struct led by ``cdc_seq``: a plain aggregation,
    partially aggregated before the shuffle, so one busy invoice does not
    overload a task.
    """
    payload = [c for c in sap.columns if c != "sap_invoice_id"]
    latest = sap.groupBy("sap_invoice_id").agg(
        F.max(F.struct(F.col("cdc_seq").alias("__seq"), *[F.col(c) for c in payload])).alias("e")
    )
    return latest.select("sap_invoice_id", *[F.col(f"e.{c}").alias(c) for c in payload])


def sap_current_state_frame(sap: DataFrame) -> DataFrame:
    current = sap_latest_events(sap).where(F.col("cdc_op") != F.lit("D"))
    return conform(current, SAP, STRICT)


def sap_current_state(spark: SparkSession, tables: str) -> DataFrame:
    """One current row per SAP invoice from the change feed; deleted invoices are left out."""
    return sap_current_state_frame(Lakehouse(spark, tables).read(SAP.table))


__all__ = [
    "build_silver", "silver_branch", "silver_strict", "silver_traced", "baan_dedup",
    "conform_sap", "conform_oracle", "conform_baan", "conform_workday", "silver_as_of",
    "silver_change_feed", "source_gate", "sap_current_state",
]
