"""Data-quality jobs over Silver: the evidence queries and the two check suites."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from ledgerline.operators import checks
from ledgerline.plans.silver import (
    bronze_tables,
    build_silver,
    publish_silver,
    silver_frame,
)
from ledgerline.sources.specs import BAAN, NEW_SOURCES, STRICT, TRACED
from ledgerline.tables import Lakehouse

SCHEMA_LISTING = StructType([
    StructField("position", IntegerType(), False),
    StructField("column_name", StringType(), False),
    StructField("data_type", StringType(), False),
    StructField("forbidden", BooleanType(), False),
])


def check_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows per source, to confirm that every feed is flowing."""
    return checks.check_row_counts(silver_frame(spark, tables))


def check_required(spark: SparkSession, tables: str, sources: Iterable[str] = NEW_SOURCES) -> DataFrame:
    """NULL counts of required fields for the newly onboarded sources."""
    return checks.check_required(silver_frame(spark, tables), sources)


def check_status_distribution(spark: SparkSession, tables: str, sources: Iterable[str] = NEW_SOURCES) -> DataFrame:
    """Normalized statuses per new source; raw values must not reach Silver."""
    return checks.check_status_distribution(silver_frame(spark, tables), sources)


def check_baan_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Baan invoice numbers still present more than once after deduplication."""
    return checks.check_baan_duplicates(silver_frame(spark, tables))


def check_unknown_status(spark: SparkSession, tables: str) -> DataFrame:
    """Sources with rows whose raw status had no mapping."""
    return checks.check_unknown_status(silver_frame(spark, tables))


def check_currency_by_source(spark: SparkSession, tables: str, sources: Iterable[str] = NEW_SOURCES) -> DataFrame:
    """Currency codes per new source, for comparison with the expected sets."""
    return checks.check_currency_by_source(silver_frame(spark, tables), sources)


def check_key_unique(spark: SparkSession, tables: str) -> DataFrame:
    """Composite keys (invoice id, source) held by more than one Silver row."""
    return checks.check_key_unique(silver_frame(spark, tables))


def check_raw_terms(spark: SparkSession, tables: str, sources: Iterable[str] = NEW_SOURCES) -> DataFrame:
    """Payment terms per new source, which must still be in the raw spelling."""
    return checks.check_raw_terms(silver_frame(spark, tables), sources)


def check_status_domain(spark: SparkSession, tables: str) -> DataFrame:
    """Traced statuses outside APPROVED and PENDING, NULL reported as one value."""
    return checks.check_status_domain(silver_frame(spark, tables, TRACED))


def check_currency_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Every distinct currency code in Silver."""
    return checks.check_currency_codes(silver_frame(spark, tables))


def check_null_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows per source that lack part of the composite key."""
    return checks.check_null_keys(silver_frame(spark, tables))


def check_cross_vendor_refs(spark: SparkSession, tables: str) -> DataFrame:
    """Baan references used by different vendors, which deduplication would merge."""
    return checks.check_cross_vendor_refs(Lakehouse(spark, tables).read(BAAN.table))


def check_contract(spark: SparkSession, tables: str) -> DataFrame:
    """Violations of the column contract per source and rule."""
    return checks.check_contract(silver_frame(spark, tables))


def check_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Columns of the stored strict Silver table, which is built first if there is none; dropped Bronze columns must be absent."""
    lh = Lakehouse(spark, tables)
    if not lh.store.exists("silver_strict"):
        publish_silver(lh, build_silver(bronze_tables(lh), STRICT), STRICT)
    return spark.createDataFrame(checks.schema_listing(lh.store.stored_schema("silver_strict")), SCHEMA_LISTING)


def validation_suite_strict(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh strict Silver, run its nine checks and store the verdicts; the row-level ones are counted by the write itself."""
    lh = Lakehouse(spark, tables)
    seen = Observation()
    stored = publish_silver(lh, build_silver(bronze_tables(lh), STRICT).observe(seen, *checks.strict_row_measures()), STRICT)
    report = checks.strict_suite(stored, lh.store.stored_schema("silver_strict"), measured=seen.get)
    lh.store.replace(report, "check_report_strict")
    return checks.in_order(lh.store.read("check_report_strict"), checks.STRICT_CHECKS)


def validation_suite_traced(spark: SparkSession, tables: str) -> DataFrame:
    """Refresh traced Silver, run its six checks in one job and store the verdicts."""
    lh = Lakehouse(spark, tables)
    stored = publish_silver(lh, build_silver(bronze_tables(lh), TRACED), TRACED)
    report = checks.traced_suite(stored)
    lh.store.replace(report, "check_report_traced")
    return checks.in_order(lh.store.read("check_report_traced"), checks.TRACED_CHECKS)
