"""Onboarding and drift detection driven by the column-mapping table."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.mapping import conform_mapped, conform_with_tables, schema_drift
from ledgerline.tables import Lakehouse


def conform_from_mapping(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows of every source in ``source_column_map``, built from the mapping alone."""
    lh = Lakehouse(spark, tables)
    return conform_mapped(spark, lh.read, lh.read("source_column_map"))


def with_onboarded(silver: DataFrame, read_table: Callable[[str], DataFrame], mapping: DataFrame, statuses: DataFrame) -> DataFrame:
    """``silver`` and one row per Bronze row of the sources that the tables ``mapping`` and ``statuses`` describe."""
    return silver.unionByName(conform_with_tables(read_table, mapping, statuses))


def bronze_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Columns mapped but missing from a Bronze table, or present but unmapped."""
    lh = Lakehouse(spark, tables)
    mapping = lh.read("source_column_map")
    names = [r.bronze_table for r in mapping.select("bronze_table").distinct().collect()]
    actual = {name: spark.read.option("mergeSchema", "true").parquet(lh.path(name)).schema for name in names}
    return schema_drift(spark, actual, mapping)
