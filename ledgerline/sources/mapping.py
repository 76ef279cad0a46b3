"""Onboarding feeds from column-mapping rows instead of code.

The mapping table says, per source column, which Silver column it fills, its
type, whether it is required and how it is transformed (``direct``,
``map values``, ``normalize`` or ``drop``). The mapping is configuration: a
few dozen rows, read once on the driver to build the column expressions; the
invoice rows themselves are only touched by Spark.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.status import UNKNOWN, map_values
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.schemas import SILVER_SCHEMA
from ledgerline.sources.specs import BY_SYSTEM


@dataclass(frozen=True)
class MappedColumn:
    source_column: str
    target_column: str | None
    target_type: str | None
    required: bool
    transform: str


@dataclass(frozen=True)
class MappedSource:
    system: str
    table: str
    columns: tuple[MappedColumn, ...]

    def expressions(self, value_maps: Mapping[str, str] | None, keep_raw: bool = False) -> list[Column]:
        """The Silver columns; with ``keep_raw``, values that are to be mapped stay as they are."""
        by_target = {c.target_column: c for c in self.columns
                     if c.target_column and c.transform.lower() != "drop"}
        out = []
        for field in SILVER_SCHEMA.fields:
            if field.name == "SOURCE_SYSTEM":
                out.append(F.lit(self.system).alias(field.name))
                continue
            mapped = by_target.get(field.name)
            if mapped is None:
                out.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            value = F.col(mapped.source_column).cast(mapped.target_type or field.dataType.simpleString())
            if mapped.transform.lower() == "map values" and not keep_raw:
                if value_maps is None:
                    raise ValueError(f"no value map for {self.system}.{mapped.source_column}")
                value = map_values(value, value_maps, F.lit(UNKNOWN))
            out.append(value.cast(field.dataType).alias(field.name))
        return out


def mapped_sources(mapping: DataFrame) -> list[MappedSource]:
    """Group the mapping rows by source, keeping their order."""
    rows = mapping.select("source_system", "bronze_table", "source_column", "target_column",
                          "target_type", "required", "transform").collect()
    grouped: dict[tuple[str, str], list[MappedColumn]] = {}
    for r in rows:
        grouped.setdefault((r.source_system, r.bronze_table), []).append(
            MappedColumn(r.source_column, r.target_column, r.target_type, bool(r.required), r.transform))
    return [MappedSource(system, table, tuple(cols)) for (system, table), cols in grouped.items()]


def conform_mapped(spark: SparkSession, read_table, mapping: DataFrame,
                   value_maps: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """Silver rows of every mapped source, built from the mapping rows alone.

    ``value_maps`` gives each source's status value map; by default the strict
    profile's maps of the known feeds are used.
    """
    maps = value_maps if value_maps is not None else {s: spec.strict_statuses for s, spec in BY_SYSTEM.items()}
    frames = [read_table(src.table).select(*src.expressions(maps.get(src.system)))
              for src in mapped_sources(mapping)]
    if not frames:
        return spark.createDataFrame([], SILVER_SCHEMA)
    return reduce(DataFrame.unionByName, frames)


def checked_statuses(statuses: DataFrame) -> DataFrame:
    """``source_system, raw_status, status`` without repeated rows; refuses a map that gives one raw value two statuses."""
    twice = statuses.groupBy("source_system", "raw_status").agg(F.count_distinct(F.coalesce("status", F.lit(""))).alias("n")).where("n > 1").limit(10).collect()
    if twice:
        raise ValueError("more than one status for " + ", ".join(sorted(f"{r['source_system']} {r['raw_status']!r}" for r in twice)))
    return statuses.select("source_system", "raw_status", "status").distinct()


def conform_with_tables(read_table: Callable[[str], DataFrame], mapping: DataFrame, statuses: DataFrame) -> DataFrame:
    """Silver rows of every source in ``mapping``, with its statuses looked up in the table ``statuses``.

    Both are tables, so a source is added by adding rows. A status is found by its source and exactly its raw value, case and
    blanks included; any other value and NULL give UNKNOWN. Statuses that are not to be mapped pass through.
    """
    known = broadcast_if_small(checked_statuses(statuses).select(
        F.col("source_system").alias("mapped_source"), "raw_status", F.col("status").alias("mapped_status")))
    frames = []
    for source in mapped_sources(mapping):
        rows = read_table(source.table).select(*source.expressions(None, keep_raw=True))
        if any(c.target_column == "APPROVAL_STATUS" and c.transform.lower() == "map values" for c in source.columns):
            same = (F.col("SOURCE_SYSTEM") == F.col("mapped_source")) & (F.col("APPROVAL_STATUS") == F.col("raw_status"))
            rows = rows.join(known, same, "left").withColumn("APPROVAL_STATUS", F.coalesce("mapped_status", F.lit(UNKNOWN))).select(*SILVER_SCHEMA.fieldNames())
        frames.append(rows)
    return reduce(DataFrame.unionByName, frames)


DRIFT_SCHEMA = StructType([
    StructField("bronze_table", StringType()), StructField("column_name", StringType()),
    StructField("actual_type", StringType()),
])


def schema_drift(spark: SparkSession, actual_schemas: Mapping[str, StructType], mapping: DataFrame) -> DataFrame:
    """Mapped versus actual Bronze columns (names compared ignoring case).

    ``status`` is ``ok`` (in both), ``missing`` (mapped only) or ``unmapped``
    (table only); ``actual_type`` is the column's Spark type name.
    """
    actual = spark.createDataFrame(
        [(table, f.name.lower(), f.dataType.simpleString())
         for table, schema in actual_schemas.items() for f in schema.fields],
        DRIFT_SCHEMA)
    mapped = mapping.select("bronze_table", F.lower("source_column").alias("column_name")).distinct()
    joined = mapped.withColumn("__mapped", F.lit(True)).join(
        actual.withColumn("__actual", F.lit(True)), ["bronze_table", "column_name"], "full_outer")
    status = (F.when(F.col("__mapped") & F.col("__actual"), "ok")
              .when(F.col("__mapped"), "missing").otherwise("unmapped"))
    return joined.select("bronze_table", "column_name", status.alias("status"), "actual_type")
