"""The time-series table of invoice versions built from Bronze history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.status import normalized_status
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.plans.silver import bronze_tables
from ledgerline.sources.specs import SAP, SOURCES, STRICT
from ledgerline.tables import Lakehouse, checkpoint_root


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Times in full, so that versions less than a millisecond apart stay different.
WHOLE_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def history_versions(bronze: dict[str, DataFrame]) -> DataFrame:
    """Every distinct Bronze row as a version of its invoice key, before numbering."""
    frames = []
    for spec in SOURCES:
        raw = bronze[spec.table]
        key = spec.latest_per[0] if spec.latest_per else spec.id_column
        vtime = spec.event_time
        fingerprint = F.to_json(F.struct(*raw.columns), WHOLE_TIMES)
        frames.append(raw.select(
            F.lit(spec.system).alias("SOURCE_SYSTEM"),
            F.col(key).cast("string").alias("INVOICE_KEY"),
            F.col(spec.id_column).cast("string").alias("INVOICE_ID"),
            F.col(vtime).alias("valid_from"),
            (F.col("cdc_seq") if spec is SAP else F.lit(None).cast("bigint")).alias("seq"),
            ((F.col("cdc_op") == "D") if spec is SAP else F.lit(False)).alias("is_deleted"),
            normalized_status(spec, STRICT).alias("APPROVAL_STATUS"),
            F.col(spec.amount_column).alias("INVOICE_AMOUNT"),
            fingerprint.alias("row_text"),
        ).where(F.col("INVOICE_KEY").isNotNull() & F.col("valid_from").isNotNull()))
    return _union(frames)


VERSION_KEY = ["SOURCE_SYSTEM", "INVOICE_KEY"]
VERSION_ORDER = ["valid_from", "INVOICE_ID", "seq", "row_text"]
# Keys with more Bronze rows than this are numbered across several tasks.
HOT_KEY_ROWS = 1_000_000
# Keys that are looked at as possibly that large.
FREQUENT_KEYS = 1000
OUTPUT = ["SOURCE_SYSTEM", "INVOICE_KEY", "version_no", "INVOICE_ID", "valid_from", "valid_to",
          "is_current", "is_deleted", "APPROVAL_STATUS", "INVOICE_AMOUNT"]


def _number_by_key(versions: DataFrame) -> DataFrame:
    """Number versions with one window per key.

    Repartitioning by the key once lets both the removal of exact repeats and
    the window reuse the same partitioning: a single shuffle.
    """
    distinct = versions.repartition(*VERSION_KEY).dropDuplicates([*VERSION_KEY, "row_text"])
    w = Window.partitionBy(*VERSION_KEY).orderBy(*VERSION_ORDER)
    return distinct.select(
        "*", F.row_number().over(w).cast("int").alias("version_no"),
        F.lead("valid_from").over(w).alias("valid_to"),
        F.lead("INVOICE_KEY").over(w).isNull().alias("is_current"),
    ).select(*OUTPUT)


def _number_by_range(versions: DataFrame, ranges: int | None = None) -> DataFrame:
    """Number versions of very large keys without putting a whole key in one task.

    Rows are range-partitioned on (key, version order), so a large key spans
    several consecutive partitions. Each (key, partition) slice is numbered by
    its own window; a small table of slices (row count, first start time)
    gives each slice its offset and the start of the next slice, which closes
    the last interval of a slice. Only the rows of large keys take this path.
    """
    distinct = versions.dropDuplicates([*VERSION_KEY, "row_text"])
    ordered = distinct.repartitionByRange(ranges, *VERSION_KEY, *VERSION_ORDER) if ranges \
        else distinct.repartitionByRange(*VERSION_KEY, *VERSION_ORDER)
    sliced = ordered.withColumn("__slice", F.spark_partition_id())
    local = Window.partitionBy(*VERSION_KEY, "__slice").orderBy(*VERSION_ORDER)
    # Slices and their offsets must come from one materialization of the range
    # partitioning, so the numbered rows are checkpointed before both uses.
    checkpoint_root(versions.sparkSession)
    numbered = sliced.select("*", F.row_number().over(local).alias("__rn"),
                             F.lead("valid_from").over(local).alias("__next")).checkpoint()
    slices = numbered.groupBy(*VERSION_KEY, "__slice").agg(
        F.count(F.lit(1)).alias("__rows"), F.min("valid_from").alias("__first"))
    across = Window.partitionBy(*VERSION_KEY).orderBy("__slice")
    slices = slices.select(
        *VERSION_KEY, "__slice",
        F.coalesce(F.sum("__rows").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__offset"),
        F.lead("__first").over(across).alias("__next_slice_start"),
    )
    joined = numbered.join(broadcast_if_small(slices), [*VERSION_KEY, "__slice"])
    return joined.select(
        "*", (F.col("__offset") + F.col("__rn")).cast("int").alias("version_no"),
        F.coalesce("__next", "__next_slice_start").alias("valid_to"),
        (F.col("__next").isNull() & F.col("__next_slice_start").isNull()).alias("is_current"),
    ).select(*OUTPUT)


def number_versions(versions: DataFrame, hot_key_rows: int = HOT_KEY_ROWS, ranges: int | None = None) -> DataFrame:
    """One row per distinct version with its number and validity interval.

    Keys holding more than ``hot_key_rows`` rows are numbered by :func:`_number_by_range`, all
    others by the one-shuffle window of :func:`_number_by_key`. The large keys come from a sketch of
    frequent items, built without a shuffle of the keys. It can only misjudge which way a key
    takes; both give the same result.
    """
    frequent = versions.select(F.concat_ws("\0", *VERSION_KEY).alias("key")).agg(
        F.expr(f"approx_top_k(key, {FREQUENT_KEYS}, {10 * FREQUENT_KEYS})").alias("top"))
    found = [row["item"].split("\0", 1) for row in frequent.first()["top"] or () if row["count"] > hot_key_rows]
    if not found:
        return _number_by_key(versions)
    hot = F.broadcast(versions.sparkSession.createDataFrame(found, [*VERSION_KEY]))
    normal = _number_by_key(versions.join(hot, VERSION_KEY, "left_anti"))
    large = _number_by_range(versions.join(hot, VERSION_KEY, "left_semi"), ranges)
    return normal.unionByName(large)


def build_history(bronze: dict[str, DataFrame], hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """One row per invoice version with its validity interval."""
    return number_versions(history_versions(bronze), hot_key_rows)


def invoice_history(spark: SparkSession, tables: str) -> DataFrame:
    """Build and store the time-series table of invoice versions from Bronze history."""
    lh = Lakehouse(spark, tables)
    history = build_history(bronze_tables(lh))
    lh.store.replace(history, "invoice_history", partition_by=["SOURCE_SYSTEM"])
    return lh.store.read("invoice_history", history.schema)
