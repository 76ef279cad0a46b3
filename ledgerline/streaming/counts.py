"""Running monthly counts that take superseded invoices back.

Every batch adds signed changes to a log: plus one for a new row, and minus one for a Baan row whose
invoice reference was resent, in the month and with the flag under which it was counted. The sum of all
changes is the current count.

Which row of a reference counts at present is kept in a keyed log beside the changes, one short row per
reference. A batch of Baan rows looks up its own references there and compares them in one aggregation. Only rows of these
references are shuffled, and each task first reduces its rows to the newest per reference, so that a reference with
very many rows (such as the one group of missing references) does not overload a task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from ledgerline.functions.timeparts import month_start
from ledgerline.operators.conform import conform
from ledgerline.plans.gold import with_high_value
from ledgerline.sources.specs import BAAN, SOURCES, STRICT
from ledgerline.streaming.incremental import run_until_caught_up
from ledgerline.streaming.state import AppendLog, LatestPerKey
from ledgerline.tables import Lakehouse

COUNTS = ["invoices", "high_value", "unpriced"]
COUNT_SCHEMA = StructType([StructField("SOURCE_SYSTEM", StringType()), StructField("invoice_month", DateType()),
                           *[StructField(name, LongType()) for name in COUNTS]])
REFERENCE_SCHEMA = StructType([StructField("reference", StringType()), StructField("created", TimestampType()), StructField("id", StringType()),
                               StructField("invoice_month", DateType()), *[StructField(name, LongType()) for name in COUNTS]])


def counted(flagged: DataFrame, *keep: Column) -> DataFrame:
    """One row per invoice with the columns of the counts, each 0 or 1."""
    return flagged.select(*keep, "SOURCE_SYSTEM", month_start(F.col("INVOICE_DATE")).alias("invoice_month"),
                          F.lit(1).cast("long").alias("invoices"),
                          F.coalesce(F.col("HIGH_VALUE"), F.lit(False)).cast("long").alias("high_value"),
                          F.col("HIGH_VALUE").isNull().cast("long").alias("unpriced"))


def added_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy("SOURCE_SYSTEM", "invoice_month").agg(*[F.sum(name).alias(name) for name in COUNTS])


def monthly_counts(flagged: DataFrame) -> DataFrame:
    """Invoices, high-value and unpriced invoices per source and month."""
    return added_up(counted(flagged))


def as_newest() -> Column:
    """A struct whose maximum is the newest row of a reference; a missing creation time or id counts as the newest.

    All columns take part, so that equally new rows have one order everywhere.
    """
    return F.struct(F.col("created").isNull().alias("undated"), "created", F.col("id").isNull().alias("unnamed"), "id", "invoice_month", *COUNTS)


def newest_per_reference(rows: DataFrame) -> DataFrame:
    return rows.groupBy("reference").agg(F.max(as_newest()).alias("newest")).select("reference", "newest.*").select(
        *REFERENCE_SCHEMA.fieldNames())


def changes_by_resends(references: LatestPerKey, batch_id: int) -> DataFrame:
    """What a stored batch of Baan rows changes in the counts: its newest row per reference in, the one counted before out."""
    arrived = references.written_by(batch_id)
    sought = arrived.select(F.col("reference").alias("sought"))
    earlier = references.stored_before(batch_id).join(sought, F.col("reference").eqNullSafe(F.col("sought")), "left_semi")
    compared = arrived.withColumn("counted", F.lit(False)).unionByName(earlier.withColumn("counted", F.lit(True))).groupBy("reference").agg(
        F.max(as_newest()).alias("after"), F.max(F.when(F.col("counted"), as_newest())).alias("before"))
    signed = compared.select(F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("after").alias("row")),
                                               F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")))).alias("change"))
    return signed.where("change.row is not null").select(
        F.lit(BAAN.system).alias("SOURCE_SYSTEM"), F.col("change.row.invoice_month").alias("invoice_month"),
        *[(F.col("change.sign") * F.col(f"change.row.{name}")).alias(name) for name in COUNTS])


def high_value_stream_counts(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running monthly counts of invoices, high-value and unpriced invoices per source.

    A row is priced with the rates at the start of the run that reads it, and taken back as it was counted.
    """
    lh = Lakehouse(spark, tables)
    # Baan's feed is a stream of its own: only its rows can be taken back.
    final, resent = "high_value_counts", "high_value_counts_baan"
    added = AppendLog(spark, lh.state_dir(final), COUNT_SCHEMA)
    changed = AppendLog(spark, f"{lh.state_dir(resent)}/changes", COUNT_SCHEMA)
    references = LatestPerKey(spark, f"{lh.state_dir(resent)}/references", REFERENCE_SCHEMA, newest_per_reference)

    def flagged(spec) -> DataFrame:
        return with_high_value(conform(lh.read_stream(spec.table, max_files_per_trigger), spec, STRICT), lh.read("fx_rates"))

    def replace(batch: DataFrame, batch_id: int) -> None:
        references.apply(batch, batch_id)
        changed.write(added_up(changes_by_resends(references, batch_id)), batch_id)

    rows = reduce(DataFrame.unionByName, [counted(flagged(spec)) for spec in SOURCES if spec is not BAAN])
    run_until_caught_up(rows, lh.progress_dir(final), lambda batch, batch_id: added.write(added_up(batch), batch_id), final)
    baan = counted(flagged(BAAN), F.col("INVOICE_NUMBER").alias("reference"), F.col("CREATED_AT").alias("created"), F.col("INVOICE_ID").alias("id"))
    run_until_caught_up(baan, lh.progress_dir(resent), replace, resent)
    return added_up(added.read().unionByName(changed.read())).where("invoices > 0")
