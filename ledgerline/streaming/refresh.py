"""One continuous refresh from the feeds and Baan's CSV files to Bronze, Silver and Gold.

Two streams keep the same stored Silver and Gold tables current. One reads the four feeds, the
other the CSV files. Rows of SAP, Oracle and Workday are appended. A Baan invoice reference has one row, its
newest, whichever stream brought it, and two things can take a row back:

* a resend of the reference, in a file or in the feed, supersedes it;
* a later delivery of the same file replaces all rows of the earlier one, so that an older row
  of the reference may come back.

So of each file the newest row per reference is kept together with the number of its delivery, and which row is
current is settled on reading. Every stored batch is reduced by rules that do not depend on order or grouping,
so batches may be split, repeated and reordered, and a restart goes on where the streams stopped.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.operators.conform import silver_columns
from ledgerline.operators.dedup import keep_latest
from ledgerline.plans.gold import with_gold_columns
from ledgerline.plans.ingest import append_to_bronze
from ledgerline.schemas import GOLD_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from ledgerline.sources import csv_drops
from ledgerline.sources.specs import BAAN, STRICT
from ledgerline.streaming.csv_stream import QUARANTINE_SCHEMA
from ledgerline.streaming.incremental import (
    SILVER_LATEST_BY,
    SILVER_LATEST_PER,
    CurrentTable,
    feed_stream,
    newest_baan,
    run_until_caught_up,
)
from ledgerline.streaming.state import AppendLog, LatestPerKey
from ledgerline.tables import Lakehouse

JOB = "continuous_refresh"
#: A delivery's own row has no invoice: it tells which delivery of a file is the newest.
DELIVERY = [StructField("source_file", StringType()), StructField("drop_id", LongType()), StructField("has_invoice", StringType())]


def newest_of_deliveries(rows: DataFrame) -> DataFrame:
    """Of each file's newest delivery, its own row and the newest row per invoice reference."""
    newest = F.max("drop_id").over(Window.partitionBy("source_file"))
    current = rows.withColumn("newest_drop", newest).where(F.col("drop_id") == F.col("newest_drop")).drop("newest_drop")
    return keep_latest(current, ("source_file", "has_invoice", *SILVER_LATEST_PER), SILVER_LATEST_BY)


def delivered_invoices(parsed: DataFrame) -> DataFrame:
    """Parsed CSV records in Silver form with their delivery, and a row of its own for each delivery."""
    invoices = csv_drops.valid_records(parsed, keep_drop_id=True).select(
        *silver_columns(BAAN, STRICT), "source_file", "drop_id", F.lit("yes").alias("has_invoice"))
    deliveries = parsed.select("source_file", "drop_id", F.lit("no").alias("has_invoice")).distinct()
    return invoices.unionByName(deliveries, allowMissingColumns=True)


class RefreshedTable:
    """A stored table of one layer, kept current by both streams."""

    def __init__(self, lh: Lakehouse, layer: str, schema: StructType):
        self.feeds = CurrentTable(lh, f"{JOB}/{layer}", schema)
        self.files = LatestPerKey(lh.spark, f"{lh.state_dir(JOB)}/{layer}/files", StructType([*schema.fields, *DELIVERY]), newest_of_deliveries)
        self.columns = schema.fieldNames()

    def read(self) -> DataFrame:
        files = self.files.read().where("has_invoice = 'yes'").select(*self.columns)
        return self.feeds.appended.read().unionByName(newest_baan(self.feeds.baan.read().unionByName(files)))


def refresh_all(lh: Lakehouse, max_files_per_trigger: int | None = None) -> tuple[RefreshedTable, RefreshedTable]:
    """Process everything that has landed in the feeds and as CSV files; returns the Silver and the Gold table."""
    def enriched(rows: DataFrame) -> DataFrame:
        return with_gold_columns(rows, lh.read("fx_rates"), lh.read("gl_account_map"), lh.read("cost_center_map"))

    gold_schema = enriched(lh.spark.createDataFrame([], SILVER_SCHEMA)).select(*GOLD_COLUMNS).schema
    layers: list[tuple[RefreshedTable, Callable[[DataFrame], DataFrame]]] = [
        (RefreshedTable(lh, "silver", SILVER_SCHEMA), lambda rows: rows), (RefreshedTable(lh, "gold", gold_schema), enriched)]
    quarantine = AppendLog(lh.spark, f"{lh.state_dir(JOB)}/quarantine", QUARANTINE_SCHEMA)

    def take_files(batch: DataFrame, batch_id: int) -> None:
        parsed = csv_drops.parse_drops(batch).persist()
        try:
            append_to_bronze(lh, parsed)
            quarantine.write(csv_drops.quarantined_records(parsed), batch_id)
            for table, transform in layers:
                table.files.apply(transform(delivered_invoices(parsed)), batch_id)
        finally:
            parsed.unpersist()

    def take_feeds(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for table, transform in layers:
                table.feeds.apply(transform(batch).select(*table.columns), batch_id)
        finally:
            batch.unpersist()

    progress = lh.progress_dir(JOB)
    run_until_caught_up(lh.read_stream("baan_csv_drops", max_files_per_trigger), f"{progress}/files", take_files, f"{JOB}_files")
    run_until_caught_up(feed_stream(lh, max_files_per_trigger), f"{progress}/feeds", take_feeds, f"{JOB}_feeds")
    return layers[0][0], layers[1][0]


def continuous_refresh(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring Bronze, Silver and Gold up to date with all feeds and CSV files and return the Gold rows.

    Lookups are read whole at each refresh. Bad records and rejected files are quarantined and reach no layer.
    """
    _, gold = refresh_all(Lakehouse(spark, tables), max_files_per_trigger)
    return gold.read()


def refreshed_silver(spark: SparkSession, tables: str) -> DataFrame:
    """The Silver table as the last refresh left it."""
    return RefreshedTable(Lakehouse(spark, tables), "silver", SILVER_SCHEMA).read().select(*SILVER_COLUMNS)
