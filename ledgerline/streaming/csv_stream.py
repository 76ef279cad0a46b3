"""Ingesting Baan CSV drops continuously as files arrive.

Each micro-batch parses the newly delivered files, leaving out file names that
an earlier batch already processed (a re-delivery has the same content), and
appends the valid records to Baan Bronze, where Silver reads them. Three per-batch
tables hold what the stream did: valid records, quarantined records, and the register of processed files that later batches consult.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.plans.ingest import append_to_bronze
from ledgerline.schemas import BAAN_BRONZE
from ledgerline.sources import csv_drops
from ledgerline.streaming.incremental import run_until_caught_up
from ledgerline.streaming.state import AppendLog
from ledgerline.tables import Lakehouse

BAAN_FIELDS = BAAN_BRONZE.fields[:16]
VALID_SCHEMA = StructType(BAAN_FIELDS + [
    StructField("loaded_at", BAAN_BRONZE["loaded_at"].dataType),
    StructField("source_file", StringType()), StructField("record_no", IntegerType()),
])
QUARANTINE_SCHEMA = StructType([
    StructField("source_file", StringType()), StructField("record_no", IntegerType()),
    StructField("reason", StringType()), StructField("raw_record", StringType()),
])
REGISTER_SCHEMA = StructType([StructField("file_name", StringType()), StructField("drop_id", LongType())])


def csv_drop_stream_ingest(spark: SparkSession, tables: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest new CSV drops, append valid records and quarantine bad ones; returns the valid records."""
    lh = Lakehouse(spark, tables)
    job = "csv_drop_stream_ingest"
    root = lh.state_dir(job)
    valid_log = AppendLog(spark, f"{root}/valid", VALID_SCHEMA)
    quarantine_log = AppendLog(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    register = AppendLog(spark, f"{root}/processed_files", REGISTER_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Only files registered by earlier batches are skipped, so a replayed
        # batch processes exactly what it processed the first time.
        processed = broadcast_if_small(register.read_before(batch_id).select("file_name").distinct())
        fresh = batch.join(processed, "file_name", "left_anti")
        parsed = csv_drops.parse_drops(fresh).persist()
        try:
            append_to_bronze(lh, parsed)
            valid_log.write(csv_drops.valid_records(parsed), batch_id)
            quarantine_log.write(csv_drops.quarantined_records(parsed), batch_id)
            register.write(csv_drops.latest_deliveries(fresh).select("file_name", "drop_id"), batch_id)
        finally:
            parsed.unpersist()

    run_until_caught_up(lh.read_stream("baan_csv_drops", max_files_per_trigger), lh.progress_dir(job), process, job)
    return valid_log.read().select(*[f.name for f in BAAN_FIELDS], "source_file", "record_no")


def quarantined(spark: SparkSession, tables: str) -> DataFrame:
    """Records and files the stream rejected so far."""
    lh = Lakehouse(spark, tables)
    return AppendLog(spark, f"{lh.state_dir('csv_drop_stream_ingest')}/quarantine", QUARANTINE_SCHEMA).read()
