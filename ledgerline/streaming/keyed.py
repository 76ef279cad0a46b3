"""Streams that keep one current row per key: Baan resends and the SAP change feed.

Each micro-batch appends its own newest row per key to a keyed log that is
folded into a base version every few batches (:class:`LatestPerKey`), so a
batch costs work in proportion to its size, not to the table's. Because the
order that picks the newest row is total, applying a batch twice, or batches
in any order, gives the same rows; late rows older than the current row
change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.conform import conform
from ledgerline.plans.silver import baan_latest, sap_latest_events
from ledgerline.schemas import BAAN_BRONZE, SAP_BRONZE
from ledgerline.sources.specs import BAAN, SAP, STRICT
from ledgerline.streaming.incremental import run_until_caught_up
from ledgerline.streaming.state import LatestPerKey
from ledgerline.tables import Lakehouse


def baan_dedup_stream(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the newest Baan Bronze row per invoice reference as extracts arrive."""
    lh = Lakehouse(spark, tables)
    job = "baan_dedup_stream"
    survivors = LatestPerKey(spark, f"{lh.state_dir(job)}/survivors", BAAN_BRONZE, baan_latest)
    run_until_caught_up(lh.read_stream(BAAN.table, max_files_per_trigger), lh.progress_dir(job),
                        survivors.apply, job)
    return survivors.read()


def sap_current_state_stream(spark: SparkSession, tables: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the SAP change feed to a current-state table; the highest ``cdc_seq`` wins.

    The stored state keeps each invoice's winning event, deletes included, so a
    late event with a lower sequence number cannot bring a deleted invoice back.
    """
    lh = Lakehouse(spark, tables)
    job = "sap_current_state_stream"
    events = LatestPerKey(spark, f"{lh.state_dir(job)}/winning_events", SAP_BRONZE, winning_events)
    run_until_caught_up(lh.read_stream(SAP.table, max_files_per_trigger), lh.progress_dir(job), events.apply, job)
    return conform(events.read().where(F.col("cdc_op") != F.lit("D")), SAP, STRICT)


def winning_events(events: DataFrame) -> DataFrame:
    return sap_latest_events(events).select(*SAP_BRONZE.fieldNames())
