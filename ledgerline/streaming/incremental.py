"""Keeping Silver and Gold current as the feeds land.

One streaming query reads the four Bronze feeds (new Parquet files only),
conforms them to Silver and hands each micro-batch to ``foreachBatch``:

* SAP, Oracle and Workday rows are never retracted, so they are appended;
* Baan rows go to a keyed log whose reading keeps the newest row per invoice
  reference, so a newer resend replaces the earlier row and a late, older
  one does not (see :class:`ledgerline.streaming.state.LatestPerKey`).

No watermark is used: the feeds have no bound on lateness and no row may be
dropped for it. After all input is processed the stored table equals the
batch job over the whole input.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.conform import conform
from ledgerline.operators.dedup import keep_latest
from ledgerline.plans.gold import enrich
from ledgerline.schemas import GOLD_COLUMNS, SILVER_SCHEMA
from ledgerline.sources.specs import BAAN, SOURCES, STRICT
from ledgerline.streaming.state import AppendLog, LatestPerKey
from ledgerline.tables import Lakehouse, list_children

# Baan's resend rule on Silver columns: newest CREATED_AT (NULL newest), then highest id.
SILVER_LATEST_PER = ("INVOICE_NUMBER",)
SILVER_LATEST_BY = ("CREATED_AT", "INVOICE_ID")


def feed_stream(lh: Lakehouse, max_files_per_trigger: int | None = None) -> DataFrame:
    """The four feeds as one stream of strict Silver rows."""
    branches = [conform(lh.read_stream(spec.table, max_files_per_trigger), spec, STRICT) for spec in SOURCES]
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


def run_until_caught_up(stream: DataFrame, checkpoint: str,
                        process: Callable[[DataFrame, int], None], name: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(process)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name} failed: {error}")


class CurrentTable:
    """Rows kept current by a feed stream: an append log plus the Baan survivors."""

    def __init__(self, lh: Lakehouse, job: str, schema: StructType):
        root = lh.state_dir(job)
        self.appended = AppendLog(lh.spark, f"{root}/appended", schema)
        self.baan = LatestPerKey(lh.spark, f"{root}/baan", schema, newest_baan)
        self.schema = schema

    def read(self) -> DataFrame:
        return self.appended.read().unionByName(self.baan.read())

    def apply(self, batch: DataFrame, batch_id: int,
              transform: Callable[[DataFrame], DataFrame] | None = None) -> None:
        rows = transform(batch) if transform else batch
        rows = rows.persist()
        try:
            self.appended.write(rows.where(F.col("SOURCE_SYSTEM") != BAAN.system), batch_id)
            self.baan.apply(rows.where(F.col("SOURCE_SYSTEM") == BAAN.system), batch_id)
        finally:
            rows.unpersist()


def newest_baan(rows: DataFrame) -> DataFrame:
    """Baan's resend rule applied to Silver-form rows."""
    return keep_latest(rows, SILVER_LATEST_PER, SILVER_LATEST_BY)


def refresh(lh: Lakehouse, job: str, schema: StructType,
            transform: Callable[[DataFrame], DataFrame] | None = None,
            max_files_per_trigger: int | None = None) -> CurrentTable:
    table = CurrentTable(lh, job, schema)
    run_until_caught_up(feed_stream(lh, max_files_per_trigger), lh.progress_dir(job),
                        lambda batch, batch_id: table.apply(batch, batch_id, transform), job)
    return table


def silver_incremental(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the incrementally maintained Silver table up to date and return its rows."""
    lh = Lakehouse(spark, tables)
    return refresh(lh, "silver_incremental", SILVER_SCHEMA, None, max_files_per_trigger).read()


def _gold_schema(lh: Lakehouse) -> StructType:
    empty = lh.spark.createDataFrame([], SILVER_SCHEMA)
    return enrich(empty, lh.read("fx_rates"), lh.read("gl_account_map"), lh.read("cost_center_map")).schema


def gold_incremental(spark: SparkSession, tables: str, max_files_per_trigger: int | None = None,
                     full_refresh: bool = False) -> DataFrame:
    """Bring the incrementally maintained Gold table up to date and return its rows.

    Each batch is enriched with the lookups as they are at that refresh. With ``full_refresh`` a new
    generation of the table is built from all input, so changed rates and mappings reach every row;
    later refreshes go on with it.
    """
    lh = Lakehouse(spark, tables)
    earlier = [int(name.partition("@")[2] or 0) for name in list_children(spark, f"{lh.root}/state")
               if name.partition("@")[0] == "gold_incremental"]
    generation = max(earlier, default=-1) + 1 if full_refresh or not earlier else max(earlier)
    job = f"gold_incremental@{generation}" if generation else "gold_incremental"

    def enrich_batch(batch: DataFrame) -> DataFrame:
        return enrich(batch, lh.read("fx_rates"), lh.read("gl_account_map"), lh.read("cost_center_map"))

    table = refresh(lh, job, _gold_schema(lh), enrich_batch, max_files_per_trigger)
    return table.read().select(*GOLD_COLUMNS)
