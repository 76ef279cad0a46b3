"""Landing Baan's nightly CSV drops in Bronze, and the scheduled end-to-end refresh."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ledgerline.operators import checks
from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.plans.gold import MAX_HIGH_VALUE, gold_frame, high_value_measures, high_value_verdict, publish_gold
from ledgerline.plans.feeds import source_freshness_frame
from ledgerline.plans.silver import bronze_tables, build_silver, publish_silver
from ledgerline.schemas import BAAN_BRONZE
from ledgerline.sources import csv_drops
from ledgerline.sources.specs import BAAN, STRICT
from ledgerline.tables import Lakehouse, path_exists

DELIVERY = "delivery"
#: New deliveries that are listed by name, at most; more of them are joined.
MOST_LISTED = 10_000
BAAN_COLUMNS = BAAN_BRONZE.fieldNames()


def _parsed(lh: Lakehouse) -> DataFrame:
    """The latest deliveries parsed once and stored, so every output reads the same parse."""
    parsed = csv_drops.parse_drops(lh.read("baan_csv_drops"))
    lh.store.replace(parsed, "baan_csv_parsed")
    return lh.store.read("baan_csv_parsed", parsed.schema)


def baan_bronze_dir(lh: Lakehouse) -> str:
    return f"{lh.root}/baan_bronze"


DELIVERY_DROP = "delivery_drop_id"
RUN = "run"
MANIFEST_SCHEMA = StructType([StructField(DELIVERY, StringType()), StructField(DELIVERY_DROP, LongType()),
                              StructField(RUN, StringType())])


def _stored_schema() -> StructType:
    return StructType(BAAN_BRONZE.fields + [StructField(DELIVERY_DROP, LongType()),
                                            StructField(DELIVERY, StringType()), StructField(RUN, StringType())])


def _read_runs(lh: Lakehouse, path: str, schema: StructType) -> DataFrame:
    if not path_exists(lh.spark, path):
        return lh.spark.createDataFrame([], schema)
    return lh.spark.read.schema(schema).option("basePath", path).parquet(path)


def stored_deliveries(lh: Lakehouse) -> DataFrame:
    """``(delivery, delivery_drop_id, run)``: the newest delivery of every file, and the run that stored it.

    Every run adds the deliveries it processed to the manifest, also those without valid rows, in a
    folder of its own. So runs at the same time do not disturb each other, and of two
    that stored the same delivery one counts. Deciding what is new never scans Bronze rows.
    """
    newest = F.max(F.struct(DELIVERY_DROP, RUN)).alias("newest")
    return _read_runs(lh, f"{baan_bronze_dir(lh)}_deliveries", MANIFEST_SCHEMA).groupBy(DELIVERY).agg(newest).select(
        DELIVERY, f"newest.{DELIVERY_DROP}", f"newest.{RUN}")


def stored_csv_rows(lh: Lakehouse) -> DataFrame:
    """The rows of all CSV deliveries, each from the run that holds its current copy."""
    rows = _read_runs(lh, baan_bronze_dir(lh), _stored_schema())
    current = broadcast_if_small(stored_deliveries(lh))
    return rows.join(current, [RUN, DELIVERY, DELIVERY_DROP], "left_semi").select(*BAAN_COLUMNS)


def read_baan_bronze(lh: Lakehouse) -> DataFrame:
    """Baan Bronze: every row that the feed has landed so far, and the rows of all CSV deliveries."""
    return lh.read(BAAN.table).select(*BAAN_COLUMNS).unionByName(stored_csv_rows(lh))


def append_to_bronze(lh: Lakehouse, parsed: DataFrame) -> DataFrame:
    """Append parsed deliveries (one delivery per source file) to Baan Bronze and return all of it.

    A delivery is new when its file has no stored delivery with the same or a higher drop id. New
    deliveries are written into a run folder of their own; files are never overwritten or
    deleted. The rows of a re-delivery take the place of the file's earlier ones, also where it has no valid
    rows at all, and an older delivery that comes late changes nothing. The feed's own rows are
    read where they land and never copied.
    """
    stored = broadcast_if_small(stored_deliveries(lh).select(DELIVERY, F.col(DELIVERY_DROP).alias("stored_drop")))
    new = parsed.select(F.col("source_file").alias(DELIVERY), F.col("drop_id").alias(DELIVERY_DROP)).distinct().join(
        stored, DELIVERY, "left").where(F.col("stored_drop").isNull() | (F.col(DELIVERY_DROP) > F.col("stored_drop"))).drop("stored_drop")
    found = new.limit(MOST_LISTED + 1).collect()
    if found:
        if len(found) <= MOST_LISTED:  # a night's files: name them instead of looking for them again
            new = F.broadcast(lh.spark.createDataFrame(found, new.schema))
        run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        valid = csv_drops.valid_records(parsed, keep_drop_id=True).select(
            *BAAN_COLUMNS, F.col("drop_id").alias(DELIVERY_DROP), F.col("source_file").alias(DELIVERY))
        valid.join(new, [DELIVERY, DELIVERY_DROP], "left_semi").write.mode("errorifexists").parquet(f"{baan_bronze_dir(lh)}/{RUN}={run}")
        # The deliveries count only once their rows are committed; a crash in between leaves an
        # unreferenced folder and the next run writes again.
        new.coalesce(1).write.mode("errorifexists").parquet(f"{baan_bronze_dir(lh)}_deliveries/{RUN}={run}")
    return read_baan_bronze(lh)


def baan_csv_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Parse the CSV drops, append valid records to Baan Bronze and quarantine the rest."""
    lh = Lakehouse(spark, tables)
    parsed = _parsed(lh)
    lh.store.replace(csv_drops.quarantined_records(parsed), "baan_csv_quarantine")
    append_to_bronze(lh, parsed)
    return csv_drops.valid_records(parsed)


def baan_csv_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Records and whole files that CSV ingestion rejected, with the reason; stored next to Bronze."""
    lh = Lakehouse(spark, tables)
    quarantine = csv_drops.quarantined_records(_parsed(lh))
    lh.store.replace(quarantine, "baan_csv_quarantine")
    return lh.store.read("baan_csv_quarantine", quarantine.schema)


def typed_conform(spark: SparkSession, tables: str) -> DataFrame:
    """Every record of accepted CSV files cast to the declared types, naming the fields that failed."""
    return csv_drops.conformed_records(_parsed(Lakehouse(spark, tables)))


def bronze_append(spark: SparkSession, tables: str) -> DataFrame:
    """Baan Bronze after appending the parsed nightly deliveries; reruns change nothing."""
    lh = Lakehouse(spark, tables)
    return append_to_bronze(lh, _parsed(lh))


def nightly_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Land the night's CSV drops, rebuild Silver and Gold, and publish the check report.

    Returns the strict suite's verdicts over the refreshed Silver; its row-level checks and the high-value
    alert, which is stored too, are counted while Silver and Gold are written. Every table
    written is replaced whole, so a rerun on unchanged input writes the same rows.
    """
    lh = Lakehouse(spark, tables)
    parsed = _parsed(lh)
    lh.store.replace(csv_drops.quarantined_records(parsed), "baan_csv_quarantine")
    baan = append_to_bronze(lh, parsed)
    bronze = bronze_tables(lh)
    bronze[BAAN.table] = baan
    rows, high_value = Observation(), Observation()
    silver = publish_silver(lh, build_silver(bronze, STRICT).observe(rows, *checks.strict_row_measures()), STRICT)
    publish_gold(lh, gold_frame(lh, silver=silver).observe(high_value, *high_value_measures()))
    lh.store.replace(high_value_verdict(lh.spark.createDataFrame([high_value.get]), MAX_HIGH_VALUE), "high_value_alert")
    report = checks.strict_suite(silver, lh.store.stored_schema("silver_strict"), measured=rows.get)
    lh.store.replace(report, "check_report_strict")
    lh.store.replace(source_freshness_frame(lh, bronze), "feed_freshness")
    return checks.in_order(lh.store.read("check_report_strict"), checks.STRICT_CHECKS)
