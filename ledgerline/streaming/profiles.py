"""Rolling profiles of the feeds, combined from one stored profile per landing day.

A stream reads each landed file once and stores, per source, landing day and column, the number of rows, the number of
NULLs and a sketch of the distinct values. Counts add up and sketches merge, so a profile over any period reads stored
profiles only, never the feeds, and late files simply add to the profile of their day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from ledgerline.schemas import MAPPED_COLUMNS
from ledgerline.sources.specs import SOURCES
from ledgerline.streaming.incremental import run_until_caught_up
from ledgerline.streaming.state import AppendLog
from ledgerline.tables import Lakehouse

#: Base-2 logarithm of a sketch's registers. 2**14 give a standard error of 0.8 %, in at most 16 KB a sketch.
SKETCH_SIZE = 14
WINDOW_DAYS = 28
PROFILE_SCHEMA = StructType([
    StructField("SOURCE_SYSTEM", StringType()), StructField("column_name", StringType()), StructField("day", DateType()),
    StructField("rows", LongType()), StructField("null_count", LongType()), StructField("distinct_values", BinaryType())])


def landed_rows(lh: Lakehouse, max_files_per_trigger: int | None = None) -> DataFrame:
    """The four feeds as one stream: source, landing day and the raw values as text under their Silver names."""
    return reduce(DataFrame.unionByName, [
        lh.read_stream(spec.table, max_files_per_trigger).select(
            F.lit(spec.system).alias("SOURCE_SYSTEM"), F.col("loaded_at").cast("date").alias("day"),
            *[F.col(source).cast("string").alias(name) for name, source in zip(MAPPED_COLUMNS, spec.columns)])
        for spec in SOURCES])


def daily_profiles(rows: DataFrame) -> DataFrame:
    """One row per source, landing day and column. All columns are measured in one pass."""
    def measured(name: str):
        # Sketches ignore empty values, so every value gets a first character.
        return F.struct(F.lit(name).alias("column_name"), F.count_if(F.col(name).isNull()).alias("null_count"),
                        F.hll_sketch_agg(F.concat(F.lit("="), F.col(name)), SKETCH_SIZE).alias("distinct_values"))

    days = rows.groupBy("SOURCE_SYSTEM", "day").agg(
        F.count("*").alias("rows"), F.array(*[measured(name) for name in MAPPED_COLUMNS]).alias("columns"))
    return days.select("SOURCE_SYSTEM", "day", "rows", F.inline("columns")).select(*PROFILE_SCHEMA.fieldNames())


def rolling_profiles(daily: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """For every day with rows, the profile of the ``days`` calendar days that end with it.

    ``daily`` may hold several profiles of one day, from files that were read at different times.
    """
    if days < 1:
        raise ValueError("days must be positive")
    by_day = daily.groupBy("SOURCE_SYSTEM", "column_name", "day").agg(
        F.sum("rows").alias("rows"), F.sum("null_count").alias("null_count"),
        F.hll_union_agg("distinct_values").alias("distinct_values"))
    period = Window.partitionBy("SOURCE_SYSTEM", "column_name").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    return by_day.select(
        "SOURCE_SYSTEM", "column_name", "day", F.sum("rows").over(period).alias("rows"),
        F.sum("null_count").over(period).alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values").over(period)).cast("double").alias("approx_distinct"))


def rolling_feed_profile(spark: SparkSession, tables: str, days: int = WINDOW_DAYS,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Add newly landed files to the daily profiles and combine these into rolling ones."""
    lh = Lakehouse(spark, tables)
    job = "feed_profiles"
    stored = AppendLog(spark, lh.state_dir(job), PROFILE_SCHEMA)
    run_until_caught_up(landed_rows(lh, max_files_per_trigger), lh.progress_dir(job),
                        lambda batch, batch_id: stored.write(daily_profiles(batch), batch_id), job)
    return rolling_profiles(stored.read(), days)
