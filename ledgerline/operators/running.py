"""Running totals over a whole table in order, without putting the table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.tables import checkpoint_root


def with_running_total(rows: DataFrame, order: Sequence[str], amount: str, name: str, columns: Sequence[str],
                       slices: int | None = None) -> DataFrame:
    """``columns`` of ``rows`` and ``name``, the sum of ``amount`` up to and including each row in ``order``.

    Rows are cut into ranges of that order, each is summed on its own, and the sums of the ranges before
    are added. Only these sums, one per range, meet in one place. NULL comes first.
    """
    ranged = rows.repartitionByRange(slices, *order) if slices else rows.repartitionByRange(*order)
    within = Window.partitionBy("__slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    checkpoint_root(rows.sparkSession)
    # The ranges follow from a sample, so rows and sums must come from one run of this plan.
    summed = ranged.withColumn("__slice", F.spark_partition_id()).select(
        *columns, "__slice", F.sum(amount).over(within).alias("__sum")).checkpoint()
    earlier = Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = summed.groupBy("__slice").agg(F.max("__sum").alias("__total")).select(
        "__slice", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before"))
    # One row per range, so never more rows than the shuffle has partitions.
    return summed.join(F.broadcast(offsets), "__slice").select(
        *columns, (F.col("__before") + F.col("__sum")).cast("decimal(28,2)").alias(name))
