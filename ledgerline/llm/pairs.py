"""Exact comparison of all pairs that share a bucket, in blocks of bounded size.

Locality-sensitive hashing puts similar items into common buckets, often several, and a
bucket may hold a large part of all items. Here a bucket is cut into blocks and each
pair of blocks is compared in one place, so no task has to hold a whole bucket. A pair
that meets in several buckets counts in the first of them only. What comes back is not
the pairs but, for each item, how many it is linked to and one item that
it is connected with, so the output stays in proportion to the items even
where thousands of them are all alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored
from ledgerline.operators.graph import linked_components


def smallest_connected(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each item, the smallest id of those it is connected with through ``linked``."""
    labels, highest = ids.copy(), np.iinfo(np.int64).max
    while True:
        offered = np.minimum(labels, np.where(linked, labels[None, :], highest).min(axis=1))
        if (offered == labels).all():
            return labels
        labels = offered


def _summaries(similar: Callable[[list[bytes]], np.ndarray]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def of_unit(rows: pd.DataFrame) -> pd.DataFrame | None:
        linked = similar(rows["content"].tolist())
        np.fill_diagonal(linked, False)
        if rows["low"].iat[0] != rows["high"].iat[0]:  # pairs inside a block are compared elsewhere
            block = rows["block"].to_numpy()
            linked &= block[:, None] != block[None, :]
        if not linked.any():
            return None
        buckets = np.stack(rows["buckets"].to_numpy())[:, :rows["place"].iat[0]]
        for column in buckets.T:  # pairs that met in an earlier bucket are counted there
            linked &= (column[:, None] != column[None, :]) | (column == 0)[:, None]
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"id": ids, "links": linked @ rows["copies"].to_numpy(), "root": smallest_connected(linked, ids)})

    def of_task(rows: pd.DataFrame) -> pd.DataFrame:
        found = [of_unit(unit) for _, unit in rows.groupby(["bucket", "low", "high"], sort=False)]
        found = [x for x in found if x is not None]
        out = pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "root": []})
        return out[out["links"] > 0].astype("int64")

    return of_task


def links_within_buckets(items: DataFrame, similar: Callable[[list[bytes]], np.ndarray], block_cost: int) -> DataFrame:
    """``id, links, component`` for every item that is similar to another one in a common bucket.

    ``items``: ``id``, ``copies`` (how many rows the item stands for), ``cost`` (share of
    ``block_cost``, the most that a block may hold), ``buckets`` (one per hash table, 0 for none)
    and ``content``, which ``similar`` turns into a matrix that tells which items are alike.
    """
    members = items.select("*", F.posexplode("buckets").alias("place", "bucket")).where("bucket <> 0")
    sizes = items.select("cost", F.explode("buckets").alias("bucket")).where("bucket <> 0").groupBy("bucket").agg(
        F.count("*").alias("members"), F.ceil(F.sum("cost") / block_cost).alias("blocks"), F.sum("cost").alias("cost")
    ).where("members > 1").drop("members").checkpoint()
    total = sizes.agg(F.sum(F.col("cost") * F.col("blocks"))).first()[0] or 0
    tasks = int(total // block_cost) + 1
    units = members.join(sizes.drop("cost"), "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    ).select("id", "copies", "buckets", "content", "bucket", "place", "block",
             F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
             ).withColumn("task", F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(tasks)))
    found = stored(units.groupBy("task").applyInPandas(_summaries(similar), "id long, links long, root long"), "links")
    components = linked_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return found.groupBy("id").agg(F.sum("links").alias("links")).join(
        components.withColumnRenamed("node", "id"), "id").select("id", "links", "component")
