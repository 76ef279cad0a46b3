"""Near-duplicate vectors: random-hyperplane hashing, exact cosines and connected components.

Each hash table cuts the space with random hyperplanes; the side on which a vector lies of
each is one bit of its bucket. The more vectors there are, the more bits a bucket needs to
stay small and the more tables it takes to find a pair at the threshold with
probability ``RECALL``; both follow from the number of vectors. Vectors that meet in a bucket
are compared exactly. Equal vectors are compared once, on behalf of all their rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import id_text, read_table, stored, with_number
from ledgerline.llm.pairs import links_within_buckets

THRESHOLD = 0.95
RECALL = 0.995
#: Vectors that a bucket would hold if all were spread evenly.
BUCKET_VECTORS = 16
BLOCK_VECTORS = 1024


def hashing_for(vectors: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """``(bits, tables)`` for that many vectors."""
    bits = max(4, math.ceil(math.log2(max(1, vectors) / BUCKET_VECTORS)))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - together))


def vector_bytes(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and the vector as bytes of doubles; NULL for vectors that cannot be compared."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            content = []
            for values in batch["vector"]:
                x = None if values is None else np.asarray(values, np.float64)
                content.append((x + 0.0).tobytes() if x is not None and np.isfinite(x).all() and x.any() else None)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "content": content})

    return with_number(embeddings.select(id_text("vec_id"), F.col(vector).alias("vector")).mapInPandas(
        pack, "vec_id string, content binary"), "vec_id")


def hyperplane_buckets(bits: int, tables: int, seed: int = 7):
    def of(contents: list[bytes]) -> np.ndarray:
        """A row per vector and a column per table; vectors of different widths never share a bucket."""
        out = np.empty((len(contents), tables), np.int64)
        widths = np.array([len(c) // 8 for c in contents])
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            x = np.frombuffer(b"".join(contents[k] for k in at)).reshape(-1, width)
            planes = np.random.default_rng([seed, int(width)]).standard_normal((width, tables * bits))
            sides = (x @ planes > 0).reshape(len(at), tables, bits)
            codes = (sides << np.arange(bits)).sum(axis=2)
            out[at] = ((codes * 4096 + np.arange(tables)) * 65536 + width % 65536) + 1
        return out

    return of


def cosine_at_least(threshold: float):
    def similar(contents: list[bytes]) -> np.ndarray:
        x = np.frombuffer(b"".join(contents)).reshape(len(contents), -1)
        x = x / np.abs(x).max(axis=1, keepdims=True)
        x = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
        return x @ x.T >= threshold

    return similar


def near_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows whose vector has a cosine of ``threshold`` or more;
    ``component_id`` is the smallest id reachable by links and ``kept`` marks it. Vectors that are
    NULL, empty, zero or hold NULL or non-finite components link with nothing. Repeated rows
    count as rows; an empty table gives no rows; other columns are ignored. Vectors without an id are
    compared too; where no vector of a group has one, ``component_id`` is NULL and all of them are kept.
    """
    vectors = stored(vector_bytes(embeddings), "vectors")
    classes = stored(vectors.where("content is not null").groupBy("content").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")).withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    bits, tables = hashing_for(classes.count(), threshold)
    buckets_of = hyperplane_buckets(bits, tables)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(buckets=list(buckets_of(batch["content"].tolist())) if len(batch) else [])

    items = classes.drop("first_id").mapInPandas(hashed, "content binary, copies long, id long, buckets array<long>").withColumn("cost", F.lit(1))
    found = links_within_buckets(items, cosine_at_least(threshold), BLOCK_VECTORS)
    members = stored(classes.select("id", "first_id").join(found, "id"), "linked-vectors")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = classes.join(members.drop("first_id").join(smallest, "component"), "id", "left")
    component = F.coalesce("component_id", "first_id", "vec_id")
    return vectors.join(linked, "content", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicates among all embeddings."""
    return near_vectors(read_table(spark, tables, "embeddings"))
