"""Exact search for the vectors with the largest inner products, by buckets of equal length.

An inner product is the product of two lengths and a cosine. Vectors are grouped by length
and a group is cut into blocks of bounded size. A first search in one block gives each query
``k`` products and with them the least value that can still matter. For any other block this value,
divided by the query's length and the longest length in the block, is the least cosine that can
matter there. Each query then takes the cheaper way through a block:

* above 1 the block is skipped (for all queries of a block at once before any data moves),
* where the least cosine is low, vectors that are too short are left out,
* where it is high, vectors are left out whose component along the query's largest
  coordinate is not in the range that such a cosine allows.

What remains is multiplied out exactly, so the result is that of comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, stored

K = 5
#: Vectors and queries in a block.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
#: Length groups per doubling of the length.
GROUPS_PER_DOUBLING = 4
#: The least cosine from which coordinates prune more than lengths.
COORDINATES_FROM = 0.5
NO_BOUND = -float("inf")


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, width, length, content`` with every component as ``floor(scale * x)``; unusable vectors are left out."""

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for vec_id, values in zip(batch["vec_id"].array, batch["embedding"]):
                x = None if values is None else np.asarray(values, np.float64)
                if x is not None and np.isfinite(x).all():
                    x = np.floor(scale * x)
                    rows.append((vec_id, len(x), float(np.sqrt(x @ x)), x.astype(np.int64).tobytes()))
            yield pd.DataFrame(rows, columns=["vec_id", "width", "length", "content"])

    return embeddings.where("vec_id is not null").select("vec_id", "embedding").mapInPandas(
        convert, "vec_id long, width int, length double, content binary")


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows, in floating point as long as that holds them exactly."""
    if len(a) and len(b) and a.shape[1] and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] >= 2 ** 53:
        return a @ b.T
    return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)


class Block:
    """The vectors of one block, longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.along: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _by_component(self, axis: int) -> tuple[np.ndarray, np.ndarray]:
        if axis not in self.along:
            component = self.vectors[:, axis] / np.maximum(self.lengths, 1e-300)
            order = np.argsort(component)
            self.along[axis] = component[order], order
        return self.along[axis]

    def best(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """``(query, vector, product)`` of the ``k`` best for each query, of those that reach its ``least``."""
        sizes = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        reach = sizes * self.lengths[0]
        cosine = np.where(reach > 0, least / np.maximum(reach, 1e-300), np.where(least > 0, 2.0, -1.0)) - 1e-9
        by_length = np.flatnonzero(cosine < COORDINATES_FROM)
        if len(by_length):
            shortest = np.where(least > 0, least / np.maximum(sizes, 1e-300), 0)[by_length].min() * (1 - 1e-9)
            near = slice(0, int(np.searchsorted(-self.lengths, -shortest, "right")))
            for k_query, row in zip(by_length, products(queries[by_length], self.vectors[near])):
                yield from self._top(query_ids[k_query], self.ids[near], row, least[k_query], k)
        for k_query in np.flatnonzero((cosine >= COORDINATES_FROM) & (cosine <= 1)):
            axis = int(np.argmax(np.abs(queries[k_query])))
            angle, spread = np.arccos(queries[k_query, axis] / sizes[k_query]), np.arccos(cosine[k_query])
            component, order = self._by_component(axis)
            a, b = np.searchsorted(component, [np.cos(min(np.pi, angle + spread)) - 1e-9, np.cos(max(0.0, angle - spread)) + 1e-9])
            near = order[a:b]
            row = products(queries[k_query:k_query + 1], self.vectors[near])[0]
            yield from self._top(query_ids[k_query], self.ids[near], row, least[k_query], k)

    @staticmethod
    def _top(query: int, ids: np.ndarray, row: np.ndarray, least: float, k: int) -> Iterator[tuple[int, int, int]]:
        able = np.flatnonzero((row >= least) & (ids != query))
        if len(able) > k:
            able = able[row[able] >= np.partition(row[able], -k)[-k]]
        for place in able[np.lexsort((ids[able], -row[able]))][:k]:
            yield int(query), int(ids[place]), int(row[place])


def _matrix(contents: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(contents), np.int64).reshape(len(contents), -1)


def _search(queries: DataFrame, vectors: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """``query_id, vec_id, score``: the best of each pair of a query block and a vector block."""

    def compare(asking: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(block):
            found = list(Block(block["vec_id"].to_numpy(), _matrix(block["content"])).best(
                asking["vec_id"].to_numpy(), _matrix(asking["content"]), asking["least"].to_numpy(), k))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    key = ["width", "query_block", "block"]
    probed = vectors.join(pairs, ["width", "block"]).select(*[F.col(name).alias(name) for name in (*key, "vec_id", "content")])
    return queries.join(pairs, ["width", "query_block"]).groupBy(*key).cogroup(probed.groupBy(*key)).applyInPandas(compare, "query_id long, vec_id long, score long")


def _in_blocks(rows: DataFrame, by: list[str], size: int, name: str) -> DataFrame:
    """Numbers blocks of about ``size`` rows within each group ``by``."""
    parts = rows.groupBy(*by).agg(F.ceil(F.count("*") / size).alias("parts"))
    return rows.join(parts, by).withColumn(name, F.xxhash64(*by, F.pmod(F.xxhash64("vec_id"), "parts"))).drop("parts")


def top_products(vectors: DataFrame, is_query, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest inner products of each query with all other vectors.

    ``vectors`` is what :func:`integer_vectors` returns and ``is_query`` a condition on it. Ties go to the
    smaller id. A vector never meets vectors with its own id, and an id that repeats asks once;
    vectors are compared with those of the same width only. With ``k`` or fewer others, all are returned.
    """
    group = F.when(F.col("length") > 0, F.floor(F.log2("length") * GROUPS_PER_DOUBLING)).otherwise(-1_000_000)
    vectors = stored(_in_blocks(vectors.withColumn("group", group), ["width", "group"], BLOCK_VECTORS, "block"), "vector-blocks")
    queries = stored(_in_blocks(vectors.where(is_query).select("vec_id", "width", "length", "content").dropDuplicates(["vec_id"]),
                                ["width"], BLOCK_QUERIES, "query_block"), "query-blocks")
    blocks = vectors.groupBy("width", "block").agg(F.max("length").alias("longest"), F.count("*").alias("vectors"))
    first = blocks.groupBy("width").agg(F.max_by("block", F.struct(F.col("vectors") > k, "longest", "vectors", "block")).alias("block"))
    asking = queries.select("width", "query_block").distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    tried = stored(_search(queries.withColumn("least", F.lit(NO_BOUND)), vectors, asking.join(first, "width"), k), "first-products")
    least = tried.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score")).cast("double").alias("least"))
    bounded = stored(queries.join(least, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(NO_BOUND))), "queries")
    needed = bounded.groupBy("width", "query_block").agg(
        F.min(F.when(F.col("least") <= 0, 0.0).when(F.col("length") > 0, F.col("least") / F.col("length"))).alias("needed"))
    pairs = needed.join(blocks, "width").where(F.col("longest") >= F.col("needed") * (1 - 1e-9)).select("width", "query_block", "block")
    found = _search(bounded, vectors, pairs.join(first, ["width", "block"], "left_anti"), k).union(tried)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 largest products of every 50th embedding with all others."""
    return top_products(integer_vectors(read_table(spark, tables, "embeddings")), F.col("vec_id") % 50 == 0)
