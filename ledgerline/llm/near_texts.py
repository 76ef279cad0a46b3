"""Near-duplicate texts: an LSH forest of MinHash signatures, then exact Jaccard similarity.

Texts are compared as sets of word 5-grams. Every text gets ``TREES`` signatures, each a path of
minimum hashes in a prefix tree (trie). Two texts with similarity ``s`` share a prefix of ``d``
hashes in at least one tree with probability ``1 - (1 - s**d) ** TREES``. The longest prefix for
which that reaches ``RECALL`` at the threshold is where every search may end. From there
prefixes are shortened, tree node by tree node, as long as a node holds few texts: that finds
more pairs where it costs little, and keeps crowded nodes apart.

Texts below a common node are compared exactly, see :mod:`ledgerline.llm.pairs`. Equal texts are compared
once, on behalf of all their documents, and nodes that hold the same texts count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import id_text, read_table, stored, with_number
from ledgerline.llm.grams import WordHashes, batches_of, mixed, word_grams
from ledgerline.llm.pairs import links_within_buckets

THRESHOLD = 0.8
WORDS = 5
RECALL = 0.995
TREES = 24
SHORTEST = 4
#: Texts below a node for its prefix to be short enough.
SMALL_NODE = 24
#: 5-grams in a block of texts that are compared in one place; a short text counts as ``LEAST_COST``.
BLOCK_GRAMS = 300_000
LEAST_COST = 300
#: Rows of a table that may be sent to every executor.
BROADCAST_ROWS = 100_000


def text_key() -> Column:
    return F.md5(F.coalesce("text", F.lit("")).cast("binary"))


def longest_prefix(threshold: float, recall: float = RECALL, trees: int = TREES) -> int:
    """The longest prefix at which pairs at the threshold are still found with probability ``recall``."""
    depth = 1
    while 1 - (1 - threshold ** (depth + 1)) ** trees >= recall:
        depth += 1
    return depth


def minimum_hashes(grams: np.ndarray, bounds: np.ndarray, hashes: int) -> np.ndarray:
    """A row of ``hashes`` minima per text; each text must have a gram."""
    low = (grams >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(11).integers(0, 1 << 31, hashes, np.uint32) * np.uint32(2) + np.uint32(1)
    return np.stack([np.minimum.reduceat(low * factor, bounds[:-1]) for factor in factors], axis=1)


def signatures(documents: DataFrame, depths: range, trees: int = TREES, words: int = WORDS) -> DataFrame:
    """``doc_id, text_key, grams, nodes``: a text's tree nodes at each of ``depths``; NULL for texts without words."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes_of = WordHashes()
        rng = np.random.default_rng(13)
        mix = rng.integers(1, 1 << 62, (trees, depths[-1]), np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            texts = [(text or "").encode() for text in batch["text"]]
            for part in batches_of(texts):
                grams, bounds = word_grams(*hashes_of(texts[part]), words)
                size = np.diff(bounds)
                full = np.flatnonzero(size)
                nodes = np.full(len(size), None, object)
                if len(full):
                    minima = minimum_hashes(grams, np.append(bounds[:-1][full], len(grams)), trees * depths[-1])
                    paths = np.cumsum(minima.reshape(len(full), trees, -1).astype(np.uint64) * mix, axis=2, dtype=np.uint64)
                    found = mixed(paths[:, :, depths[0] - 1:] + np.arange(1, trees + 1, dtype=np.uint64)[:, None]).view(np.int64)
                    for k, row in zip(full, found.reshape(len(full), -1)):
                        nodes[k] = row
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[part].array, "text_key": batch["text_key"].iloc[part].array,
                                    "grams": size, "nodes": nodes})

    return with_number(documents.select(id_text("doc_id"), "text", text_key().alias("text_key")).mapInPandas(
        sign, "doc_id string, text_key string, grams long, nodes array<long>"), "doc_id")


def forest_buckets(classes: DataFrame, depths: range, trees: int = TREES) -> DataFrame:
    """``id, copies, buckets``: for each tree the node below which a text is compared, 0 for none."""
    levels = [f"depth_{d}" for d in depths]
    rows = classes.select("id", "copies", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), "nodes").select(
        "id", "copies", "tree", *[F.element_at("nodes", F.col("tree") * len(depths) + k + 1).alias(x) for k, x in enumerate(levels)])
    node, settled = F.col(levels[-1]), F.lit(False)
    for level in levels[:-1]:
        counts = rows.groupBy(level).agg(F.count("*").alias(f"{level}_texts")).where(F.col(f"{level}_texts") > 1)
        rows = stored(rows.join(counts, level), "forest")
    for level in reversed(levels[:-1]):
        node = F.when(F.col(f"{level}_texts") <= SMALL_NODE, F.col(level)).otherwise(node)
    rows = rows.select("id", "copies", "tree", node.alias("bucket"))
    # Texts that are alike meet in many trees: of the nodes with the same texts, one is enough.
    distinct = rows.groupBy("bucket").agg(
        F.count("*").alias("texts"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("together"), F.min("id").alias("smallest")
    ).where("texts > 1").groupBy("texts", "together", "smallest").agg(F.min("bucket").alias("bucket")).select("bucket")
    by_tree = F.map_from_entries(F.collect_list(F.struct("tree", "bucket")))
    return rows.join(distinct, "bucket").groupBy("id", "copies").agg(by_tree.alias("by_tree")).select(
        "id", "copies", F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: F.coalesce(
            F.element_at("by_tree", tree), F.lit(0).cast("long"))).alias("buckets"))


def gram_sets(texts: DataFrame, words: int = WORDS) -> DataFrame:
    """Replaces ``text`` by ``content``, the sorted distinct gram hashes as bytes, and adds their ``cost``."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes_of = WordHashes()
        for batch in batches:
            texts = [(text or "").encode() for text in batch.pop("text")]
            contents = []
            for part in batches_of(texts):
                grams, bounds = word_grams(*hashes_of(texts[part]), words)
                contents += [np.unique(grams[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
            yield batch.assign(content=contents, cost=[max(LEAST_COST, len(c) // 8) for c in contents])

    return texts.mapInPandas(collect, "id long, copies long, buckets array<long>, content binary, cost long")


def jaccard_at_least(threshold: float):
    def similar(contents: list[bytes]) -> np.ndarray:
        sizes = np.array([len(c) // 8 for c in contents])
        grams, place, times = np.unique(np.frombuffer(b"".join(contents), np.uint64), return_inverse=True, return_counts=True)
        shared = times[place] > 1  # grams of a single text are in no intersection
        column = (np.cumsum(times > 1) - 1)[place[shared]]
        row = np.repeat(np.arange(len(contents)), sizes)[shared]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(contents), len(contents)), np.float32)
        width = max(1, 4_000_000 // len(contents))
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
            a, b = np.searchsorted(column, [first, first + width])
            held = np.zeros((len(contents), min(width, int(column[b - 1]) - first + 1)), np.float32)
            held[row[a:b], column[a:b] - first] = 1
            common += held @ held.T
        return common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-4

    return similar


def near_texts(documents: DataFrame, threshold: float = THRESHOLD, words: int = WORDS) -> DataFrame:
    """``doc_id, text_key, n_links, component_id, kept`` for every row of ``documents`` (``doc_id``, ``text``).

    ``n_links`` counts the other documents whose word 5-grams have a Jaccard similarity of ``threshold`` or
    more; ``component_id`` is the smallest id reachable by links and ``kept`` marks it. Different texts may
    share an id: they are different documents, and ``text_key`` tells them apart. NULL texts and texts
    without words link with nothing. Repeated rows count as documents; an empty table gives
    no rows; other columns are ignored. Documents without an id are compared too; where no document of a
    group has one, ``component_id`` is NULL.
    """
    depths = range(min(SHORTEST, longest_prefix(threshold)), longest_prefix(threshold) + 1)
    signed = stored(signatures(documents, depths, words=words), "signatures")
    classes = stored(signed.where("nodes is not null").groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("nodes").alias("nodes")
    ).withColumn("id", F.monotonically_increasing_id()), "texts")
    candidates = stored(forest_buckets(classes, depths), "candidates")
    few = candidates.count() <= BROADCAST_ROWS
    wanted = candidates.join(classes.select("id", F.col("doc_id").alias("wanted_id"), F.col("text_key").alias("wanted_key")), "id")
    texts = documents.select("doc_id", "text", text_key().alias("text_key")).join(
        F.broadcast(wanted) if few else wanted, (F.col("text_key") == F.col("wanted_key")) & F.col("doc_id").eqNullSafe(F.col("wanted_id"))
    ).select("id", "copies", "buckets", "text").dropDuplicates(["id"])
    found = links_within_buckets(stored(gram_sets(texts, words), "gram-sets"), jaccard_at_least(threshold), BLOCK_GRAMS)
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    linked = classes.select("id", document.alias("document")).join(found, "id")
    smallest = linked.groupBy("component").agg(F.min("document").alias("smallest"))
    by_text = classes.select("text_key", "id", "copies", document.alias("own")).join(
        linked.join(smallest, "component").select("id", "links", "smallest"), "id", "left"
    ).select("text_key", "copies", "links", F.coalesce("smallest", "own").alias("smallest"))
    smallest = F.coalesce("smallest", document)
    return signed.select("doc_id", "text_key").join(by_text, "text_key", "left").select(
        "doc_id", "text_key", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        smallest["doc_id"].alias("component_id"), document.eqNullSafe(smallest).alias("kept"))


def near_duplicate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicates among all documents."""
    return near_texts(read_table(spark, tables, "documents")).drop("text_key")
