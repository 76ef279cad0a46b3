"""Mixing sources to target weights.

Each source's documents are dealt into blocks by a hash, so blocks are random and their order is a random order of
the source. A source's target says how many of its blocks the mix takes: all of them once or more often, then the
first ones again, and of the last of these as many documents as still fit.

The blocks are spread over output shards by a splitting tree. Its root holds how many blocks of each source
the mix takes. A node passes half of its blocks on to each side; how many of each source go left is drawn from the
multivariate hypergeometric distribution, as if all blocks were shuffled and cut in half. So every shard is a random
sample of the whole mix, and all shards together hold exactly the quotas. A node's draw is seeded by its
place in the tree: any task can work out its own shards from the root, and a repeated task gets the same ones.
Within a shard, documents are shuffled by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, stored

WEIGHTS = (1, 2, 3)
#: How often the mix may take a document, at most.
MOST_REPEATS = 3
#: Words and documents in a block, and blocks in a shard, on average.
BLOCK_WORDS, BLOCK_DOCUMENTS, SHARD_BLOCKS = 50_000, 1000, 100
#: Shards that one task works out.
SHARDS_TOGETHER = 256
SEED = 17


def word_count(text: str = "text") -> Column:
    """Number of runs of other characters than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: list[float], most_repeats: float = MOST_REPEATS) -> list[float]:
    """Shares of the sum of ``sizes`` by weight. None is above ``most_repeats`` times its size; what is goes to the others."""
    found: dict[int, float] = {}
    while len(found) < len(sizes):
        rest = sum(sizes) - sum(found.values())
        open_weight = sum(w for k, w in enumerate(weights) if k not in found)
        shares = {k: rest * w / open_weight for k, w in enumerate(weights) if k not in found}
        above = {k: float(most_repeats * sizes[k]) for k, share in shares.items() if share > most_repeats * sizes[k]}
        found |= above or shares
    return [found[k] for k in range(len(sizes))]


def shard_quotas(quotas: np.ndarray, shards: int, wanted: range, seed: int = SEED) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(shard, first block of each source, number of blocks of each source)`` for the ``wanted`` shards."""
    total, todo = int(quotas.sum()), [(0, shards, np.zeros_like(quotas), quotas)]
    while todo:
        start, stop, first, blocks = todo.pop()
        if stop <= wanted.start or start >= wanted.stop:
            continue
        if stop - start == 1:
            yield start, first, blocks
            continue
        middle = (start + stop) // 2
        left = np.random.default_rng([seed, start, stop]).multivariate_hypergeometric(
            blocks, middle * total // shards - start * total // shards)
        todo += [(middle, stop, first + left, blocks - left), (start, middle, first, left)]


def _fitting(documents: pd.DataFrame) -> pd.DataFrame:
    """Of one block, documents in random order that together come as near as possible to ``words_left``."""
    documents = documents.sort_values("row_key")
    left, taken, skipped = int(documents["words_left"].iat[0]), [], None
    for key, size in zip(documents["row_key"], documents["words"]):
        if size <= left:
            taken.append(key)
            left -= size
        elif skipped is None or size < skipped[1]:
            skipped = key, size
    if skipped and skipped[1] - left < left:
        taken.append(skipped[0])
    return pd.DataFrame({"source_no": documents["source_no"].iat[0], "row_key": np.array(taken, np.int64)})


def source_plan(rows: DataFrame, weights: tuple[float, ...], most_repeats: int) -> tuple[DataFrame, np.ndarray]:
    """A row per source with its target and what it takes, and the number of blocks that each source sends into the mix."""
    spark = rows.sparkSession
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in found]
    aims = targets(sizes, [weights[k % len(weights)] for k in range(len(found))], most_repeats)
    plan = []
    for k, (row, aim) in enumerate(zip(found, aims)):
        blocks = 1 + max(row["size"] // BLOCK_WORDS, row["documents"] // BLOCK_DOCUMENTS)
        passes = min(int(aim // row["size"]), most_repeats) if row["size"] else 0
        again = round(aim - passes * row["size"]) if passes < most_repeats else 0
        plan.append((k, row["source"], row["size"], aim, blocks, passes, again))
    sources = spark.createDataFrame(plan, "source_no int, named string, source_size long, target double, blocks long, passes int, again long")
    return sources, np.array([p[4] * p[5] for p in plan], np.int64)


def last_blocks(rows: DataFrame) -> DataFrame:
    """``source_no, last_block, words_left``: the block in which the words that a source still owes after its full
    passes run out, and how many of them fall into it.

    Sums run over the blocks in two steps, first over hundreds of blocks, so no task holds all blocks of a source.
    """
    sums = rows.where("again > 0").groupBy("source_no", "again", "block", F.expr("block div 1000").alias("part")).agg(F.sum("size").alias("words"))

    def crossing(sums: DataFrame, within: list[str], by: str) -> DataFrame:
        upto = F.sum("words").over(Window.partitionBy(*within).orderBy(by))
        return sums.withColumn("before", upto - F.col("words")).where(
            (F.col("before") < F.col("again")) & (F.col("before") + F.col("words") >= F.col("again")))

    part = crossing(sums.groupBy("source_no", "again", "part").agg(F.sum("words").alias("words")), ["source_no"], "part").select(
        "source_no", "part", (F.col("again") - F.col("before")).alias("left"))
    inside = sums.join(part, ["source_no", "part"]).withColumn("again", F.col("left"))
    return crossing(inside, ["source_no"], "block").select(
        "source_no", F.col("block").alias("last_block"), (F.col("again") - F.col("before")).alias("words_left"))


def mixture(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Where the mix takes each row of ``documents`` (any columns, with ``source`` and ``size``, its number of words).

    Sources in the order of their names' code points, NULL last, have the ``weights`` in turn and share the sum of all sizes;
    none takes more than ``most_repeats`` times its own size. Adds ``source_size``, ``target`` (its source's), ``taken`` (words that the mix
    takes from this row) and ``shards``, the output shard of each time it is taken; columns of these names are replaced.
    Rows that are equal in all columns are taken together. An empty table gives no rows.
    """
    spark = documents.sparkSession
    made = ["source_size", "target", "taken", "shards"]
    kept = [name for name in documents.columns if name not in made]
    rows = stored(documents.select(F.struct(*kept).alias("row"), "source", F.col("size").cast("long").alias("size"),
                                   F.xxhash64(F.lit(SEED), *kept).alias("row_key")), "sized")
    sources, full = source_plan(rows, weights, most_repeats)
    block = F.pmod(F.xxhash64("row_key"), F.col("blocks"))
    rows = rows.join(sources, F.col("source").eqNullSafe(F.col("named"))).withColumn("block", block)
    last = stored(last_blocks(rows), "last-blocks")
    quotas = full.copy()
    for r in last.collect():  # one row per source
        quotas[r["source_no"]] += r["last_block"] + 1
    shards = max(1, int(quotas.sum()) // SHARD_BLOCKS)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in batch["id"]:
                for shard, first, blocks in shard_quotas(quotas, shards, range(start, min(shards, start + SHARDS_TOGETHER))):
                    used = np.flatnonzero(blocks)
                    yield pd.DataFrame({"source_no": used, "shard": shard, "first": first[used], "stop": first[used] + blocks[used]})

    dealt = spark.range(0, shards, SHARDS_TOGETHER).mapInPandas(deal, "source_no int, shard long, first long, stop long").select(
        "source_no", "shard", F.explode(F.sequence("first", F.col("stop") - 1)).alias("taken_block"))
    places = dealt.join(sources.select("source_no", "blocks"), "source_no").groupBy(
        "source_no", (F.col("taken_block") % F.col("blocks")).alias("block")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("taken_block", "shard"))), lambda taken: taken["shard"]).alias("shards"))
    placed = rows.join(last, "source_no", "left").join(places, ["source_no", "block"], "left")
    # Of a source's last block, only some documents are taken once more.
    in_last = F.coalesce(F.col("block") == F.col("last_block"), F.lit(False))
    fitting = rows.join(last, "source_no").where(in_last).groupBy("source_no", "row_key", "words_left").agg(
        F.sum("size").alias("words")).groupBy("source_no").applyInPandas(_fitting, "source_no int, row_key long").withColumn("fits", F.lit(True))
    partly = placed.where(in_last).join(fitting, ["source_no", "row_key"], "left").withColumn(
        "shards", F.when(F.col("fits"), F.col("shards")).otherwise(F.slice("shards", F.lit(1), F.col("passes")))).drop("fits")
    taken = placed.where(~in_last).unionByName(partly.select(*placed.columns)).withColumn(
        "shards", F.coalesce("shards", F.array().cast("array<long>")))
    return taken.select(*[F.col("row").getField(name).alias(name) for name in kept], "source_size", "target",
                        (F.col("row.size") * F.size("shards")).cast("long").alias("taken"), "shards")


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: ``documents`` (with ``text`` and ``source``) as often as taken, with their ``shard`` and ``position`` in it."""
    columns = [name for name in documents.columns if name not in ("shard", "position")]
    rows = mixture(documents.select(*columns).withColumn("size", word_count()), weights, most_repeats).select(
        *columns, F.posexplode("shards").alias("repeat", "shard"))
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(SEED), "repeat", *columns), "repeat")
    return rows.withColumn("position", F.row_number().over(shuffled) - 1).select(*columns, "shard", "position")


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of all documents."""
    documents = read_table(spark, tables, "documents").select("doc_id", "source", F.xxhash64("text").alias("content"), word_count().alias("size"))
    return mixture(documents).select("doc_id", "size", "source_size", "target", "taken")
