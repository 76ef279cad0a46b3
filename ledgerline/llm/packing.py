"""Best-fit packing of documents into training sequences by exact complements.

Only a document's length matters for packing, and there are at most ``capacity``
different lengths. So the cluster tokenizes the documents and counts the
lengths; the plan is made from those counts (at most ``capacity`` numbers,
whatever the size of the corpus); and a join on length and rank deals the plan
out to the documents.

The plan fills sequences from the longest pieces down. The gap a piece leaves is
looked up among the available single lengths, then among sums of two and of
three lengths, and a combination that fills the gap exactly is used as often as
its counts allow. What finds no exact complement is packed by best fit.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import id_text, kept_in_worker, read_table, stored, tokenizer_file, with_number
from ledgerline.llm.tokens import PieceEncoder

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER = "byte_bpe_50k.json"
#: Pieces of one length that are ranked together in one task.
RANKED_TOGETHER = 2000


def pieces_of(length: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document: whole, or full pieces after a shorter first one."""
    if length <= capacity:
        return [(0, length)]
    first = length % capacity
    cuts = ([0] if first else []) + list(range(first, length, capacity))
    return [(a, b - a) for a, b in zip(cuts, [*cuts[1:], length])]


def token_pieces(documents: DataFrame, tokenizer_json: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of every document: ``doc_id, piece, start, length, ids_crc32``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = kept_in_worker(PieceEncoder, tokenizer_json)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                for k, (start, length) in enumerate(pieces_of(len(ids) // 4, capacity)):
                    rows.append((doc_id, k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return with_number(documents.select(id_text("doc_id"), "text").mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids_crc32 long"), "doc_id")


class Complements:
    """Available lengths, and which one, two or three of them add up to a gap.

    ``has`` has a bit for every available length and ``mirrored`` the same bits in
    reverse, so one shift and one AND find all pairs with a given sum.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = [0] * (capacity + 1)
        self.has = self.mirrored = 0
        for length, n in counts.items():
            self.add(length, n)

    def add(self, length: int, n: int) -> None:
        if bool(self.left[length]) != bool(self.left[length] + n):
            self.has ^= 1 << length
            self.mirrored ^= 1 << (self.capacity - length)
        self.left[length] += n

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """Available lengths that fill ``gap`` exactly, as few and as long as possible."""
        if gap == 0:
            return ()
        if self.left[gap]:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        for longest in range(gap - 2, (gap - 1) // 3, -1):
            if self.left[longest]:
                self.add(longest, -1)
                pair = self._pair(gap - longest)
                self.add(longest, 1)
                if pair:
                    return (longest, *pair)
        return None

    def _pair(self, total: int) -> tuple[int, int] | None:
        half = total // 2
        fits = self.has & (self.mirrored >> (self.capacity - total)) & ((2 << half) - 1)
        if total % 2 == 0 and self.left[half] < 2:
            fits &= ~(1 << half)
        if not fits:
            return None
        smaller = (fits & -fits).bit_length() - 1
        return total - smaller, smaller

    def take(self, lengths: tuple[int, ...]) -> int:
        """Use the combination as often as the counts allow; returns how often."""
        each = Counter(lengths)
        times = min(self.left[length] // n for length, n in each.items())
        for length, n in each.items():
            self.add(length, -times * n)
        return times


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths in one sequence, number of such sequences)``, using every counted piece once."""
    available = Complements(counts, capacity)
    plan, rest = [], {}
    for length in range(capacity, 0, -1):
        while available.left[length]:
            available.add(length, -1)
            others = available.filling(capacity - length)
            available.add(length, 1)
            if others is None:
                rest[length] = available.left[length]
                available.add(length, -rest[length])
            else:
                plan.append(((length, *others), available.take((length, *others))))
    return plan + best_fit(rest, capacity)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit, longest first, over groups of equally filled sequences."""
    closed: list[tuple[tuple[int, ...], int]] = []
    open_groups: list[tuple[int, tuple[int, ...], int]] = []  # (gap, lengths, sequences), by gap
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(open_groups, (length,))
            if at < len(open_groups):
                gap, lengths, times = open_groups.pop(at)
            else:
                gap, lengths, times = capacity, (), max(1, left // (capacity // length))
            each = min(gap // length, max(1, left // times))
            used = min(left // each, times)
            left -= used * each
            if used < times:
                bisect.insort(open_groups, (gap, lengths, times - used))
            filled = (gap - each * length, lengths + (length,) * each, used)
            if filled[0]:
                bisect.insort(open_groups, filled)
            else:
                closed.append(filled[1:])
    return closed + [(lengths, times) for _, lengths, times in open_groups]


def slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """``(length, first rank, last rank, first sequence, offset)``: which pieces of a length go where."""
    ranked: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            first = ranked.get(length, 0)
            rows.append((length, first, first + times - 1, sequence, offset))
            ranked[length] = first + times
            offset += length
        sequence += times
    return rows


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (any rows with ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")})
    plan = spark.createDataFrame(slots(packing_plan(counts, capacity)),
                                 "length long, first long, last long, sequence long, offset long")
    # A length that many pieces share is ranked in parts, each in a task of its own.
    parts = spark.createDataFrame([(k, 1 + n // RANKED_TOGETHER) for k, n in counts.items()], "length long, parts long")
    dealt = pieces.join(F.broadcast(parts), "length").withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "piece"), F.col("parts")))
    before = dealt.groupBy("length", "part").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count"))
    ranked = dealt.withColumn(
        "within", F.row_number().over(Window.partitionBy("length", "part").orderBy(*pieces.columns)) - 1
    ).join(before.select("length", "part", "before"), ["length", "part"]).withColumn("rank", F.col("within") + F.col("before"))
    return ranked.join(
        F.broadcast(plan.withColumnRenamed("length", "planned")),
        (F.col("length") == F.col("planned")) & F.col("rank").between(F.col("first"), F.col("last")),
    ).select(*pieces.columns, (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")


def packed_documents(documents: DataFrame, tokenizer_dir: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the token ids of whole documents into sequences of at most ``capacity`` tokens.

    Every document is its ids followed by the end id. Returns a row per piece:
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. NULL and empty
    texts are a single end id; repeated rows are packed as often as they occur;
    an empty table gives no rows; other columns are ignored.
    """
    pieces = token_pieces(documents, tokenizer_file(TOKENIZER, tokenizer_dir), capacity, END_ID)
    return pack(stored(pieces, "pieces"), capacity)


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_documents(read_table(spark, tables, "documents"))
