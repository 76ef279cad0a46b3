"""Phrases whose words occur together far more often than apart.

Texts are read in shards of a few megabytes. Each shard gets an index over its words: all places in the text, sorted by the
words that follow (a suffix array cut off at the length of the longest phrase), and for each of them the word before, which is the
text's Burrows-Wheeler transform. A phrase is an interval of that order. Sorting the places by the word before
extends all intervals by one word to the left at once, and the places that this leads to form the intervals of the longer phrases
in the same order. So one pass per length lists all phrases with their counts. Counts are then summed over the shards.

A phrase is never more frequent than a part of it. So words are counted first, then pairs of frequent words, then phrases one word
longer each time whose parts are frequent, all by hash. Only then are phrases listed with their spelling. What is frequent is
looked up in bit sets of fixed size. They may let a rare phrase pass, which costs time, but never lose a frequent one; the
final counts are by spelling.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, stored
from ledgerline.llm.grams import MULTIPLIER, batches_of, mixed

LONGEST = 4
LEAST_COUNT = 30
#: Phrases returned per language.
BEST = 2000
SCORE_SCALE = 2_000_000
#: A phrase is part of a longer one that has at least so many percent of its occurrences.
PART_PERCENT = 80
SHARD_BYTES = 8_000_000
#: Bits in a set of frequent hashes, and in each of the blocks in which it is put together.
SET_BITS, BLOCK_BITS = 1 << 26, 1 << 16

#: Lower case for A to Z; a blank or tab parts words, the other signs part pieces.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
PARTS_WORDS = np.isin(np.arange(256), [0x20, 0x09])
PARTS_PIECES = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])


class Words:
    """The words of a shard in order: ``hashes`` (different in each language), ``language`` and
    ``next_too``, whether the next word follows in the same piece."""

    def __init__(self, texts: list[bytes], languages: list[str]):
        self.languages, numbers = np.unique(languages, return_inverse=True)
        salts = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest()) for name in self.languages], np.uint64)
        self.contents, found, before, piece = [], [], 0, 0
        for part in batches_of(texts):
            content = (b"\n" + b"\n".join(texts[part]) + b"\n").translate(LOWER)
            data = np.frombuffer(content, np.uint8)
            breaks = PARTS_PIECES[data]
            edges = np.flatnonzero(np.diff(~(breaks | PARTS_WORDS[data])))
            start, end = edges[::2] + 1, edges[1::2] + 1
            # A word's hash is the difference of two running sums over all bytes, moved to the beginning of the text.
            up, down = (np.multiply.accumulate(np.full(len(data), x, np.uint64)) for x in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)))
            sums = np.cumsum((data + np.uint64(1)) * up, dtype=np.uint64)
            text = np.searchsorted(np.cumsum([1] + [len(t) + 1 for t in texts[part]]), start, "right") - 1
            language = numbers[part][text]
            hashes = mixed((sums[end - 1] - sums[start - 1]) * down[start] + salts[language])
            pieces = np.cumsum(breaks)
            # A shard is far below 2 GB, so short numbers do.
            found.append((hashes, *(x.astype(np.int32) for x in (language, pieces[start] + piece, start + before, end + before))))
            self.contents.append(content)
            before, piece = before + len(content), piece + int(pieces[-1])
        self.hashes, self.language, pieces, self.starts, self.ends = map(np.concatenate, zip(*found))
        self.next_too = np.append(pieces[1:] == pieces[:-1], False)[:len(pieces)]

    def phrase_hashes(self, length: int) -> np.ndarray:
        """A hash of each word and those after it, ``length`` words in all."""
        if length == 1:
            return self.hashes
        total = self.hashes * np.uint64(3)
        for k in range(1, length):
            total[:-k] += self.hashes[k:] * np.uint64(2 * k + 3)
        return mixed(total)

    def counted(self, places: np.ndarray, counts: np.ndarray, length: int) -> pd.DataFrame:
        """``lang, phrase, occurrences`` of the phrases of ``length`` words at ``places``."""
        text = b"".join(self.contents)
        words = [[text[a:b] for a, b in zip(self.starts[places + k].tolist(), self.ends[places + k].tolist())] for k in range(length)]
        return pd.DataFrame({"lang": self.languages[self.language[places]], "phrase": [b" ".join(phrase).decode() for phrase in zip(*words)],
                             "occurrences": counts})


def phrase_intervals(words: np.ndarray, next_too: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, a place of each phrase, its count)`` for all phrases of 1 to ``longest`` words.

    ``words`` holds numbers from 1 on; a phrase does not go beyond a word without ``next_too``.
    """
    words = words.astype(np.min_scalar_type(int(words.max())))  # short numbers are sorted much faster
    following = [words]  # the word k places further on, 0 where no phrase gets there
    for _ in range(1, longest):
        following.append(np.roll(following[-1], -1) * next_too)
    order = np.arange(len(words), dtype=np.int32)
    for column in reversed(following):
        order = order[np.argsort(column[order], kind="stable").astype(np.int32)]
    before = np.roll(words * next_too, 1)[order]
    places, first = order, words[order]
    changes = np.append(True, first[1:] != first[:-1])
    interval = np.cumsum(changes, dtype=np.int32)  # of the phrase at each place, 0 where none of this length begins
    for length in range(1, longest + 1):
        begins = np.flatnonzero(changes)
        yield length, places[begins], np.diff(np.append(begins, len(places)))
        extended = np.flatnonzero((before > 0) & (interval > 0))
        if length == longest or not len(extended):
            return
        extended = extended[np.argsort(before[extended], kind="stable")]
        word, inner, places = before[extended], interval[extended], order[extended] - 1
        changes = np.append(True, (word[1:] != word[:-1]) | (inner[1:] != inner[:-1]))
        # The longer phrases stand in the same order here as the places where they begin.
        interval = np.zeros(len(order), np.int32)
        interval[following[length][order] > 0] = np.cumsum(changes)


def frequent_phrases(words: Words, frequent: list[np.ndarray], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Phrases of two words and more of which all parts of k + 1 words are in the set ``frequent[k]``."""
    often = in_set(frequent[0], words.hashes)
    next_too = words.next_too & often & np.append(often[1:], False)
    if len(frequent) > 1:
        next_too &= in_set(frequent[1], words.phrase_hashes(2))
    joined = np.flatnonzero(next_too | np.append(False, next_too[:-1]))
    if not len(joined):
        return
    numbers = np.unique(words.hashes[joined], return_inverse=True)[1].astype(np.int32) + np.int32(1)
    joined = joined.astype(np.int32)
    for length, places, counts in phrase_intervals(numbers, next_too[joined], longest):
        places = joined[places]
        for parts in range(3, min(length, len(frequent)) + 1):
            hashes = words.phrase_hashes(parts)
            for k in range(length - parts + 1):
                passed = in_set(frequent[parts - 1], hashes[places + k])
                places, counts = places[passed], counts[passed]
        if length > 1:
            yield length, places, counts


def by_shard(documents: DataFrame, found_in: Callable[[Words], Iterator[pd.DataFrame]], schema: str) -> DataFrame:
    """What ``found_in`` gives for each shard of ``documents``."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(text or "").encode() for text in batch["text"]]
            for part in batches_of(texts, SHARD_BYTES):
                words = Words(texts[part], batch["lang"].iloc[part].tolist())
                if len(words.hashes):
                    yield from found_in(words)

    return documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).mapInPandas(read, schema)


def hashes_by_block(hashes: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
    """``block, hashes, occurrences``: a row per block of the bit set, with arrays of 32-bit numbers.

    A shuffle takes about half the room for these that it takes for a row per hash. A short hash holds its place in the block and 16 further bits.
    """
    blocks = ((hashes & np.uint64(SET_BITS - 1)) // np.uint64(BLOCK_BITS)).astype(np.uint16)
    order = np.argsort(blocks, kind="stable")
    short = (hashes % np.uint64(BLOCK_BITS) | hashes >> np.uint64(48) << np.uint64(16)).astype("<u4")[order]
    counts = counts.astype("<u4")[order]
    found, first = np.unique(blocks[order], return_index=True)
    bounds = list(zip(first.tolist(), [*first[1:].tolist(), len(order)]))
    return pd.DataFrame({"block": found.astype(np.int32), "hashes": [short[a:b].tobytes() for a, b in bounds],
                         "occurrences": [counts[a:b].tobytes() for a, b in bounds]})


def frequent_set(counts: DataFrame, least: int) -> np.ndarray:
    """A bit set of the hashes in ``counts`` (rows of :func:`hashes_by_block`) that occur ``least`` times or more.

    It has the same size for any number of hashes.
    """

    def pack(parts: pd.DataFrame) -> pd.DataFrame:
        hashes, occurrences = (np.frombuffer(b"".join(parts[name]), "<u4") for name in ("hashes", "occurrences"))
        both = np.sort(hashes.astype(np.uint64) << np.uint64(32) | occurrences)
        hashes = both >> np.uint64(32)
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        often = np.add.reduceat(both & np.uint64(0xFFFFFFFF), first) >= least
        bits = np.zeros(BLOCK_BITS, bool)
        bits[hashes[first[often]] % np.uint64(BLOCK_BITS)] = True
        return pd.DataFrame({"block": [parts["block"].iat[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    found = np.zeros((SET_BITS // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for row in counts.groupBy("block").applyInPandas(pack, "block int, bits binary").collect():
        found[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def in_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = hashes & np.uint64(SET_BITS - 1)
    return (bits[cells >> np.uint64(3)] >> (cells & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


def phrase_counts(documents: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """``lang, phrase, occurrences`` of all phrases of 1 to ``longest`` (2 or more) words that occur ``least`` times or more.

    The row without a phrase counts all words of the language.
    """

    frequent: list[np.ndarray] = []

    def hashed(length: int) -> Callable[[Words], Iterator[pd.DataFrame]]:
        known = list(frequent)

        def count(words: Words) -> Iterator[pd.DataFrame]:
            found = frequent_phrases(words, known, length) if known else [(1, np.arange(len(words.hashes)), None)]
            for this, places, counts in found:
                if this == length:
                    hashes = words.phrase_hashes(length)[places]
                    yield hashes_by_block(*((hashes, counts) if known else np.unique(hashes, return_counts=True)))

        return count

    for length in range(1, longest):
        frequent.append(frequent_set(by_shard(documents, hashed(length), "block int, hashes binary, occurrences binary"), least))

    def spelled(words: Words) -> Iterator[pd.DataFrame]:
        often = np.flatnonzero(in_set(frequent[0], words.hashes))
        _, places, counts = np.unique(words.hashes[often], return_index=True, return_counts=True)
        yield words.counted(often[places], counts, 1)
        for length, places, counts in frequent_phrases(words, frequent, longest):
            yield words.counted(places, counts, length)
        totals = np.bincount(words.language, minlength=len(words.languages))
        yield pd.DataFrame({"lang": words.languages, "phrase": None, "occurrences": totals})

    return by_shard(documents, spelled, "lang string, phrase string, occurrences long").groupBy("lang", "phrase").agg(
        F.sum("occurrences").alias("occurrences")).where(F.col("phrase").isNull() | (F.col("occurrences") >= least))


def collocations(documents: DataFrame, best: int = BEST, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do, at the cut where they hold together least;
    ``score`` is twice the share of ``a`` in both, in millionths, rounded down. ``n`` counts the words of the language. Phrases that
    occur mostly within one longer phrase are left out. Case matters only beyond A to Z; punctuation and line ends part phrases.
    NULL languages are ``und``; NULL and empty texts have no words; repeated rows count; other columns are ignored.
    """
    counts = stored(phrase_counts(documents, least, longest), "phrases")
    phrases = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    several = phrases.select("lang", "phrase", F.col("occurrences").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def part(start: str, length: str):
        return F.array_join(F.expr(f"slice(words, {start}, {length})"), " ")

    def counted(name: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("occurrences").alias(name))

    cuts = several.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", part("1", "k").alias("l_part"), part("k + 1", "size(words) - k").alias("r_part")
    ).join(counted("l"), ["lang", "l_part"]).join(counted("r"), ["lang", "r_part"])
    score = F.expr(f"cast(a as decimal(20, 0)) * {SCORE_SCALE} div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inside = several.where("size(words) > 2").select("lang", "a", "words", F.explode(F.expr("sequence(2, size(words) - 1)")).alias("length")).select(
        "lang", "a", "words", "length", F.explode(F.expr("sequence(1, size(words) - length + 1)")).alias("start")).groupBy(
        "lang", part("start", "length").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < PART_PERCENT * F.col("a")))
    totals = counts.where("phrase is null").select("lang", F.col("occurrences").alias("n"))
    first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(first).cast("long")).where(F.col("rank") <= best).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def find_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 best phrases of each language in all documents."""
    return collocations(read_table(spark, tables, "documents"))
