"""Removes later copies of repeated line runs, found with a suffix array over the lines of all documents.

Documents are sequences of line ids. A suffix starts at every line, and prefix doubling
sorts suffixes into classes that agree in their first 1, 2, 4, ... lines: two suffixes agree in
2n lines when they agree in n lines and so do the suffixes n lines further on. A class is an
interval of the suffix array with a common prefix of that length. It is named after its
first suffix in document order, so a run of lines is a copy exactly when the name of its class is
not its own place. Only classes with two or more suffixes go into the next round.

A run counts when it has ``MIN_WORDS`` words or more: short lines such as a licence note may
repeat alone, but not as part of a longer repeated passage. The shortest runs that
reach that number, looking ahead and back from every line, together cover every longer
repeated run, so doubling ends at their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import read_table, stored

MIN_WORDS = 10
#: A class that holds more than this fraction (1 / COMMON_CLASSES) of all lines is split, which bounds how many are.
COMMON_CLASSES = 1000
#: A line's place: its document's id and content, and its number among the lines with text.
PLACE = ["doc", "content", "place"]
LINES = ("doc long, content long, place int, line int, digest binary, "
         "ahead int, ahead_line int, back int, back_line int")


def line_table(documents: DataFrame, min_words: int) -> DataFrame:
    """A row per line with text. ``ahead`` and ``back`` are the lengths of the shortest runs from and up to this
    line that have ``min_words`` words (0: none), ``ahead_line`` and ``back_line`` where those end and begin."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines, number, count = [], [], []
            for text in batch["text"]:
                found = [(k, line) for k, line in enumerate(text.split("\n")) if line and not line.isspace()]
                count.append(len(found))
                number += [k for k, _ in found]
                lines += [line for _, line in found]
            if not lines:
                continue
            # All lines of the batch in a row; a run must stay between the first line of its document and the next one's.
            count, number, at = np.array(count), np.array(number), np.arange(len(lines))
            start = np.repeat(np.cumsum(count) - count, count)
            end = start + np.repeat(count, count)
            words = np.cumsum([0] + [len(line.split(None, min_words)) for line in lines])
            last = np.searchsorted(words, words[:-1] + min_words) - 1
            first = np.searchsorted(words, words[1:] - min_words, "right") - 1
            yield pd.DataFrame({
                "doc": np.repeat(batch["doc"].to_numpy(), count), "content": np.repeat(batch["content"].to_numpy(), count),
                "place": at - start, "line": number, "digest": [hashlib.md5(line.encode()).digest() for line in lines],
                "ahead": np.where(last < end, last - at + 1, 0), "ahead_line": number[np.minimum(last, end - 1)],
                "back": np.where(first >= start, at - first + 1, 0), "back_line": number[np.maximum(first, start)]})

    return documents.where("text is not null").select(*_identity(), "text").mapInPandas(split, LINES)


def _identity():
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("content")]


def _classes(suffixes: DataFrame, by: list[str], most: int) -> DataFrame:
    """``suffixes`` that agree in ``by`` with another one, with the class's first place as ``name``.

    A class of more than ``most`` suffixes, such as a line that most documents hold, is dealt over several tasks.
    """
    names = suffixes.groupBy(*by).agg(F.min(F.struct(*PLACE)).alias("name"), F.count("*").alias("suffixes")).where(
        "suffixes > 1").withColumn("parts", F.ceil(F.col("suffixes") / most)).drop("suffixes")
    # At most 2 * COMMON_CLASSES rows, as no more than two suffixes or runs begin at a line.
    common = F.broadcast(names.where("parts > 1").select(*by, "parts"))
    dealt = suffixes.join(common, by, "left").withColumn(
        "part", F.pmod(F.xxhash64(*PLACE), F.coalesce("parts", F.lit(1)))).drop("parts")
    return dealt.join(names.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts"),
                      [*by, "part"]).drop("part")


def _with_name_at(rows: DataFrame, classes: DataFrame, offset, name: str) -> DataFrame:
    """Adds the class of the suffix that starts ``offset`` lines further on; rows without one are dropped."""
    there = classes.select("doc", "content", F.col("place").alias("there"), F.col("name").alias(name))
    return rows.withColumn("there", F.col("place") + offset).join(there, ["doc", "content", "there"]).drop("there")


def repeated_runs(lines: DataFrame) -> DataFrame:
    """``doc, content, first_line, last_line`` of every shortest run that also occurs earlier."""
    most = max(lines.count() // COMMON_CLASSES, 1)
    named = stored(_classes(lines, ["digest"], most).drop("digest"), "repeated-lines")
    itself = F.struct(*PLACE)
    found = [named.where((F.col("ahead") == 1) & (F.col("name") != itself)).select(
        "doc", "content", F.col("line").alias("first_line"), F.col("line").alias("last_line"))]
    runs = stored(named.where("ahead > 1").select(
        "doc", "content", "place", F.col("ahead").alias("lines"), F.col("line").alias("first_line"), F.col("ahead_line").alias("last_line")
    ).union(named.where("back > 1").select(
        "doc", "content", F.col("place") - F.col("back") + 1, "back", "back_line", "line")).distinct(), "runs")
    longest = runs.agg(F.max("lines")).first()[0] or 0
    classes, length = named.select(*PLACE, "name"), 1
    while 2 * length <= longest:
        both = _with_name_at(classes.withColumnRenamed("name", "this"), classes, length, "next")
        classes = stored(_classes(both, ["this", "next"], most).select(*PLACE, "name"), "suffixes")
        length *= 2
        # A run of up to twice this length, less one, is two runs of this length that overlap.
        due = runs.where(F.col("lines").between(length, 2 * length - 1))
        due = _with_name_at(_with_name_at(due, classes, F.lit(0), "this"), classes, F.col("lines") - length, "next")
        found.append(_classes(due, ["lines", "this", "next"], most).where(F.col("name") != itself).select(
            "doc", "content", "first_line", "last_line"))
    return reduce(DataFrame.union, found)


def without_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with later copies of repeated line runs cut from ``text``, and ``removed_lines``, their number.

    The first occurrence, by ``doc_id`` and place, stays. All rows and columns stay; a text of which nothing is
    left is empty. NULL and empty texts are unchanged; rows that are equal in id and text count
    as one document; an empty table gives no rows.
    """
    removed = repeated_runs(stored(line_table(documents, min_words), "lines")).select(
        "doc", "content", F.explode(F.sequence("first_line", "last_line")).alias("line")
    ).groupBy("doc", "content").agg(F.collect_set("line").alias("removed"))
    lines = F.split("row.text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    text = F.array_join(F.transform(kept, lambda k: F.get(F.col("lines"), k)), "\n")
    joined = documents.select(*_identity(), F.struct(*documents.columns).alias("row")).join(removed, ["doc", "content"], "left")
    return joined.withColumn("lines", F.when(F.col("removed").isNotNull(), lines)).select(*[
        F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(text).alias("text") if name == "text"
        else F.col("row").getField(name).alias(name) for name in documents.columns if name != "removed_lines"
    ], F.coalesce(F.size("removed"), F.lit(0)).alias("removed_lines"))


def deduplicate_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``doc_id``, remaining ``text`` and ``removed_lines`` of all documents."""
    return without_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"))
