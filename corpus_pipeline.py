"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and its result is written as
Parquet and read again before the next one starts:

1. **toxicity** drops documents that score as toxic,
2. **line dedup** cuts later copies of repeated passages and drops documents of which nothing is left,
3. **near duplicates** keeps one document of each group of nearly equal ones,
4. **secret scan** replaces credentials by a mark,
5. **packing** packs the token ids of what remains into sequences of 2048.

All stages but the last return the columns of ``documents``. Run it with
``corpus_pipeline.run(spark, tables)``, where ``tables`` holds ``documents.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import near_texts, packing, repeated_lines, secrets, toxicity
from ledgerline.llm.common import read_table, stored


def _with_length(documents: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``documents``, with ``n_chars`` (if it is one of them) counted again."""
    return documents.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that do not reach the toxicity threshold, as learned from the table ``labels``."""
    scored = toxicity.toxicity_scores(docs, read_table(spark, sf_dir, "labels"))
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without later copies of repeated passages. Those that consisted of copies only go."""
    kept = repeated_lines.without_repeated_lines(docs)
    emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"\S")
    return _with_length(kept.where(~F.coalesce(emptied, F.lit(False))), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates. Repeated rows go too.

    Different texts with the same id are different documents, also where the id is NULL.
    """
    kept = near_texts.near_texts(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    return docs.withColumn("text_key", near_texts.text_key()).join(
        kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key")), "left_semi"
    ).dropDuplicates(["doc_id", "text_key"]).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with a mark in place of every secret."""
    return _with_length(secrets.redact_secrets(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences: one row per piece of a document."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    return reduce(lambda docs, stage: stored(stage[1](spark, docs, sf_dir), stage[0].replace(" ", "-")),
                  STAGES, read_table(spark, sf_dir, "documents"))
