"""Helpers shared by the operators of this package."""

from __future__ import annotations

import os
import sys
import uuid
import zlib
from collections.abc import Callable
from types import ModuleType
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.tables import checkpoint_root

T = TypeVar("T")


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the cluster's checkpoint folder and return the stored rows.

    Cuts the lineage and keeps a result that later steps read several times, so
    a lost executor costs one read. Every call writes a folder of its own.
    """
    path = f"{checkpoint_root(df.sparkSession)}/ledgerline-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_text(name: str) -> Column:
    """An id column as text. In pandas, a NULL among numbers would make them all floating point, which changes large ids."""
    return F.col(name).cast("string").alias(name)


def with_number(df: DataFrame, name: str) -> DataFrame:
    """Turns the id column ``name`` from text back into a number."""
    return df.withColumn(name, F.col(name).cast("long"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents that are not held out.

    The documents are those with the smallest hashes of their ids: the same ones in every
    run, spread evenly over the table.
    """
    chosen = labels.where(~held_out() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Intercept and weights of a logistic regression, by Newton's method with a small ridge penalty."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(steps if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
        w = w - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def kept_in_worker(make: Callable[[str], T], content: str) -> T:
    """``make(content)``, made once per Python worker and kept for its later tasks, with what it has learned.

    Functions are shipped by value and start every task with new globals, so the object
    is kept in a module of its own. A worker keeps one object only: what an earlier job left
    is freed before the next one is made.
    """
    kept = sys.modules.setdefault("ledgerline_kept", ModuleType("ledgerline_kept"))
    name = f"{make.__name__}_{zlib.crc32(content.encode())}"
    if getattr(kept, "name", None) != name:
        kept.name = kept.value = None
        kept.value = make(content)
        kept.name = name
    return kept.value
