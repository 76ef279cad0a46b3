"""Token ids in Arrow files of equal-length sequences, for random access without copying.

A file is an Arrow IPC file of record batches. Each row is one sequence:

* ``ids``: fixed-size list of ``SEQUENCE_TOKENS`` ids, of 16 bits where the vocabulary fits, else 32,
* ``mask``: fixed-size list of as many booleans, false where the last sequence is padded,
* ``documents``: the documents that begin in this sequence, as ``(doc_id, at)``.

Fixed-size lists lie end to end in one buffer and all batches but the last have as many rows, so
sequence ``k`` of a memory-mapped file is a slice of it (:class:`TokenFile`). The ids of a file are one stream: documents in ascending
``doc_id`` order, each followed by the end id, running on from row to row.

Files are written by one task per range of ids, under a name of its own for each
attempt. Only files that a finished task reports are listed in the manifest, so a
repeated task leaves at most an unlisted file behind.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import id_text, kept_in_worker, read_table, stored, tokenizer_file
from ledgerline.llm.tokens import PieceEncoder
from ledgerline.tables import checkpoint_root, qualified_path

SEQUENCE_TOKENS = 2048
SEQUENCES_PER_BATCH = 256
END_ID = 2
TOKENIZER = "word_bpe_49k.json"


def file_schema(sequence_tokens: int, vocabulary: int) -> pa.Schema:
    return pa.schema([
        ("ids", pa.list_(pa.uint16() if vocabulary <= 1 << 16 else pa.uint32(), sequence_tokens)),
        ("mask", pa.list_(pa.bool_(), sequence_tokens)),
        ("documents", pa.list_(pa.struct([("doc_id", pa.int64()), ("at", pa.int32())]))),
    ])


def open_folder(uri: str):
    """``(file system, path)`` of a URI of any file system that Arrow knows."""
    from pyarrow import fs

    return fs.FileSystem.from_uri("file://" + uri.removeprefix("file:") if uri.startswith("file:/") and "://" not in uri else uri)


class TokenFile:
    """Random access to the sequences of a file: ``file[k]`` is ``(ids, mask)`` of sequence ``k``.

    A local file is mapped into memory and the ids are a view of it, so only the pages of that sequence are read.
    """

    def __init__(self, path: str):
        files, name = open_folder(path if ":" in path else f"file:{path}")
        self.source = pa.memory_map(name) if files.type_name == "local" else files.open_input_file(name)
        self.file = pa.ipc.open_file(self.source)
        batches = self.file.num_record_batches
        self.rows = self.file.get_batch(0).num_rows
        self.sequences = (batches - 1) * self.rows + self.file.get_batch(batches - 1).num_rows

    def __len__(self) -> int:
        return self.sequences

    def __getitem__(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        if not 0 <= k < self.sequences:
            raise IndexError(k)
        batch = self.file.get_batch(k // self.rows)
        ids, mask = (batch.column(name)[k % self.rows].values for name in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


class SequenceWriter:
    """Cuts a stream of documents into equal-length rows and writes them batch by batch."""

    def __init__(self, sink, sequence_tokens: int, vocabulary: int):
        self.width, self.schema = sequence_tokens, file_schema(sequence_tokens, vocabulary)
        self.kind = self.schema.field("ids").type.value_type.to_pandas_dtype()
        self.file = pa.ipc.new_file(sink, self.schema)
        self.ids, self.waiting, self.begins = [], 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.begins.append((doc_id, self.waiting))
        self.ids.append(ids)
        self.waiting += len(ids)
        while self.waiting >= self.width * SEQUENCES_PER_BATCH:
            self._write(self.width * SEQUENCES_PER_BATCH)

    def _write(self, n: int) -> None:
        """Write the first ``n`` waiting ids, padded to whole rows."""
        stream = np.concatenate(self.ids)
        rows = -(-n // self.width)
        block = np.zeros(rows * self.width, self.kind)
        block[:n] = stream[:n]
        at = np.array([place for _, place in self.begins], np.int64)
        now = int(np.searchsorted(at, n))
        documents = pa.StructArray.from_arrays(
            [pa.array([doc_id for doc_id, _ in self.begins[:now]], pa.int64()), pa.array(at[:now] % self.width, pa.int32())],
            names=["doc_id", "at"])
        bounds = np.searchsorted(at[:now], np.arange(rows + 1) * self.width)
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(block), self.width),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(rows * self.width) < n), self.width),
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), documents),
        ], schema=self.schema))
        self.ids, self.waiting = [stream[n:]], self.waiting - n
        self.begins = [(doc_id, place - n) for doc_id, place in self.begins[now:]]

    def close(self) -> None:
        if self.waiting:
            self._write(self.waiting)
        self.file.close()


def write_token_files(documents: DataFrame, folder: str, tokenizer_json: str, end_id: int = END_ID,
                      sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Encode ``documents`` into Arrow files in ``folder``, a shared folder that every executor can write.

    A path without a scheme belongs to the cluster's default file system, as everywhere in Spark.

    Returns the manifest, a row per file in stream order: ``path``, ``first`` (ids in
    earlier files) and ``ids`` (ids in this file, without padding).
    """

    folder = qualified_path(documents.sparkSession, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        encoder, end = kept_in_worker(PieceEncoder, tokenizer_json), np.array([end_id], np.uint32)
        writer, sink, total, lowest = None, None, 0, None
        name = f"{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                if writer is None:
                    files.create_dir(root, recursive=True)
                    sink, lowest = files.open_output_stream(f"{root}/{name}"), doc_id
                    writer = SequenceWriter(sink, sequence_tokens, encoder.tokenizer.get_vocab_size())
                ids = np.concatenate([np.frombuffer(encoder.encode(text), "<u4"), end])
                writer.add(doc_id, ids)
                total += len(ids)
        if writer is not None:
            writer.close()
            sink.close()
            yield pd.DataFrame({"file": [name], "lowest": pd.array([lowest], "Int64"), "ids": [total]})

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = stored(ordered.select(id_text("doc_id"), "text").mapInPandas(write, "file string, lowest long, ids long"), "token-files")
    return written.select(
        F.concat(F.lit(folder.rstrip("/") + "/"), "file").alias("path"),
        (F.sum("ids").over(Window.orderBy("lowest", "file")) - F.col("ids")).alias("first"), "ids")


def documents_in(path: str) -> Iterator[tuple[int | None, int, int, int]]:
    """``(doc_id, start in the file's stream, number of ids, crc32 of the ids)`` of each document of a file."""
    files, name = open_folder(path)
    source = pa.memory_map(name) if files.type_name == "local" else files.open_input_file(name)
    with source, pa.ipc.open_file(source) as file:
        current, before = None, 0
        for k in range(file.num_record_batches):
            batch = file.get_batch(k)
            ids = batch.column("ids").flatten().to_numpy()[:batch.column("mask").flatten().true_count].astype("<u4")
            begins = batch.column("documents")
            rows = np.repeat(np.arange(len(begins)), begins.value_lengths().to_numpy())
            places = (rows * batch.schema.field("ids").type.list_size + begins.flatten().field("at").to_numpy()).tolist()
            if current:  # a document runs on from the batch before
                rest = ids[:places[0]] if places else ids
                current = (*current[:2], current[2] + len(rest), zlib.crc32(rest, current[3]))
            for doc_id, a, b in zip(begins.flatten().field("doc_id").to_pylist(), places, [*places[1:], len(ids)]):
                if current:
                    yield current
                current = (doc_id, before + a, b - a, zlib.crc32(ids[a:b]))
            before += len(ids)
        if current:
            yield current


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from the files of a manifest."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, first in zip(batch["path"], batch["first"]):
                found = list(documents_in(path))
                yield pd.DataFrame({"doc_id": pd.array([row[0] for row in found], "Int64"), **{
                    name: np.array([row[k] for row in found], np.int64) for k, name in ((1, "start"), (2, "n_tokens"), (3, "ids_crc32"))
                }}).assign(start=lambda rows: rows["start"] + first)

    return manifest.repartition(max(1, manifest.count())).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files and list them as the files hold them.

    ``start`` counts the ids of all documents before. NULL and empty texts hold the end
    id only; repeated rows are written as often as they occur, side by side; documents
    without an id come first; an empty table gives no files and no rows.
    """
    folder = f"{checkpoint_root(spark)}/ledgerline-llm/arrow-{uuid.uuid4().hex}"
    manifest = write_token_files(read_table(spark, tables, "documents"), folder, tokenizer_file(TOKENIZER))
    return read_token_files(manifest)
