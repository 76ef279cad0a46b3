"""Where tables live: Bronze inputs, published outputs and stream checkpoints.

Inputs are Parquet tables under one folder, ``<folder>/<name>.parquet`` (a file
or a directory of files). Outputs are published as versioned Parquet
directories: a replacement writes a new version and becomes visible only when
Spark's job commit has written its ``_SUCCESS`` marker, so readers never see a
half-written table and a failed write leaves the previous version in place.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.schemas import DECLARED

OUTPUT_ROOT_CONF = "ledgerline.output.dir"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme; one without belongs to the cluster's default file system."""
    fs, p = _hadoop_path(spark, path)
    return fs.makeQualified(p).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def matching_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths under ``folder`` that match a glob pattern, found in one call."""
    fs, p = _hadoop_path(spark, re.sub(r"([\[\]{}*?\\])", r"\\\1", folder) + "/" + pattern)
    return [status.getPath().toString() for status in fs.globStatus(p) or []]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that readers see whole or not at all."""
    fs, unfinished = _hadoop_path(spark, f"{path}.unfinished-{uuid.uuid4().hex}")
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if not fs.rename(unfinished, _hadoop_path(spark, path)[1]):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def output_root(spark: SparkSession) -> str:
    """Root folder for published tables: ``ledgerline.output.dir`` or the warehouse."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerline"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; set under the output root only when unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = output_root(spark) + "/_checkpoints"
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


class TableStore:
    """Versioned Parquet tables under one folder, replaced whole on each write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_path(self, name: str) -> str | None:
        versions = sorted(
            v for v in list_children(self.spark, self.table_dir(name)) if v.startswith("v=")
        )
        for version in reversed(versions):
            path = f"{self.table_dir(name)}/{version}"
            if path_exists(self.spark, path + "/_SUCCESS"):
                return path
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def replace(
        self, df: DataFrame, name: str, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return the stored rows."""
        version = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.table_dir(name)}/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.read(name, df.schema)

    def stored_schema(self, name: str) -> StructType:
        """The columns of the current version of ``name`` as they are stored."""
        return self.spark.read.parquet(self.current_path(name)).schema

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Current version of ``name``, columns in the order of ``schema`` when given."""
        path = self.current_path(name)
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"table {name} has not been written under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df


class Lakehouse:
    """Bronze inputs in one folder plus the published outputs derived from them.

    Outputs of different input folders are kept apart: each input folder gets
    its own output area, named after the folder and a hash of its path.
    """

    def __init__(self, spark: SparkSession, bronze_dir: str, out_root: str | None = None):
        self.spark = spark
        self.bronze_dir = bronze_dir.rstrip("/")
        base = os.path.basename(self.bronze_dir) or "bronze"
        digest = hashlib.sha1(os.path.abspath(self.bronze_dir).encode()).hexdigest()[:10]
        self.tag = f"{base}-{digest}"
        self.root = f"{(out_root or output_root(spark)).rstrip('/')}/{self.tag}"
        self.store = TableStore(spark, self.root + "/tables")

    def path(self, name: str) -> str:
        return f"{self.bronze_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Batch read of an input table with its declared schema."""
        schema = DECLARED.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Streaming read of an input table: every new Parquet file is new input."""
        path = self.path(name)
        reader = self.spark.readStream.schema(DECLARED[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if is_directory(self.spark, path):
            return reader.parquet(path)
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)

    def progress_dir(self, job: str) -> str:
        """Where a stream keeps its progress: beside the state it belongs to, the same in every application.

        State without progress means that the stream would start again at its first batch
        and lose what it reads, so that is an error.
        """
        progress = f"{self.root}/progress/{job}"
        if path_exists(self.spark, self.state_dir(job)) and not path_exists(self.spark, progress):
            raise RuntimeError(f"{self.state_dir(job)} holds the state of {job}, but its progress is missing from {progress}")
        return progress

    def state_dir(self, job: str) -> str:
        """Folder for the stored tables an incremental job maintains."""
        return f"{self.root}/state/{job}"
