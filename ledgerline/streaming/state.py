"""Stored tables that streaming jobs update once per micro-batch.

Both kinds are keyed by the micro-batch id, which Structured Streaming keeps
stable across restarts, and a replayed batch produces the same rows. Every
write goes to a new attempt folder under its batch (nothing is overwritten or
deleted); an attempt counts once Spark's job commit has written its
``_SUCCESS`` marker, and readers take one committed attempt per batch, so
replays and restarts neither lose nor duplicate rows.

* :class:`AppendLog` - rows that are never retracted; one folder per batch, merged from time to time.
* :class:`Versions` - a table replaced per batch; one folder per version.
* :class:`LatestPerKey` - the newest row per key: an append log of reduced
  batches, folded into a base version every few batches.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import asdict, dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerline.tables import list_children, matching_paths, read_text, write_text

_PREFIX = "batch_id="


def _attempts(spark: SparkSession, path: str, batches: list[int]) -> dict[int, str]:
    """The first committed attempt folder of each of ``batches`` that has one."""
    found: dict[int, str] = {}
    for start in range(0, len(batches), 500):
        names = ",".join(f"{_PREFIX}{b}" for b in batches[start:start + 500])
        for marker in matching_paths(spark, path, f"{{{names}}}/attempt=*/_SUCCESS"):
            folder = marker.rsplit("/", 1)[0]
            batch = int(folder.rsplit("/", 2)[1].removeprefix(_PREFIX))
            found[batch] = min(folder, found.get(batch, folder))
    return found


def _attempt(spark: SparkSession, path: str, batch: int) -> str | None:
    """The first committed attempt folder of ``batch``, if any."""
    return _attempts(spark, path, [batch]).get(batch)


def _committed_batches(spark: SparkSession, path: str, after: int = -1, upto: int | None = None,
                       without: frozenset[int] | set[int] = frozenset()) -> list[int]:
    """Batch ids in ``(after, upto]`` with a committed attempt."""
    ids = sorted(int(n[len(_PREFIX):]) for n in list_children(spark, path) if n.startswith(_PREFIX))
    return sorted(_attempts(spark, path, [b for b in ids if b > after and (upto is None or b <= upto) and b not in without]))


def _write_attempt(df: DataFrame, path: str, batch_id: int) -> None:
    attempt = f"attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{path}/{_PREFIX}{batch_id}/{attempt}")


@dataclass(frozen=True)
class MergedPart:
    """A folder that holds the rows of several batches."""

    folder: str
    rows: int
    ranges: tuple[tuple[int, int], ...]  # first and last of consecutive batch ids

    def batches(self) -> set[int]:
        return {b for first, last in self.ranges for b in range(first, last + 1)}


def _ranges(batches: set[int]) -> tuple[tuple[int, int], ...]:
    starts = sorted(b for b in batches if b - 1 not in batches)
    ends = sorted(b for b in batches if b + 1 not in batches)
    return tuple(zip(starts, ends))


class AppendLog:
    """Append-only rows, one committed folder per micro-batch, merged into fewer and larger ones.

    A merge copies the rows of new batches into one folder and then lists that folder, with the ids of its batches,
    in a new manifest. Readers take the folders of the newest manifest and every batch that it does not
    name. So a row counts once before, during and after a merge; a merge that breaks off leaves an unlisted folder; and
    a batch that arrives meanwhile is read by itself. Smaller merged folders are taken along, so each row is copied a
    few times in all and at most ``MOST_PARTS`` folders remain. The newest batch always stays
    apart, because a stream may repeat it. With ``merge_every`` 0, only calls of :meth:`merge` merge.
    """

    MOST_PARTS = 8

    def __init__(self, spark: SparkSession, path: str, schema: StructType, merge_every: int = 24):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.merge_every = merge_every

    def write(self, df: DataFrame, batch_id: int) -> None:
        _write_attempt(df.select(*self.schema.fieldNames()), self.path, batch_id)
        if self.merge_every and (batch_id + 1) % self.merge_every == 0:
            self.merge()

    def merged_parts(self) -> list[MergedPart]:
        manifests = sorted(name for name in list_children(self.spark, f"{self.path}/manifests") if name.endswith(".json"))
        if not manifests:
            return []
        found = json.loads(read_text(self.spark, f"{self.path}/manifests/{manifests[-1]}"))
        return [MergedPart(p["folder"], p["rows"], tuple(map(tuple, p["ranges"]))) for p in found]

    def _unmerged(self, parts: list[MergedPart], upto: int | None = None) -> list[int]:
        return _committed_batches(self.spark, self.path, upto=upto, without=set().union(*(part.batches() for part in parts)))

    def stored_parts(self) -> int:
        """How many separate folders a reader has to find."""
        parts = self.merged_parts()
        return len(parts) + len(self._unmerged(parts))

    def merge(self) -> None:
        """Merge all new batches but the newest one."""
        parts = self.merged_parts()
        batches = self._unmerged(parts)[:-1]
        if not batches:
            return
        rows, taken = self._read(batches).count(), []
        for part in sorted(parts, key=lambda part: part.rows):
            if part.rows <= 2 * rows or len(parts) - len(taken) >= self.MOST_PARTS:
                taken.append(part)
                rows += part.rows
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self._read(batches, taken).write.mode("errorifexists").parquet(f"{self.path}/merged/{name}")
        held = set(batches).union(*(part.batches() for part in taken))
        listed = [part for part in parts if part not in taken] + [MergedPart(name, rows, _ranges(held))]
        write_text(self.spark, f"{self.path}/manifests/{name}.json", json.dumps([asdict(part) for part in listed]))

    def read(self) -> DataFrame:
        parts = self.merged_parts()
        return self._read(self._unmerged(parts), parts)

    def read_before(self, batch_id: int) -> DataFrame:
        """Rows written by batches before ``batch_id``, the newest one or a new one: what a replay of it saw the first time."""
        parts = self.merged_parts()
        return self._read(self._unmerged(parts, upto=batch_id - 1), parts)

    def _read(self, batches: list[int], parts: list[MergedPart] | tuple = ()) -> DataFrame:
        paths = [f"{self.path}/merged/{part.folder}" for part in parts] + list(_attempts(self.spark, self.path, batches).values())
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


class Versions:
    """A table whose current content is the newest committed version."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _read(self, batch: int | None) -> DataFrame:
        if batch is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(_attempt(self.spark, self.path, batch))

    def _newest(self, upto: int | None) -> int | None:
        """The newest committed version up to ``upto``, checking from the newest down."""
        ids = sorted((int(n[len(_PREFIX):]) for n in list_children(self.spark, self.path) if n.startswith(_PREFIX)),
                     reverse=True)
        for b in ids:
            if (upto is None or b <= upto) and _attempt(self.spark, self.path, b):
                return b
        return None

    def latest_before(self, batch_id: int) -> DataFrame:
        """The version a batch builds on: the newest one written by an earlier batch."""
        return self._read(self._newest(batch_id - 1))

    def latest(self) -> DataFrame:
        return self._read(self._newest(None))

    def write(self, df: DataFrame, batch_id: int) -> None:
        _write_attempt(df.select(*self.schema.fieldNames()), self.path, batch_id)


class LatestPerKey:
    """The newest row per key, maintained from micro-batches without rewriting the table.

    Each batch appends only its own rows, already reduced to the newest row per
    key (work proportional to the batch). Every ``compact_every`` batches the
    log so far is folded into a new base version. Reading reduces the newest
    base plus the log entries after it. ``reduce`` must pick the newest row by
    a total order, so folding in any grouping of batches gives the same rows
    and a replayed batch rewrites exactly what it wrote before.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType,
                 reduce: Callable[[DataFrame], DataFrame], compact_every: int = 24):
        self.spark, self.schema, self.reduce = spark, schema, reduce
        self.compact_every = compact_every
        self.log = AppendLog(spark, f"{path}/log", schema, merge_every=0)
        self.bases = Versions(spark, f"{path}/base", schema)

    def _stored(self, upto: int | None) -> tuple[DataFrame, bool]:
        """The newest base and the log entries after it up to batch ``upto``, and whether there are such entries.

        A base written by batch ``upto`` itself is not used, so a replayed
        compaction rebuilds its base from the same inputs instead of reading it.
        """
        newest = self.bases._newest(None if upto is None else upto - 1)
        base_id = -1 if newest is None else newest
        # Only the log entries after the newest base are looked at.
        logs = _committed_batches(self.spark, self.log.path, after=base_id, upto=upto)
        rows = self.bases._read(newest)
        return (rows.unionByName(self.log._read(logs)) if logs else rows), bool(logs)

    def _fold(self, upto: int | None) -> DataFrame:
        """Newest rows per key as of batch ``upto`` (all batches when None)."""
        rows, has_log = self._stored(upto)
        return self.reduce(rows).select(*self.schema.fieldNames()) if has_log else rows

    def written_by(self, batch_id: int) -> DataFrame:
        """The newest rows per key within one batch."""
        return self.log._read([batch_id])

    def stored_before(self, batch_id: int) -> DataFrame:
        """Rows of earlier batches, with the newest per key of that time among them."""
        return self._stored(batch_id - 1)[0]

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        self.log.write(self.reduce(rows), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.bases.write(self._fold(batch_id), batch_id)

    def read(self) -> DataFrame:
        """The current newest row per key."""
        return self._fold(None)
