"""Silver released per source: a source's new rows are published only when few of them are bad.

The candidate is written first, where no reader looks, and its bad rows are counted during that write, without
a second scan. Then one small file, the release, names the stored version of each source: the
candidate, or the last published rows of a source that failed. Readers follow the newest release, so all sources change in one
step, and a run that breaks off changes nothing.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.silver import DEFAULT_AS_OF_CUTOFF, bronze_tables, build_silver, silver_as_of_frame
from ledgerline.schemas import SILVER_COLUMNS, SILVER_SCHEMA
from ledgerline.sources.specs import SOURCES
from ledgerline.tables import Lakehouse, list_children, read_text, write_text

MAX_BAD_SHARE = 0.15
#: Columns that an invoice may lack.
OPTIONAL_COLUMNS = ("PO_NUMBER", "LINE_DESCRIPTION")
REPORT = "silver_release_report"


def is_bad() -> Column:
    """True for a Silver row with an unmapped status or without a value that every invoice has."""
    missing = [F.col(name).isNull() for name in SILVER_COLUMNS if name not in OPTIONAL_COLUMNS]
    return reduce(Column.__or__, missing) | (F.col("APPROVAL_STATUS") == "UNKNOWN")


@dataclass(frozen=True)
class Verdict:
    """How many of a source's new rows are bad, and whether they may be published."""

    source: str
    rows: int
    bad_rows: int
    passed: bool


def write_measured(silver: DataFrame, path: str, sources: Sequence[str], max_bad_share: float) -> list[Verdict]:
    """Store ``silver`` under ``path`` and judge each source by what the write itself counted.

    The counts belong to the last stage, the one that writes, whose tasks count once each, also when a lost executor's are repeated.
    """
    seen = Observation()
    of_source = [F.col("SOURCE_SYSTEM") == source for source in sources]
    silver.observe(seen, *[F.count_if(mine).alias(f"rows_{k}") for k, mine in enumerate(of_source)],
                   *[F.count_if(mine & is_bad()).alias(f"bad_{k}") for k, mine in enumerate(of_source)]) \
        .write.mode("errorifexists").partitionBy("SOURCE_SYSTEM").parquet(path)
    counts = [(seen.get[f"rows_{k}"], seen.get[f"bad_{k}"]) for k in range(len(sources))]
    # As a decimal, a share such as 0.15 means what it says.
    return [Verdict(source, rows, bad, bad <= Decimal(str(max_bad_share)) * rows) for source, (rows, bad) in zip(sources, counts)]


class SilverReleases:
    """Stored Silver versions and the releases that say which version of each source readers see."""

    def __init__(self, lh: Lakehouse):
        self.spark, self.root = lh.spark, f"{lh.root}/silver_releases"

    def new_version(self) -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def path(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def publish(self, version_of: Mapping[str, str]) -> None:
        write_text(self.spark, f"{self.root}/releases/{self.new_version()}.json", json.dumps(dict(version_of)))

    def current(self) -> dict[str, str]:
        """The version of each source in the newest release."""
        releases = sorted(name for name in list_children(self.spark, f"{self.root}/releases") if name.endswith(".json"))
        return json.loads(read_text(self.spark, f"{self.root}/releases/{releases[-1]}")) if releases else {}

    def read(self) -> DataFrame:
        """The published rows; each source's partition is read from its own version."""
        sources_of: dict[str, list[str]] = {}
        for source, version in self.current().items():
            sources_of.setdefault(version, []).append(source)
        parts = [self.spark.read.schema(SILVER_SCHEMA).parquet(self.path(version)).where(F.col("SOURCE_SYSTEM").isin(sources))
                 .select(*SILVER_COLUMNS) for version, sources in sources_of.items()]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], SILVER_SCHEMA)


def guarded_silver_publish(spark: SparkSession, tables: str, previous: str = DEFAULT_AS_OF_CUTOFF,
                           max_bad_share: float = MAX_BAD_SHARE) -> DataFrame:
    """Publish strict Silver for every source whose share of bad rows is at most ``max_bad_share``.

    A source that fails keeps the rows of the last publication, at ``previous``, good and bad alike. They
    are rebuilt from Bronze, for failing sources only. The table ``silver_release_report`` holds the verdicts.
    """
    lh = Lakehouse(spark, tables)
    releases, bronze = SilverReleases(lh), bronze_tables(lh)
    candidate = releases.new_version()
    verdicts = write_measured(build_silver(bronze), releases.path(candidate), [spec.system for spec in SOURCES], max_bad_share)
    version_of = {verdict.source: candidate for verdict in verdicts}
    failed = [spec for spec in SOURCES if not next(v.passed for v in verdicts if v.source == spec.system)]
    if failed:
        kept = releases.new_version()
        silver_as_of_frame(bronze, previous, tuple(failed)).write.mode("errorifexists").partitionBy("SOURCE_SYSTEM").parquet(releases.path(kept))
        version_of |= {spec.system: kept for spec in failed}
    lh.store.replace(spark.createDataFrame([(v.source, v.rows, v.bad_rows, v.passed) for v in verdicts],
                                           "SOURCE_SYSTEM string, rows long, bad_rows long, passed boolean"), REPORT)
    releases.publish(version_of)
    return releases.read()
