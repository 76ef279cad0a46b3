"""Data-quality checks over Silver.

Each evidence check takes a Silver DataFrame and returns the rows a reviewer
reads. The suites reduce the checks to one ``(check, violations, passed)`` row
each; the row-level rules are fused into one aggregation so Silver is scanned
once for all of them.
"""

from __future__ import annotations

from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.schemas import MAX_LENGTHS, REQUIRED_COLUMNS
from ledgerline.sources.specs import DROPPED_COLUMNS, NEW_SOURCES

SOURCE_SYSTEMS = ("SAP", "ORACLE", "BAAN", "WORKDAY")

# Currencies each new source is expected to send.
EXPECTED_CURRENCIES = {"BAAN": ("EUR", "GBP"), "WORKDAY": ("USD", "GBP", "EUR")}
# Raw payment-terms spellings each new source is expected to send.
EXPECTED_RAW_TERMS = {"BAAN": ("N30", "N60"), "WORKDAY": ("Net 30", "Net 60")}
# Currencies expected anywhere in Silver.
EXPECTED_CURRENCY_CODES = ("EUR", "GBP", "USD")
STANDARD_STATUSES = ("APPROVED", "PENDING")

# The checks of each suite, in the order they are reported.
STRICT_CHECKS = ("row_counts", "required", "status_distribution", "baan_duplicates", "unknown_status",
                 "currency_by_source", "key_unique", "schema", "raw_terms")
TRACED_CHECKS = ("baan_duplicates", "row_counts", "status_domain", "status_distribution",
                 "currency_codes", "null_keys")

# Identifier formats per source: column -> pattern that the whole value must match.
ID_FORMATS = {
    "BAAN": {
        "INVOICE_ID": r"BAN-[0-9]{3,}",
        "VENDOR_ID": r"BV-[0-9]{3,}",
        "GL_ACCOUNT": r"GL-[0-9]{3,}",
    },
    "WORKDAY": {
        "INVOICE_ID": r"WD-[0-9]{3,}",
        "VENDOR_ID": r"WS-[0-9]{3,}",
        "INVOICE_NUMBER": r"WD-AP-[0-9]{5,}",
        "PO_NUMBER": r"WPO-[0-9]{4,}",
        "GL_ACCOUNT": r"LA-[0-9]{4,}",
    },
}
# Sources whose amounts must be positive.
POSITIVE_AMOUNT_SOURCES = ("WORKDAY",)


def whole_match(col: Column, pattern: str) -> Column:
    """True when the entire value matches ``pattern``."""
    return col.rlike(f"^(?:{pattern})\\z")


def _ordered(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols])


def count_by(df: DataFrame, keys: Sequence[str], name: str, ordered: bool = True) -> DataFrame:
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return _ordered(out, *keys) if ordered else out


def duplicate_keys(df: DataFrame, keys: Sequence[str], name: str = "dupes") -> DataFrame:
    """Key values (NULL as a value) held by more than one row, with their row count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def check_row_counts(silver: DataFrame) -> DataFrame:
    return count_by(silver, ["SOURCE_SYSTEM"], "row_count")


def check_required(silver: DataFrame, sources: Iterable[str] = NEW_SOURCES) -> DataFrame:
    counted = {
        "null_invoice_id": "INVOICE_ID", "null_invoice_number": "INVOICE_NUMBER",
        "null_vendor_id": "VENDOR_ID", "null_amount": "INVOICE_AMOUNT",
        "null_status": "APPROVAL_STATUS", "null_gl": "GL_ACCOUNT", "null_created": "CREATED_AT",
    }
    return (
        silver.where(F.col("SOURCE_SYSTEM").isin(*sources))
        .groupBy("SOURCE_SYSTEM")
        .agg(*[F.count_if(F.col(c).isNull()).alias(n) for n, c in counted.items()])
    )


def check_status_distribution(silver: DataFrame, sources: Iterable[str] = NEW_SOURCES) -> DataFrame:
    return count_by(silver.where(F.col("SOURCE_SYSTEM").isin(*sources)),
                    ["SOURCE_SYSTEM", "APPROVAL_STATUS"], "cnt")


def check_baan_duplicates(silver: DataFrame) -> DataFrame:
    return duplicate_keys(silver.where(F.col("SOURCE_SYSTEM") == "BAAN"), ["INVOICE_NUMBER"])


def check_unknown_status(silver: DataFrame) -> DataFrame:
    return count_by(silver.where(F.col("APPROVAL_STATUS") == "UNKNOWN"), ["SOURCE_SYSTEM"],
                    "unknown_count", ordered=False)


def check_currency_by_source(silver: DataFrame, sources: Iterable[str] = NEW_SOURCES) -> DataFrame:
    return count_by(silver.where(F.col("SOURCE_SYSTEM").isin(*sources)),
                    ["SOURCE_SYSTEM", "CURRENCY_CODE"], "cnt")


def check_key_unique(silver: DataFrame) -> DataFrame:
    return duplicate_keys(silver, ["INVOICE_ID", "SOURCE_SYSTEM"])


def schema_listing(schema: StructType, forbidden: Iterable[str] = DROPPED_COLUMNS) -> list[tuple]:
    """``(position, column_name, data_type, forbidden)`` for each column of ``schema``."""
    banned = {name.upper() for name in forbidden}
    return [
        (i + 1, f.name, f.dataType.simpleString(), f.name.upper() in banned)
        for i, f in enumerate(schema.fields)
    ]


def check_raw_terms(silver: DataFrame, sources: Iterable[str] = NEW_SOURCES) -> DataFrame:
    return count_by(silver.where(F.col("SOURCE_SYSTEM").isin(*sources)),
                    ["SOURCE_SYSTEM", "PAYMENT_TERMS"], "cnt")


def non_standard(col: Column, allowed: Sequence[str]) -> Column:
    """True for values outside ``allowed``, NULL included (plain ``NOT IN`` skips NULL)."""
    return col.isNull() | ~col.isin(*allowed)


def check_status_domain(traced: DataFrame) -> DataFrame:
    out = traced.where(non_standard(F.col("APPROVAL_STATUS"), STANDARD_STATUSES))
    return _ordered(out.select("APPROVAL_STATUS").distinct(), "APPROVAL_STATUS")


def check_currency_codes(silver: DataFrame) -> DataFrame:
    return _ordered(silver.select("CURRENCY_CODE").distinct(), "CURRENCY_CODE")


def check_null_keys(silver: DataFrame) -> DataFrame:
    missing = F.col("INVOICE_ID").isNull() | F.col("SOURCE_SYSTEM").isNull()
    return count_by(silver.where(missing), ["SOURCE_SYSTEM"], "NULL_INVOICE_IDS", ordered=False)


def check_cross_vendor_refs(baan_bronze: DataFrame) -> DataFrame:
    """Baan references shared by different vendors, found before deduplication."""
    return (
        baan_bronze.where(F.col("ban_invoice_ref").isNotNull())
        .groupBy("ban_invoice_ref")
        .agg(F.countDistinct("ban_vendor_code").alias("vendor_count"),
             F.count(F.lit(1)).alias("row_count"))
        .where(F.col("vendor_count") >= 2)
    )


def contract_rules() -> dict[str, Column]:
    """Rule label -> condition that is true for a violating Silver row."""
    src = F.col("SOURCE_SYSTEM")
    rules: dict[str, Column] = {}
    for c in REQUIRED_COLUMNS:
        rules[f"required:{c}"] = F.col(c).isNull()
    for c, n in MAX_LENGTHS.items():
        rules[f"length:{c}"] = F.length(F.col(c)) > n
    for system, formats in ID_FORMATS.items():
        for c, pattern in formats.items():
            label = f"format:{c}"
            cond = (src == system) & F.col(c).isNotNull() & ~whole_match(F.col(c), pattern)
            rules[label] = cond if label not in rules else (rules[label] | cond)
    rules["positive:INVOICE_AMOUNT"] = src.isin(*POSITIVE_AMOUNT_SOURCES) & (F.col("INVOICE_AMOUNT") <= 0)
    return rules


def counts_per_rule(df: DataFrame, rules: Mapping[str, Column], by: Sequence[str],
                    name: str) -> DataFrame:
    """One aggregation computing every rule's count, unpivoted to one row per rule."""
    labels = list(rules)
    aliases = [f"r{i}" for i in range(len(labels))]
    agg = df.groupBy(*by).agg(*[F.count_if(F.coalesce(rules[l], F.lit(False))).alias(a)
                                for l, a in zip(labels, aliases)])
    stacked = agg.select(
        *by,
        F.explode(F.array(*[F.struct(F.lit(l).alias("rule"), F.col(a).alias(name))
                            for l, a in zip(labels, aliases)])).alias("x"),
    )
    return stacked.select(*by, "x.rule", f"x.{name}")


def check_contract(silver: DataFrame) -> DataFrame:
    per_rule = counts_per_rule(silver, contract_rules(), ["SOURCE_SYSTEM"], "violations")
    return per_rule.where(F.col("violations") > 0)


def _expected_set_violation(src: Column, value: Column, expected: Mapping[str, Sequence[str]],
                            null_violates: bool = True) -> Column:
    """Rows of a listed source whose value is outside that source's expected set."""
    cond = F.lit(False)
    for system, allowed in expected.items():
        outside = non_standard(value, allowed) if null_violates else (value.isNotNull() & ~value.isin(*allowed))
        cond = cond | ((src == system) & outside)
    return cond


def _verdicts(rows: DataFrame) -> DataFrame:
    return rows.select("check", F.col("violations").cast("bigint").alias("violations"),
                       (F.col("violations") == 0).alias("passed"))


def _rows_per_source(expected: Sequence[str]) -> list[Column]:
    """Row count of each expected source, for spotting a feed without rows."""
    return [F.count_if(F.col("SOURCE_SYSTEM") == s) for s in expected]


def strict_row_measures(expected_sources: Sequence[str] = SOURCE_SYSTEMS) -> list[Column]:
    """What the strict suite's row-level checks count, as aggregates that a query or a write can carry out."""
    src = F.col("SOURCE_SYSTEM")
    new = src.isin(*NEW_SOURCES)
    any_required_null = F.lit(False)
    for c in REQUIRED_COLUMNS:
        any_required_null = any_required_null | F.col(c).isNull()
    return [
        F.count_if(new & any_required_null).alias("required"),
        F.count_if(new & non_standard(F.col("APPROVAL_STATUS"), ("APPROVED", "PENDING", "UNKNOWN")))
        .alias("status_distribution"),
        F.count_if(F.col("APPROVAL_STATUS") == "UNKNOWN").alias("unknown_status"),
        F.count_if(_expected_set_violation(src, F.col("CURRENCY_CODE"), EXPECTED_CURRENCIES))
        .alias("currency_by_source"),
        # A missing currency breaks conversion and counts; missing terms are a
        # required-field problem, not a normalization one, and do not.
        F.count_if(_expected_set_violation(src, F.col("PAYMENT_TERMS"), EXPECTED_RAW_TERMS, null_violates=False))
        .alias("raw_terms"),
        *[c.alias(f"__n{i}") for i, c in enumerate(_rows_per_source(expected_sources))],
    ]


def strict_suite(silver: DataFrame, schema: StructType | None = None,
                 expected_sources: Sequence[str] = SOURCE_SYSTEMS,
                 measured: Mapping[str, int] | None = None) -> DataFrame:
    """The strict profile's nine checks as ``(check, violations, passed)``.

    Row-level checks share one aggregation, or need none when ``measured`` holds the
    :func:`strict_row_measures` observed while ``silver`` was written; the two key checks are grouped
    aggregations; the schema check reads the stored table's schema.
    """
    if measured is None:
        row_level = silver.agg(*strict_row_measures(expected_sources))
    else:
        row_level = silver.sparkSession.range(1).select(*[F.lit(n).cast("bigint").alias(name) for name, n in measured.items()])
    missing = sum(((F.col(f"__n{i}") == 0).cast("bigint") for i in range(len(expected_sources))),
                  F.lit(0).cast("bigint"))
    checks = ["required", "status_distribution", "unknown_status", "currency_by_source", "raw_terms"]
    row_rows = row_level.select(F.explode(F.array(
        F.struct(F.lit("row_counts").alias("check"), missing.alias("violations")),
        *[F.struct(F.lit(c).alias("check"), F.col(c).alias("violations")) for c in checks],
    )).alias("x")).select("x.*")
    baan_dupes = check_baan_duplicates(silver).agg(F.count(F.lit(1)).alias("violations")) \
        .select(F.lit("baan_duplicates").alias("check"), "violations")
    key_dupes = check_key_unique(silver).agg(F.count(F.lit(1)).alias("violations")) \
        .select(F.lit("key_unique").alias("check"), "violations")
    listing = schema_listing(schema if schema is not None else silver.schema)
    forbidden = sum(1 for row in listing if row[3])
    schema_row = silver.sparkSession.range(1).select(
        F.lit("schema").alias("check"), F.lit(forbidden).cast("bigint").alias("violations"))
    allrows = row_rows.unionByName(baan_dupes).unionByName(key_dupes).unionByName(schema_row)
    return in_order(_verdicts(allrows), STRICT_CHECKS)


def traced_suite(traced: DataFrame, expected_sources: Sequence[str] = SOURCE_SYSTEMS) -> DataFrame:
    """The traced profile's six checks as ``(check, violations, passed)``."""
    status = F.col("APPROVAL_STATUS")
    currency = F.col("CURRENCY_CODE")
    off_status = non_standard(status, STANDARD_STATUSES)
    off_currency = non_standard(currency, EXPECTED_CURRENCY_CODES)
    row_level = traced.agg(
        (F.countDistinct(F.when(off_status, status))
         + F.max(status.isNull()).cast("bigint")).alias("status_domain"),
        F.count_if(off_status).alias("status_distribution"),
        (F.countDistinct(F.when(off_currency, currency))
         + F.max(currency.isNull()).cast("bigint")).alias("currency_codes"),
        F.count_if(F.col("INVOICE_ID").isNull() | F.col("SOURCE_SYSTEM").isNull()).alias("null_keys"),
        *[c.alias(f"__n{i}") for i, c in enumerate(_rows_per_source(expected_sources))],
    )
    missing = sum(((F.col(f"__n{i}") == 0).cast("bigint") for i in range(len(expected_sources))),
                  F.lit(0).cast("bigint"))
    checks = ["status_domain", "status_distribution", "currency_codes", "null_keys"]
    row_rows = row_level.select(F.explode(F.array(
        F.struct(F.lit("row_counts").alias("check"), missing.alias("violations")),
        *[F.struct(F.lit(c).alias("check"),
                   F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("violations")) for c in checks],
    )).alias("x")).select("x.*")
    baan_dupes = check_baan_duplicates(traced).agg(F.count(F.lit(1)).alias("violations")) \
        .select(F.lit("baan_duplicates").alias("check"), "violations")
    return in_order(_verdicts(row_rows.unionByName(baan_dupes)), TRACED_CHECKS)


def in_order(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Report rows in the suite's own order of checks."""
    rank = F.array_position(F.array(*[F.lit(c) for c in order]), F.col("check"))
    return df.orderBy(rank).select("check", "violations", "passed")
