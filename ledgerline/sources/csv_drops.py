"""Parsing Baan's nightly CSV drops, landed as one row per delivered file.

Every step is a Spark expression, so files are parsed on the executors:

1. keep the latest delivery (highest ``drop_id``) of each file name;
2. split the file at its quotes: every other piece lies outside quotes, and only
   there do CRLF and comma separate records and fields. Both are replaced by
   marks, so a record ends where its mark is, in one pass over the text;
3. split each record at its field marks and decode quoted fields
   (outer quotes removed, doubled quotes halved; empty fields become NULL);
4. check the header and type every field by the declared format.

Each file is one input row and is parsed where it is read, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.lookups import broadcast_if_small
from ledgerline.schemas import BAAN_BRONZE

# Header of a Baan CSV drop: the 16 Baan columns in upper case, in this order.
BAAN_CSV_HEADER = (
    "BAN_INVOICE_ID", "BAN_INVOICE_REF", "BAN_VENDOR_CODE", "BAN_VENDOR_DESC", "BAN_INV_DATE",
    "BAN_PAY_DATE", "BAN_AMOUNT", "BAN_CURR", "BAN_PAY_TERMS", "BAN_PO_REF", "BAN_LINE_DESC",
    "BAN_GL_CODE", "BAN_COST_CTR", "BAN_STATUS", "BAN_CREATED", "BAN_COMPANY",
)
FIELD_COUNT = len(BAAN_CSV_HEADER)

# Declared formats: dates YYYY-MM-DD, timestamps YYYY-MM-DD HH:MM:SS (UTC), amounts with a dot.
DATE_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
AMOUNT_FORMAT = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

# Marks for the ends of records and fields: code points that Unicode reserves for use inside a program.
RECORD_END, FIELD_END = "\uFDD0", "\uFDD1"

DATE_COLUMNS = ("BAN_INV_DATE", "BAN_PAY_DATE")
TYPED_FIELDS = {name.lower(): BAAN_BRONZE[name.lower()].dataType for name in BAAN_CSV_HEADER}


def latest_deliveries(drops: DataFrame) -> DataFrame:
    """Per file name only the delivery with the highest ``drop_id``."""
    latest = broadcast_if_small(
        drops.groupBy("file_name").agg(F.max("drop_id").alias("__latest_drop")))
    return drops.join(latest, (drops["file_name"] == latest["file_name"])
                      & (drops["drop_id"] == latest["__latest_drop"]), "left_semi")


def split_records(files: DataFrame) -> DataFrame:
    """One row per CSV record: ``file_name, drop_id, arrived_at, header_ok, record_idx, marked_record``.

    ``record_idx`` is 1 for the header. The empty piece after a final CRLF is not a record.
    ``marked_record`` is the record's text without its line ending and with marks between its fields.
    """
    text = F.regexp_replace(F.col("content"), "^\\x{FEFF}|\r\n\\z", "")  # a leading byte-order mark and the last line's end

    def marked(piece: Column, place: Column) -> Column:
        outside = F.replace(F.replace(piece, F.lit("\r\n"), F.lit(RECORD_END)), F.lit(","), F.lit(FIELD_END))
        return F.when(place % 2 == 0, outside).otherwise(piece)

    records = F.split(F.array_join(F.transform(F.split(text, '"', -1), marked), '"'), RECORD_END, -1)
    return files.select("file_name", "drop_id", "arrived_at", records.alias("records")).select(
        "file_name", "drop_id", "arrived_at", header_is_valid(record_fields(F.col("records")[0])).alias("header_ok"),
        F.posexplode("records").alias("pos", "marked_record")).withColumn("record_idx", F.col("pos") + 1).drop("pos")


def decode_field(raw: Column) -> Column:
    """A field's value: outer quotes removed and doubled quotes halved; empty gives NULL."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(raw)
    return F.when(value == "", F.lit(None)).otherwise(value)


def record_fields(marked_record: Column) -> Column:
    """The decoded fields of a record."""
    return F.transform(F.split(marked_record, FIELD_END, -1), decode_field)


def parse_fields(records: DataFrame) -> DataFrame:
    """Add ``raw_record``, ``fields`` (decoded values) and ``field_count`` to each record."""
    return records.withColumns({
        "raw_record": F.replace("marked_record", F.lit(FIELD_END), F.lit(",")), "fields": record_fields(F.col("marked_record")),
    }).withColumn("field_count", F.size("fields"))


def header_is_valid(fields: Column) -> Column:
    return fields == F.array(*[F.lit(name) for name in BAAN_CSV_HEADER])


def _typed(name: str, value: Column) -> tuple[Column, Column]:
    """(typed value, failed flag) of the field ``name``; NULL input is not a failure."""
    if name in DATE_COLUMNS:
        ok = value.rlike(DATE_FORMAT)
        typed = F.when(ok, F.try_to_date(value, "yyyy-MM-dd"))
    elif name == "BAN_AMOUNT":
        ok = value.rlike(AMOUNT_FORMAT)
        typed = F.when(ok, value.try_cast("decimal(18,2)"))
    elif name == "BAN_CREATED":
        ok = value.rlike(TIMESTAMP_FORMAT)
        typed = F.when(ok, value.try_cast("timestamp_ntz"))
    else:
        return value, F.lit(False)
    return typed, value.isNotNull() & typed.isNull()


def typed_records(parsed: DataFrame) -> DataFrame:
    """Typed Baan columns per record plus ``failed_columns`` (header names, in order).

    A record without exactly 16 fields gets NULL in every typed column and
    ``failed_columns = ['FIELD_COUNT']``.
    """
    complete = F.col("field_count") == FIELD_COUNT
    typed_cols, failures = [], []
    for i, name in enumerate(BAAN_CSV_HEADER):
        value = F.col("fields")[i]
        typed, failed = _typed(name, value)
        typed_cols.append(F.when(complete, typed).cast(TYPED_FIELDS[name.lower()]).alias(name.lower()))
        failures.append(F.when(failed, F.lit(name)))
    failed_columns = F.when(complete, F.array_compact(F.array(*failures))) \
        .otherwise(F.array(F.lit("FIELD_COUNT")))
    return parsed.select("*", *typed_cols, failed_columns.alias("failed_columns"))


def first_failure(failed_columns: Column) -> Column:
    """Quarantine reason: the first failure in header order, or NULL for a valid record."""
    first = failed_columns[0]
    return (F.when(F.size(failed_columns) == 0, F.lit(None))
            .when(first == "FIELD_COUNT", F.lit("field_count"))
            .when(first.isin(*DATE_COLUMNS), F.concat(F.lit("bad_date:"), first))
            .when(first == "BAN_AMOUNT", F.lit("bad_amount"))
            .otherwise(F.lit("bad_timestamp")))


def parse_drops(drops: DataFrame) -> DataFrame:
    """All records of the latest deliveries, typed, with header status per file.

    Columns: ``source_file, drop_id, arrived_at, record_no, raw_record, header_ok,
    is_header`` plus the typed Baan columns and ``failed_columns``.
    """
    parsed = parse_fields(split_records(latest_deliveries(drops)))
    typed = typed_records(parsed)
    return typed.select(
        F.col("file_name").alias("source_file"), "drop_id", "arrived_at",
        (F.col("record_idx") - 1).cast("int").alias("record_no"),
        "raw_record", F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        (F.col("record_idx") == 1).alias("is_header"),
        *[n.lower() for n in BAAN_CSV_HEADER], "failed_columns",
    )


def valid_records(parsed: DataFrame, keep_drop_id: bool = False) -> DataFrame:
    """Records of accepted files that pass every check, as Baan Bronze rows plus provenance."""
    ok = parsed.where(F.col("header_ok") & ~F.col("is_header") & (F.size("failed_columns") == 0))
    extra = ["drop_id"] if keep_drop_id else []
    return ok.select(*[n.lower() for n in BAAN_CSV_HEADER], F.col("arrived_at").alias("loaded_at"),
                     "source_file", "record_no", *extra)


def quarantined_records(parsed: DataFrame) -> DataFrame:
    """Rejected files (one row each, record 0) and invalid records, with the reason."""
    files = parsed.where(~F.col("header_ok") & F.col("is_header")).select(
        "source_file", "record_no", F.lit("header").alias("reason"), "raw_record")
    records = parsed.where(F.col("header_ok") & ~F.col("is_header") & (F.size("failed_columns") > 0)) \
        .select("source_file", "record_no", first_failure(F.col("failed_columns")).alias("reason"), "raw_record")
    return files.unionByName(records)


def conformed_records(parsed: DataFrame) -> DataFrame:
    """Every record of accepted files, typed, with the fields that failed."""
    rows = parsed.where(F.col("header_ok") & ~F.col("is_header"))
    return rows.select("source_file", "record_no", *[n.lower() for n in BAAN_CSV_HEADER], "failed_columns")
