"""Declared schemas of the Bronze feeds, the lookups and the Silver table."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S = StringType()
D = DateType()
AMOUNT = DecimalType(18, 2)
RATE = DecimalType(18, 6)
TS = TimestampNTZType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SAP_BRONZE = _struct(
    ("sap_invoice_id", S), ("sap_invoice_number", S), ("sap_vendor_id", S), ("sap_vendor_name", S),
    ("sap_invoice_date", D), ("sap_due_date", D), ("sap_amount", AMOUNT), ("sap_currency", S),
    ("sap_payment_terms", S), ("sap_po_number", S), ("sap_line_desc", S), ("sap_gl_account", S),
    ("sap_cost_center", S), ("sap_status", S), ("sap_created_at", TS), ("sap_company_code", S),
    ("sap_document_type", S), ("cdc_seq", LongType()), ("cdc_op", S), ("cdc_ts", TS), ("loaded_at", TS),
)

ORACLE_BRONZE = _struct(
    ("ora_invoice_id", LongType()), ("ora_invoice_number", S), ("ora_vendor_id", S), ("ora_vendor_name", S),
    ("ora_invoice_date", D), ("ora_due_date", D), ("ora_amount", AMOUNT), ("ora_currency", S),
    ("ora_payment_terms", S), ("ora_po_number", S), ("ora_line_desc", S), ("ora_gl_account", S),
    ("ora_cost_center", S), ("ora_status", S), ("ora_created_at", TS), ("oracle_org_id", LongType()),
    ("oracle_source", S), ("loaded_at", TS),
)

BAAN_BRONZE = _struct(
    ("ban_invoice_id", S), ("ban_invoice_ref", S), ("ban_vendor_code", S), ("ban_vendor_desc", S),
    ("ban_inv_date", D), ("ban_pay_date", D), ("ban_amount", AMOUNT), ("ban_curr", S),
    ("ban_pay_terms", S), ("ban_po_ref", S), ("ban_line_desc", S), ("ban_gl_code", S),
    ("ban_cost_ctr", S), ("ban_status", S), ("ban_created", TS), ("ban_company", S), ("loaded_at", TS),
)

WORKDAY_BRONZE = _struct(
    ("wd_invoice_id", S), ("wd_invoice_num", S), ("wd_supplier_id", S), ("wd_supplier_name", S),
    ("wd_invoice_date", D), ("wd_due_date", D), ("wd_amount", AMOUNT), ("wd_currency", S),
    ("wd_pay_terms", S), ("wd_po_number", S), ("wd_memo", S), ("wd_ledger_account", S),
    ("wd_cost_center", S), ("wd_approval_status", S), ("wd_created_date", TS), ("wd_tenant_id", S),
    ("loaded_at", TS),
)

CSV_DROPS = _struct(("drop_id", LongType()), ("file_name", S), ("arrived_at", TS), ("content", S))

FX_RATES = _struct(("currency_code", S), ("rate_to_usd", RATE), ("valid_from", D), ("valid_to", D))

GL_ACCOUNT_MAP = _struct(("source_system", S), ("gl_account", S), ("unified_account", S), ("account_name", S))

COST_CENTER_MAP = _struct(("source_system", S), ("cost_center", S), ("unified_cost_center", S))

SOURCE_FEEDS = _struct(
    ("source_system", S), ("feed_type", S), ("approved", BooleanType()), ("approved_on", D),
    ("max_lag_minutes", IntegerType()), ("allowed_currencies", ArrayType(S)),
)

SOURCE_COLUMN_MAP = _struct(
    ("source_system", S), ("bronze_table", S), ("source_column", S), ("target_column", S),
    ("target_type", S), ("required", BooleanType()), ("transform", S),
)

DECLARED = {
    "sap_ap_invoices": SAP_BRONZE,
    "oracle_ap_invoices": ORACLE_BRONZE,
    "baan_ap_invoices": BAAN_BRONZE,
    "workday_ap_invoices": WORKDAY_BRONZE,
    "baan_csv_drops": CSV_DROPS,
    "fx_rates": FX_RATES,
    "gl_account_map": GL_ACCOUNT_MAP,
    "cost_center_map": COST_CENTER_MAP,
    "source_feeds": SOURCE_FEEDS,
    "source_column_map": SOURCE_COLUMN_MAP,
}

# Silver columns in their declared order, with their types.
SILVER_FIELDS = [
    ("INVOICE_ID", S), ("INVOICE_NUMBER", S), ("VENDOR_ID", S), ("VENDOR_NAME", S),
    ("INVOICE_DATE", D), ("DUE_DATE", D), ("INVOICE_AMOUNT", AMOUNT), ("CURRENCY_CODE", S),
    ("PAYMENT_TERMS", S), ("PO_NUMBER", S), ("LINE_DESCRIPTION", S), ("GL_ACCOUNT", S),
    ("COST_CENTER", S), ("APPROVAL_STATUS", S), ("CREATED_AT", TS), ("SOURCE_SYSTEM", S),
]
SILVER_COLUMNS = [name for name, _ in SILVER_FIELDS]
SILVER_SCHEMA = _struct(*SILVER_FIELDS)
TRACED_COLUMNS = SILVER_COLUMNS + ["SOURCE_IDENTIFIER"]
TRACED_SCHEMA = _struct(*SILVER_FIELDS, ("SOURCE_IDENTIFIER", S))

# The 15 mapped Silver columns (everything but the source tag).
MAPPED_COLUMNS = SILVER_COLUMNS[:15]

GOLD_EXTRA = [
    ("RATE_TO_USD", RATE), ("AMOUNT_USD", AMOUNT), ("UNIFIED_ACCOUNT", S), ("ACCOUNT_NAME", S),
    ("UNIFIED_COST_CENTER", S), ("PAYMENT_TERMS_NORM", S), ("HIGH_VALUE", BooleanType()),
]
GOLD_COLUMNS = SILVER_COLUMNS + [name for name, _ in GOLD_EXTRA]

# Required Silver columns and their declared maximum lengths.
REQUIRED_COLUMNS = [
    "INVOICE_ID", "INVOICE_NUMBER", "VENDOR_ID", "VENDOR_NAME", "INVOICE_DATE", "DUE_DATE",
    "INVOICE_AMOUNT", "CURRENCY_CODE", "PAYMENT_TERMS", "GL_ACCOUNT", "COST_CENTER",
    "APPROVAL_STATUS", "CREATED_AT",
]
MAX_LENGTHS = {
    "INVOICE_ID": 20, "INVOICE_NUMBER": 30, "VENDOR_ID": 15, "VENDOR_NAME": 100,
    "CURRENCY_CODE": 3, "PAYMENT_TERMS": 20, "PO_NUMBER": 20, "LINE_DESCRIPTION": 200,
    "GL_ACCOUNT": 20, "COST_CENTER": 20, "APPROVAL_STATUS": 20,
}
