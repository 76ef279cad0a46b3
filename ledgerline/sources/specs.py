"""How each ERP feed maps onto the Silver schema.

A :class:`SourceSpec` is data, not code: onboarding a fifth ERP system means
writing one more spec. The same spec drives batch and streaming conforming.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

STRICT = "strict"
TRACED = "traced"
PROFILES = (STRICT, TRACED)

# Fallback applied by the traced profile to a status that its map does not cover.
KEEP = "keep"
UPPER = "upper"


@dataclass(frozen=True)
class SourceSpec:
    """One Bronze feed: its table, its columns in Silver order and its status rules."""

    system: str
    table: str
    columns: tuple[str, ...]
    strict_statuses: Mapping[str, str]
    traced_statuses: Mapping[str, str]
    traced_fallback: str
    identifier: str
    dropped: tuple[str, ...]
    event_time: str
    latest_per: tuple[str, ...] = ()
    latest_by: tuple[str, ...] = ()
    extra: Mapping[str, str] = field(default_factory=dict)

    @property
    def status_column(self) -> str:
        return self.columns[13]

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def amount_column(self) -> str:
        return self.columns[6]

    @property
    def created_column(self) -> str:
        return self.columns[14]

    def statuses(self, profile: str) -> Mapping[str, str]:
        return self.strict_statuses if profile == STRICT else self.traced_statuses


def _frozen(mapping: dict[str, str]) -> Mapping[str, str]:
    return MappingProxyType(dict(mapping))


SAP = SourceSpec(
    system="SAP",
    table="sap_ap_invoices",
    columns=(
        "sap_invoice_id", "sap_invoice_number", "sap_vendor_id", "sap_vendor_name",
        "sap_invoice_date", "sap_due_date", "sap_amount", "sap_currency", "sap_payment_terms",
        "sap_po_number", "sap_line_desc", "sap_gl_account", "sap_cost_center", "sap_status",
        "sap_created_at",
    ),
    # SAP statuses already use the Silver values.
    strict_statuses=_frozen({"APPROVED": "APPROVED", "PENDING": "PENDING"}),
    traced_statuses=_frozen({"APPROVED": "APPROVED", "PENDING": "PENDING"}),
    traced_fallback=KEEP,
    identifier="sap_company_code",
    dropped=("sap_company_code", "sap_document_type"),
    event_time="cdc_ts",
)

ORACLE = SourceSpec(
    system="ORACLE",
    table="oracle_ap_invoices",
    columns=(
        "ora_invoice_id", "ora_invoice_number", "ora_vendor_id", "ora_vendor_name",
        "ora_invoice_date", "ora_due_date", "ora_amount", "ora_currency", "ora_payment_terms",
        "ora_po_number", "ora_line_desc", "ora_gl_account", "ora_cost_center", "ora_status",
        "ora_created_at",
    ),
    # Oracle statuses: VALIDATED means approved. The strict profile does not map
    # Oracle's own APPROVED value (it becomes UNKNOWN); the traced profile does.
    strict_statuses=_frozen({"VALIDATED": "APPROVED", "PENDING": "PENDING"}),
    traced_statuses=_frozen({"VALIDATED": "APPROVED", "APPROVED": "APPROVED", "PENDING": "PENDING"}),
    traced_fallback=KEEP,
    identifier="oracle_org_id",
    dropped=("oracle_org_id", "oracle_source"),
    event_time="ora_created_at",
)

BAAN = SourceSpec(
    system="BAAN",
    table="baan_ap_invoices",
    columns=(
        "ban_invoice_id", "ban_invoice_ref", "ban_vendor_code", "ban_vendor_desc",
        "ban_inv_date", "ban_pay_date", "ban_amount", "ban_curr", "ban_pay_terms",
        "ban_po_ref", "ban_line_desc", "ban_gl_code", "ban_cost_ctr", "ban_status",
        "ban_created",
    ),
    # Baan statuses: POSTED and APPROVED both mean approved.
    strict_statuses=_frozen({"POSTED": "APPROVED", "APPROVED": "APPROVED", "PENDING": "PENDING"}),
    traced_statuses=_frozen({"POSTED": "APPROVED", "APPROVED": "APPROVED", "PENDING": "PENDING"}),
    traced_fallback=KEEP,
    identifier="ban_company",
    dropped=("ban_company",),
    event_time="ban_created",
    # The nightly extract resends invoices: keep the newest row per invoice reference.
    latest_per=("ban_invoice_ref",),
    latest_by=("ban_created", "ban_invoice_id"),
)

WORKDAY = SourceSpec(
    system="WORKDAY",
    table="workday_ap_invoices",
    columns=(
        "wd_invoice_id", "wd_invoice_num", "wd_supplier_id", "wd_supplier_name",
        "wd_invoice_date", "wd_due_date", "wd_amount", "wd_currency", "wd_pay_terms",
        "wd_po_number", "wd_memo", "wd_ledger_account", "wd_cost_center",
        "wd_approval_status", "wd_created_date",
    ),
    # Workday statuses: Approved and In Review. The traced profile upper-cases the rest.
    strict_statuses=_frozen({"Approved": "APPROVED", "In Review": "PENDING"}),
    traced_statuses=_frozen({"Approved": "APPROVED", "In Review": "PENDING"}),
    traced_fallback=UPPER,
    identifier="wd_tenant_id",
    dropped=("wd_tenant_id",),
    event_time="wd_created_date",
)

SOURCES: tuple[SourceSpec, ...] = (SAP, ORACLE, BAAN, WORKDAY)
BY_SYSTEM: Mapping[str, SourceSpec] = MappingProxyType({s.system: s for s in SOURCES})
BY_TABLE: Mapping[str, SourceSpec] = MappingProxyType({s.table: s for s in SOURCES})

# Bronze columns that never reach Silver (system-specific identifiers and types).
DROPPED_COLUMNS = ("SAP_COMPANY_CODE", "SAP_DOCUMENT_TYPE", "ORACLE_ORG_ID", "ORACLE_SOURCE",
                   "BAN_COMPANY", "WD_TENANT_ID")

# Sources onboarded last; several checks look at them only.
NEW_SOURCES = ("BAAN", "WORKDAY")
