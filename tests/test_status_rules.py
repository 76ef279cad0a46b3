"""Every status rule of both profiles, on made-up raw values including odd spellings."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from ledgerline.operators.conform import conform
from ledgerline.schemas import DECLARED
from ledgerline.sources.specs import BY_SYSTEM, STRICT, TRACED

# (source, raw status, strict result, traced result); values are made up for the test.
CASES = [
    ("SAP", "APPROVED", "APPROVED", "APPROVED"), ("SAP", "PENDING", "PENDING", "PENDING"),
    ("SAP", "approved", "UNKNOWN", "approved"), ("SAP", "BLOCKED", "UNKNOWN", "BLOCKED"),
    ("SAP", None, "UNKNOWN", None),
    ("ORACLE", "VALIDATED", "APPROVED", "APPROVED"), ("ORACLE", "APPROVED", "UNKNOWN", "APPROVED"),
    ("ORACLE", "PENDING", "PENDING", "PENDING"), ("ORACLE", "CANCELLED", "UNKNOWN", "CANCELLED"),
    ("ORACLE", None, "UNKNOWN", None),
    ("BAAN", "POSTED", "APPROVED", "APPROVED"), ("BAAN", "APPROVED", "APPROVED", "APPROVED"),
    ("BAAN", "PENDING", "PENDING", "PENDING"), ("BAAN", "POSTED ", "UNKNOWN", "POSTED "),
    ("BAAN", "posted", "UNKNOWN", "posted"), ("BAAN", None, "UNKNOWN", None),
    ("WORKDAY", "Approved", "APPROVED", "APPROVED"), ("WORKDAY", "In Review", "PENDING", "PENDING"),
    ("WORKDAY", "approved", "UNKNOWN", "APPROVED"), ("WORKDAY", "in review", "UNKNOWN", "IN REVIEW"),
    ("WORKDAY", "Draft", "UNKNOWN", "DRAFT"), ("WORKDAY", "Straße", "UNKNOWN", "STRASSE"),
    ("WORKDAY", "", "UNKNOWN", ""), ("WORKDAY", None, "UNKNOWN", None),
]


@pytest.mark.parametrize("profile", [STRICT, TRACED])
def test_status_rules(spark, profile):
    for system in BY_SYSTEM:
        spec = BY_SYSTEM[system]
        schema = DECLARED[spec.table]
        cases = [c for c in CASES if c[0] == system]
        rows = []
        for i, (_, raw, _, _) in enumerate(cases):
            values = {f.name: None for f in schema.fields}
            values[spec.status_column] = raw
            values[spec.id_column] = i if system == "ORACLE" else str(i)
            rows.append(Row(**values))
        out = conform(spark.createDataFrame(rows, schema), spec, profile).collect()
        got = {r.INVOICE_ID: r.APPROVAL_STATUS for r in out}
        want = {str(i): (c[2] if profile == STRICT else c[3]) for i, c in enumerate(cases)}
        assert got == want, system
