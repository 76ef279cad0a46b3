SELECT * FROM sap_current_state
UNION ALL SELECT * FROM silver_strict WHERE SOURCE_SYSTEM = 'BAAN'
UNION ALL SELECT * FROM (
SELECT CAST(ora_invoice_id AS VARCHAR), ora_invoice_number, ora_vendor_id, ora_vendor_name,
       ora_invoice_date, ora_due_date, ora_amount, ora_currency, ora_payment_terms, ora_po_number,
       ora_line_desc, ora_gl_account, ora_cost_center,
       CASE WHEN ora_status = 'VALIDATED' THEN 'APPROVED'
            WHEN ora_status = 'PENDING' THEN 'PENDING' ELSE 'UNKNOWN' END,
       ora_created_at, 'ORACLE'
FROM (
    SELECT * EXCLUDE (age) FROM (
      SELECT *, row_number() OVER (PARTITION BY ora_invoice_id ORDER BY ora_created_at DESC NULLS FIRST, loaded_at DESC,
           ora_invoice_id DESC NULLS LAST, ora_invoice_number DESC NULLS LAST,
           ora_vendor_id DESC NULLS LAST, ora_vendor_name DESC NULLS LAST,
           ora_invoice_date DESC NULLS LAST, ora_due_date DESC NULLS LAST, ora_amount DESC NULLS LAST,
           ora_currency DESC NULLS LAST, ora_payment_terms DESC NULLS LAST, ora_po_number DESC NULLS LAST,
           ora_line_desc DESC NULLS LAST, ora_gl_account DESC NULLS LAST, ora_cost_center DESC NULLS LAST,
           ora_status DESC NULLS LAST, ora_created_at DESC NULLS LAST, oracle_org_id DESC NULLS LAST,
           oracle_source DESC NULLS LAST, loaded_at DESC NULLS LAST) AS age
      FROM oracle_ap_invoices WHERE ora_invoice_id IS NOT NULL
    ) WHERE age = 1
    UNION ALL SELECT DISTINCT * FROM oracle_ap_invoices WHERE ora_invoice_id IS NULL
  )
) AS t(INVOICE_ID, INVOICE_NUMBER, VENDOR_ID, VENDOR_NAME, INVOICE_DATE, DUE_DATE, INVOICE_AMOUNT, CURRENCY_CODE, PAYMENT_TERMS, PO_NUMBER, LINE_DESCRIPTION, GL_ACCOUNT, COST_CENTER, APPROVAL_STATUS, CREATED_AT, SOURCE_SYSTEM)
UNION ALL SELECT * FROM (
SELECT wd_invoice_id, wd_invoice_num, wd_supplier_id, wd_supplier_name, wd_invoice_date, wd_due_date,
       wd_amount, wd_currency, wd_pay_terms, wd_po_number, wd_memo, wd_ledger_account, wd_cost_center,
       CASE WHEN wd_approval_status = 'Approved' THEN 'APPROVED'
            WHEN wd_approval_status = 'In Review' THEN 'PENDING' ELSE 'UNKNOWN' END,
       wd_created_date, 'WORKDAY'
FROM (
    SELECT * EXCLUDE (age) FROM (
      SELECT *, row_number() OVER (PARTITION BY wd_invoice_id ORDER BY wd_created_date DESC NULLS FIRST, loaded_at DESC,
           wd_invoice_id DESC NULLS LAST, wd_invoice_num DESC NULLS LAST, wd_supplier_id DESC NULLS LAST,
           wd_supplier_name DESC NULLS LAST, wd_invoice_date DESC NULLS LAST, wd_due_date DESC NULLS LAST,
           wd_amount DESC NULLS LAST, wd_currency DESC NULLS LAST, wd_pay_terms DESC NULLS LAST,
           wd_po_number DESC NULLS LAST, wd_memo DESC NULLS LAST, wd_ledger_account DESC NULLS LAST,
           wd_cost_center DESC NULLS LAST, wd_approval_status DESC NULLS LAST,
           wd_created_date DESC NULLS LAST, wd_tenant_id DESC NULLS LAST, loaded_at DESC NULLS LAST) AS age
      FROM workday_ap_invoices WHERE wd_invoice_id IS NOT NULL
    ) WHERE age = 1
    UNION ALL SELECT DISTINCT * FROM workday_ap_invoices WHERE wd_invoice_id IS NULL
  )
) AS t(INVOICE_ID, INVOICE_NUMBER, VENDOR_ID, VENDOR_NAME, INVOICE_DATE, DUE_DATE, INVOICE_AMOUNT, CURRENCY_CODE, PAYMENT_TERMS, PO_NUMBER, LINE_DESCRIPTION, GL_ACCOUNT, COST_CENTER, APPROVAL_STATUS, CREATED_AT, SOURCE_SYSTEM)
