SELECT sap_invoice_id AS INVOICE_ID, sap_invoice_number AS INVOICE_NUMBER, sap_vendor_id AS VENDOR_ID,
       sap_vendor_name AS VENDOR_NAME, sap_invoice_date AS INVOICE_DATE, sap_due_date AS DUE_DATE,
       sap_amount AS INVOICE_AMOUNT, sap_currency AS CURRENCY_CODE, sap_payment_terms AS PAYMENT_TERMS,
       sap_po_number AS PO_NUMBER, sap_line_desc AS LINE_DESCRIPTION, sap_gl_account AS GL_ACCOUNT,
       sap_cost_center AS COST_CENTER,
       CASE WHEN sap_status = 'APPROVED' THEN 'APPROVED'
            WHEN sap_status = 'PENDING' THEN 'PENDING' ELSE 'UNKNOWN' END AS APPROVAL_STATUS,
       sap_created_at AS CREATED_AT, 'SAP' AS SOURCE_SYSTEM
FROM sap_ap_invoices WHERE loaded_at <= TIMESTAMP '2025-01-01 00:00:00'
UNION ALL
SELECT CAST(ora_invoice_id AS VARCHAR), ora_invoice_number, ora_vendor_id, ora_vendor_name,
       ora_invoice_date, ora_due_date, ora_amount, ora_currency, ora_payment_terms, ora_po_number,
       ora_line_desc, ora_gl_account, ora_cost_center,
       CASE WHEN ora_status = 'VALIDATED' THEN 'APPROVED'
            WHEN ora_status = 'PENDING' THEN 'PENDING' ELSE 'UNKNOWN' END,
       ora_created_at, 'ORACLE'
FROM oracle_ap_invoices WHERE loaded_at <= TIMESTAMP '2025-01-01 00:00:00'
UNION ALL
SELECT ban_invoice_id, ban_invoice_ref, ban_vendor_code, ban_vendor_desc, ban_inv_date, ban_pay_date,
       ban_amount, ban_curr, ban_pay_terms, ban_po_ref, ban_line_desc, ban_gl_code, ban_cost_ctr,
       CASE WHEN ban_status = 'POSTED' THEN 'APPROVED' WHEN ban_status = 'APPROVED' THEN 'APPROVED'
            WHEN ban_status = 'PENDING' THEN 'PENDING' ELSE 'UNKNOWN' END,
       ban_created, 'BAAN'
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY ban_invoice_ref
                               ORDER BY ban_created DESC NULLS FIRST, ban_invoice_id DESC) AS rn
  FROM baan_ap_invoices WHERE loaded_at <= TIMESTAMP '2025-01-01 00:00:00'
) WHERE rn = 1
UNION ALL
SELECT wd_invoice_id, wd_invoice_num, wd_supplier_id, wd_supplier_name, wd_invoice_date, wd_due_date,
       wd_amount, wd_currency, wd_pay_terms, wd_po_number, wd_memo, wd_ledger_account, wd_cost_center,
       CASE WHEN wd_approval_status = 'Approved' THEN 'APPROVED'
            WHEN wd_approval_status = 'In Review' THEN 'PENDING' ELSE 'UNKNOWN' END,
       wd_created_date, 'WORKDAY'
FROM workday_ap_invoices WHERE loaded_at <= TIMESTAMP '2025-01-01 00:00:00'
