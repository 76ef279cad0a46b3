SELECT * FROM (
SELECT CAST(ora_invoice_id AS VARCHAR), ora_invoice_number, ora_vendor_id, ora_vendor_name,
       ora_invoice_date, ora_due_date, ora_amount, ora_currency, ora_payment_terms, ora_po_number,
       ora_line_desc, ora_gl_account, ora_cost_center,
       CASE WHEN ora_status = 'VALIDATED' THEN 'APPROVED'
            WHEN ora_status = 'PENDING' THEN 'PENDING' ELSE 'UNKNOWN' END,
       ora_created_at, 'ORACLE'
FROM oracle_ap_invoices
) AS t(INVOICE_ID, INVOICE_NUMBER, VENDOR_ID, VENDOR_NAME, INVOICE_DATE, DUE_DATE, INVOICE_AMOUNT, CURRENCY_CODE, PAYMENT_TERMS, PO_NUMBER, LINE_DESCRIPTION, GL_ACCOUNT, COST_CENTER, APPROVAL_STATUS, CREATED_AT, SOURCE_SYSTEM)
