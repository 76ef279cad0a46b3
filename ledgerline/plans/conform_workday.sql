SELECT * FROM (
SELECT wd_invoice_id, wd_invoice_num, wd_supplier_id, wd_supplier_name, wd_invoice_date, wd_due_date,
       wd_amount, wd_currency, wd_pay_terms, wd_po_number, wd_memo, wd_ledger_account, wd_cost_center,
       CASE WHEN wd_approval_status = 'Approved' THEN 'APPROVED'
            WHEN wd_approval_status = 'In Review' THEN 'PENDING' ELSE 'UNKNOWN' END,
       wd_created_date, 'WORKDAY'
FROM workday_ap_invoices
) AS t(INVOICE_ID, INVOICE_NUMBER, VENDOR_ID, VENDOR_NAME, INVOICE_DATE, DUE_DATE, INVOICE_AMOUNT, CURRENCY_CODE, PAYMENT_TERMS, PO_NUMBER, LINE_DESCRIPTION, GL_ACCOUNT, COST_CENTER, APPROVAL_STATUS, CREATED_AT, SOURCE_SYSTEM)
