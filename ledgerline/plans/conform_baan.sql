SELECT * FROM (
SELECT ban_invoice_id, ban_invoice_ref, ban_vendor_code, ban_vendor_desc, ban_inv_date, ban_pay_date,
       ban_amount, ban_curr, ban_pay_terms, ban_po_ref, ban_line_desc, ban_gl_code, ban_cost_ctr,
       CASE WHEN ban_status = 'POSTED' THEN 'APPROVED' WHEN ban_status = 'APPROVED' THEN 'APPROVED'
            WHEN ban_status = 'PENDING' THEN 'PENDING' ELSE 'UNKNOWN' END,
       ban_created, 'BAAN'
FROM baan_ap_invoices
) AS t(INVOICE_ID, INVOICE_NUMBER, VENDOR_ID, VENDOR_NAME, INVOICE_DATE, DUE_DATE, INVOICE_AMOUNT, CURRENCY_CODE, PAYMENT_TERMS, PO_NUMBER, LINE_DESCRIPTION, GL_ACCOUNT, COST_CENTER, APPROVAL_STATUS, CREATED_AT, SOURCE_SYSTEM)
