SELECT sap_invoice_id AS INVOICE_ID, sap_invoice_number AS INVOICE_NUMBER, sap_vendor_id AS VENDOR_ID,
       sap_vendor_name AS VENDOR_NAME, sap_invoice_date AS INVOICE_DATE, sap_due_date AS DUE_DATE,
       sap_amount AS INVOICE_AMOUNT, sap_currency AS CURRENCY_CODE, sap_payment_terms AS PAYMENT_TERMS,
       sap_po_number AS PO_NUMBER, sap_line_desc AS LINE_DESCRIPTION, sap_gl_account AS GL_ACCOUNT,
       sap_cost_center AS COST_CENTER,
       CASE WHEN sap_status = 'APPROVED' THEN 'APPROVED'
            WHEN sap_status = 'PENDING' THEN 'PENDING' ELSE 'UNKNOWN' END AS APPROVAL_STATUS,
       sap_created_at AS CREATED_AT, 'SAP' AS SOURCE_SYSTEM
FROM sap_ap_invoices
