SELECT SOURCE_SYSTEM,
       count(*) FILTER (WHERE INVOICE_ID IS NULL) AS null_invoice_id,
       count(*) FILTER (WHERE INVOICE_NUMBER IS NULL) AS null_invoice_number,
       count(*) FILTER (WHERE VENDOR_ID IS NULL) AS null_vendor_id,
       count(*) FILTER (WHERE INVOICE_AMOUNT IS NULL) AS null_amount,
       count(*) FILTER (WHERE APPROVAL_STATUS IS NULL) AS null_status,
       count(*) FILTER (WHERE GL_ACCOUNT IS NULL) AS null_gl,
       count(*) FILTER (WHERE CREATED_AT IS NULL) AS null_created
FROM silver_strict WHERE SOURCE_SYSTEM IN ('BAAN', 'WORKDAY') GROUP BY SOURCE_SYSTEM
