SELECT SOURCE_SYSTEM, CAST(date_trunc('week', DUE_DATE) AS DATE) AS due_week, CURRENCY_CODE,
       count(*) AS invoices, CAST(sum(INVOICE_AMOUNT) AS DECIMAL(28, 2)) AS amount,
       CAST(sum(AMOUNT_USD) AS DECIMAL(28, 2)) AS amount_usd,
       CAST(sum(AMOUNT_USD) FILTER (WHERE APPROVAL_STATUS = 'APPROVED') AS DECIMAL(28, 2)) AS approved_usd,
       count(*) FILTER (WHERE AMOUNT_USD IS NULL) AS unpriced
FROM (
  SELECT DISTINCT * FROM gold_invoices
  WHERE row(INVOICE_ID, INVOICE_NUMBER, VENDOR_ID, VENDOR_NAME, INVOICE_DATE, DUE_DATE, INVOICE_AMOUNT,
       CURRENCY_CODE, PAYMENT_TERMS, PO_NUMBER, LINE_DESCRIPTION, GL_ACCOUNT, COST_CENTER,
       APPROVAL_STATUS, CREATED_AT, SOURCE_SYSTEM)
        IN (SELECT row(INVOICE_ID, INVOICE_NUMBER, VENDOR_ID, VENDOR_NAME, INVOICE_DATE, DUE_DATE, INVOICE_AMOUNT,
       CURRENCY_CODE, PAYMENT_TERMS, PO_NUMBER, LINE_DESCRIPTION, GL_ACCOUNT, COST_CENTER,
       APPROVAL_STATUS, CREATED_AT, SOURCE_SYSTEM) FROM current_invoices)
)
WHERE DUE_DATE >= DATE '2025-06-30' AND DUE_DATE < DATE '2025-06-30' + INTERVAL 91 DAY
GROUP BY 1, 2, 3
