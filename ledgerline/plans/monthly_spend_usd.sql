SELECT SOURCE_SYSTEM, CAST(date_trunc('month', INVOICE_DATE) AS DATE) AS month, UNIFIED_ACCOUNT,
       count(*) AS invoices, CAST(sum(AMOUNT_USD) AS DECIMAL(28, 2)) AS amount_usd,
       count(*) FILTER (WHERE AMOUNT_USD IS NULL) AS unpriced
FROM gold_invoices GROUP BY 1, 2, 3
