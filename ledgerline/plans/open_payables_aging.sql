SELECT SOURCE_SYSTEM,
       CASE WHEN DUE_DATE IS NULL THEN 'no_due_date'
            WHEN DATE '2025-06-30' - DUE_DATE <= 0 THEN 'not_due'
            WHEN DATE '2025-06-30' - DUE_DATE <= 30 THEN '1-30'
            WHEN DATE '2025-06-30' - DUE_DATE <= 60 THEN '31-60'
            WHEN DATE '2025-06-30' - DUE_DATE <= 90 THEN '61-90'
            ELSE 'over_90' END AS bucket,
       CURRENCY_CODE, count(*) AS invoices, CAST(sum(INVOICE_AMOUNT) AS DECIMAL(28, 2)) AS amount
FROM silver_strict WHERE INVOICE_DATE <= DATE '2025-06-30'
GROUP BY 1, 2, 3
