SELECT SOURCE_SYSTEM, count(*) AS NULL_INVOICE_IDS FROM silver_strict
WHERE INVOICE_ID IS NULL OR SOURCE_SYSTEM IS NULL GROUP BY SOURCE_SYSTEM
