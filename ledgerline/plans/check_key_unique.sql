SELECT INVOICE_ID, SOURCE_SYSTEM, count(*) AS dupes FROM silver_strict GROUP BY 1, 2 HAVING count(*) > 1
