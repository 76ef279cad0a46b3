SELECT INVOICE_NUMBER, count(*) AS dupes FROM silver_strict WHERE SOURCE_SYSTEM = 'BAAN'
GROUP BY INVOICE_NUMBER HAVING count(*) > 1
