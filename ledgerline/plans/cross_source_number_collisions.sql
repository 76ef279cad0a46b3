SELECT INVOICE_NUMBER, list_sort(list(DISTINCT SOURCE_SYSTEM)) AS sources, count(*) AS "rows"
FROM silver_strict WHERE INVOICE_NUMBER IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT SOURCE_SYSTEM) >= 2
