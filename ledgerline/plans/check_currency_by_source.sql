SELECT SOURCE_SYSTEM, CURRENCY_CODE, count(*) AS cnt FROM silver_strict
WHERE SOURCE_SYSTEM IN ('BAAN', 'WORKDAY') GROUP BY 1, 2 ORDER BY 1 ASC NULLS LAST, 2 ASC NULLS LAST
