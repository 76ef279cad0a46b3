SELECT DISTINCT CURRENCY_CODE FROM silver_strict ORDER BY CURRENCY_CODE ASC NULLS LAST
