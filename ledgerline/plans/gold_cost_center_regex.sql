SELECT *, CASE WHEN SOURCE_SYSTEM = 'BAAN' AND regexp_full_match(COST_CENTER, 'BC-[0-9]{2}')
               THEN 'BC-0' || substr(COST_CENTER, 4, 2) ELSE COST_CENTER END AS UNIFIED_COST_CENTER
FROM silver_strict
