SELECT SOURCE_SYSTEM, COST_CENTER, count(*) AS "rows"
FROM silver_strict s
WHERE COST_CENTER IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM cost_center_map c WHERE c.source_system = s.SOURCE_SYSTEM AND c.cost_center = s.COST_CENTER)
GROUP BY 1, 2
