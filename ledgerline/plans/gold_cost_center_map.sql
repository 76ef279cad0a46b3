SELECT s.*, coalesce(c.unified_cost_center, s.COST_CENTER) AS UNIFIED_COST_CENTER
FROM silver_strict s
LEFT JOIN (SELECT source_system, cost_center, any_value(unified_cost_center) AS unified_cost_center
      FROM (SELECT DISTINCT source_system, cost_center, unified_cost_center FROM cost_center_map)
      GROUP BY 1, 2 HAVING count(*) = 1) c
  ON c.source_system = s.SOURCE_SYSTEM AND c.cost_center = s.COST_CENTER
